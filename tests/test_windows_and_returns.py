"""Backfill windows and the money-weighted return solver against plain-Python versions."""

import calendar
import datetime as dt

import numpy as np
import pytest

from kopilka.operators import portfolio, prices

UTC = dt.timezone.utc


def _plus_year(d):
    day = min(d.day, calendar.monthrange(d.year + 1, d.month)[1])
    return d.replace(year=d.year + 1, day=day)


def _windows(start, now, gap):
    out, s, k = [], dt.datetime.combine(start, dt.time(0), UTC), 1
    while s < now:
        end = min(now, dt.datetime.combine(_plus_year(s.date()), dt.time(0), UTC))
        out.append((k, s, end))
        s, k = end + dt.timedelta(days=gap), k + 1
    return out


@pytest.mark.parametrize("gap", [0, 1, 3])
def test_backfill_windows_brute_force(spark, gap):
    starts = [("A", dt.date(2016, 2, 29)), ("B", dt.date(2024, 12, 31)), ("C", dt.date(2025, 1, 1)),
              ("D", dt.date(2019, 7, 15)), ("E", None)]
    universe = spark.createDataFrame(starts, "ticker string, started_at date")
    now = dt.datetime(2025, 1, 1, tzinfo=UTC)
    got = {}
    for r in prices.backfill_windows(universe, now, gap).collect():
        got.setdefault(r["ticker"], []).append((r["window_no"], r["window_from"].replace(tzinfo=UTC),
                                                r["window_to"].replace(tzinfo=UTC)))
    for t, s in starts:
        want = _windows(s, now, gap) if s else []
        assert sorted(got.get(t, [])) == want, t


def test_rate_solver_finds_known_rates():
    # 1000 in, 1100 back a year later: 10 %.
    assert portfolio._solve_rate(np.array([0.0, 365.0]), np.array([-1000.0, 1100.0])) == pytest.approx(0.1, abs=1e-6)
    # Two deposits and a withdrawal; check the root by substitution.
    days = np.array([0.0, 100.0, 400.0])
    flows = np.array([-500.0, -300.0, 900.0])
    r = portfolio._solve_rate(days, flows)
    assert abs(np.sum(flows * (1 + r) ** (-(days - days.min()) / 365))) < 1e-6
    # Flows of one sign have no rate.
    assert portfolio._solve_rate(np.array([0.0, 10.0]), np.array([-1.0, -2.0])) is None


def test_realized_pnl_average_cost(spark):
    from decimal import Decimal as D

    from kopilka.operators import cash

    schema = ("account_id bigint, date date, ticker string, currency string, operation string, type string, "
              "price decimal(18,6), quantity decimal(18,6), fee decimal(18,6)")
    d = dt.date
    # Made-up trades for the test.
    rows = [(1, d(2023, 1, 2), "AAA", "RUB", "BUY", "S", D(10), D(10), D(1)),
            (1, d(2023, 2, 1), "AAA", "RUB", "BUY", "S", D(20), D(10), D(1)),
            (1, d(2023, 3, 1), "AAA", "RUB", "SELL", "S", D(30), D(5), D(1)),
            (1, d(2024, 1, 5), "AAA", "RUB", "SELL", "S", D(40), D(15), D(2)),
            (1, d(2024, 1, 6), "AAA", "RUB", "SELL", "B", D(99), D(1), D(0)),
            (1, d(2024, 1, 7), "AAA", "RUB", "BUY", "S", D(50), D(1), None)]
    got = {r["year"]: r for r in cash.realized_pnl(spark.createDataFrame(rows, schema)).collect()}
    avg = (10 * 10 + 1 + 20 * 10 + 1) / 20
    assert got[2023]["sold"] == D("5.000000")
    assert got[2023]["proceeds"] == pytest.approx(30 * 5 - 1)
    assert got[2023]["realized"] == pytest.approx(30 * 5 - 1 - avg * 5)
    assert got[2024]["realized"] == pytest.approx(40 * 15 - 2 - avg * 15)
