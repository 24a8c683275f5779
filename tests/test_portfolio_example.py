"""A hand-worked portfolio: three instruments, a bond with coupons, one rate series."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kopilka.operators import bonds, cash, fx, portfolio

AS_OF = dt.date(2024, 2, 5)
BND = "RU000A000001"

LEDGER_SCHEMA = ("account_id bigint, id bigint, transaction_code string, asset string, assetname string, "
                 "date date, price decimal(18,6), ticker string, quantity decimal(18,6), fee decimal(18,6), "
                 "nkd decimal(18,6), nominal decimal(18,6), note string, currency string, type string, "
                 "operation string")


def _ledger(spark):
    """A made-up ledger for the test."""
    d = dt.date
    rows = [
        (1, d(2024, 1, 2), "MONEY", None, "BUY", "M", 1, 1000, 0, None, "USD"),
        (2, d(2024, 1, 3), "AAA", "AAA", "BUY", "S", 10, 10, 1, None, "USD"),
        (3, d(2024, 1, 10), "AAA", "AAA", "SELL", "S", 12, 4, 1, None, "USD"),
        (4, d(2024, 1, 15), "MONEY", "AAA", "BUY", "D", 3, 1, 0, None, "USD"),
        (5, d(2024, 1, 5), BND, BND, "BUY", "B", 98, 2, 4, 1000, "RUB"),
        (6, d(2024, 1, 20), BND, BND, "SELL", "B", 99, 1, 2, 1000, "RUB"),
        (7, d(2024, 1, 4), "BBB", "BBB", "BUY", "S", 50, 1, None, None, "EUR"),
    ]

    def dec(x):
        return None if x is None else Decimal(x)

    data = [(7, i, None, a, None, day, dec(p), t, dec(q), dec(f), None, dec(n), "-", c, ty, op)
            for i, day, t, a, op, ty, p, q, f, n, c in rows]
    return spark.createDataFrame(data, LEDGER_SCHEMA)


def _prices(spark):
    def t(m, d):
        return dt.datetime(2024, m, d, 7, 0, tzinfo=dt.timezone.utc)

    rows = [("USD000UTSTOM", t(1, 3), 80), ("USD000UTSTOM", t(1, 10), 100), ("AAA", t(1, 3), 10),
            ("AAA", t(1, 10), 12), ("AAA", t(2, 5), 15), (BND, t(1, 5), 990), ("BBB", t(1, 4), 55)]
    return spark.createDataFrame([(k, None, Decimal(c), None, None, None, ts, "day") for k, ts, c in rows],
                                 "ticker string, o decimal(18,6), c decimal(18,6), h decimal(18,6), "
                                 "l decimal(18,6), v bigint, time timestamp, interval string")


def _coupons(spark):
    d = dt.date
    rows = [(BND, d(2024, 1, 1), None, None, None, None), (BND, d(2024, 1, 21), None, None, Decimal(2), Decimal(1000)),
            (BND, d(2024, 2, 10), None, None, Decimal(2), Decimal(1000))]
    return spark.createDataFrame(rows, "bond string, payment_date date, coupon decimal(18,6), payment decimal(18,6), "
                                       "percent decimal(18,6), nominal decimal(18,6)")


@pytest.fixture(scope="module")
def daily(spark):
    factors = fx.fx_daily_factors(fx.fx_rates(_prices(spark)), AS_OF)
    out = portfolio.daily_performance(_ledger(spark), _prices(spark), _coupons(spark), factors, AS_OF)
    return out.cache()


def test_cash_balances(spark):
    got = {r["currency"]: r["value"] for r in cash.cash_balances(_ledger(spark)).collect()}
    assert got == {"USD": Decimal("949.000000"), "RUB": Decimal("-1964.000000"), "EUR": None}


def test_accruals(spark):
    rows = {r["date"]: r["nkd"] for r in bonds.accruals(_ledger(spark), _coupons(spark), AS_OF).collect()}
    assert len(rows) == 36
    assert rows[dt.date(2024, 1, 1)] == 0
    assert rows[dt.date(2024, 1, 5)] == pytest.approx(4)
    assert rows[dt.date(2024, 1, 20)] == pytest.approx(19)
    assert rows[dt.date(2024, 1, 21)] == 0
    assert rows[dt.date(2024, 2, 5)] == pytest.approx(15)


def test_daily_grid(daily):
    assert daily.count() == 35 * 7
    first = daily.where(F.col("date") == dt.date(2024, 1, 2)).collect()
    for r in first:
        assert r["quantity"] is None and r["spent"] is None and r["visible"] is None
        assert r["income"] == 0


EXPECTED_LAST = {
    # ticker_full: quantity, spent, fees, got, divs, current_price, current_value, outcome, income, total
    "AAA RUB": (6, 8000, 180, 4800, 300, 1500, 9000, 8180, 5100, 5920),
    "AAA USD": (6, 100, 2, 48, 3, 15, 90, 102, 51, 39),
    "BBB EUR": (1, 50, None, None, None, 55, 55, None, 0, None),
    "BBB RUB": (1, None, None, None, None, None, None, None, 0, None),
    "BBB USD": (1, None, None, None, None, None, None, None, 0, None),
    f"{BND} RUB": (2, 1960, 6, None, None, 990, 2010, 1966, 0, 44),
    f"{BND} USD": (2, 24.5, 0.07, None, None, 9.9, 20.1, 24.57, 0, -4.47),
}


def test_daily_last_day(daily):
    rows = daily.where(F.col("date") == AS_OF).collect()
    assert len(rows) == 7
    names = ["quantity", "spent", "fees", "got", "divs", "current_price", "current_value", "outcome", "income", "total"]
    for r in rows:
        assert r["visible"] is True
        want = EXPECTED_LAST[r["ticker_full"]]
        for name, w in zip(names, want):
            g = r[name]
            if w is None:
                assert g is None, (r["ticker_full"], name, g)
            else:
                assert float(g) == pytest.approx(w, abs=1e-9), (r["ticker_full"], name, g)


def test_current(daily):
    rows = {r["ticker"] + " " + r["currency"] + " " + r["original_currency"]: r
            for r in portfolio.current_performance(daily).collect()}
    aaa = rows["AAA RUB USD"]
    assert aaa["total_p"] == pytest.approx(0.723716, abs=1e-6)
    assert aaa["share"] == pytest.approx(0.817439, abs=1e-6)
    assert aaa["diff_1_day"] == pytest.approx(1800)
    assert aaa["diff_1_week"] == pytest.approx(1800)
    assert aaa["diff_1_month"] == pytest.approx(1000)
    assert aaa["diff_1_month_p"] == pytest.approx(0.125)
    bnd_usd = rows[f"{BND} USD RUB"]
    assert bnd_usd["total_p"] == pytest.approx(-0.181929, abs=1e-6)
    assert bnd_usd["diff_1_month"] == pytest.approx(-4.75)
    assert bnd_usd["diff_1_month_p"] == pytest.approx(-0.191147, abs=1e-6)
    eur = rows["BBB EUR EUR"]
    assert eur["share"] is None and eur["total_p"] == 0 and eur["diff_1_day"] == 0


def test_weekly(daily):
    weekly = portfolio.weekly_performance(daily)
    assert weekly.count() == 6 * 7
    r = weekly.where((F.col("ticker_full") == "AAA USD") & (F.col("wdate") == dt.date(2024, 1, 1))).first()
    assert r["date"] == dt.date(2024, 1, 7)
    assert r["current_value"] == pytest.approx(100)
    assert r["total"] == pytest.approx(-1)


def test_currency_exposure(daily):
    rows = {(r["currency"], r["original_currency"]): r for r in
            portfolio.currency_exposure(daily).where(F.col("date") == AS_OF).collect()}
    rub_total = 9000 + 2010
    assert rows[("RUB", "USD")]["value"] == pytest.approx(9000)
    assert rows[("RUB", "USD")]["share"] == pytest.approx(9000 / rub_total)
    assert rows[("RUB", "RUB")]["share"] == pytest.approx(2010 / rub_total)
    assert rows[("RUB", "EUR")]["value"] is None
    assert rows[("EUR", "EUR")]["share"] == pytest.approx(1.0)


def test_snapshot_days_give_the_same_current_report(spark, daily, small_dir):
    days = portfolio.snapshot_days(AS_OF)
    assert days == [AS_OF, dt.date(2024, 2, 4), dt.date(2024, 1, 29), dt.date(2024, 1, 5)]
    assert portfolio.snapshot_days(dt.date(2024, 3, 31))[-1] == dt.date(2024, 2, 29)
    factors = fx.fx_daily_factors(fx.fx_rates(_prices(spark)), AS_OF)
    few = portfolio.daily_performance(_ledger(spark), _prices(spark), _coupons(spark), factors, AS_OF, only_days=days)
    full = sorted(map(repr, portfolio.current_performance(daily).collect()))
    assert sorted(map(repr, portfolio.current_performance(few).collect())) == full


def _rounded(rows):
    return sorted(tuple(f"{v:.9g}" if isinstance(v, float) else v for v in r) for r in rows)


def test_current_job_matches_the_full_table(spark, small_dir):
    from kopilka.plans import portfolio as jobs

    full = portfolio.current_performance(jobs.daily_performance(spark, small_dir))
    assert _rounded(jobs.current_performance(spark, small_dir).collect()) == _rounded(full.collect())


@pytest.mark.parametrize("period", ["week", "month"])
def test_period_snapshots_value_only_period_ends(spark, daily, period):
    factors = fx.fx_daily_factors(fx.fx_rates(_prices(spark)), AS_OF)
    fast = portfolio.period_performance(_ledger(spark), _prices(spark), _coupons(spark), factors, AS_OF, period)
    slow = portfolio.weekly_performance(daily) if period == "week" else portfolio.monthly_performance(daily)
    assert fast.columns == slow.columns
    assert _rounded(fast.collect()) == _rounded(slow.collect())


def test_weekly_job_matches_the_full_table(spark, small_dir):
    from kopilka.plans import portfolio as jobs

    full = portfolio.weekly_performance(jobs.daily_performance(spark, small_dir))
    assert _rounded(jobs.weekly_performance(spark, small_dir).collect()) == _rounded(full.collect())


def test_report_order(daily):
    top = portfolio.report_order(daily, "daily").first()
    assert top["date"] == AS_OF and top["ticker"] == "AAA"
    shares = [r["share"] for r in portfolio.report_order(portfolio.current_performance(daily), "current").collect()]
    nulls = [s for s in shares if s is None]
    assert shares[:len(nulls)] == nulls and shares[len(nulls):] == sorted(shares[len(nulls):], reverse=True)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_days_are_expanded_after_their_last_shuffle(spark):
    factors = fx.fx_daily_factors(fx.fx_rates(_prices(spark)), AS_OF)
    plan = _plan(portfolio.daily_performance(_ledger(spark), _prices(spark), _coupons(spark), factors, AS_OF))
    assert plan.index("Generate inline") < plan.index("Exchange hashpartitioning")


def test_period_ends_are_aggregated_without_sorting_the_days(spark):
    factors = fx.fx_daily_factors(fx.fx_rates(_prices(spark)), AS_OF)
    plan = _plan(portfolio.period_performance(_ledger(spark), _prices(spark), _coupons(spark), factors, AS_OF, "month"))
    ends = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert "max_by(quantity" in ends and "HashAggregate" in ends


def test_period_close_aggregates_without_sorting_the_days(daily):
    assert "SortAggregate" not in _plan(portfolio.monthly_performance(daily)).split("InMemoryRelation")[0]


def test_a_report_is_shuffled_once_for_positions_and_order(daily):
    plan = _plan(portfolio.report_order(portfolio.with_position(daily, "daily"), "daily"))
    assert plan.count("rangepartitioning") == 1 and "Join" not in plan.split("InMemoryRelation")[0]
