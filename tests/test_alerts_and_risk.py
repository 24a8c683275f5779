"""Cash alerts, month-end statements and value at risk against plain loops over the same rows."""

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kopilka.plans import bank, portfolio
from kopilka.sinks.store import TableStore
from kopilka.streaming import alerts, jobs, sink

AS_OF = dt.date(2024, 12, 31)
DAY = dt.timedelta(days=1)


@pytest.fixture
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def _land(spark, src, dst, wave):
    rows = spark.read.parquet(f"{src}/ledger_exports.parquet")
    rows.where(F.col("export_id") % 3 == wave).coalesce(1).write.mode("append").parquet(f"{dst}/ledger_exports.parquet")


def _plain_alerts(history, limit, days, as_of):
    balances = defaultdict(dict)
    for r in history:
        balances[r.account_id, r.currency][r.date] = r.balance
    want = set()
    for key, by_day in balances.items():
        stretch = []
        for day in [*sorted(by_day), None]:
            if day and by_day[day] is not None and by_day[day] < limit:
                stretch.append(day)
                continue
            if len(stretch) >= days:
                want.add((*key, stretch[0], stretch[days - 1], None if stretch[-1] == as_of else stretch[-1] + DAY,
                          min(by_day[d] for d in stretch)))
            stretch = []
    return want


def test_alerts_follow_late_exports_and_restarts(spark, data_dir, monkeypatch):
    monkeypatch.setattr(sink, "MOST_UNMERGED", 1)
    landing, store = tempfile.mkdtemp(prefix="kopilka-landing-"), TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-"))
    log = alerts.AlertLog(spark, f"{store.root}/_streams/balance_alert_stream")
    limit = 50_000

    def check(as_of=AS_OF):
        found = alerts.balance_alert_stream(spark, landing, limit, 3, as_of, store, max_files_per_trigger=1).collect()
        want = _plain_alerts(portfolio.cash_balance_history(spark, landing, as_of).collect(), limit, 3, as_of)
        assert want and set(map(tuple, found)) == want and len(found) == len(want)

    for wave in (2, 0, 1):  # the latest exports need not come last
        _land(spark, data_dir, landing, wave)
        check()
    done, events = len(log.finished()), log.events().count()
    assert done == 3 and log.events().where("change = -1").count() > 0
    check()
    assert (len(log.finished()), log.events().count()) == (done, events)
    check(AS_OF - 40 * DAY)


def test_a_stopped_refresh_is_done_again(spark, data_dir, monkeypatch):
    landing, store = tempfile.mkdtemp(prefix="kopilka-landing-"), TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-"))
    _land(spark, data_dir, landing, 0)

    def stop(*_):
        raise RuntimeError("stopped between the alerts and their progress record")

    with monkeypatch.context() as patched:
        patched.setattr(alerts, "PROGRESS", "no such type")
        with pytest.raises(Exception):
            alerts.balance_alert_stream(spark, landing, 50_000, store=store)
    found = alerts.balance_alert_stream(spark, landing, 50_000, store=store).collect()
    want = _plain_alerts(portfolio.cash_balance_history(spark, landing).collect(), 50_000, 3, AS_OF)
    assert set(map(tuple, found)) == want and len(found) == len(want)


def test_merged_batches_give_the_same_ledger(spark, data_dir, monkeypatch):
    monkeypatch.setattr(sink, "MOST_UNMERGED", 1)
    landing, store = tempfile.mkdtemp(prefix="kopilka-landing-"), TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-"))
    for wave in (1, 2, 0):
        _land(spark, data_dir, landing, wave)
        found = jobs.ledger_stream_upsert(spark, landing, store)
    assert sink.BatchSink(spark, f"{store.root}/_streams/ledger_stream_upsert/output").batches("merged")
    want = portfolio.ledger_load(spark, landing, TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-")))
    assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))


def test_month_end_wealth(spark, data_dir):
    lines, closing, first, spent = {}, {}, {}, {}
    for r in spark.read.parquet(f"{data_dir}/card_balances.parquet").collect():
        if r.account.startswith("acc-") and r.account[4:].isdigit():
            key, rank = (int(r.account[4:]), r.card, r.month), (r.received_at, r.balance_id)
            if key not in lines or rank > lines[key][0]:
                lines[key] = (rank, r.closing)
    months = defaultdict(set)
    for account, _, month in lines:
        months[account].add(month)
    worth = {(r.account_id, r.date): r.worth for r in portfolio.net_worth_daily(spark, data_dir).where("currency = 'RUB'").collect()}
    for account, day in worth:
        months[account].add(day.replace(day=1))
    for r in bank.monthly_income_spend(spark, data_dir).collect():
        if r.month and r.account_id is not None:
            months[r.account_id].add(r.month)
            spent[r.account_id, r.month] = (r.income, r.expenses)
    want = {}
    for account, known in months.items():
        month, before = min(known), None
        while month <= dt.date(2024, 12, 1):
            following = (month + 31 * DAY).replace(day=1)
            cards = {}
            for a, card, m in sorted(lines, key=lambda k: k[2]):
                if a == account and m <= month and lines[a, card, m][1] is not None:
                    cards[card] = lines[a, card, m][1]
            brokerage = worth.get((account, following - DAY), 0.0)
            wealth = None if brokerage is None else float(sum(cards.values())) + brokerage
            change = None if None in (wealth, before) else wealth - before
            want[account, month] = (sum(cards.values()), brokerage, wealth, change, *spent.get((account, month), (0, 0)))
            month, before = following, wealth
    found = portfolio.month_end_wealth(spark, data_dir).collect()
    assert {tuple(r[:2]) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        assert [x if x is None else pytest.approx(float(x), rel=1e-9, abs=1e-4) for x in want[tuple(r[:2])]] == [
            x if x is None else float(x) for x in r[2:]]


@pytest.mark.parametrize("days,tail", [(250, 5), (7, 30)])
def test_value_at_risk(spark, data_dir, days, tail):
    closes = {(r.ticker, r.date): r.close for r in portfolio.daily_last_close(spark, data_dir).collect()}
    factors = {(r.from_currency, r.to_currency, r.date): r.factor for r in portfolio.fx_daily_factors(spark, data_dir).collect()}
    dates = sorted({r.time.date() for r in portfolio.price_load(spark, data_dir, TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-")))
                   .select(F.to_timestamp_ntz(F.date_format("time", "yyyy-MM-dd HH:mm:ss")).alias("time")).collect() if r.time.date() <= AS_OF})
    dates = dates[-days - 1:]

    def price(row, day):
        close = closes.get((row.ticker, day))
        factor = 1.0 if row.original_currency == row.currency else factors.get((row.original_currency, row.currency, day))
        return None if None in (close, factor) else float(close) * factor

    held = defaultdict(list)
    for r in portfolio.daily_performance(spark, data_dir, only_days=[AS_OF]).collect():
        if r.currency in ("RUB", "USD") and r.quantity and r.quantity > 0 and r.current_value is not None:
            held[r.account_id, r.currency].append(r)
    found = {(r.account_id, r.currency): r for r in portfolio.value_at_risk(spark, data_dir, days=days, tail=tail).collect()}
    assert held and set(found) == set(held)
    for key, rows in held.items():
        gains = []
        for before, day in zip(dates, dates[1:]):
            moves = [(r.current_value, price(r, day), price(r, before)) for r in rows]
            gains.append(sum(value * (p / q - 1) for value, p, q in moves if p is not None and q))
        worst = sorted(gains)[:math.ceil(Decimal(len(gains) * tail) / 100)]
        row = found[key]
        assert row.scenarios == len(gains) and row.value == pytest.approx(sum(r.current_value for r in rows))
        assert row.value_at_risk == pytest.approx(-worst[-1], abs=1e-6)
        assert row.expected_shortfall == pytest.approx(-sum(worst) / len(worst), abs=1e-6)
