"""Unusual and damaged input: nothing is lost, shifted or stopped by it.  All rows are made up for the tests."""

import datetime as dt
import json
import os
import tempfile
import time
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from kopilka.operators import bank as bank_rules
from kopilka.operators import fx, portfolio
from kopilka.plans import bank, portfolio as portfolio_jobs
from kopilka.sinks.checks import KeyViolation
from kopilka.sinks.store import TableStore
from kopilka.sources import bond_pages, ledger, statements
from kopilka.streaming import jobs
from kopilka.streaming.sink import BatchSink

LEDGER = ", ".join(f"{c} {t}" for c, t in (
    ("account_id", "bigint"), ("id", "bigint"), ("ticker", "string"), ("asset", "string"), ("date", "date"), ("operation", "string"),
    ("type", "string"), ("price", "decimal(18,6)"), ("quantity", "decimal(18,6)"), ("fee", "decimal(18,6)"), ("nominal", "decimal(18,6)"),
    ("currency", "string")))
PRICES = "ticker string, o decimal(18,6), c decimal(18,6), h decimal(18,6), l decimal(18,6), v bigint, time timestamp, interval string"
COUPONS = ("bond string, payment_date date, coupon decimal(18,6), payment decimal(18,6), percent decimal(18,6), nominal decimal(18,6)")


def _statement(spark, lines):
    path = "landing/bank/acc-5/b/card-1234_2024-01.csv"
    return spark.createDataFrame([(path, "\r\n".join(lines).encode("cp1251"))], "path string, content binary")


def test_wide_statements_and_stray_quotes(spark):
    extra = ";".join(f"Поле {k}" for k in range(40))
    lines = [f"{extra};Сумма платежа;Описание;Категория", ";" * 40 + '-5,00;ООО "Ромашка;Еда', ";" * 40 + '7,50;"a; ""b""\r\nc";',
             "", ";" * 40 + '1,00;"open;x', ";" * 40 + "2,00"]
    got = statements.transactions(_statement(spark, lines)).orderBy("line_no").collect()
    assert [(r.line_no, r.payment_amount, r.description, r.category) for r in got] == [
        (1, Decimal(-5), 'ООО "Ромашка', "Еда"), (2, Decimal("7.5"), 'a; "b"\r\nc', "-"), (3, Decimal(1), '"open', "x"), (4, Decimal(2), None, "-")]


def test_ledger_with_true_and_broken_exports(spark):
    good = json.dumps({"transactions": [{"id": 1, "price": True, "quantity": "2.5"}, {"id": 2, "price": 3}]})
    rows = [(1, 7, dt.datetime(2024, 1, 1), good), (2, 7, dt.datetime(2024, 1, 2), "{not json"),
            (3, 7, dt.datetime(2024, 1, 3), '{"transactions": [{"id": 3, "id": 4}]}')]
    exports = spark.createDataFrame(rows, "export_id bigint, account_id bigint, exported_at timestamp, payload string")
    got = {r.id: (r.price, r.quantity) for r in ledger.ledger(exports).collect()}
    assert got == {1: (None, Decimal("2.5")), 2: (Decimal(3), None)}
    assert {(r.export_id, r.pos) for r in ledger.rejected_records(ledger.typed_records(exports, with_rejects=True)).collect()} == {(2, None), (3, None)}


def test_short_coupon_rows(spark):
    html = ("<table><tr><td>Дата начала торгов: 15.03.2021</td></tr></table><div class='widget-header'>График выплаты купонов</div><div class='widget-text'><table>"
            "<tr><td>Дата выплаты</td><td>Размер выплаты</td></tr><tr><td>01.06.2021</td></tr></table></div>")
    pages = spark.createDataFrame([("RU000A1", dt.datetime(2024, 1, 1), html)], "bond string, fetched_at timestamp, html string")
    got = sorted((str(r.payment_date), r.payment) for r in bond_pages.coupons(pages).collect())
    assert got == [("2021-03-15", None), ("2021-06-01", None)]


def test_rule_times_do_not_depend_on_the_python_time_zone(spark, monkeypatch):
    rule = bank_rules.ExclusionRule("x", time_from=dt.datetime(2024, 3, 1), time_to=dt.datetime(2024, 3, 3))
    df = spark.sql("SELECT 'x' category, explode(array(timestamp_ntz'2024-02-29 22:00:00', timestamp_ntz'2024-03-02 23:00:00')) operation_time")
    monkeypatch.setenv("TZ", "Europe/Moscow")
    time.tzset()
    try:
        got = [r.operation_time.day for r in df.where(rule.column()).collect()]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert got == [2]


def test_a_repeated_label_key_stops_publishing(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="kopilka-labels-")
    spark.read.parquet(f"{small_dir}/statement_files.parquet").limit(3).write.parquet(f"{folder}/statement_files.parquet")
    labels = spark.read.parquet(f"{small_dir}/category_map.parquet")
    store = TableStore(spark, f"{folder}/store")
    labels.write.parquet(f"{folder}/category_map.parquet")
    before = bank.category_discovery(spark, folder, store).count()
    labels.limit(1).withColumn("custom_category_group", F.lit("other")).write.mode("append").parquet(f"{folder}/category_map.parquet")
    with pytest.raises(KeyViolation):
        bank.category_discovery(spark, folder, store)
    assert store.read("category_map").count() == before


def _daily(spark, rows, as_of):
    moves = spark.createDataFrame(rows, LEDGER)
    factors = fx.fx_daily_factors(fx.fx_rates(spark.createDataFrame([], PRICES)), as_of)
    daily = portfolio.daily_performance(moves, spark.createDataFrame([], PRICES), spark.createDataFrame([], COUPONS), factors, as_of)
    return moves, factors, daily


def test_a_series_without_currency_has_one_row_a_day(spark):
    one, day = Decimal(1), dt.date(2024, 1, 10)
    rows = [(1, 1, "MONEY", None, dt.date(2024, 1, 1), "BUY", "M", one, one, Decimal(0), None, "RUB"),
            (1, 2, "AAA", "AAA", day, "BUY", "S", one, one, Decimal(0), None, None)]
    days = _daily(spark, rows, dt.date(2024, 1, 31))[2].groupBy("ticker", "original_currency", "currency").count().collect()
    assert days and {r["count"] for r in days} == {31}


def test_a_holding_without_a_price_leaves_no_rate(spark):
    day, as_of = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    rows = [(account, 10 * account, "MONEY", None, day, "BUY", "M", Decimal(100), Decimal(1), Decimal(0), None, "RUB") for account in (1, 2)]
    rows.append((1, 3, "AAA", "AAA", day, "BUY", "S", Decimal(10), Decimal(1), Decimal(0), None, "RUB"))
    moves, factors, daily = _daily(spark, rows, as_of)
    got = {(r.account_id, r.currency): r.annual_rate for r in portfolio.money_weighted_return(moves, factors, daily, as_of).collect()}
    assert got[1, "RUB"] is None and got[2, "RUB"] == pytest.approx(0, abs=1e-9)


def test_undated_deposits_leave_no_rate(spark):
    def deposit(account, i, day):
        return (account, i, "MONEY", None, day, "BUY", "M", Decimal(100), Decimal(1), Decimal(0), None, "RUB")

    rows = [deposit(1, 1, dt.date(2024, 1, 1)), deposit(1, 2, None), deposit(2, 3, dt.date(2024, 1, 1))]
    as_of = dt.date(2024, 12, 31)
    moves, factors, daily = _daily(spark, rows, as_of)
    got = {(r.account_id, r.currency): r.annual_rate for r in portfolio.money_weighted_return(moves, factors, daily, as_of).collect()}
    assert got[1, "RUB"] is None and got[1, "USD"] is None
    assert got[2, "RUB"] == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("days,change", [(1, 0.05), (5, -0.2), (3650, 40.0), (365, -0.999)])
def test_rates_of_short_and_long_holdings(days, change):
    rate = portfolio._solve_rate(np.array([0.0, days]), np.array([-100.0, 100 * (1 + change)]))
    assert rate == pytest.approx((1 + change) ** (365 / days) - 1, rel=1e-6)


def test_refresh_follows_moved_operations_late_bond_pages_and_the_report_date(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="kopilka-refresh-")
    store = TableStore(spark, f"{folder}/store")

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))

    def export(i, account, day, operation=1):
        record = {"id": operation, "ticker": "RU000A1", "asset": "RU000A1", "operation": "BUY", "type": "B", "price": 98, "quantity": 2, "nominal": 1000,
                  "fee": 0, "currency": "RUB", "date": "2024-01-05 10:00:00"}
        return (i, account, dt.datetime(2024, 1, day), json.dumps({"transactions": [record]}))

    exports = "export_id bigint, account_id bigint, exported_at timestamp, payload string"
    pages = "bond string, fetched_at timestamp, html string"
    candles = json.dumps({"payload": {"candles": [{"c": 990, "time": "2024-01-05T07:00:00Z", "interval": "day"}]}})
    land("ledger_exports", [export(1, 7, 6)], exports)
    land("candle_responses", [(1, "RU000A1", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), candles)],
         "response_id bigint, ticker string, window_from timestamp, window_to timestamp, payload string")
    land("bond_pages", [("RU000A2", dt.datetime(2024, 1, 1), "<p></p>")], pages)

    def check(as_of):
        got = jobs.performance_stream_refresh(spark, folder, as_of, store)
        want = portfolio_jobs.daily_performance(spark, folder, as_of)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
        return got

    check(dt.date(2024, 1, 20))
    check(dt.date(2024, 1, 31))
    html = ("<table><tr><td>Дата начала торгов: 01.01.2024</td></tr></table><div class='widget-header'>График выплаты купонов</div><div class='widget-text'><table><tr>"
            "<td>Дата выплаты</td><td>% от номинала</td><td>номинал</td></tr><tr><td>01.06.2024</td><td>5 %</td><td>1 000</td></tr></table></div>")
    land("bond_pages", [("RU000A1", dt.datetime(2024, 1, 2), html)], pages)
    check(dt.date(2024, 1, 31))
    land("ledger_exports", [export(2, 8, 7)], exports)
    assert {r.account_id for r in check(dt.date(2024, 1, 31)).collect()} == {8}

    monkeypatch.setattr(jobs, "MOST_LIVE_REFRESHES", 1)
    land("ledger_exports", [export(3, 9, 8, operation=2)], exports)
    for _ in range(2):  # the refreshes of accounts 8 and 9 are merged, then read as one
        assert {r.account_id for r in check(dt.date(2024, 1, 31)).collect()} == {8, 9}
    refreshed = BatchSink(spark, f"{store.root}/_streams/performance_stream_refresh/accounts")
    last = max(b for b, _ in refreshed.batches())
    assert {r.account_id for r in refreshed.read("account_id bigint", {last}).collect()} == {7, 8, 9}
