"""Reports with results worked out by hand.  All transactions, positions and orders are made up for the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from kopilka.operators import bank, bonds, portfolio, statement_files
from kopilka.plans import bank as bank_jobs, grocery
from kopilka.sinks.store import TableStore
from kopilka.streaming import jobs as streaming

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
EXPENSES = [  # account, time, category, description, amount, custom category, group
    (1, dt.datetime(2024, 1, 5), "Food", "Shop", -10, "Groceries", "Living"),
    (1, dt.datetime(2024, 1, 31, 23, 59, 59), "Food", "Shop", -20, "Groceries", "Living"),
    (1, dt.datetime(2024, 2, 1), "Food", "Shop", -5, "Groceries", "Living"),
    (1, dt.datetime(2024, 1, 9), "Food", "Cafe", -30, None, "Living"),
    (1, None, "Taxi", "Ride", -7, "Taxi", "Travel"),
    (2, dt.datetime(2024, 1, 9), "Taxi", "Ride", -8, "Taxi", "Travel"),
]


@pytest.fixture(scope="module")
def expenses(spark):
    return spark.createDataFrame(
        [(a, t, c, d, D(x), cc, g) for a, t, c, d, x, cc, g in EXPENSES],
        "account_id bigint, operation_time timestamp_ntz, category string, description string, "
        "payment_amount decimal(18,6), custom_category string, custom_category_group string")


def _set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_monthly_category_spend(expenses):
    assert _set(bank.monthly_category_spend(expenses)) == {
        (1, JAN, "Living", "Groceries", D(-30), 2), (1, FEB, "Living", "Groceries", D(-5), 1),
        (1, JAN, "Living", None, D(-30), 1), (1, None, "Travel", "Taxi", D(-7), 1), (2, JAN, "Travel", "Taxi", D(-8), 1)}


def test_spend_percentiles(expenses):
    assert _set(bank.spend_percentiles(expenses)) == {
        ("Living", JAN, 3, 20.0, 30.0), ("Living", FEB, 1, 5.0, 5.0), ("Travel", JAN, 1, 8.0, 8.0)}


def test_top_merchants_break_ties_by_name(spark, expenses):
    assert _set(bank.top_merchants(expenses, 2)) == {
        (1, 1, "Food", "Shop", D(35), 3), (1, 2, "Food", "Cafe", D(30), 1), (2, 1, "Taxi", "Ride", D(8), 1)}
    tied = expenses.where("description <> 'Shop' OR payment_amount < -5")
    assert [r.description for r in bank.top_merchants(tied, 2).where("account_id = 1").orderBy("rank").collect()] == ["Cafe", "Shop"]


def test_uncategorized_spend(spark):
    noon = dt.datetime(2024, 1, 5, 12)
    rows = [(1, "OK", noon, -10, None), (2, "OK", noon + dt.timedelta(1), 4, None), (1, "FAILED", noon, -100, None),
            (1, "OK", None, None, None), (1, "OK", noon, -1000, "Living")]
    df = spark.createDataFrame([(a, s, t, "Food", "Kiosk", None if x is None else D(x), g) for a, s, t, x, g in rows],
                               "account_id bigint, status string, operation_time timestamp_ntz, category string, "
                               "description string, payment_amount decimal(18,6), custom_category_group string")
    assert _set(bank.uncategorized_spend(df)) == {("Food", "Kiosk", 3, 2, D(-10), D(4), noon, noon + dt.timedelta(1))}


def test_late_rows(spark):
    path = "landing/bank/acc-1/b/card-1234_2024-03.csv"
    old, late = dt.datetime(2023, 12, 31, 23, 59), dt.datetime(2024, 2, 29)
    rows = [(path, 1, old), (path, 2, late), (path, 3, dt.datetime(2024, 3, 1)), (path, 4, dt.datetime(2024, 4, 1)),
            (path, 5, None), ("landing/other.csv", 1, old)]
    df = spark.createDataFrame(rows, "path string, line_no int, operation_time timestamp_ntz")
    march = dt.date(2024, 3, 1)
    assert _set(statement_files.late_rows(df)) == {(path, 1, old, march, 3), (path, 2, late, march, 1)}


def test_portfolio_value_sums_visible_series(spark):
    rows = [(1, "RUB", JAN, True, 10.0, 1.0), (1, "RUB", JAN, True, None, 2.0), (1, "RUB", JAN, False, 99.0, 99.0),
            (1, "USD", JAN, True, 3.0, -1.0), (1, "RUB", FEB, True, None, None)]
    df = spark.createDataFrame(rows, "account_id bigint, currency string, date date, visible boolean, current_value double, total double")
    assert _set(portfolio.portfolio_value_daily(df)) == {
        (1, "RUB", JAN, 10.0, 3.0, 2), (1, "USD", JAN, 3.0, -1.0, 1), (1, "RUB", FEB, None, None, 1)}


def test_upcoming_coupons(spark):
    deal = lambda account, bond, op, kind, n, day: (account, bond, None, day, op, kind, D(n))
    ledger = spark.createDataFrame(
        [deal(1, "RU000A1", "BUY", "B", 3, JAN), deal(1, "RU000A1", "BUY", "B", 2, FEB), deal(1, "RU000A1", "BUY", "B", 9, dt.date(2024, 3, 1)),
         deal(2, "RU000A2", "BUY", "B", 1, JAN)],
        "account_id bigint, ticker string, asset string, date date, operation string, type string, quantity decimal(18,6)")
    coupons = spark.createDataFrame(
        [("RU000A1", FEB, D(9), D(1000)), ("RU000A1", dt.date(2024, 5, 1), D(2), D(1000)), ("RU000A1", dt.date(2024, 8, 1), D(3), D(1000)),
         ("RU000A2", JAN, D(1), D(1000))], "bond string, payment_date date, percent decimal(18,6), nominal decimal(18,6)")
    assert _set(bonds.upcoming_coupons(ledger, coupons, FEB)) == {(1, "RU000A1", D(5), dt.date(2024, 5, 1), 100.0)}


def _receipt(day, *items):
    body = "".join(f"<tr><td><a href='/item/{i}/'>{name}</a></td><td></td><td>шт</td><td>{n}</td><td>{price}</td><td>{total}</td></tr>"
                   for i, name, n, price, total in items)
    return (f"<table><tr><td>Дата выдачи</td><td>{day}</td></tr></table><table class='positions'><tr><th>Наименование</th></tr>"
            f"{body}<tr><td>Итого</td><td>0</td></tr></table>")


@pytest.fixture(scope="module")
def orders(spark):
    """Orders 1 to 7: 1 is stored with an old price, 2 is stored as printed, 3 is new and 4 to 7 can't be loaded."""
    folder = tempfile.mkdtemp(prefix="kopilka-orders-")
    milk, tea = (11, "Milk", 2, "10,00", "20,00"), (12, "Tea", 1, "50,00", "50,00")
    line = lambda order, name, i, n, price: (order, JAN, name, i, 0, "шт", D(n), D(price), D(n) * D(price))
    tables = {
        "order_list_pages": ([(5, 2024, "".join(f"<b class='order_view-id'>{k}</b>" for k in range(1, 8)))],
                             "account_id bigint, year int, html string"),
        "order_pages": ([(str(k), dt.datetime(2024, 1, 1), "<p/>" if k == 5 else f"<div class='page-control_blank'><a href='/print/{k}0'>p</a></div>")
                         for k in (1, 2, 3, 5, 6, 7)], "order_id string, fetched_at timestamp, html string"),
        "receipt_pages": ([("10", 2024, _receipt("1 января", milk)), ("20", 2024, _receipt("1 января", tea)),
                           ("30", 2024, _receipt("3 февраля", milk, tea, tea)), ("70", 2024, _receipt("31 февраля", milk))],
                          "receipt_id string, year int, html string"),
        "order_lines": ([line("1", "Milk", 11, 2, 9), line("2", "Tea", 12, 1, 50)],
                        "order_id string, date date, name string, id bigint, article bigint, unit string, "
                        "amount decimal(18,6), price decimal(18,6), total decimal(18,6)"),
        "product_map": ([("Milk", "Dairy")], "name string, custom_category string"),
        "category_map": ([("Food", "Shop", True, "Groceries", "Living")],
                         "category string, description string, approved boolean, custom_category string, custom_category_group string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="kopilka-store-"))


def _lines(df):
    return sorted((r.order_id, r.date, r.name, r.price, r.total) for r in df.collect())


NEW = [("3", dt.date(2024, 2, 3), "Milk", D(10), D(20))] + [("3", dt.date(2024, 2, 3), "Tea", D(50), D(50))] * 2
STORED = [("1", JAN, "Milk", D(9), D(18)), ("2", JAN, "Tea", D(50), D(50))]


def test_new_orders_are_loaded_once(spark, orders):
    assert _lines(grocery.grocery_receipt_sync(spark, orders, _store(spark))) == STORED + NEW
    store = _store(spark)
    for _ in range(2):
        assert _lines(streaming.receipt_stream_load(spark, orders, store)) == STORED + NEW


def test_rebuild_replaces_whole_orders(spark, orders):
    dated = _lines(grocery.order_lines_rebuild(spark, orders, _store(spark)).where("date IS NOT NULL"))
    assert dated == [("1", JAN, "Milk", D(10), D(20)), STORED[1]] + NEW


def test_order_reports(spark, orders):
    assert _set(grocery.grocery_rejects(spark, orders)) == {
        ("4", "no_order_page"), ("5", "no_receipt_link"), ("6", "no_receipt_page"), ("7", "no_issue_date")}
    assert _set(grocery.stored_order_drift(spark, orders)) == {("1", 1, 1, False), ("2", 1, 1, True)}
    assert _set(grocery.grocery_monthly_spend(spark, orders)) == {
        (5, JAN, "Dairy", D(18), 1, 1), (5, JAN, None, D(50), 1, 1), (5, FEB, "Dairy", D(20), 1, 1), (5, FEB, None, D(100), 2, 1)}
    assert _set(grocery.product_price_history(spark, orders)) == {
        (11, JAN, 1, D(9), D(9), 9.0), (12, JAN, 1, D(50), D(50), 50.0), (11, FEB, 1, D(10), D(10), 10.0), (12, FEB, 2, D(50), D(50), 50.0)}


def test_label_maps(spark, orders):
    assert _set(grocery.product_discovery(spark, orders, _store(spark))) == {("Milk", "Dairy"), ("Tea", None)}
    assert _set(bank_jobs.mapping_export(spark, orders, _store(spark))) == {
        ("category_map", "Food", "Shop", True, "Groceries", "Living", None, None),
        ("product_map", None, None, None, None, None, "Milk", "Dairy")}
