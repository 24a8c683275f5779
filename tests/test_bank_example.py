"""A hand-worked bank example: eligibility tests, three-valued rules and key discovery."""

import datetime as dt
from decimal import Decimal

from kopilka.operators import bank

TX_SCHEMA = ("account_id bigint, path string, line_no int, operation_time timestamp_ntz, payment_date date, "
             "card string, status string, operation_amount decimal(18,6), operation_currency string, "
             "payment_amount decimal(18,6), payment_currency string, cashback decimal(18,6), category string, "
             "mcc int, description string, bonuses decimal(18,6)")
MAP_SCHEMA = ("category string, description string, approved boolean, custom_category string, "
              "custom_category_group string")
NOON = dt.datetime(2024, 1, 5, 12, 0, 0)
RULES = (bank.ExclusionRule("Cash", time_from=dt.datetime(2024, 1, 10), time_to=dt.datetime(2024, 1, 12)),)

# Made-up transactions for the test: (line, category, description, amount, card, status, time).
CASES = [
    (1, "Food", "Shop", -10, "*1111", "OK", NOON),
    (2, "Food", "Shop", -10, None, "OK", NOON),
    (3, "Food", "Shop", -10, "*0000", "OK", NOON),
    (4, "Food", "Shop", -10, "*1111", "FAILED", NOON),
    (5, "Food", "Shop", -10, "*1111", None, NOON),
    (6, "Food", "Shop", 0, "*1111", "OK", NOON),
    (7, "Food", "Kiosk", -10, "*1111", "OK", NOON),
    (8, "Food", "Cafe", -10, "*1111", "OK", NOON),
    (9, "Move", "Own", 10, "*1111", "OK", NOON),
    (10, "Cash", "ATM", -10, "*1111", "OK", dt.datetime(2024, 1, 12, 0, 0, 0)),
    (11, "Cash", "ATM", -10, "*1111", "OK", dt.datetime(2024, 1, 12, 0, 0, 1)),
    (12, "Cash", "ATM", -10, "*1111", "OK", None),
    (13, "Cash", "ATM", 10, "*1111", "OK", dt.datetime(2024, 1, 11, 12, 0, 0)),
    (14, "Food", "Shop", None, "*1111", "OK", NOON),
]


def _frames(spark):
    tx = spark.createDataFrame(
        [(1, "f.csv", n, t, None, card, st, None, "RUB", None if a is None else Decimal(a), "RUB", None, c, None, d, None)
         for n, c, d, a, card, st, t in CASES], TX_SCHEMA)
    labels = spark.createDataFrame([("Food", "Shop", True, "Groceries", "Living"), ("Cash", "ATM", None, "Cash", "Living"),
                                    ("Move", "Own", None, "Transfer", "Transfers"), ("Food", "Kiosk", None, None, None),
                                    ("Food", "Shop", True, "Groceries", "Living")], MAP_SCHEMA)
    return tx, labels


def _lines(df):
    return sorted(r["line_no"] for r in df.collect())


def test_reports(spark):
    tx, labels = _frames(spark)
    cat = bank.categorize(tx, labels)
    assert cat.count() == len(CASES)
    exp = bank.expenses(cat, cards=("*0000",), group="Transfers", rules=RULES)
    inc = bank.income(cat, cards=("*0000",), group="Transfers")
    assert _lines(exp) == [1, 2, 11]
    assert _lines(inc) == [6, 13]
    reasons = {r["line_no"]: r["reason"] for r in
               bank.exclusion_reasons(cat, cards=("*0000",), group="Transfers", rules=RULES).collect()}
    assert reasons == {3: "card", 4: "status", 5: "status", 7: "unlabelled", 8: "unlabelled", 9: "own_transfer",
                       10: "rule", 12: "rule", 14: "no_amount"}
    assert len(reasons) + exp.count() + inc.count() == len(CASES)


def test_discovery_adds_each_unseen_key_once(spark):
    tx, labels = _frames(spark)
    current = bank.unique_map(labels)
    new_map = bank.discover_categories(tx, current)
    added = {(r["category"], r["description"]) for r in new_map.collect()} - {
        (r["category"], r["description"]) for r in current.collect()}
    assert added == {("Food", "Cafe")}
    again = bank.discover_categories(tx, new_map)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, new_map.collect()))


def test_monthly_income_spend_matches_the_reports(spark):
    tx, labels = _frames(spark)
    cat = bank.categorize(tx, labels)
    got = {r["month"]: (r["income"], r["expenses"], r["net"])
           for r in bank.monthly_income_spend(cat, cards=("*0000",), group="Transfers", rules=RULES).collect()}
    inc = sum(r["payment_amount"] for r in bank.income(cat, cards=("*0000",), group="Transfers").collect())
    exp = sum(r["payment_amount"] for r in bank.expenses(cat, cards=("*0000",), group="Transfers", rules=RULES).collect())
    assert got == {dt.date(2024, 1, 1): (inc, exp, inc + exp)}
