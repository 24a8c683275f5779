"""Lots, coupon income, net worth, balances, label repair and forecasts against plain loops over the same rows."""

import datetime as dt
import hashlib
import os
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kopilka.operators import bank as bank_rules
from kopilka.operators import lots
from kopilka.plans import bank, portfolio
from kopilka.sources import bond_pages, ledger, statements

AS_OF = dt.date(2024, 12, 31)


@pytest.fixture
def data_dir(data_root):
    return os.path.join(data_root, "odd")


def _ledger(spark, data_dir):
    return ledger.ledger(spark.read.parquet(f"{data_dir}/ledger_exports.parquet")).collect()


def test_lots_do_not_depend_on_how_queues_are_cut(spark, small_dir, monkeypatch):
    whole = sorted(map(repr, portfolio.fifo_lots(spark, small_dir).collect()))
    monkeypatch.setattr(lots, "TRADES_PER_STRETCH", 0.3)
    assert sorted(map(repr, portfolio.fifo_lots(spark, small_dir).collect())) == whole


def test_coupon_income(spark, data_dir):
    rows = [r for r in _ledger(spark, data_dir) if r.date and r.date <= AS_OF and r.operation == "BUY"]
    schedule = defaultdict(dict)
    for c in bond_pages.coupons(spark.read.parquet(f"{data_dir}/bond_pages.parquet")).collect():
        if c.payment_date and c.payment_date <= AS_OF and (c.percent is not None or c.nominal is not None):
            rank = (c.percent is not None, c.percent or 0, c.nominal is not None, c.nominal or 0)
            best = schedule[c.bond].get(c.payment_date)
            if best is None or rank > best[0]:
                schedule[c.bond][c.payment_date] = (rank, c.percent, c.nominal)
    bonds = {(r.account_id, b) for r in rows for b in (r.ticker, r.asset) if b and b.startswith("RU000A")}
    want = {}
    for account, bond in bonds:
        received = defaultdict(list)
        for r in rows:
            if r.account_id == account and r.type == "D" and (r.asset or r.ticker) == bond:
                received[max((d for d in schedule[bond] if d <= r.date), default=None)].append(r)
        for due in set(schedule[bond]) | set(received):
            got = sum((r.price * r.quantity for r in received[due] if None not in (r.price, r.quantity)), Decimal(0))
            held = expected = None
            if due:
                held = sum((r.quantity or 0 for r in rows if r.account_id == account and r.type == "B"
                            and bond in (r.ticker, r.asset) and r.date < due), Decimal(0))
                _, percent, nominal = schedule[bond][due]
                expected = None if None in (percent, nominal) else held * nominal * percent / 100
            if held or received[due]:
                want[account, bond, due] = (held, expected, got, None if expected is None else expected - got)
    found = portfolio.bond_coupon_income(spark, data_dir).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want and len(found) == len(want) > 0


def test_net_worth(spark, data_dir):
    factors = {(r["date"], r.from_currency, r.to_currency): r.factor
               for r in portfolio.fx_daily_factors(spark, data_dir).collect()}
    values = {(r.account_id, r.currency, r["date"]): r.current_value
              for r in portfolio.portfolio_value_daily(spark, data_dir).collect()}
    balances = defaultdict(list)
    for r in portfolio.cash_balance_history(spark, data_dir).where("balance IS NOT NULL").collect():
        balances[r.account_id, r["date"]].append((r.currency, r.balance))
    rows = [r for r in _ledger(spark, data_dir) if r.date]

    def converted(amount, source, target, day):
        factor = 1.0 if source == target else factors.get((day, source, target))
        return None if factor is None or amount is None else float(amount) * factor

    found = portfolio.net_worth_daily(spark, data_dir).collect()
    starts = {a: min(r.date for r in rows if r.account_id == a) for a in {r.account_id for r in rows}}
    assert len(found) == len({tuple(r[:3]) for r in found}) == sum(2 * ((AS_OF - s).days + 1) for s in starts.values())
    for r in found[::37]:
        key, day = (r.account_id, r.currency, r["date"]), r["date"]
        cash = [converted(b, c, r.currency, day) for c, b in balances[r.account_id, day]]
        moved = [converted(None if None in (m.price, m.quantity) else m.price * m.quantity * (1 if m.operation == "BUY" else -1),
                           m.currency, r.currency, m.date)
                 for m in rows if m.account_id == r.account_id and m.type == "M" and m.operation in ("BUY", "SELL") and m.date <= day]
        assert r.positions == (pytest.approx(values[key]) if values.get(key) is not None else None if key in values else 0)
        assert r.cash == pytest.approx(sum(c for c in cash if c is not None))
        assert r.unconverted == cash.count(None)
        assert r.paid_in == pytest.approx(sum(m for m in moved if m is not None))
        assert r.worth == (None if r.positions is None else pytest.approx(r.positions + r.cash))


def test_statement_balances(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/statement_files.parquet")
    rows = defaultdict(list)
    for r in statements.transactions(files).collect():
        if r.status not in (None, "FAILED"):
            rows[r.path].append(r.payment_amount)
    copies = {}
    for f in files.collect():
        m = re.search(r"acc-(\d+)/[^/]+/card-(.{4})_(\d{4})-(\d\d)\.csv$", f.path)
        if m:
            month = dt.date(int(m[3]), int(m[4]), 1)
            copies[int(m[1]), "*" + m[2], month, hashlib.sha256(f.content).digest()] = rows[f.path]
    paid = defaultdict(list)
    for key, amounts in copies.items():
        paid[key[:3]] += amounts
    lines = {}
    for b in sorted(spark.read.parquet(f"{data_dir}/card_balances.parquet").collect(), key=lambda b: (b.received_at, b.balance_id)):
        if re.fullmatch(r"acc-\d+", b.account):
            lines[int(b.account[4:]), b.card, b.month] = (b.opening, b.closing)
    want = {}
    for key in set(paid) | set(lines):
        opening, closing = lines.get(key, (None, None))
        total = sum((a for a in paid[key] if a is not None), Decimal(0)) if key in paid else None
        difference = None if None in (opening, closing, total) else opening + total - closing
        want[key] = (opening, total, closing, difference, None if total is None else paid[key].count(None))
    found = bank.statement_balance_check(spark, data_dir).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want and len(found) == len(want)


def test_label_repair(spark):
    """The keys and labels are made up for this test."""
    rows = [("Еда", "Кафе Ромашка", True, "Кафе", "Еда"), (" еда", "КАФЕ ромашка ", None, None, None),
            ("Еда", "Кафе  Ромашка", None, None, None),                       # inner spaces matter
            ("Такси", "Поездка", None, "Такси", "Транспорт"), ("такси", "поездка", None, None, "Работа"),
            ("ТАКСИ", "ПОЕЗДКА", None, None, None),                           # the labels disagree
            ("Дом", "Свет", None, None, "Дом"), ("дом", "свет", False, None, None), ("ДОМ", "СВЕТ", None, "Свет", None)]
    labels = spark.createDataFrame(rows, "category string, description string, approved boolean, custom_category string, "
                                         "custom_category_group string")
    once = bank_rules.repair_labels(labels)
    want = [list(r) for r in rows]
    want[1][3:], want[7][3:] = ["Кафе", "Еда"], [None, "Дом"]
    assert sorted(map(repr, map(tuple, once.collect()))) == sorted(map(repr, map(tuple, want)))
    assert sorted(map(repr, bank_rules.repair_labels(once).collect())) == sorted(map(repr, once.collect()))


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    month, before = dt.date(2024, 12, 1), dt.date(2024, 11, 1)
    sums = defaultdict(float)
    for r in bank.expense_report(spark, data_dir).where("operation_time IS NOT NULL").groupBy(
            "account_id", "custom_category_group", F.trunc("operation_time", "month").alias("m")).agg(
            F.sum("payment_amount").alias("amount")).collect():
        sums[r.account_id, r.custom_category_group, r.m] = float(r.amount)
    found = bank.spend_forecast(spark, data_dir, month).collect()
    assert {tuple(r[:2]) for r in found} == {k[:2] for k in sums if k[2] < month} and all(r.forecast <= 0 for r in found)
    error = sum(abs(r.forecast - sums[r.account_id, r.custom_category_group, month]) for r in found)
    repeated = sum(abs(sums[r.account_id, r.custom_category_group, before] - sums[r.account_id, r.custom_category_group, month])
                   for r in found)
    print("forecast error against repetition:", error / repeated)
    assert error < repeated
