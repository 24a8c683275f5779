"""Transfers, receipts, regular payments, merchants, price jumps and falls of wealth against plain loops over the same rows."""

import calendar
import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Row, functions as F

from kopilka.operators import payments, wealth
from kopilka.plans import bank, grocery, portfolio
from kopilka.sources import ledger


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _once(spark, data_dir, rows):
    copies = {r.path for r in bank.duplicate_statement_files(spark, data_dir).collect()}
    return [r for r in rows if r.path not in copies and r.status not in (None, "FAILED") and r.operation_time]


def _matched(pairs):
    """One pair at a time, the smallest first."""
    left, right, found = set(), set(), {}
    for order, a, b in sorted(pairs):
        if a not in left and b not in right:
            left.add(a)
            right.add(b)
            found[a] = b
    return found


def _transfer_sides(rows, card):
    """The other side of every transfer, by comparing all of them."""
    pairs = []
    for a in rows:
        for b in rows:
            if (a.payment_amount < 0 < b.payment_amount and a.account_id == b.account_id and a.payment_currency == b.payment_currency
                    and a.payment_currency and card[a.path] != card[b.path] and abs(a.operation_time - b.operation_time) <= dt.timedelta(hours=72)
                    and -a.payment_amount * Decimal("0.95") <= b.payment_amount <= -a.payment_amount):
                order = (-a.payment_amount - b.payment_amount, abs(a.operation_time - b.operation_time))
                pairs.append(((*order, a.path.encode(), a.line_no, b.path.encode(), b.line_no), (a.path, a.line_no), (b.path, b.line_no)))
    found = _matched(pairs)
    other = {**found, **{b: a for a, b in found.items()}}
    return {(r.path, r.line_no): other.get((r.path, r.line_no)) for r in rows}


def _found_sides(df):
    return {(r.path, r.line_no): (r.pair_path and (r.pair_path, r.pair_line_no)) for r in df.collect()}


def test_own_transfers(spark, data_dir):
    rows = [r for r in _once(spark, data_dir, bank.categorized_transactions(spark, data_dir).collect())
            if r.custom_category_group == "Перевод между счетами" and r.payment_amount]
    card = {r.path: r.path.split("card-")[1][:4] for r in rows}
    assert _found_sides(bank.own_transfer_pairs(spark, data_dir)) == _transfer_sides(rows, card)


def test_crowded_transfers_pair_one_at_a_time(spark):
    # made-up transfers of a few sizes and times, so that many pairs compete and tie
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = [Row(path=f"f{rng.randrange(4)}", line_no=k, account_id=rng.randrange(2), payment_currency=rng.choice(["RUB", "RUB", None]),
                payment_amount=Decimal(rng.choice([-100, -99, 95, 96, 99, 100, 100])), operation_time=start + dt.timedelta(hours=12 * rng.randrange(16)))
            for k in range(160)]
    schema = "path string, line_no int, account_id long, payment_currency string, payment_amount decimal(18,6), operation_time timestamp_ntz, card string"
    cards = {"f0": "*1", "f1": "*2", "f2": "*2", "f3": "*3"}
    found = _found_sides(payments.transfer_pairs(spark.createDataFrame([(*r, "x") for r in rows], schema),
                                                 spark.createDataFrame(list(cards.items()), "path string, card string")))
    assert found == _transfer_sides(rows, cards) and sum(v is not None for v in found.values()) > 40


def test_receipts_and_their_payments(spark, data_dir):
    lines = defaultdict(list)
    for r in grocery.grocery_receipt_sync(spark, data_dir).collect():
        lines[r.order_id].append(r)
    orders = {(r.account_id, r.order_id) for r in grocery.order_list_extract(spark, data_dir).collect() if r.order_id in lines}
    paid = defaultdict(list)
    for r in _once(spark, data_dir, bank.statement_load(spark, data_dir).collect()):
        if r.payment_currency == "RUB" and r.payment_amount is not None and r.payment_amount < 0:
            paid[r.account_id, r.operation_time.date()].append(r)
    facts, pairs = {}, []
    for account, order in orders:
        date = min((r["date"] for r in lines[order] if r["date"]), default=None)
        totals = [r.total for r in lines[order]]
        total = None if None in totals else sum(totals)
        facts[account, order] = (date, total)
        for p in [p for k in range(4) if date and total is not None for p in paid[account, date + dt.timedelta(days=k)]]:
            gap = abs(-p.payment_amount - total)
            if gap <= total * Decimal("0.05"):
                pairs.append(((gap, p.operation_time, p.path.encode(), p.line_no, order), (account, order), (p.path, p.line_no, -p.payment_amount - total)))
    found = _matched(pairs)
    got = {(r.account_id, r.order_id): (r["date"], r.total, r.path and (r.path, r.line_no, r.difference))
           for r in grocery.receipt_payment_match(spark, data_dir).collect()}
    assert got == {k: (*v, found.get(k)) for k, v in facts.items()} and found


def test_regular_payments(spark, data_dir):
    spent = defaultdict(lambda: defaultdict(Decimal))
    for r in _once(spark, data_dir, bank.expense_report(spark, data_dir).collect()):
        if r.description is not None:
            spent[r.account_id, r.category, r.description][r.operation_time.date()] -= r.payment_amount
    want = {}
    for key, by_day in spent.items():
        days = sorted(by_day)
        for period, gaps in (("weekly", range(6, 9)), ("monthly", range(27, 35))):
            run = days[:1]
            for day in [*days[1:], None]:
                if day and (day - run[-1]).days in gaps:
                    run.append(day)
                    continue
                if len(run) > 2:
                    last = run[-1]
                    year, month = last.year + last.month // 12, last.month % 12 + 1
                    due = last + dt.timedelta(days=7) if period == "weekly" else \
                        dt.date(year, month, min(last.day, calendar.monthrange(year, month)[1]))
                    want[(*key, run[0])] = (period, last, len(run), round(float(sum(by_day[d] for d in run)) / len(run), 6), due)
                run = [day]
    got = {tuple(r[:4]): (r.period, r.last_date, r.payments, round(r.amount, 6), r.next_date) for r in bank.recurring_payments(spark, data_dir).collect()}
    assert got == want and want


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def _merchants(counts):
    core = {key: "".join(c for c in key[1] if c.isalpha()).lower() for key in counts}
    uses = Counter()
    for key, n in counts.items():
        uses[key[0], core[key]] += n
    follows = {}
    for (category, name), n in uses.items():
        better = [(-m, other.encode(), other) for (c, other), m in uses.items() if c == category and m >= 10 * n and _one_edit(name, other)]
        if better:
            follows[category, name] = (category, min(better)[2])
    want = {}
    for key, n in counts.items():
        end = key[0], core[key]
        while end in follows:
            end = follows[end]
        want[key] = (min((-m, k[1].encode(), k[1]) for k, m in counts.items() if (k[0], core[k]) == end)[2], n)
    return want


def test_merchants(spark, data_dir):
    counts = Counter((r.category, r.description) for r in bank.statement_load(spark, data_dir).collect()
                     if r.description and any(c.isalpha() for c in r.description))
    got = {(r.category, r.description): (r.merchant, r.transactions) for r in bank.merchant_name_groups(spark, data_dir).collect()}
    assert got == _merchants(counts)


def test_misspelt_merchants_follow_the_common_name(spark):
    # made-up names: a chain of two followers, a tie, and names of a single letter
    counts = {("food", "Azbuka 12"): 1200, ("food", "AZBUKA"): 3, ("food", "Azbka"): 100, ("food", "Azka"): 2, ("food", "Azbukaa"): 200,
              ("shop", "Azbka"): 5, ("food", "x 1"): 1, ("food", "y"): 40, ("food", "xy"): 40, ("food", "Ёлка"): 300, ("food", "ёлкА."): 1, ("food", "Елка"): 7}
    rows = [key for key, n in counts.items() for _ in range(n)] + [("food", None), ("food", "123")]
    got = payments.merchant_groups(spark.createDataFrame(rows, "category string, description string")).collect()
    assert {(r.category, r.description): (r.merchant, r.transactions) for r in got} == _merchants(counts)
    assert {r.description: r.merchant for r in got if r.category == "food"}["Azka"] == "Azbuka 12"


def test_price_jumps_stay_within_the_error_of_the_median(spark, data_dir):
    candles = defaultdict(list)
    for r in portfolio.price_load(spark, data_dir).where("c > 0").select("ticker", F.col("time").cast("long").alias("at"), "c").collect():
        candles[r.ticker].append((r["at"], r.c))
    got = {(r.ticker, r["at"]): r for r in portfolio.price_outliers(spark, data_dir).withColumn("at", F.col("time").cast("long")).collect()}
    least, most = set(), set()
    for ticker, rows in candles.items():
        rows.sort()
        moves = defaultdict(list)
        for (_, before), (at, close) in zip(rows, rows[1:]):
            moves[dt.datetime.fromtimestamp(at, dt.timezone.utc).year].append((abs(math.log(float(close) / float(before))), at))
        for found in moves.values():
            ranked, n = sorted(m for m, _ in found), len(found)
            allowed = [m for k, m in enumerate(ranked, 1) if abs(k - n / 2) <= 1 + 0.01 * n]
            least |= {(ticker, at) for m, at in found if m > 5 * max(allowed) * (1 + 1e-9)}
            most |= {(ticker, at) for m, at in found if m > 5 * min(allowed) * (1 - 1e-9)}
            assert all(min(allowed) * (1 - 1e-9) <= got[ticker, at].usual <= max(allowed) * (1 + 1e-9) for _, at in found if (ticker, at) in got)
    assert least <= got.keys() <= most and least


def test_returns_and_falls_of_worked_accounts(spark):
    day = [dt.date(2024, 1, 29) + dt.timedelta(days=k) for k in range(8)]
    # account 1: up 10 %, 100 paid in, down to half, back; account 2: unknown, tiny and negative worths
    worths = {1: [(100.0, 100.0), (110.0, 100.0), (210.0, 200.0), (105.0, 200.0), (105.0, 200.0), (210.0, 200.0), (210.0, 200.0), (189.0, 200.0)],
              2: [(None, 0.0), (50.0, 0.0), (0.5, 0.0), (-3.0, 0.0), (40.0, 0.0), (20.0, 0.0), (20.0, 0.0), (30.0, 0.0)]}
    rows = [(account, "RUB", d, w, p) for account, values in worths.items() for d, (w, p) in zip(day, values)]
    growth = wealth.daily_growth(spark.createDataFrame(rows, "account_id long, currency string, date date, worth double, paid_in double"))
    months = {(r.account_id, r.month.month): (round(r.month_return, 9), round(r.growth, 9), r.skipped) for r in wealth.monthly_returns(growth).collect()}
    assert months == {(1, 1): (0.1, 1.1, 0), (1, 2): (round(0.99 / 1.1 - 1, 9), 0.99, 0), (2, 1): (0.0, 1.0, 2), (2, 2): (-0.25, 0.75, 2)}
    falls = {(r.account_id, r.peak_date): (r.trough_date, r.recovered_on, round(r.depth, 9)) for r in wealth.drawdowns(growth, 0.05).collect()}
    assert falls == {(1, day[2]): (day[3], day[5], 0.5), (1, day[6]): (day[7], None, 0.1), (2, day[4]): (day[5], None, 0.5)}
    assert len(wealth.drawdowns(growth, 0.2).collect()) == 2


def test_ledger_as_known_at_past_exports(spark, data_dir):
    exports = spark.read.parquet(f"{data_dir}/ledger_exports.parquet")
    history = portfolio.ledger_as_known_at(spark, data_dir)
    moments = [r[0] for r in exports.select("exported_at").distinct().orderBy("exported_at").collect()]
    for moment in (moments[0], moments[len(moments) // 2], moments[-1]):
        want = ledger.ledger(exports.where(F.col("exported_at") <= F.lit(moment)))
        assert sorted(map(repr, ledger.known_at(history, moment).collect())) == sorted(map(repr, want.collect()))
