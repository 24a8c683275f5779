"""As-of lookups against brute force on small made-up series with ties, NULLs and zeros.

All quotes and candles here are made up for the test.
"""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from kopilka.operators import fx, prices, timeseries

UTC = dt.timezone.utc


def _quotes(seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = []
    for _ in range(60):
        t = base + dt.timedelta(hours=rnd.randrange(0, 24 * 20))
        v = rnd.choice([None, Decimal(0), Decimal(rnd.randrange(50, 120))])
        rows.append((t, v))
    rows.append((base + dt.timedelta(days=3, hours=23, minutes=59, seconds=59), Decimal(77)))  # end of day exactly
    rows.append((base + dt.timedelta(days=3, hours=23, minutes=59, seconds=59, microseconds=1), Decimal(78)))
    rows.append((base + dt.timedelta(days=5, hours=7), Decimal(60)))  # equal times: larger value wins
    rows.append((base + dt.timedelta(days=5, hours=7), Decimal(61)))
    return rows


def _rates(spark, rows):
    return spark.createDataFrame([(t, "USD/RUB", v) for t, v in rows], "time timestamp, rate string, value decimal(18,6)")


def _pick(rows, limit):
    best = None
    for t, v in rows:
        if t <= limit:
            key = (t, -1 if v is None else v)
            if best is None or key > best[0]:
                best = (key, t, v)
    return best


def test_daily_factors_brute_force(spark):
    rows = _quotes()
    as_of = dt.date(2024, 1, 25)
    got = {(r["date"], r["from_currency"]): (r["factor"], r["quote_time"])
           for r in fx.fx_daily_factors(_rates(spark, rows), as_of, start=dt.date(2023, 12, 28)).collect()}
    day = dt.date(2023, 12, 28)
    while day <= as_of:
        eod = dt.datetime.combine(day, dt.time(23, 59, 59), UTC)
        best = _pick(rows, eod)
        value = None if best is None else best[2]
        want_direct = float(value) if value not in (None, Decimal(0)) else None
        f, qt = got[(day, "USD")]
        assert f == want_direct, day
        assert (qt.replace(tzinfo=UTC) if qt else None) == (best[1] if best else None)
        inv, _ = got[(day, "RUB")]
        assert inv == (1 / want_direct if want_direct else None)
        day += dt.timedelta(days=1)


def test_asof_quotes_brute_force(spark):
    rows = _quotes()
    rnd = random.Random(5)
    base = dt.datetime(2023, 12, 30, tzinfo=UTC)
    facts = [(i, base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 30)), "USD/RUB") for i in range(300)]
    facts += [(1000, rows[0][0], "USD/RUB"), (1001, None, "USD/RUB"), (1002, rows[5][0], None)]
    df = spark.createDataFrame(facts, "id int, at timestamp, pair string")
    got = {r["id"]: (r["quote_time"], r["quote_value"]) for r in fx.asof_quotes(df, _rates(spark, rows), "at", "pair").collect()}
    assert len(got) == len(facts)
    per_time = {}
    for t, v in rows:
        values = [x for x in (per_time.get(t), v) if x is not None]
        per_time[t] = max(values) if values else None
    for i, at, pair in facts:
        qt, qv = got[i]
        if at is None or pair is None:
            assert qt is None and qv is None
            continue
        earlier = [t for t in per_time if t <= at]
        if not earlier:
            assert qt is None
            continue
        t = max(earlier)
        assert qt.replace(tzinfo=UTC) == t
        assert qv == per_time[t]


def test_daily_last_close_brute_force(spark):
    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1, tzinfo=UTC)
    candles = []
    for k in ("A", "B"):
        for _ in range(25):
            t = base + dt.timedelta(hours=rnd.randrange(0, 24 * 15))
            candles.append((k, t, rnd.choice([None, Decimal(rnd.randrange(1, 9))])))
    df = spark.createDataFrame([(k, None, c, None, None, None, t, "day") for k, t, c in candles],
                               "ticker string, o decimal(18,6), c decimal(18,6), h decimal(18,6), l decimal(18,6), "
                               "v bigint, time timestamp, interval string")
    as_of = dt.date(2024, 3, 20)
    got = {(r["ticker"], r["date"]): (r["close"], r["close_time"]) for r in prices.daily_last_close(df, as_of).collect()}
    for k in ("A", "B"):
        mine = [(t, c) for kk, t, c in candles if kk == k]
        day = min(t for t, _ in mine).date()
        while day <= as_of:
            limit = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0), UTC) - dt.timedelta(microseconds=1)
            best = _pick(mine, limit)
            close, ct = got.pop((k, day))
            assert close == best[2] and ct.replace(tzinfo=UTC) == best[1]
            day += dt.timedelta(days=1)
    assert not got


def test_carry_forward_grid_size(spark):
    df = spark.createDataFrame([("k", dt.date(2024, 1, 1), 1), ("k", dt.date(2024, 1, 5), 2), ("j", dt.date(2024, 1, 9), 3)],
                               "key string, day date, v int")
    out = timeseries.carry_forward(df, ["key"], "day", dt.date(2024, 1, 10))
    rows = {(r["key"], r["date"]): r["v"] for r in out.collect()}
    assert len(rows) == 10 + 2
    assert rows[("k", dt.date(2024, 1, 4))] == 1 and rows[("k", dt.date(2024, 1, 10))] == 2
    assert out.where(F.col("key") == "j").count() == 2


def test_convert_at_uses_either_direction(spark):
    rates = spark.createDataFrame([
        (dt.datetime(2024, 1, 1, 7, tzinfo=UTC), "USD/RUB", Decimal(80)),
        (dt.datetime(2024, 1, 3, 7, tzinfo=UTC), "USD/RUB", Decimal(100)),
        (dt.datetime(2024, 1, 4, 7, tzinfo=UTC), "USD/RUB", Decimal(0)),
    ], "time timestamp, rate string, value decimal(18,6)")
    facts = spark.createDataFrame([
        (1, Decimal(2), "USD", "RUB", dt.datetime(2024, 1, 2, tzinfo=UTC)),
        (2, Decimal(200), "RUB", "USD", dt.datetime(2024, 1, 3, 8, tzinfo=UTC)),
        (3, Decimal(5), "EUR", "EUR", None),
        (4, Decimal(5), "EUR", "USD", dt.datetime(2024, 1, 3, 8, tzinfo=UTC)),
        (5, Decimal(5), "USD", "RUB", dt.datetime(2023, 12, 31, tzinfo=UTC)),
        (6, Decimal(5), "USD", "RUB", dt.datetime(2024, 1, 5, tzinfo=UTC)),
    ], "id int, amount decimal(18,6), src string, dst string, at timestamp")
    got = {r["id"]: r["converted"] for r in fx.convert_at(facts, rates, "amount", "src", "dst", "at").collect()}
    assert got == {1: 160.0, 2: 2.0, 3: 5.0, 4: None, 5: None, 6: None}
