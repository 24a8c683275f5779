"""Exchange rates: quotes, end-of-day factors and point-in-time conversion.

The only quote series is the close of the rate instrument, labelled with its
currency pair.  Quote tables are bounded by the calendar (at most a few
quotes per trading day per pair), which is what makes them safe to broadcast
to the fact tables they convert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from kopilka.functions.parsing import utc_date
from kopilka.operators.timeseries import as_date, carry_forward, day_spine

# Rate instrument whose close is the number of roubles per US dollar.
USD_RUB_TICKER = "USD000UTSTOM"
USD_RUB = "USD/RUB"
DEFAULT_PAIRS = {USD_RUB_TICKER: USD_RUB}
FX_HISTORY_START = dt.date(2016, 1, 1)

_MICROS_PER_DAY = 86_400_000_000
# Largest side broadcast to every task, in rows; bigger tables are joined by shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def fx_rates(prices: DataFrame, pairs: dict[str, str] | None = None) -> DataFrame:
    """Quotes ``(time, rate, value)``: closes of each rate instrument labelled with its pair."""
    pairs = pairs or DEFAULT_PAIRS
    label = F.lit(None).cast("string")
    for ticker, pair in pairs.items():
        label = F.when(F.col("ticker") == ticker, F.lit(pair)).otherwise(label)
    return (prices.where(F.col("ticker").isin(list(pairs)))
            .select("time", label.alias("rate"), F.col("c").alias("value")))


def _pair_parts(rate: Column) -> tuple[Column, Column]:
    return F.split(rate, "/")[0], F.split(rate, "/")[1]


def _end_of_day(ts: Column) -> Column:
    """The first day whose 23:59:59.000 UTC is at or after the instant ``ts``."""
    return F.date_from_unix_date(F.floor((F.unix_micros(ts) + 999_999) / _MICROS_PER_DAY).cast("int"))


def fx_daily_factors(rates: DataFrame, as_of, start=FX_HISTORY_START,
                     pairs: dict[str, str] | None = None) -> DataFrame:
    """Factor per day and direction of each pair, from ``start`` through ``as_of``.

    A day uses the latest quote at or before its 23:59:59.000 UTC (equal
    times: the larger value).  The direct factor is the value, the inverse is
    its reciprocal; a NULL or zero value gives a NULL factor, with no fallback
    to an older quote.  Days before the first quote have a NULL factor.
    Columns: date, from_currency, to_currency, factor, quote_time.
    Size: (as_of - start + 1) days x 2 directions per pair.
    """
    as_of, start = as_date(as_of), as_date(start)
    labels = sorted(set((pairs or DEFAULT_PAIRS).values()))
    spark = rates.sparkSession
    pair_df = spark.createDataFrame([(p,) for p in labels], "rate string")
    per_day = (rates.where(F.col("time").isNotNull() & F.col("rate").isin(labels))
               .withColumn("day", F.greatest(_end_of_day(F.col("time")), start))
               .groupBy("rate", "day")
               .agg(F.max_by(F.struct("time", "value"), F.struct("time", "value")).alias("q")))
    carried = carry_forward(per_day, ["rate"], "day", as_of).select("rate", "date", "q")
    firsts = pair_df.join(per_day.groupBy("rate").agg(F.min("day").alias("first")), "rate", "left")
    no_quote = F.lit(None).cast("struct<time: timestamp, value: decimal(18,6)>")
    before = (firsts.select("rate", F.explode(day_spine(start, F.least(
        F.date_sub(F.coalesce("first", F.date_add(as_of, 1)), 1), as_of))).alias("date"))
        .select("rate", "date", no_quote.alias("q")))
    days = carried.unionByName(before)
    base, quote = _pair_parts(F.col("rate"))
    value = F.col("q.value").cast("double")
    direct = F.struct(base.alias("from_currency"), quote.alias("to_currency"),
                      F.when(value != 0, value).alias("factor"))
    inverse = F.struct(quote.alias("from_currency"), base.alias("to_currency"),
                       F.when(value != 0, F.lit(1.0) / value).alias("factor"))
    return (days.select("date", F.col("q.time").alias("quote_time"),
                        F.explode(F.array(direct, inverse)).alias("d"))
            .select("date", "d.from_currency", "d.to_currency", "d.factor", "quote_time"))


def convert_on_day(amount: Column, from_ccy: Column, to_ccy: Column, factor: Column) -> Column:
    """``amount`` in ``to_ccy``: unchanged for the same currency, else times the day's factor."""
    return F.when(from_ccy == to_ccy, amount.cast("double")).otherwise(amount.cast("double") * factor)


def factor_rows(as_of, start=FX_HISTORY_START, pairs: dict[str, str] | None = None) -> int:
    """Upper bound on the rows of ``fx_daily_factors``: days x 2 directions x pairs.

    ``as_of`` is a date or an ISO date string; a report date only known at run
    time (a column) has no bound, so the table is then never broadcast.
    """
    if isinstance(as_of, Column):
        return BROADCAST_ROW_LIMIT + 1
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    days = max((as_of - start).days + 1, 0)
    return days * 2 * len(set((pairs or DEFAULT_PAIRS).values()))


def with_day_factor(df: DataFrame, factors: DataFrame, from_col: str, to_col: str, date_col: str,
                    out: str = "factor", broadcast: bool = True) -> DataFrame:
    """Attach the end-of-day factor for (from, to, date); NULL when there is none.

    Pass ``broadcast`` from ``factor_rows(...) <= BROADCAST_ROW_LIMIT``: the
    factor table is bounded by its calendar, so its size is known before any
    job runs.  Otherwise it is joined by shuffle on the date.
    """
    f = factors.select(F.col("date").alias("_fd"), F.col("from_currency").alias("_ff"),
                       F.col("to_currency").alias("_ft"), F.col("factor").alias(out))
    if broadcast:
        f = F.broadcast(f)
    cond = (F.col(date_col) == F.col("_fd")) & (F.col(from_col) == F.col("_ff")) & (F.col(to_col) == F.col("_ft"))
    return df.join(f, cond, "left").drop("_fd", "_ff", "_ft")


def quote_intervals(rates: DataFrame) -> DataFrame:
    """Each distinct quote time with its value and the next quote's time, per pair."""
    per_time = rates.where(F.col("time").isNotNull()).groupBy("rate", "time").agg(F.max("value").alias("value"))
    w = Window.partitionBy("rate").orderBy("time")
    return per_time.withColumn("next_time", F.lead("time").over(w))


def asof_quotes(facts: DataFrame, rates: DataFrame, time_col: str, rate_col: str) -> DataFrame:
    """Attach to each fact the latest quote at or before its instant (ties: larger value).

    Adds ``quote_value`` and ``quote_time`` (NULL when no quote precedes the
    fact).  Quote intervals are cut at day boundaries and joined on (pair,
    UTC day) plus a range test; the last quote, open-ended, is attached from
    a one-row-per-pair table.  The pieces number the quotes plus the days
    they span; they are counted first and broadcast only below
    ``BROADCAST_ROW_LIMIT``, otherwise joined by shuffle on (pair, day), where
    adaptive execution splits a hot day.
    """
    iv = quote_intervals(rates)
    closed = iv.where(F.col("next_time").isNotNull())
    pieces = closed.select("rate", "time", "value", "next_time",
                           F.explode(F.sequence(utc_date("time"), utc_date("next_time"))).alias("day"))
    pieces = pieces.select(F.col("rate").alias("_r"), F.col("day").alias("_d"),
                           F.col("time").alias("_t"), F.col("value").alias("_v"),
                           F.col("next_time").alias("_n"))
    if pieces.count() <= BROADCAST_ROW_LIMIT:
        pieces = F.broadcast(pieces)
    last = F.broadcast(iv.where(F.col("next_time").isNull())
                       .select(F.col("rate").alias("_lr"), F.col("time").alias("_lt"), F.col("value").alias("_lv")))
    t = F.col(time_col)
    joined = (facts.withColumn("_fd", utc_date(t))
              .join(pieces, (F.col(rate_col) == F.col("_r")) & (F.col("_fd") == F.col("_d"))
                    & (F.col("_t") <= t) & (t < F.col("_n")), "left")
              .join(last, (F.col(rate_col) == F.col("_lr")) & (t >= F.col("_lt")), "left"))
    return (joined.withColumn("quote_time", F.coalesce("_t", "_lt"))
            .withColumn("quote_value", F.when(F.col("_t").isNotNull(), F.col("_v")).otherwise(F.col("_lv")))
            .drop("_fd", "_r", "_d", "_t", "_v", "_n", "_lr", "_lt", "_lv"))


def convert_at(facts: DataFrame, rates: DataFrame, amount_col: str, from_col: str, to_col: str, time_col: str,
               out: str = "converted") -> DataFrame:
    """Convert ``amount_col`` from one currency to another at the rate in force at ``time_col``.

    The same currency is returned as is, with no lookup.  Otherwise the latest
    quote at or before the instant is taken from the pair quoted either way:
    a direct pair (``from/to``) multiplies, an inverse pair (``to/from``)
    divides.  No quote, or a NULL or zero quote, gives NULL; there are no
    cross rates.  Adds ``out`` and ``<out>_rate_time``.
    """
    src, dst, t = F.col(from_col), F.col(to_col), F.col(time_col)
    direct = F.concat(src, F.lit("/"), dst)
    inverse = F.concat(dst, F.lit("/"), src)
    with_d = asof_quotes(facts.withColumn("_pair_d", direct), rates, time_col, "_pair_d") \
        .withColumnRenamed("quote_value", "_qd").withColumnRenamed("quote_time", "_td")
    with_i = asof_quotes(with_d.withColumn("_pair_i", inverse), rates, time_col, "_pair_i") \
        .withColumnRenamed("quote_value", "_qi").withColumnRenamed("quote_time", "_ti")
    amount = F.col(amount_col).cast("double")
    qd, qi = F.col("_qd").cast("double"), F.col("_qi").cast("double")
    use_direct = F.col("_td").isNotNull() & (F.col("_ti").isNull() | (F.col("_td") >= F.col("_ti")))
    value = (F.when(src == dst, amount)
             .when(use_direct, F.when(qd != 0, amount * qd))
             .when(F.col("_ti").isNotNull(), F.when(qi != 0, amount / qi)))
    rate_time = F.when(src != dst, F.when(use_direct, F.col("_td")).otherwise(F.col("_ti")))
    return (with_i.withColumn(out, value).withColumn(f"{out}_rate_time", rate_time)
            .drop("_pair_d", "_pair_i", "_qd", "_td", "_qi", "_ti"))
