"""Price history operators: what to fetch, what is missing, and daily closes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from kopilka.functions.parsing import utc_date, utc_midnight
from kopilka.operators.fx import FX_HISTORY_START, USD_RUB_TICKER
from kopilka.operators.timeseries import as_date, carry_forward, weekdays_between
from kopilka.sources.ledger import MONEY

DEFAULT_NOW = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def price_universe(ledger: DataFrame, seeds: dict[str, dt.date] | None = None) -> DataFrame:
    """Instruments whose daily prices must be fetched, with the date their history starts.

    Every non-cash ticker of the ledger from its earliest operation date, plus
    the seed instruments (the rate instrument from 2016-01-01) at the earlier
    of the two dates.
    """
    seeds = seeds if seeds is not None else {USD_RUB_TICKER: FX_HISTORY_START}
    traded = (ledger.where(F.col("ticker").isNotNull() & (F.col("ticker") != MONEY))
              .select("ticker", F.col("date").alias("started_at")))
    spark = ledger.sparkSession
    seeded = spark.createDataFrame(list(seeds.items()), "ticker string, started_at date")
    return traded.unionByName(seeded).groupBy("ticker").agg(F.min("started_at").alias("started_at"))


def backfill_windows(universe: DataFrame, now=DEFAULT_NOW, gap_days: int = 0) -> DataFrame:
    """Request windows of at most one year per instrument, up to ``now``.

    Window k+1 starts ``gap_days`` after window k ends; each ends one calendar
    year after its start or at ``now``.  The chain of starts is folded with
    ``aggregate`` over a short sequence (one step per year of history).
    """
    now_ts = F.lit(now).cast("timestamp")
    start = F.col("started_at")
    steps = (F.ceil(F.datediff(utc_date(now_ts), start) / F.lit(365)) + 1).cast("int")
    starts = F.aggregate(F.sequence(F.lit(1), F.greatest(steps, F.lit(1))), F.array(start),
                         lambda acc, i: F.concat(acc, F.array(
                             F.date_add(F.add_months(F.element_at(acc, -1), 12), gap_days))))
    return (universe.where(start.isNotNull())
            .select("ticker", F.posexplode(starts).alias("k", "from_day"))
            .where(utc_midnight("from_day") < now_ts)
            .select("ticker", (F.col("k") + 1).cast("int").alias("window_no"),
                    utc_midnight("from_day").alias("window_from"),
                    F.least(now_ts, utc_midnight(F.add_months("from_day", 12))).alias("window_to")))


def daily_closes(prices: DataFrame) -> DataFrame:
    """The last candle of each ticker and UTC day (equal times: larger close)."""
    return (prices.select("ticker", "time", "c", utc_date("time").alias("day"))
            .groupBy("ticker", "day")
            .agg(F.max_by(F.struct(F.col("c").alias("close"), F.col("time").alias("close_time")),
                          F.struct("time", "c")).alias("k"))
            .select("ticker", "day", "k.close", "k.close_time"))


def daily_last_close(prices: DataFrame, as_of, only_days=None) -> DataFrame:
    """Each ticker's latest close carried to every day from its first candle day through ``as_of``.

    ``only_days`` limits the output to those days.
    """
    return carry_forward(daily_closes(prices), ["ticker"], "day", as_date(as_of), only_days=only_days) \
        .select("ticker", "date", "close", "close_time")


def price_gaps(prices: DataFrame) -> DataFrame:
    """Weekdays strictly inside each ticker's candle history with no candle.

    Only the gaps between consecutive candle days are expanded.
    """
    days = prices.select("ticker", utc_date("time").alias("day")).distinct()
    w = Window.partitionBy("ticker").orderBy("day")
    return (days.withColumn("next_day", F.lead("day").over(w))
            .where(F.datediff("next_day", "day") > 1)
            .select("ticker", F.explode(weekdays_between(F.col("day"), F.col("next_day"))).alias("date")))


def instrument_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows keyed by each instrument they name, in ``ticker`` or ``asset`` (once)."""
    return (ledger.select("*", F.explode(F.array_distinct(F.array("ticker", "asset"))).alias("instrument"))
            .where(F.col("instrument").isNotNull()))


def unpriced_instruments(universe: DataFrame, prices: DataFrame, ledger: DataFrame) -> DataFrame:
    priced = prices.select("ticker").distinct()
    missing = universe.join(priced, "ticker", "left_anti")
    usage = (instrument_rows(ledger).groupBy(F.col("instrument").alias("ticker"))
             .agg(F.count_distinct("account_id").alias("accounts"), F.count(F.lit(1)).alias("rows")))
    return (missing.join(usage, "ticker", "left")
            .select("ticker", "started_at", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def price_outliers(prices: DataFrame, factor: float, accuracy: int = 1000, keep=lambda moves: moves) -> DataFrame:
    """Closes that move more than ``factor`` times as far as is usual for their ticker and year.

    A move is the absolute logarithm of a close over the one before.  The usual move is a median from a
    quantile sketch, which is built side by side and merged; its rank is off by at most one part in
    ``accuracy`` of the moves.  ``keep`` may store the moves, which are read twice.
    """
    in_time = Window.partitionBy("ticker").orderBy("time")
    moves = keep(prices.where("c > 0").select("ticker", "time", F.col("c").alias("close"), F.lag("c").over(in_time).alias("previous_close"))
                 .where("previous_close IS NOT NULL")
                 .withColumn("move", F.abs(F.log(F.col("close").cast("double") / F.col("previous_close").cast("double"))))
                 .withColumn("year", F.year(utc_date("time"))))
    usual = moves.groupBy("ticker", "year").agg(F.percentile_approx("move", 0.5, accuracy).alias("usual"))
    return (moves.join(usual, ["ticker", "year"]).where(F.col("move") > factor * F.col("usual"))
            .select("ticker", "time", "close", "previous_close", "move", "usual"))
