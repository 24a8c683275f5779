"""Daily candle responses: JSON pages of candles to one typed prices table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

PRICE_COLUMNS = ["ticker", "o", "c", "h", "l", "v", "time", "interval"]

# Numbers are read straight into decimals, so closes stay exact.
_CANDLES_SCHEMA = ("struct<payload: struct<candles: array<struct<o: decimal(18,6), c: decimal(18,6), "
                   "h: decimal(18,6), l: decimal(18,6), v: bigint, time: string, interval: string>>>>")


def candle_rows(responses: DataFrame) -> DataFrame:
    """Every candle of every response with its ticker and response_id; time still text."""
    doc = F.from_json("payload", _CANDLES_SCHEMA)
    return (responses.select("response_id", "ticker", F.inline(doc["payload"]["candles"])))


def typed_candles(responses: DataFrame) -> DataFrame:
    """Candles with ``time`` as an instant (ISO 8601 offsets applied), NULL when unparseable; ``time_text`` as sent."""
    return candle_rows(responses).withColumn("time_text", F.col("time")).withColumn("time", F.col("time").try_cast("timestamp"))


def rejected_candles(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("time").isNull()).select("response_id", "ticker", F.col("time_text").alias("time"))


def latest_candles(typed: DataFrame) -> DataFrame:
    """One candle per (ticker, time): the one from the largest response_id.

    A partial ``max_by`` aggregate, so repeated fetches collapse map-side.
    """
    body = F.struct("o", "c", "h", "l", "v", "interval")
    return (typed.where(F.col("time").isNotNull())
            .groupBy("ticker", "time").agg(F.max_by(body, "response_id").alias("k"))
            .select("ticker", "k.o", "k.c", "k.h", "k.l", "k.v", "time", "k.interval"))


def prices(responses: DataFrame) -> DataFrame:
    return latest_candles(typed_candles(responses))
