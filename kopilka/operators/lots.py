"""Share sales matched to the purchases they close, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from kopilka.operators.timeseries import as_date
from kopilka.sources.ledger import MONEY

HOLDING = ["account_id", "ticker"]
UNITS = "decimal(38,6)"
# A holding's queue of units is cut into stretches of about this many trades.
TRADES_PER_STRETCH = 1000


def _queued_trades(trades: DataFrame) -> DataFrame:
    """Each trade with the stretch of units it takes in its side's queue: (start, end], and the holding's pitch.

    Positions add up within a day first and over the days next, so no window
    sees more than one day's trades or one row per day.
    """
    day = HOLDING + ["side", "date"]
    earlier = Window.partitionBy(*HOLDING, "side").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    holding = Window.partitionBy(*HOLDING)
    days = (trades.groupBy(*day).agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("trades"))
            .select(*day, F.coalesce(F.sum("units").over(earlier), F.lit(0)).cast(UNITS).alias("before"),
                    F.greatest(F.sum("units").over(holding) / F.sum("trades").over(holding) * TRADES_PER_STRETCH,
                               F.lit(1)).cast(UNITS).alias("pitch")))
    within = Window.partitionBy(*day).orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    end = (F.col("before") + F.col("within")).cast(UNITS)
    return (trades.withColumn("within", F.sum("quantity").over(within)).join(days, day)
            .select(*HOLDING, "side", "pitch", (end - F.col("quantity")).cast(UNITS).alias("start"), end.alias("end"),
                    F.struct("id", "date", "price", "currency").alias("trade")))


def fifo_lots(ledger: DataFrame, as_of) -> DataFrame:
    """One row per share purchase and sale that have units in common.

    The n-th unit an account sold of a ticker is the n-th it bought.  Unsold
    units have no sale, and units sold but never bought have no purchase.  Both
    queues are laid over each other and cut wherever a trade of either side
    ends; every piece then lies in one purchase and one sale.  The cutting runs
    per stretch of units, so a holding with very many trades is spread over
    tasks, and no purchase is ever compared with a sale it doesn't meet.
    """
    as_of = as_date(as_of)
    trades = (ledger.where((F.col("type") == "S") & F.col("operation").isin("BUY", "SELL") & (F.col("quantity") > 0)
                           & (F.col("ticker") != MONEY) & (F.col("date") <= as_of))
              .select(*HOLDING, F.col("operation").alias("side"), "date", "id", "quantity", "price", "currency"))
    pieces = _queued_trades(trades).withColumn(
        "stretch", F.explode(F.expr("sequence(start div pitch, (end - 0.000001) div pitch)")))
    stretch = HOLDING + ["stretch"]
    cuts = (pieces.withColumn("opens", (F.col("stretch") * F.col("pitch")).cast(UNITS))
            .withColumn("end", F.least("end", (F.col("opens") + F.col("pitch")).cast(UNITS)))
            .groupBy(*stretch, "opens", "end")
            .agg(F.max(F.when(F.col("side") == "BUY", F.col("trade"))).alias("bought"),
                 F.max(F.when(F.col("side") == "SELL", F.col("trade"))).alias("sold")))
    down = Window.partitionBy(*stretch).orderBy(F.col("end").desc())
    so_far = down.rowsBetween(Window.unboundedPreceding, 0)
    matched = cuts.select(
        *HOLDING, F.last("bought", ignorenulls=True).over(so_far).alias("bought"),
        F.last("sold", ignorenulls=True).over(so_far).alias("sold"),
        (F.col("end") - F.coalesce(F.lead("end").over(down), F.col("opens"))).alias("units"))
    lots = matched.groupBy(*HOLDING, "bought", "sold").agg(F.sum("units").cast(UNITS).alias("quantity"))
    gain = F.when(F.col("bought.currency") == F.col("sold.currency"), F.col("sold.price") - F.col("bought.price"))
    return lots.select(*HOLDING, F.col("bought.id").alias("purchase_id"), F.col("sold.id").alias("sale_id"), "quantity",
                       F.datediff(F.when(F.col("sold").isNull(), as_of).otherwise(F.col("sold.date")), "bought.date")
                       .alias("days_held"),
                       (F.col("quantity") * gain).cast(UNITS).alias("profit"))
