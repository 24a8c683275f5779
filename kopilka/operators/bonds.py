"""Bond operators: which bonds need schedules, accrued interest, upcoming coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from kopilka.operators.prices import instrument_rows
from kopilka.operators.timeseries import as_date

BOND_PREFIX = "RU000A"


def bond_universe(ledger: DataFrame, prefix: str = BOND_PREFIX) -> DataFrame:
    """Distinct ledger tickers that start with the bond prefix; the type code does not decide."""
    return ledger.select("ticker").where(F.col("ticker").startswith(prefix)).distinct()


def accruals(ledger: DataFrame, coupons: DataFrame, as_of) -> DataFrame:
    """Accrued coupon interest per held bond and day.

    nkd = next.nominal * next.percent / 100 * (day - prev.date) / (next.date - prev.date),
    0 when the period is empty.  ``prev`` is the bond's latest schedule row on
    or before the day (anchor and incomplete rows too), ``next`` its earliest
    row on or after the day with nominal and percent.  Equal dates prefer a
    non-NULL percent, then the larger one.

    The work happens on the schedule's own dates (a few dozen per bond): each
    breakpoint carries its ``prev`` row and the ``next`` complete row, then the
    segments are expanded to days.  Days without a prev or next give no row.
    """
    as_of = as_date(as_of)
    held = ledger.select(F.col("ticker").alias("bond")).where(F.col("bond").isNotNull()).distinct()
    rows = coupons.where(F.col("payment_date").isNotNull()).join(held, "bond", "left_semi")
    complete = F.col("nominal").isNotNull() & F.col("percent").isNotNull()
    per_date = (rows.groupBy("bond", "payment_date")
                .agg(F.max_by(F.struct("payment_date", "percent", "nominal"),
                              F.struct(F.col("percent").isNotNull(), F.col("percent"))).alias("best"),
                     F.max_by(F.when(complete, F.struct("payment_date", "percent", "nominal")),
                              F.when(complete, F.col("percent"))).alias("done")))
    desc = Window.partitionBy("bond").orderBy(F.col("payment_date").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asc = Window.partitionBy("bond").orderBy("payment_date")
    points = (per_date.withColumn("next_here", F.last("done", ignorenulls=True).over(desc))
              .withColumn("next_later", F.lead("next_here").over(asc))
              .withColumn("upto", F.date_sub(F.lead("payment_date").over(asc), 1)))
    on_point = points.select("bond", F.col("payment_date").alias("date"), F.col("best").alias("prev"),
                             F.col("next_here").alias("next"))
    between = (points.where((F.col("upto") > F.col("payment_date")) & (F.col("payment_date") < as_of))
               .select("bond", F.explode(F.sequence(F.date_add("payment_date", 1), F.least("upto", as_of)))
                       .alias("date"),
                       F.col("best").alias("prev"), F.col("next_later").alias("next")))
    days = on_point.unionByName(between).where((F.col("date") <= as_of) & F.col("next").isNotNull())
    span = F.datediff("next.payment_date", "prev.payment_date")
    nkd = F.when(span > 0, F.col("next.nominal").cast("double") * F.col("next.percent").cast("double") / 100
                 * F.datediff("date", "prev.payment_date") / span).otherwise(F.lit(0.0))
    return days.select("bond", "date", nkd.alias("nkd"))


def upcoming_coupons(ledger: DataFrame, coupons: DataFrame, as_of) -> DataFrame:
    """Next expected payment per account and held bond after ``as_of``."""
    as_of = as_date(as_of)
    buys = (instrument_rows(ledger)
            .where((F.col("operation") == "BUY") & (F.col("type") == "B") & (F.col("date") <= as_of))
            .groupBy("account_id", F.col("instrument").alias("bond"))
            .agg(F.sum("quantity").cast("decimal(38,6)").alias("quantity"))
            .where(F.col("quantity") > 0))
    w = Window.partitionBy("bond").orderBy(F.col("payment_date"), F.col("percent").desc_nulls_last())
    nxt = (coupons.where(F.col("payment_date") > as_of)
           .withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
           .select("bond", F.struct("payment_date", "percent", "nominal").alias("n")))
    expected = (F.col("quantity").cast("double") * F.col("n.nominal").cast("double")
                * F.col("n.percent").cast("double") / 100)
    return buys.join(nxt, "bond").select("account_id", "bond", "quantity",
                                         F.col("n.payment_date").alias("payment_date"),
                                         expected.alias("expected_payment"))


def coupon_income(ledger: DataFrame, coupons: DataFrame, as_of, prefix: str = BOND_PREFIX) -> DataFrame:
    """Coupons received per account, bond and due date against those that its holding should bring.

    Only purchases count towards the holding, which is that of the day before the
    due date.  A receipt belongs to the latest due date up to its own day, or to
    none.  Both follow from the schedule interval [due date, next due date) an
    operation falls in: a purchase counts from the next interval on.
    """
    as_of = as_date(as_of)
    amount = "decimal(38,6)"
    zero = F.lit(0).cast(amount)
    terms = F.struct("percent", "nominal")
    by_date = Window.partitionBy("bond").orderBy("payment_date")
    due = (coupons.where((F.col("payment_date") <= as_of) & (F.col("nominal").isNotNull() | F.col("percent").isNotNull()))
           .groupBy("bond", "payment_date")
           .agg(F.max_by(terms, F.struct(F.col("percent").isNotNull(), "percent", "nominal")).alias("terms"))
           .withColumn("next_date", F.lead("payment_date").over(by_date)))
    buy = (F.col("operation") == "BUY") & (F.col("type") == "B")
    receipt = (F.col("operation") == "BUY") & (F.col("type") == "D") & (F.col("instrument") == F.coalesce("asset", "ticker"))
    events = (instrument_rows(ledger)
              .where(F.col("instrument").startswith(prefix) & (F.col("date") <= as_of) & (buy | receipt))
              .groupBy("account_id", F.col("instrument").alias("bond"), "date")
              .agg(F.sum(F.when(buy, F.col("quantity"))).alias("bought"),
                   F.sum(F.when(receipt, F.col("price") * F.col("quantity"))).alias("received"),
                   F.count(F.when(receipt, 1)).alias("receipts")))
    interval = due.select(F.col("bond").alias("due_bond"), "payment_date", "next_date")
    placed = events.join(interval, (F.col("bond") == F.col("due_bond")) & (F.col("date") >= F.col("payment_date"))
                         & (F.col("next_date").isNull() | (F.col("date") < F.col("next_date"))), "left")
    columns = ["account_id", "bond", "payment_date", "terms", "bought", "received", "receipts"]
    listed = (events.select("account_id", "bond").distinct().join(due, "bond")
              .select("account_id", "bond", "payment_date", "terms", F.lit(None).alias("bought"),
                      F.lit(None).alias("received"), F.lit(0).alias("receipts")))
    before = Window.partitionBy("account_id", "bond").orderBy(F.col("payment_date").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = (placed.withColumn("terms", F.lit(None)).select(*columns).unionByName(listed)
            .groupBy("account_id", "bond", "payment_date")
            .agg(F.max("terms").alias("terms"), F.sum("bought").alias("bought"),
                 F.coalesce(F.sum("received").cast(amount), zero).alias("received"), F.sum("receipts").alias("receipts"))
            .withColumn("quantity", F.when(F.col("payment_date").isNotNull(),
                                           F.coalesce(F.sum("bought").over(before), zero).cast(amount)))
            .where((F.col("quantity") > 0) | (F.col("receipts") > 0)))
    expected = (F.col("quantity") * F.col("terms.nominal") * F.col("terms.percent") / 100).cast(amount)
    return (rows.withColumn("expected", expected)
            .select("account_id", "bond", "payment_date", "quantity", "expected", "received",
                    (F.col("expected") - F.col("received")).cast(amount).alias("shortfall")))
