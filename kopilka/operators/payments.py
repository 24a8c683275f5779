"""Patterns among bank payments: own transfers, paid receipts, regular payments and merchants."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from kopilka.operators.matching import match_in_order
from kopilka.plans.common import materialize

TRANSFER_HOURS = 72
# An inflow is at least this share of its outflow; banks keep the rest as a fee.
LEAST_ARRIVING = "0.95"
# A receipt's total and its payment differ by at most this share of the total.
WEIGHING_SHARE = "0.05"
RECEIPT_DAYS = 3
# How many times the uses of a misspelt name its right spelling has at least.
MORE_USED = 10


def counted(transactions: DataFrame, copies: DataFrame) -> DataFrame:
    """Payments that happened, with a time, each once: rows of files in ``copies`` (path) are left out."""
    done = (F.col("status") != "FAILED") & F.col("operation_time").isNotNull()
    return transactions.where(done).join(copies.select("path"), "path", "left_anti")


def _seconds() -> Column:
    return F.col("operation_time").cast("timestamp").cast("long")


def transfer_pairs(transfers: DataFrame, cards: DataFrame) -> DataFrame:
    """Pairs each outflow of ``transfers`` with the inflow that it became on another card of the account.

    ``cards`` names the card of each file (path, card).  Both sides are put into buckets of time and of size
    (on a logarithmic scale), and only neighbouring buckets meet.
    """
    size = F.abs("payment_amount")
    window = TRANSFER_HOURS * 3600
    rows = materialize(transfers.drop("card").where("payment_amount <> 0").join(cards, "path", "left").select(
        F.struct("path", "line_no").alias("side"), "account_id", "payment_currency", "payment_amount", F.col("card").alias("held_on"),
        size.alias("size"), _seconds().alias("at"), F.floor(_seconds() / window).alias("span"),
        F.floor(F.log(size.cast("double")) / -math.log(0.9)).alias("scale")))
    near = F.explode(F.sequence(F.col("span") - 1, F.col("span") + 1)).alias("span")
    out = (rows.where("payment_amount < 0").select("account_id", "payment_currency", F.col("side").alias("outflow"), "held_on",
                                                   F.col("size").alias("sent"), F.col("at").alias("sent_at"), near, "scale")
           .withColumn("scale", F.explode(F.sequence(F.col("scale") - 1, F.col("scale")))))
    into = rows.where("payment_amount > 0").select("account_id", "payment_currency", F.col("side").alias("inflow"), F.col("held_on").alias("held_by"),
                                                   F.col("size").alias("got"), F.col("at").alias("got_at"), "span", "scale")
    apart = F.abs(F.col("sent_at") - F.col("got_at"))
    pairs = (out.join(into, ["account_id", "payment_currency", "span", "scale"])
             .where((F.col("held_on") != F.col("held_by")) & (apart <= window) & (F.col("got") <= F.col("sent"))
                    & (F.col("got") >= F.col("sent") * F.lit(LEAST_ARRIVING).cast("decimal(3,2)")))
             .select("outflow", "inflow", (F.col("sent") - F.col("got")).cast("decimal(18,6)").alias("fee"), apart.alias("apart")))
    found = match_in_order(pairs, "outflow", "inflow", ["fee", "apart"])
    both = found.select(F.col("outflow").alias("side"), F.col("inflow").alias("other"), "fee").unionByName(
        found.select(F.col("inflow").alias("side"), F.col("outflow").alias("other"), "fee"))
    return rows.join(both, "side", "left").select("side.path", "side.line_no", "account_id", "payment_amount",
                                                  F.col("other.path").alias("pair_path"), F.col("other.line_no").alias("pair_line_no"), "fee")


def receipt_payments(listed: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Finds the rouble payment of each listed order that has lines: on its day or up to three days later, of about its total.

    An order's total is NULL when any of its lines lacks one, and then it has no payment.
    """
    total = F.when(F.count("total") == F.count("*"), F.sum("total")).cast("decimal(28,6)")
    orders = materialize(lines.groupBy("order_id").agg(F.min("date").alias("date"), total.alias("total"))
                         .join(listed.select("account_id", "order_id").distinct(), "order_id")
                         .select("account_id", "order_id", "date", "total"))
    paid = payments.where("payment_amount < 0 AND payment_currency = 'RUB'").select(
        "account_id", F.struct("path", "line_no").alias("payment"), (-F.col("payment_amount")).alias("size"), "operation_time",
        F.to_date("operation_time").alias("day"))
    days = F.explode(F.sequence(F.col("date"), F.date_add("date", RECEIPT_DAYS))).alias("day")
    difference = F.col("size") - F.col("total")
    pairs = (orders.where("date IS NOT NULL AND total IS NOT NULL").select("account_id", F.struct("order_id", "account_id").alias("receipt"), "total", days)
             .join(paid, ["account_id", "day"])
             .where(F.abs(difference) <= F.col("total") * F.lit(WEIGHING_SHARE).cast("decimal(3,2)"))
             .select("payment", "receipt", F.abs(difference).alias("gap"), "operation_time", difference.cast("decimal(28,6)").alias("difference")))
    found = match_in_order(pairs, "payment", "receipt", ["gap", "operation_time"], ("difference",))
    return (orders.join(found.select("receipt.*", "payment", "difference"), ["account_id", "order_id"], "left")
            .select("account_id", "order_id", "date", "total", "payment.path", "payment.line_no", "difference"))


def regular_payments(expenses: DataFrame) -> DataFrame:
    """Runs of at least three payment days of one account, category and description, a week or a month apart.

    Expenses are summed per day first, so the windows hold at most one row for each day.
    """
    key = ["account_id", "category", "description"]
    days = (expenses.where("description IS NOT NULL").groupBy(*key, F.to_date("operation_time").alias("day"))
            .agg((-F.sum("payment_amount")).cast("double").alias("spent")))
    in_time = Window.partitionBy(*key).orderBy("day")
    gap = F.datediff("day", "day_before")
    period = F.when(gap.between(6, 8), "weekly").when(gap.between(27, 34), "monthly")
    steps = (days.withColumn("day_before", F.lag("day").over(in_time)).withColumn("spent_before", F.lag("spent").over(in_time))
             .withColumn("period", period)
             .withColumn("turn", (~F.col("period").eqNullSafe(F.lag("period").over(in_time))).cast("int"))
             .withColumn("run", F.sum("turn").over(in_time)))
    runs = (steps.where("period IS NOT NULL").groupBy(*key, "run", "period")
            .agg(F.min("day_before").alias("first_date"), F.max("day").alias("last_date"), (F.count("*") + 1).cast("int").alias("payments"),
                 (F.sum("spent") + F.min_by("spent_before", "day")).alias("spent"))
            .where("payments >= 3"))
    due = F.when(F.col("period") == "weekly", F.date_add("last_date", 7)).otherwise(F.add_months("last_date", 1))
    return runs.select(*key, "first_date", "period", "last_date", "payments", (F.col("spent") / F.col("payments")).alias("amount"),
                       due.alias("next_date"))


def merchant_groups(transactions: DataFrame) -> DataFrame:
    """Groups descriptions whose letters are the same, or one edit away from a name that is used far more often.

    Two names at most one edit apart have a text in common when one letter is left out of either, so
    only names that share such a text are compared.
    """
    named = materialize(transactions.where(F.col("description").rlike(r"\p{L}")).groupBy("category", "description")
                        .agg(F.count("*").alias("transactions"))
                        .withColumn("core", F.lower(F.regexp_replace("description", r"\P{L}", ""))))
    cores = materialize(named.groupBy("category", "core").agg(F.sum("transactions").alias("uses")))
    core = F.col("core")
    shorter = F.transform(F.sequence(F.lit(1), F.length(core)),
                          lambda k: F.concat(F.substring(core, F.lit(1), k - 1), F.substring(core, k + 1, F.length(core))))
    parts = cores.select("category", "core", "uses", F.explode(F.array_distinct(F.transform(
        F.concat(F.array(core), shorter), lambda part: F.xxhash64(part)))).alias("part"))
    better = parts.where(F.col("uses") >= MORE_USED).select("category", "part", F.col("core").alias("other"), F.col("uses").alias("other_uses"))
    follows = (parts.join(better, ["category", "part"])
               .where((F.col("other_uses") >= MORE_USED * F.col("uses")) & (F.levenshtein("core", "other") == 1))
               .groupBy("category", "core").agg(F.min(F.struct((-F.col("other_uses")).alias("rank"), "other")).alias("best"))
               .select("category", "core", F.col("best.other").alias("end")))
    ends = materialize(follows)
    while True:
        # each step doubles the way that a name has gone; uses grow tenfold a link, so a few steps are enough
        further = ends.select("category", F.col("core").alias("end"), F.col("end").alias("next"))
        moved = materialize(ends.join(further, ["category", "end"], "left"))
        if moved.where("next IS NOT NULL").isEmpty():
            break
        ends = moved.select("category", "core", F.coalesce("next", "end").alias("end"))
    names = named.groupBy("category", F.col("core").alias("end")).agg(
        F.min(F.struct((-F.col("transactions")).alias("rank"), "description")).alias("name"))
    return (named.join(ends, ["category", "core"], "left").withColumn("end", F.coalesce("end", "core"))
            .join(names, ["category", "end"]).select("category", "description", F.col("name.description").alias("merchant"), "transactions"))
