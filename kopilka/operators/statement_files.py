"""File-level checks on landed bank statements: copies, missing months, late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kopilka.sources.statements import PATH_PATTERN, csv_files, file_facts, transactions


def duplicate_files(files: DataFrame, keep=None) -> DataFrame:
    """Statement files landed more than once with byte-identical content.

    Files are grouped by a SHA-256 digest plus the byte length, so only a
    fixed-size fingerprint is shuffled, never the file bytes.  The group
    summary is a partial aggregate (map-side combined), so a group holding a
    large share of all files never lands in one task; joining it back is a
    plain equi-join that adaptive execution splits when a group is hot.
    ``keep`` (for example writing to the shared folder) stores the small
    fingerprint table once, so the file bytes are read and hashed once.
    Columns: path, original_path, copies.
    """
    prints = (csv_files(files)
              .select("path", "modification_time",
                      F.sha2(F.col("content"), 256).alias("digest"),
                      F.length("content").alias("size")))
    if keep is not None:
        prints = keep(prints)
    groups = (prints.groupBy("digest", "size")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct("modification_time", "path")).alias("first"))
              .where(F.col("copies") > 1)
              .select("digest", "size", "copies", F.col("first.path").alias("original_path")))
    return (prints.join(groups, ["digest", "size"])
            .where(F.col("path") != F.col("original_path"))
            .select("path", "original_path", F.col("copies").cast("bigint")))


def missing_statement_months(files: DataFrame) -> DataFrame:
    """Months strictly between a card's first and last statement month with no file."""
    months = file_facts(files).select("account_id", "card", "file_month").distinct()
    gaps = (months.groupBy("account_id", "card")
            .agg(F.min("file_month").alias("lo"), F.max("file_month").alias("hi"))
            .where(F.months_between("hi", "lo") > 1)
            .select("account_id", "card",
                    F.explode(F.sequence(F.add_months("lo", 1), F.add_months("hi", -1),
                                         F.expr("INTERVAL 1 MONTH"))).alias("month")))
    return gaps.join(months.withColumnRenamed("file_month", "month"),
                     ["account_id", "card", "month"], "left_anti")


def file_cards(files: DataFrame) -> DataFrame:
    """The card of each statement file, from its path: path, card."""
    card = F.regexp_extract("path", PATH_PATTERN, 2)
    return csv_files(files).where(card != "").select("path", F.concat(F.lit("*"), card).alias("card"))


def late_rows(transactions: DataFrame) -> DataFrame:
    """Rows whose operation month is before the month of the statement that carries them."""
    pattern = r"_([0-9]{4})-([0-9]{2})\.csv$"
    p = F.col("path")
    file_month = F.try_to_date(F.concat_ws("-", F.regexp_extract(p, pattern, 1),
                                           F.regexp_extract(p, pattern, 2), F.lit("01")), "yyyy-MM-dd")
    op_month = F.trunc(F.to_date("operation_time"), "month")
    return (transactions.where(p.rlike(pattern) & F.col("operation_time").isNotNull())
            .select("path", "line_no", "operation_time", file_month.alias("file_month"),
                    op_month.alias("op_month"))
            .where(F.col("op_month") < F.col("file_month"))
            .select("path", "line_no", "operation_time", "file_month",
                    F.months_between("file_month", "op_month").cast("int").alias("months_late")))



def counting_balances(balances: DataFrame) -> DataFrame:
    """(account_id, card, month, b): of several balance lines of a card's month, the latest one received."""
    account = F.regexp_extract("account", "^acc-([0-9]+)$", 1).try_cast("bigint")
    return (balances.withColumn("account_id", account).where(F.col("account_id").isNotNull())
            .groupBy("account_id", "card", "month")
            .agg(F.max_by(F.struct("opening", "closing"), F.struct("received_at", "balance_id")).alias("b")))


def balance_check(files: DataFrame, balances: DataFrame) -> DataFrame:
    """Whether each card's payments of a month lead from the opening to the closing balance.

    Copies of a statement count once.  Failed operations and those without a
    status don't count; ``unreadable`` is how many of the others lack an amount.
    Of several balance lines the latest one received counts.  A month with only
    a statement or only a balance is listed with the other side NULL.
    """
    key = ["account_id", "card", "month"]
    counted = F.col("status") != "FAILED"
    sums = (transactions(files).where(counted).groupBy("path")
            .agg(F.sum("payment_amount").alias("paid"),
                 F.count(F.when(F.col("payment_amount").isNull(), 1)).alias("unreadable")))
    none = F.lit(0).cast("decimal(28,6)")
    statements = (file_facts(files).withColumnRenamed("file_month", "month").where(F.col("month").isNotNull())
                  .groupBy(*key, "digest").agg(F.min("path").alias("path"))
                  .join(sums, "path", "left").groupBy(*key)
                  .agg(F.coalesce(F.sum("paid").cast("decimal(28,6)"), none).alias("paid"),
                       F.coalesce(F.sum("unreadable"), F.lit(0)).cast("bigint").alias("unreadable")))
    return statements.join(counting_balances(balances), key, "full").select(
        *key, F.col("b.opening").alias("opening"), "paid", F.col("b.closing").alias("closing"),
        (F.col("b.opening") + F.col("paid") - F.col("b.closing")).cast("decimal(28,6)").alias("difference"), "unreadable")
