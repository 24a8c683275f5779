"""Grocery operators: incremental receipt loading and the reports over receipt lines.

Incremental loading works on keys first: the listed orders are anti-joined
with the stored lines before any receipt page is parsed, so only new
receipts reach the (Python) page parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kopilka.functions.parsing import flexible_decimal, month_start
from kopilka.sources.grocery_pages import ORDER_LINE_COLUMNS, issue_date, receipt_lines, receipt_rows

PRODUCT_MAP_COLUMNS = ["name", "custom_category"]


def new_orders(listed: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Distinct listed (account_id, order_id) with no stored line."""
    stored = order_lines.select("order_id").distinct()
    return listed.select("account_id", "order_id").distinct().join(stored, "order_id", "left_anti")


def wanted_rows(orders: DataFrame, links: DataFrame, receipt_pages: DataFrame) -> DataFrame:
    """Parsed raw rows of only the receipts that the given orders link to."""
    ids = orders.select("order_id").distinct().join(links, "order_id").select("receipt_id").distinct()
    return receipt_rows(receipt_pages.join(ids, "receipt_id", "left_semi"))


def lines_for_orders(orders: DataFrame, links: DataFrame, rows: DataFrame) -> DataFrame:
    """Typed receipt lines of the given orders, with the order id set (order_id, receipt_id, ...).

    ``rows`` are parsed receipt rows (``receipt_rows``).
    """
    wanted = orders.select("order_id").distinct().join(links, "order_id")
    return wanted.join(receipt_lines(rows), "receipt_id")


def loadable_lines(lines: DataFrame) -> DataFrame:
    """Lines of orders whose receipt has an issue date and item rows, in the stored columns."""
    dated = lines.groupBy("order_id").agg(F.bool_and(F.col("date").isNotNull()).alias("dated"))
    return lines.join(dated.where("dated"), "order_id", "left_semi").select(*ORDER_LINE_COLUMNS)


def order_rejects(orders: DataFrame, order_pages: DataFrame, links: DataFrame, rows: DataFrame) -> DataFrame:
    """First reason each order cannot be loaded from the landed pages (order_id, reason).

    ``rows`` are the parsed rows (``receipt_rows``) of at least the linked receipts.
    """
    ids = orders.select("order_id").distinct()
    has_page = order_pages.select("order_id").distinct().withColumn("has_page", F.lit(True))
    link = links.select("order_id", "receipt_id")
    item = F.col("has_table") & (F.col("row_no") > 1) & (F.col("row_no") < F.col("n_rows"))
    per_receipt = (rows.groupBy("receipt_id")
                   .agg(F.max(issue_date(F.col("date_cell"), F.col("year"))).alias("page_date"),
                        F.count(F.when(item, 1)).alias("items"))
                   .withColumn("has_receipt", F.lit(True)))
    j = (ids.join(has_page, "order_id", "left").join(link, "order_id", "left")
         .join(per_receipt, "receipt_id", "left"))
    reason = (F.when(F.col("has_page").isNull(), "no_order_page")
              .when(F.col("receipt_id").isNull(), "no_receipt_link")
              .when(F.col("has_receipt").isNull(), "no_receipt_page")
              .when(F.col("page_date").isNull(), "no_issue_date")
              .when(F.col("items") == 0, "no_items"))
    return j.select("order_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def replace_orders(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored lines of orders not in the batch, plus every batch line (each order replaced whole)."""
    keys = batch.select("order_id").distinct()
    return stored.select(*ORDER_LINE_COLUMNS).join(keys, "order_id", "left_anti").unionByName(
        batch.select(*ORDER_LINE_COLUMNS))


def discover_products(lines: DataFrame, product_map: DataFrame) -> DataFrame:
    current = product_map.select(*PRODUCT_MAP_COLUMNS)
    names = lines.select("name").where(F.col("name").isNotNull()).distinct()
    new = names.join(current.select("name"), "name", "left_anti") \
        .select("name", F.lit(None).cast("string").alias("custom_category"))
    return current.unionByName(new)


def drift(stored: DataFrame, parsed: DataFrame) -> DataFrame:
    """Stored versus freshly parsed lines as multisets of (id, amount, price, total).

    Both sides are counted per (order, line value) and compared with a full
    outer join; the order matches when no value's counts differ.
    """
    key = ["order_id", "id", "amount", "price", "total"]
    s = stored.groupBy(*key).agg(F.count(F.lit(1)).alias("s"))
    p = parsed.groupBy(*key).agg(F.count(F.lit(1)).alias("p"))
    cond = F.col("a.order_id") == F.col("b.order_id")
    for c in key[1:]:
        cond = cond & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    both = s.alias("a").join(p.alias("b"), cond, "full").select(
        F.coalesce("a.order_id", "b.order_id").alias("order_id"),
        F.coalesce("a.s", F.lit(0)).alias("s"), F.coalesce("b.p", F.lit(0)).alias("p"))
    per_order = (both.groupBy("order_id")
                 .agg(F.sum("s").cast("bigint").alias("stored_lines"), F.sum("p").cast("bigint").alias("page_lines"),
                      F.bool_and(F.col("s") == F.col("p")).alias("matches")))
    return per_order.where((F.col("stored_lines") > 0) & (F.col("page_lines") > 0))


def monthly_spend(lines: DataFrame, listed: DataFrame, product_map: DataFrame) -> DataFrame:
    accounts = listed.select("order_id", "account_id").distinct()
    labels = product_map.select("name", "custom_category").dropDuplicates(["name"])
    return (lines.join(accounts, "order_id").join(labels, "name", "left")
            .groupBy("account_id", month_start("date").alias("month"), "custom_category")
            .agg(F.sum("total").cast("decimal(28,6)").alias("total"), F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders")))


def price_history(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("id").isNotNull() & F.col("date").isNotNull() & F.col("price").isNotNull())
            .groupBy("id", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.avg(F.col("price").cast("double")).alias("avg_price")))


def receipt_totals(rows: DataFrame) -> DataFrame:
    """Footer total against the sum of line totals per receipt; ``rows`` from ``receipt_rows``.

    One aggregation over the parsed rows gives both numbers.
    """
    per_row = rows.where(F.col("has_table")).select(
        "receipt_id",
        F.when((F.col("row_no") == F.col("n_rows")) & (F.col("n_rows") >= 2),
               F.try_element_at("texts", F.lit(-1))).alias("footer_text"),
        F.when((F.col("row_no") > 1) & (F.col("row_no") < F.col("n_rows")), F.try_element_at("texts", F.lit(6))).alias("total_text"))
    out = (per_row.groupBy("receipt_id")
           .agg(F.max(flexible_decimal("footer_text")).alias("footer_total"),
                F.sum(flexible_decimal("total_text")).cast("decimal(28,6)").alias("lines_total")))
    ok = (F.col("footer_total").isNotNull() & F.col("lines_total").isNotNull()
          & (F.abs(F.col("footer_total") - F.col("lines_total")) <= 0.01))
    return out.select("receipt_id", "footer_total", "lines_total", F.coalesce(ok, F.lit(False)).alias("matches"))
