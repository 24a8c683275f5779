"""Grocery jobs: incremental receipt loading, product labels and spending reports.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the landed tables
``order_list_pages``, ``order_pages``, ``receipt_pages``, ``order_lines``
(lines stored so far) and ``product_map``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.operators import grocery as G
from kopilka.operators import payments as PA
from kopilka.operators import statement_files as SF
from kopilka.operators.suggest import product_features, suggest_labels
from kopilka.plans.common import landed, materialize, store_for
from kopilka.sinks.store import TableStore
from kopilka.sources import grocery_pages as GP
from kopilka.sources import statements as S


def order_list_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids listed on each account's yearly order-list page, text exactly as written."""
    return GP.order_list_extract(landed(spark, data_dir, "order_list_pages"))


def new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed orders that have no stored receipt line yet and must be loaded."""
    return G.new_orders(order_list_extract(spark, data_dir), landed(spark, data_dir, "order_lines"))


def receipt_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order id to receipt id, from the digits of each order page's print link."""
    return GP.receipt_links(landed(spark, data_dir, "order_pages"))


def receipt_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed receipt page as typed receipt lines with the issue date."""
    rows = GP.receipt_rows(landed(spark, data_dir, "receipt_pages"))
    return GP.receipt_lines(rows).select(*GP.RECEIPT_LINE_COLUMNS)


def _sync(spark, data_dir):
    return _load_new(*[landed(spark, data_dir, name)
                       for name in ("order_list_pages", "order_pages", "receipt_pages", "order_lines")])


def _load_new(list_pages: DataFrame, order_pages: DataFrame, receipt_pages: DataFrame, stored: DataFrame):
    """Stored lines plus the loadable lines of new orders, the new orders' rejects, and the listed orders.

    Stored orders are removed before any receipt page is parsed.  The parsed
    order list, print links and receipt rows are each written once to the
    shared folder, so every output reuses one parse of each page.
    """
    listed = materialize(GP.order_list_extract(list_pages))
    fresh = G.new_orders(listed, stored)
    order_pages = order_pages.join(fresh.select("order_id"), "order_id", "left_semi")
    links = materialize(GP.receipt_links(order_pages))
    rows = materialize(G.wanted_rows(fresh, links, receipt_pages))
    lines = G.lines_for_orders(fresh, links, rows)
    out = stored.select(*GP.ORDER_LINE_COLUMNS).unionByName(G.loadable_lines(lines))
    rejects = G.order_rejects(fresh, order_pages, links, rows)
    return out, rejects, listed


def grocery_receipt_sync(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Add the receipt lines of newly listed orders to the stored lines and register new products.

    Stored orders are skipped before any receipt page is parsed.  The new
    ``order_lines`` version, the rejects and the new ``product_map`` are
    published; the returned frame is the published ``order_lines``.
    """
    tables = [landed(spark, data_dir, name)
              for name in ("order_list_pages", "order_pages", "receipt_pages", "order_lines", "product_map")]
    return publish_groceries(store_for(spark, data_dir, store), *tables)[0]


def publish_groceries(store: TableStore, list_pages: DataFrame, order_pages: DataFrame, receipt_pages: DataFrame,
                      stored: DataFrame, product_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publishes and returns the stored lines with those of new orders, and the label map with their new products."""
    out, rejects, _ = _load_new(list_pages, order_pages, receipt_pages, stored)
    store.publish(rejects, "grocery_rejects")
    published = store.publish_and_read(out, "order_lines")
    products = G.discover_products(published, product_map)
    return published, store.publish_and_read(products, "product_map", key=["name"])


def product_discovery(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the product label map plus every unseen product name with an empty label."""
    store = store_for(spark, data_dir, store)
    out, _, _ = _sync(spark, data_dir)
    products = G.discover_products(out, landed(spark, data_dir, "product_map"))
    return store.publish_and_read(products, "product_map", key=["name"])


def order_lines_rebuild(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Re-parse every linked receipt and replace the stored lines of each order it covers."""
    store = store_for(spark, data_dir, store)
    links = materialize(receipt_links(spark, data_dir))
    rows = GP.receipt_rows(landed(spark, data_dir, "receipt_pages"))
    batch = materialize(G.lines_for_orders(links.select("order_id"), links, rows))
    rebuilt = G.replace_orders(landed(spark, data_dir, "order_lines"), batch)
    return store.publish_and_read(rebuilt, "order_lines")


def grocery_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listed order that cannot be loaded from the landed pages, the first reason why."""
    listed = materialize(order_list_extract(spark, data_dir))
    links = materialize(receipt_links(spark, data_dir))
    rows = G.wanted_rows(listed, links, landed(spark, data_dir, "receipt_pages"))
    return G.order_rejects(listed, landed(spark, data_dir, "order_pages"), links, rows)


def stored_order_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored receipt lines against a fresh parse of the same orders' receipts, to find stale or partial loads."""
    links = receipt_links(spark, data_dir)
    stored = landed(spark, data_dir, "order_lines")
    wanted = materialize(links.join(stored.select("order_id").distinct(), "order_id", "left_semi"))
    rows = G.wanted_rows(wanted, wanted, landed(spark, data_dir, "receipt_pages"))
    parsed = G.lines_for_orders(wanted.select("order_id"), wanted, rows)
    return G.drift(stored, parsed)


def receipt_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank payment behind each grocery order; orders without one are listed with NULL."""
    lines, _, listed = _sync(spark, data_dir)
    files = landed(spark, data_dir, "statement_files")
    payments = PA.counted(S.transactions(files), SF.duplicate_files(files, keep=materialize))
    return PA.receipt_payments(listed, lines, payments)


def grocery_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grocery spending per account, month and product category, over stored and newly loaded lines."""
    out, _, listed = _sync(spark, data_dir)
    return G.monthly_spend(out, listed, landed(spark, data_dir, "product_map"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unit-price range and mean of each product."""
    out, _, _ = _sync(spark, data_dir)
    return G.price_history(out)


def receipt_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each receipt's item totals add up to its footer total."""
    return G.receipt_totals(GP.receipt_rows(landed(spark, data_dir, "receipt_pages")))


def product_label_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested category for each product name that has no label yet."""
    out, _, _ = _sync(spark, data_dir)
    out = materialize(out)
    products = materialize(G.discover_products(out, landed(spark, data_dir, "product_map")))
    feats = product_features(out, products)
    labelled = products.where(F.col("custom_category").isNotNull()) \
        .select("name", F.col("custom_category").alias("label"))
    todo = products.where(F.col("custom_category").isNull()).select("name")
    scored = suggest_labels(feats, labelled, todo, ["name"])
    return scored.select("name", F.col("suggestion").alias("suggested_category"), "confidence")
