"""Bank jobs: statement loading, categorisation and the expense and income reports.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the landed tables
``statement_files``, ``category_map`` and, for conversions, ``candle_responses``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from kopilka.operators import bank as B
from kopilka.operators import payments as PA
from kopilka.operators import statement_files as SF
from kopilka.operators.fx import USD_RUB, asof_quotes, fx_rates as fx_quotes
from kopilka.operators.suggest import bank_key_features, suggest_labels
from kopilka.plans.common import landed, materialize, prepare, store_for
from kopilka.sinks.checks import key_violations
from kopilka.sinks.store import TableStore
from kopilka.sources import candles as C
from kopilka.sources import statements as S


def _transactions(spark, data_dir) -> DataFrame:
    return S.transactions(landed(spark, data_dir, "statement_files"))


def _categorized(spark, data_dir) -> DataFrame:
    return B.categorize(_transactions(spark, data_dir), landed(spark, data_dir, "category_map"))


def statement_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load every landed '.csv' statement into a new version of ``transactions``.

    Then registers unseen category keys from the published rows (the files
    are parsed once).  Returns the published transactions as read back.
    """
    store = store_for(spark, data_dir, store)
    return publish_statements(store, landed(spark, data_dir, "statement_files"), landed(spark, data_dir, "category_map"))[0]


def publish_statements(store: TableStore, files: DataFrame, category_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publishes and returns the transactions of ``files`` and the label map with their new keys."""
    out = store.publish_and_read(S.transactions(files), "transactions", key=["path", "line_no"])
    return out, _publish_categories(store, out, category_map)


def _publish_categories(store, transactions, category_map) -> DataFrame:
    # the map is taken as given, so that the key check sees repeats
    new_map = B.discover_categories(transactions, category_map)
    return store.publish_and_read(new_map, "category_map", key=["category", "description"])


def statement_parse_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank statement cell of a typed column that could not be typed: path, line_no, field, raw_value.

    Traces bad source values (impossible dates, 'н/д' amounts) back to the file and line.
    """
    return S.parse_issues(landed(spark, data_dir, "statement_files"))


def duplicate_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement files landed more than once with identical bytes: path, original_path, copies.

    The original is the earliest landed copy (then the smallest path).
    """
    return SF.duplicate_files(landed(spark, data_dir, "statement_files"), keep=materialize)


def category_discovery(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The label map plus every unseen (category, description) of all transactions, labels empty.

    The new map is published only when its key is unique and never NULL.
    """
    store = store_for(spark, data_dir, store)
    return _publish_categories(store, _transactions(spark, data_dir), landed(spark, data_dir, "category_map"))


def category_label_repair(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The label map with all keys seen, where keys take the labels of keys that differ only in case or outer spaces."""
    store = store_for(spark, data_dir, store)
    current = landed(spark, data_dir, "category_map")
    repaired = B.repair_labels(B.discover_categories(_transactions(spark, data_dir), current))
    return store.publish_and_read(repaired, "category_map", key=["category", "description"])


def categorized_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with the custom category and group of its exact (category, description) label."""
    return _categorized(spark, data_dir)


def expense_report(spark: SparkSession, data_dir: str, cards=B.EXCLUDED_CARDS, group=B.OWN_TRANSFER_GROUP,
                   rules=B.DEFAULT_RULES) -> DataFrame:
    """Counted spending: categorised negative payments that pass the status, card, group and exclusion-rule tests."""
    return B.expenses(_categorized(spark, data_dir), cards, group, rules)


def income_report(spark: SparkSession, data_dir: str, cards=B.EXCLUDED_CARDS,
                  group=B.OWN_TRANSFER_GROUP) -> DataFrame:
    """Counted income: categorised payments of zero or more that pass the status, card and group tests."""
    return B.income(_categorized(spark, data_dir), cards, group)


def report_exclusions(spark: SparkSession, data_dir: str, cards=B.EXCLUDED_CARDS, group=B.OWN_TRANSFER_GROUP,
                      rules=B.DEFAULT_RULES) -> DataFrame:
    """For each transaction in neither report, the first reason it was left out.

    Every transaction is in exactly one of: the expense report, the income report, this list.
    """
    return B.exclusion_reasons(_categorized(spark, data_dir), cards, group, rules)


def category_map_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-map keys that are repeated or partly NULL, with their row counts; empty means publishable."""
    return key_violations(landed(spark, data_dir, "category_map"), ["category", "description"])


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted spending per account, month and custom category (amounts stay negative, unconverted)."""
    return B.monthly_category_spend(expense_report(spark, data_dir))


def monthly_income_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, expenses and net money flow per account and month."""
    return B.monthly_income_spend(_categorized(spark, data_dir))


def uncategorized_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worklist of (category, description) pairs still without a group, with the money they carry."""
    return B.uncategorized_spend(_categorized(spark, data_dir))


def statement_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without a statement file between a card's first and last statement month."""
    return SF.missing_statement_months(landed(spark, data_dir, "statement_files"))


def spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of expense sizes per group and month."""
    return B.spend_percentiles(expense_report(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each account's ``k`` largest spending destinations by counted expense."""
    return B.top_merchants(expense_report(spark, data_dir), k)


def spend_forecast(spark: SparkSession, data_dir: str, month: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Spending that each account can expect in ``month`` per category group, from earlier months."""
    return B.forecast_spending(materialize(expense_report(spark, data_dir)), month)


def statement_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and month, the balances the bank sent against the payments on the statement."""
    return SF.balance_check(landed(spark, data_dir, "statement_files"), landed(spark, data_dir, "card_balances"))


def late_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carried by a statement of a later month than their operation, with how many months late."""
    return SF.late_rows(_transactions(spark, data_dir))


def _counted_once(spark, data_dir, rows: DataFrame) -> DataFrame:
    return PA.counted(rows, duplicate_statement_files(spark, data_dir))


def own_transfer_pairs(spark: SparkSession, data_dir: str, group: str = B.OWN_TRANSFER_GROUP) -> DataFrame:
    """Each transfer between a holder's own cards with the other side that it was paired with."""
    transfers = _categorized(spark, data_dir).where(F.col("custom_category_group") == group)
    cards = SF.file_cards(landed(spark, data_dir, "statement_files"))
    return PA.transfer_pairs(_counted_once(spark, data_dir, transfers), cards)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly payments with their mean amount and the day on which the next one is due."""
    return PA.regular_payments(_counted_once(spark, data_dir, expense_report(spark, data_dir)))


def merchant_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bank description, the most used description of the same merchant."""
    return PA.merchant_groups(_transactions(spark, data_dir))


def transactions_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment in US dollars at the latest rate quoted at or before its operation time."""
    prepare(spark)
    quotes = fx_quotes(C.prices(landed(spark, data_dir, "candle_responses")))
    tx = _transactions(spark, data_dir)
    facts = tx.select("path", "line_no", "payment_amount", "payment_currency",
                      F.col("operation_time").cast("timestamp").alias("at"),
                      F.when(F.col("payment_currency") == "RUB", F.lit(USD_RUB)).alias("pair"))
    joined = asof_quotes(facts, quotes, "at", "pair")
    amount = F.col("payment_amount").cast("double")
    value = F.col("quote_value").cast("double")
    usd = (F.when(F.col("payment_currency") == "USD", amount)
           .when((F.col("payment_currency") == "RUB") & (value != 0), amount / value))
    return joined.select("path", "line_no", "payment_amount", "payment_currency", usd.alias("usd_amount"),
                         F.col("quote_time").alias("rate_time"))


def mapping_export(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Back up both label maps as Parquet files and return what reloads from them.

    The live maps are only read.  The backup lands in a fresh folder of the store.
    """
    store = store_for(spark, data_dir, store)
    cat_path = store.publish(landed(spark, data_dir, "category_map"), "backup_category_map")
    prod_path = store.publish(landed(spark, data_dir, "product_map"), "backup_product_map")
    cats = spark.read.parquet(cat_path)
    prods = spark.read.parquet(prod_path)
    none = F.lit(None).cast("string")
    left = cats.select(F.lit("category_map").alias("map"), "category", "description", "approved",
                       "custom_category", "custom_category_group", none.alias("name"),
                       none.alias("product_category"))
    right = prods.select(F.lit("product_map").alias("map"), none.alias("category"), none.alias("description"),
                         F.lit(None).cast("boolean").alias("approved"), none.alias("custom_category"),
                         none.alias("custom_category_group"), "name",
                         F.col("custom_category").alias("product_category"))
    return left.unionByName(right)


def category_label_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested group for every unlabelled (category, description) of the statements."""
    tx = materialize(_transactions(spark, data_dir).select("category", "description", "mcc", "payment_amount"))
    labels = B.unique_map(landed(spark, data_dir, "category_map"))
    feats = bank_key_features(tx, labels)
    labelled = labels.where(F.col("custom_category_group").isNotNull()) \
        .select("category", "description", F.col("custom_category_group").alias("label"))
    keys = ["category", "description"]
    todo = (tx.select(*keys).where(F.col("description").isNotNull()).distinct()
            .join(labelled.select(*keys), keys, "left_anti"))
    scored = suggest_labels(feats, labelled, todo, keys)
    return scored.select(*keys, F.col("suggestion").alias("suggested_group"), "confidence")
