"""Bank operators: categorisation, the expense and income reports and their summaries.

The reports keep SQL's three-valued logic on purpose: a transaction whose
label is missing, or whose status is NULL, appears in neither report until the
data is fixed, and ``report_exclusions`` says why.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from kopilka.functions.parsing import month_start, trim_whitespace
from kopilka.sources.statements import TRANSACTION_COLUMNS

LABEL_COLUMNS = ["custom_category", "custom_category_group"]
CATEGORIZED_COLUMNS = TRANSACTION_COLUMNS + LABEL_COLUMNS
MAP_COLUMNS = ["category", "description", "approved", "custom_category", "custom_category_group"]

# Label group of transfers between the holder's own accounts.
OWN_TRANSFER_GROUP = "Перевод между счетами"
EXCLUDED_CARDS = ("*0000",)


def _local_time(time: dt.datetime) -> Column:
    """A literal of exactly this wall-clock time, whatever the time zone of the Python process."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass(frozen=True)
class ExclusionRule:
    """Drop expenses of ``category`` that also match the other given tests.

    ``description`` must equal; ``time_from``/``time_to`` bound the operation
    time inclusively; ``on_date`` is the operation's calendar date.  A test
    that evaluates to NULL (for example a NULL time) also drops the row.
    """

    category: str
    description: str | None = None
    time_from: dt.datetime | None = None
    time_to: dt.datetime | None = None
    on_date: dt.date | None = None

    def column(self) -> Column:
        cond = F.col("category") == F.lit(self.category)
        if self.description is not None:
            cond = cond & (F.col("description") == F.lit(self.description))
        if self.time_from is not None or self.time_to is not None:
            t = F.col("operation_time")
            lo = _local_time(self.time_from) if self.time_from else None
            hi = _local_time(self.time_to) if self.time_to else None
            if lo is not None and hi is not None:
                cond = cond & t.between(lo, hi)
            elif lo is not None:
                cond = cond & (t >= lo)
            else:
                cond = cond & (t <= hi)
        if self.on_date is not None:
            cond = cond & (F.to_date(F.col("operation_time")) == F.lit(self.on_date))
        return cond


DEFAULT_RULES = (
    ExclusionRule("Переводы", description="Перевод по номеру телефона"),
    ExclusionRule("Наличные", time_from=dt.datetime(2024, 3, 1, 0, 0, 0),
                  time_to=dt.datetime(2024, 3, 3, 0, 0, 0)),
    ExclusionRule("Вклад", on_date=dt.date(2024, 6, 18)),
)


def unique_map(category_map: DataFrame) -> DataFrame:
    """The label map with repeated identical rows collapsed to one per key."""
    return category_map.select(*MAP_COLUMNS).dropDuplicates(["category", "description"])


def categorize(transactions: DataFrame, category_map: DataFrame) -> DataFrame:
    """Left equi-join on (category, description); NULL keys never match."""
    labels = unique_map(category_map).select("category", "description", *LABEL_COLUMNS)
    return transactions.join(labels, ["category", "description"], "left").select(*CATEGORIZED_COLUMNS)


def _status_ok() -> Column:
    return F.col("status").isNotNull() & (F.col("status") != "FAILED")


def _card_ok(cards: Sequence[str]) -> Column:
    return F.col("card").isNull() | ~F.col("card").isin(list(cards))


def _group_ok(group: str) -> Column:
    g = F.col("custom_category_group")
    return g.isNotNull() & (g != F.lit(group))


def _no_rule(rules: Sequence[ExclusionRule]) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & ~F.coalesce(rule.column(), F.lit(True))
    return cond


def expenses(categorized: DataFrame, cards: Sequence[str] = EXCLUDED_CARDS,
             group: str = OWN_TRANSFER_GROUP, rules: Sequence[ExclusionRule] = DEFAULT_RULES) -> DataFrame:
    """Counted spending: negative payments that pass every eligibility test and no rule."""
    return categorized.where((F.col("payment_amount") < 0) & _status_ok() & _card_ok(cards)
                             & _group_ok(group) & _no_rule(rules))


def income(categorized: DataFrame, cards: Sequence[str] = EXCLUDED_CARDS,
           group: str = OWN_TRANSFER_GROUP) -> DataFrame:
    """Counted income: payments of zero or more that pass every eligibility test."""
    return categorized.where((F.col("payment_amount") >= 0) & _status_ok() & _card_ok(cards) & _group_ok(group))


def exclusion_reasons(categorized: DataFrame, cards: Sequence[str] = EXCLUDED_CARDS,
                      group: str = OWN_TRANSFER_GROUP,
                      rules: Sequence[ExclusionRule] = DEFAULT_RULES) -> DataFrame:
    """First reason each transaction is in neither report: path, line_no, reason."""
    g = F.col("custom_category_group")
    reason = (F.when(F.col("payment_amount").isNull(), "no_amount")
              .when(~F.coalesce(_status_ok(), F.lit(False)), "status")
              .when(~_card_ok(cards), "card")
              .when(g.isNull(), "unlabelled")
              .when(g == F.lit(group), "own_transfer")
              .when((F.col("payment_amount") < 0) & ~_no_rule(rules), "rule"))
    return (categorized.select("path", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def monthly_category_spend(expense_rows: DataFrame) -> DataFrame:
    return (expense_rows
            .groupBy("account_id", month_start("operation_time").alias("month"),
                     "custom_category_group", "custom_category")
            .agg(F.sum("payment_amount").cast("decimal(28,6)").alias("amount"),
                 F.count(F.lit(1)).alias("operations")))


def monthly_income_spend(categorized: DataFrame, cards: Sequence[str] = EXCLUDED_CARDS,
                         group: str = OWN_TRANSFER_GROUP,
                         rules: Sequence[ExclusionRule] = DEFAULT_RULES) -> DataFrame:
    """Income, expenses and net per account and month, in one pass over the categorised rows.

    A row counts as income or as an expense by exactly the tests of the two
    reports; months with neither give no row.
    """
    amount = F.col("payment_amount")
    eligible = _status_ok() & _card_ok(cards) & _group_ok(group)
    is_income = (amount >= 0) & eligible
    is_expense = (amount < 0) & eligible & _no_rule(rules)
    zero = F.lit(0).cast("decimal(28,6)")
    out = (categorized.where(is_income | is_expense)
           .groupBy("account_id", month_start("operation_time").alias("month"))
           .agg(F.coalesce(F.sum(F.when(is_income, amount)).cast("decimal(28,6)"), zero).alias("income"),
                F.coalesce(F.sum(F.when(is_expense, amount)).cast("decimal(28,6)"), zero).alias("expenses")))
    return out.withColumn("net", (F.col("income") + F.col("expenses")).cast("decimal(28,6)"))


def uncategorized_spend(categorized: DataFrame) -> DataFrame:
    amount = F.col("payment_amount")
    zero = F.lit(0).cast("decimal(28,6)")
    return (categorized.where(_status_ok() & F.col("custom_category_group").isNull())
            .groupBy("category", "description")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_distinct("account_id").alias("accounts"),
                 F.coalesce(F.sum(F.when(amount < 0, amount)).cast("decimal(28,6)"), zero).alias("spend"),
                 F.coalesce(F.sum(F.when(amount >= 0, amount)).cast("decimal(28,6)"), zero).alias("received"),
                 F.min("operation_time").alias("first_seen"),
                 F.max("operation_time").alias("last_seen")))


def spend_percentiles(expense_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of expense sizes per group and month.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a huge group never has to sit in one task's memory.
    """
    size = (-F.col("payment_amount")).cast("double")
    q = F.percentile_approx(size, [0.5, 0.9], accuracy)
    return (expense_rows.where(F.col("operation_time").isNotNull())
            .groupBy("custom_category_group", month_start("operation_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("transactions"), q.alias("q"))
            .select("custom_category_group", "month", "transactions",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def top_merchants(expense_rows: DataFrame, k: int = 10) -> DataFrame:
    """Each account's k largest spending destinations (the limit is the report)."""
    per_pair = (expense_rows.groupBy("account_id", "category", "description")
                .agg((-F.sum("payment_amount")).cast("decimal(28,6)").alias("spend"),
                     F.count(F.lit(1)).alias("transactions")))
    w = Window.partitionBy("account_id").orderBy(F.col("spend").desc(), F.col("category").asc_nulls_last(),
                                                F.col("description").asc_nulls_last())
    return (per_pair.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("account_id", F.col("rank").cast("int"), "category", "description", "spend",
                    "transactions"))


def discover_categories(transactions: DataFrame, category_map: DataFrame) -> DataFrame:
    """The label map plus every unseen non-NULL (category, description) with empty labels."""
    current = category_map.select(*MAP_COLUMNS)
    seen = (transactions.select("category", "description")
            .where(F.col("category").isNotNull() & F.col("description").isNotNull())
            .distinct())
    new = (seen.join(current.select("category", "description"), ["category", "description"], "left_anti")
           .select("category", "description", F.lit(None).cast("boolean").alias("approved"),
                   F.lit(None).cast("string").alias("custom_category"),
                   F.lit(None).cast("string").alias("custom_category_group")))
    return current.unionByName(new)


def repair_labels(category_map: DataFrame) -> DataFrame:
    """The label map with labels copied to unlabelled keys that differ from labelled ones only in writing.

    Keys are alike when they are equal but for letter case and white space at
    the ends.  Labels are copied only if all labelled keys alike agree on them.
    """
    alike = [F.lower(trim_whitespace(c)).alias(f"like_{c}") for c in ("category", "description")]
    names = ["like_category", "like_description"]
    keyed = category_map.select(*MAP_COLUMNS, *alike)
    labels = F.struct(*LABEL_COLUMNS)
    known = (keyed.where(F.col("custom_category_group").isNotNull()).groupBy(*names)
             .agg(F.min(labels).alias("known"), F.max(labels).alias("other"))
             .where(F.col("known").eqNullSafe(F.col("other"))).drop("other"))
    bare = F.col("custom_category").isNull() & F.col("custom_category_group").isNull()
    return keyed.join(known, names, "left").select(
        "category", "description", "approved",
        *[F.when(bare, F.col(f"known.{c}")).otherwise(F.col(c)).alias(c) for c in LABEL_COLUMNS])


def forecast_spending(expense_rows: DataFrame, month: dt.date, months_back: int = 12) -> DataFrame:
    """Expected spending per account and category group in ``month``, from the months before it.

    The forecast is the median of the monthly sums since the first expense, over
    at most ``months_back`` months, a month without expenses counting as 0.
    """
    key = ["account_id", "custom_category_group"]
    target = F.lit(month).cast("date")
    sums = (expense_rows.groupBy(*key, month_start("operation_time").alias("spent_in"))
            .agg(F.sum("payment_amount").cast("double").alias("amount")).where(F.col("spent_in") < target))
    months = (sums.groupBy(*key).agg(F.min("spent_in").alias("first"))
              .select(*key, F.explode(F.sequence(F.greatest("first", F.add_months(target, -months_back)),
                                                 F.add_months(target, -1), F.expr("INTERVAL 1 MONTH"))).alias("spent_in")))
    return (months.join(sums, key + ["spent_in"], "left").groupBy(*key)
            .agg(F.percentile(F.coalesce("amount", F.lit(0.0)), 0.5).alias("forecast"))
            .select(*key, target.alias("month"), "forecast"))
