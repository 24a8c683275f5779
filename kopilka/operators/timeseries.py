"""Calendar and as-of building blocks.

Spark has no as-of join.  Every as-of lookup here is written as *validity
intervals*: each observation is valid from its own day until the day before
the next observation of the same key, and the interval is expanded to the
days it covers with ``explode(sequence(...))``.  The window that finds the
next observation only ever sees one row per key and day (observations are
reduced per day first), so its partitions are bounded by the calendar, not
by how many rows a hot key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def as_date(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("date")


def with_until(df: DataFrame, keys: Sequence[str], date_col: str, end, out_col: str = "_until") -> DataFrame:
    """Adds the last day each row is valid: the day before the key's next row, at most ``end``.

    ``df`` must hold at most one row per key and date.  Rows dated after ``end`` are dropped.
    """
    end = as_date(end)
    w = Window.partitionBy(*keys).orderBy(date_col)
    until = F.least(F.coalesce(F.date_sub(F.lead(date_col).over(w), 1), end), end)
    return df.where(F.col(date_col) <= end).withColumn(out_col, until)


def carry_forward(df: DataFrame, keys: Sequence[str], date_col: str, end, out_col: str = "date",
                  keep_start: bool = False, only_days: Sequence | None = None) -> DataFrame:
    """Repeat each row on every day from its date until the key's next row (or ``end``).

    ``df`` must hold at most one row per key and date.  Rows dated after
    ``end`` are dropped.  The output has ``out_col`` as the expanded day and,
    with ``keep_start``, keeps ``date_col`` (the day the row was observed).
    ``only_days`` keeps just those days, dropped inside the array before it
    is exploded, so unwanted days are never materialised.
    """
    valid = with_until(df, keys, date_col, end)
    others = [c for c in valid.columns if c != "_until" and (keep_start or c != date_col)]
    return valid.select(*others, F.explode(keep_days(F.sequence(F.col(date_col), F.col("_until")),
                                                          only_days)).alias(out_col))


def keep_days(days: Column, only_days: Sequence | None) -> Column:
    """The days of an array that are in ``only_days`` (all of them when it is None)."""
    if only_days is None:
        return days
    wanted = [F.lit(d).cast("date") for d in only_days]
    return F.filter(days, lambda d: d.isin(*wanted))


def split_spans(spans: DataFrame, period: str) -> DataFrame:
    """Cuts each row's days ``first_day`` to ``last_day`` at the starts of its weeks or months (``period``).

    Every piece has the start of its week or month as ``period_start``.
    """
    step, after = {"week": ("INTERVAL 7 DAYS", F.date_add("period_start", 7)),
                   "month": ("INTERVAL 1 MONTH", F.add_months("period_start", 1))}[period]
    starts = F.sequence(F.trunc("first_day", period), F.col("last_day"), F.expr(step))
    return spans.withColumn("period_start", F.explode(starts)).withColumns({
        "first_day": F.greatest("first_day", "period_start"), "last_day": F.least("last_day", F.date_sub(after, 1))})


def day_spine(start, end) -> Column:
    """Array of every day from ``start`` through ``end``; empty when start > end."""
    start, end = as_date(start), as_date(end)
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def weekdays_between(lo: Column, hi: Column) -> Column:
    """Array of Monday-to-Friday days strictly between two dates."""
    days = F.when(F.date_add(lo, 1) <= F.date_sub(hi, 1), F.sequence(F.date_add(lo, 1), F.date_sub(hi, 1))) \
        .otherwise(F.array().cast("array<date>"))
    return F.filter(days, lambda d: ~F.dayofweek(d).isin(1, 7))
