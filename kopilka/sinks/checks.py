"""Primary-key checks that gate publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


class KeyViolation(ValueError):
    def __init__(self, table: str, key: list[str], rows):
        self.table, self.key, self.rows = table, key, rows
        sample = ", ".join(str(tuple(r)) for r in rows[:5])
        super().__init__(f"{table}: key {key} is NULL or repeated, e.g. {sample}")


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row or have a NULL part.

    NULL parts compare equal for grouping.  Columns: the key columns, then
    ``rows``, the number of rows carrying that key value.
    """
    key = list(key)
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) | any_null))
