"""Reading corpus tables and cutting long lineages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kopilka.plans.common import landed

# Whole texts reach the Python workers in batches of about so many bytes, which bounds a worker's memory.
BATCH_BYTES = 8 << 20


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table of ``data_dir``, spread over the cores if it is stored in fewer splits."""
    return landed(spark, data_dir, name)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for repartitions that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bound_batches(spark: SparkSession) -> None:
    """Limits the bytes of Arrow batches to ``BATCH_BYTES``, unless the session has a limit of its own."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))
