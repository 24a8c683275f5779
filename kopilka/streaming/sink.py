"""Exactly-once micro-batch output for Structured Streaming jobs.

``foreachBatch`` may run a batch again after a restart.  Each attempt writes
a fresh folder ``batch-<id>/attempt-<uuid>`` and Spark's committer marks it
complete with ``_SUCCESS``; a reader takes one complete attempt per batch id,
so a replayed batch is never counted twice and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import StructType


# Batches that a reader of the newest rows ranks before they are merged into one table.
MOST_UNMERGED = 20


class BatchSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/batch-{batch_id:012d}/attempt-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm

    def batches(self, kind: str = "batch") -> list[tuple[int, str]]:
        """(batch id, path of one complete attempt) for every committed batch, in order."""
        fs, hpath, jvm = self._fs(self.root)
        if not fs.exists(hpath):
            return []
        out = []
        for b in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
            name = b.getPath().getName()
            if not (b.isDirectory() and name.startswith(f"{kind}-")):
                continue
            done = sorted(a.getPath().toString() for a in fs.listStatus(b.getPath())
                          if fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
            if done:
                out.append((int(name.split("-", 1)[1]), done[0]))
        return out

    def read(self, schema: StructType | str, only: set[int] | None = None) -> DataFrame:
        """Every committed batch, or those in ``only``, in one scan, with its id in column ``_batch``."""
        paths = [p for b, p in self.batches() if only is None or b in only]
        if not paths:
            return self.spark.createDataFrame([], schema).withColumn("_batch", F.lit(None).cast("bigint"))
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch-([0-9]+)/", 1).cast("bigint")
        return self.spark.read.schema(schema).parquet(*paths).withColumn("_batch", batch)

    def latest(self, schema: StructType, key: list[str]) -> DataFrame:
        """The row of its latest batch for every key, with that batch's id in ``_batch``.

        Earlier batches are read from their merged table.  Once more than
        ``MOST_UNMERGED`` have come since, a new one is written; nothing is deleted.
        """
        merged = self.batches("merged")
        last, path = merged[-1] if merged else (-1, None)
        waiting = {b for b, _ in self.batches() if b > last}
        rows = self.read(schema, waiting)
        if path:
            rows = self.spark.read.parquet(path).unionByName(rows)
        newest = Window.partitionBy(*key).orderBy(F.col("_batch").desc())
        current = rows.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")
        if len(waiting) > MOST_UNMERGED:
            path = f"{self.root}/merged-{max(waiting):012d}/attempt-{uuid.uuid4().hex}"
            current.write.mode("errorifexists").parquet(path)
            current = self.spark.read.parquet(path)
        return current
