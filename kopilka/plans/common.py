"""Shared pieces of the jobs: defaults, session checks, landed inputs."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from kopilka.session import shared_dir, ship_code
from kopilka.sinks.store import TableStore
from kopilka.sources.tables import read_table

# Report date of the portfolio jobs unless a caller passes another.
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def prepare(spark: SparkSession) -> None:
    """Jobs reason in UTC calendar days and may checkpoint to the shared folder."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_dir(spark)
    ship_code()


def landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table of ``data_dir``, after preparing the session for the jobs."""
    prepare(spark)
    return read_table(spark, data_dir, name)


def store_for(spark: SparkSession, data_dir: str, store: TableStore | None) -> TableStore:
    """The given store, or the store of tables published from ``data_dir``."""
    return store or TableStore.for_data(spark, data_dir)


def materialize(df: DataFrame, **options: str | int) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Used for a typed input that a job reads several times: every reader
    then scans the written columns it needs instead of parsing the raw
    payloads again, and the lineage is cut, so a lost executor never forces a
    re-parse.  Each call writes a fresh folder; nothing is overwritten.  The
    folder is removed when the application ends.  ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{shared_dir(spark)}/kopilka-work/{stamp}-{uuid.uuid4().hex[:8]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.mode("errorifexists").options(**options).parquet(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.parquet(path)


def materialize_many(*dfs: DataFrame) -> list[DataFrame]:
    """``materialize`` several independent inputs as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(dfs)) as pool:
        return list(pool.map(materialize, dfs))
