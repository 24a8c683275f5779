"""Reading the landed tables.

A landed table lives at ``<data_dir>/<name>.parquet``: a single Parquet file or
a folder of Parquet files.  Column pruning and filters reach the scan because
every job selects before it transforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SPLITS: dict[tuple[str, str], int] = {}


def _splits(spark: SparkSession, path: str, df: DataFrame) -> int:
    """Number of scan splits of a table, remembered per application (it only guides spreading)."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _SPLITS:
        _SPLITS[key] = df.rdd.getNumPartitions()
    return _SPLITS[key]


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read a landed table.

    A table stored as fewer splits than the cluster has cores (one small
    file with one row group, say) would be parsed by a single task; with
    ``spread`` such a table is redistributed round-robin across the cores.
    A large table already has enough splits and is read as it is, without a
    shuffle.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if _splits(spark, path, df) < cores:
            df = df.repartition(cores)
    return df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of arriving Parquet files.

    A folder is watched for new files; a single-file table is picked out of its
    parent folder by name.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
