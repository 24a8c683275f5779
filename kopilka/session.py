"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "kopilka",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Every job computes calendar days in UTC, so the session time zone is pinned.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_code() -> None:
    """Send this package's functions to Python workers by value.

    Page parsers and grouped solvers run in Python workers, which may not
    have the package installed; pickling its functions by value makes every
    job self-contained without an extra deployment step.
    """
    import kopilka
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(kopilka)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs keep versions and progress.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with no
    such setting gets a fresh temporary folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="kopilka-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")
