"""Versioned tables: every publish writes a complete new version.

A version is a folder ``<root>/<table>/version-<stamp>``.  The data is
written first; key checks then run on the written files (reading only the
key columns, so the source is never computed twice), and only a version
that passed gets the ``_PUBLISHED`` marker.  Readers take the newest marked
version, so a failed, interrupted or rejected write is never seen and the
previous version stays current.  Published versions are never modified.

A table that grows by appending has versions that only name folders: the marker
then lists those that make up the table, and no row is written twice.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kopilka.session import shared_dir
from kopilka.sinks.checks import KeyViolation, key_violations


MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class TableStore:
    """Publish and read complete versions of named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/kopilka-tables").rstrip("/")

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store that holds tables published from one landing folder."""
        import hashlib
        tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{shared_dir(spark)}/kopilka-tables/{tag}")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Complete versions of a table, oldest first."""
        fs, hpath, jvm = _fs(self.spark, self._table_dir(name))
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            path = status.getPath()
            if status.isDirectory() and path.getName().startswith("version-"):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(path, MARKER)):
                    found.append(path.toString())
        return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self.spark.read.parquet(*self._folders(path))

    def _folders(self, path: str) -> list[str]:
        """The folders listed in a version's marker, or the version's own."""
        fs, marker, _ = _fs(self.spark, f"{path}/{MARKER}")
        size = fs.getFileStatus(marker).getLen()
        if not size:
            return [path]
        stream = fs.open(marker)
        try:
            return bytes(stream.readNBytes(size)).decode("utf-8").splitlines()
        finally:
            stream.close()

    def publish_folders(self, folders: Sequence[str], name: str, key: Sequence[str]) -> DataFrame:
        """Make the rows of complete ``folders`` the current version of ``name``, without copying them."""
        rows = self.spark.read.parquet(*folders)
        self._check_key(rows, name, key)
        fs, marker, _ = _fs(self.spark, f"{self._new_version(name)}/{MARKER}")
        stream = fs.create(marker, False)
        stream.write(bytearray("\n".join(folders).encode("utf-8")))
        stream.close()
        return rows

    def _new_version(self, name: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self._table_dir(name)}/version-{stamp}-{uuid.uuid4().hex[:8]}"

    @staticmethod
    def _check_key(rows: DataFrame, name: str, key: Sequence[str]) -> None:
        bad = key_violations(rows.select(*key), list(key)).limit(20).collect()
        if bad:
            raise KeyViolation(name, list(key), bad)

    def publish(self, df: DataFrame, name: str, key: Sequence[str] | None = None,
                partition_by: Sequence[str] | None = None,
                checks: Sequence[Callable[[DataFrame], None]] = ()) -> str:
        """Write ``df`` as the new current version of ``name`` and return its path.

        With ``key``, the version is refused (``KeyViolation``) when a key is
        NULL or repeated; it then stays unpublished and invisible to readers.
        """
        path = self._new_version(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = self.spark.read.parquet(path)
        if key:
            self._check_key(written, name, key)
        for check in checks:
            check(written)
        fs, hpath, jvm = _fs(self.spark, path)
        fs.create(jvm.org.apache.hadoop.fs.Path(hpath, MARKER), False).close()
        return path

    def publish_and_read(self, df: DataFrame, name: str, **kwargs) -> DataFrame:
        path = self.publish(df, name, **kwargs)
        return self.spark.read.parquet(path)
