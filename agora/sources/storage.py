"""Versioned publishing of written results, and the session's shared work folder.

Jobs never overwrite what a reader may be using.  Each run writes into a new
version folder, and only after every write has committed does it add an empty
file named after that version.  Readers list those names and take the newest, so
they see either the previous complete result or the new one, never a
half-written mix, and a failed run leaves the last good version in place.

A job that publishes again and again retires the versions that it replaced
itself (:class:`Publisher`).  Versions of earlier runs are kept: removing them is up to
the owner of the storage, and :func:`replaced_versions` lists them.  To retire
one, remove its file below ``published`` first and its folder below ``data`` after.

Layout under a destination::

    dest/data/<version>/...        the written results of one run
    dest/published/<version>       an empty file: <version> is complete
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need scratch space or lineage cuts use it, because every
    executor can reach it and it outlives lost executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for this job")
    return folder.rstrip("/")


def new_version() -> str:
    """A version name that sorts by creation time and never repeats."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path under the shared folder for this run."""
    return f"{shared_folder(spark)}/{purpose}/{new_version()}"


def data_path(dest: str, version: str) -> str:
    return f"{dest.rstrip('/')}/data/{version}"


def file_at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it knows it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def publish(spark: SparkSession, dest: str, version: str) -> None:
    """Make ``version`` the current one under ``dest`` (after its data has committed)."""
    files, pointer = file_at(spark, f"{dest.rstrip('/')}/published/{version}")
    files.create(pointer, False).close()


def published_versions(spark: SparkSession, dest: str) -> list[str]:
    """All published versions under ``dest``, oldest first; found by one listing, without reading a file."""
    files, folder = file_at(spark, f"{dest.rstrip('/')}/published")
    if not files.exists(folder):
        return []
    return sorted(name for name in (f.getPath().getName() for f in files.listStatus(folder)) if name.startswith("v"))


def current_version(spark: SparkSession, dest: str) -> str | None:
    """The newest published version under ``dest``, or None if nothing was published."""
    return max(published_versions(spark, dest), default=None)


def replaced_versions(spark: SparkSession, dest: str) -> list[str]:
    """Published versions under ``dest`` that a newer one has replaced, oldest first."""
    return published_versions(spark, dest)[:-1]


class Publisher:
    """Publishes versions at one destination and retires those of its own that it has replaced.

    The ``keep`` newest stay, so that readers who found one a moment ago can finish.
    What other runs published is never touched.
    """

    def __init__(self, dest: str, keep: int = 2):
        self.dest, self.keep = dest, keep
        self._own: list[str] = []

    def write(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as Parquet table ``name`` of a new version and make that the current one."""
        spark, version = df.sparkSession, new_version()
        df.write.mode("errorifexists").parquet(f"{data_path(self.dest, version)}/{name}")
        publish(spark, self.dest, version)
        self._own.append(version)
        self.retire(spark, self.keep)

    def retire(self, spark: SparkSession, keep: int = 0) -> None:
        """Remove all but the ``keep`` newest versions that this publisher has written."""
        while len(self._own) > keep:
            discard(spark, self.dest, self._own.pop(0))


def discard(spark: SparkSession, dest: str, version: str) -> None:
    """Remove a ``version`` that the calling run has made itself: first from the list, then its data."""
    for path in (f"{dest.rstrip('/')}/published/{version}", data_path(dest, version)):
        files, where = file_at(spark, path)
        files.delete(where, True)


def written_once(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that are used several times."""
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def current_path(spark: SparkSession, dest: str) -> str:
    """Data folder of the current version; raises if nothing was published."""
    version = current_version(spark, dest)
    if version is None:
        raise FileNotFoundError(f"nothing published under {dest}")
    return data_path(dest, version)


def read_current_parquet(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """Table ``name`` of the current version under ``dest``."""
    return spark.read.parquet(f"{current_path(spark, dest)}/{name}")
