"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_SUBDIR = "telemark"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Local-time columns are derived explicitly with a named zone; the session
    zone only decides how instants cast to wall-clock types, so it must be UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Taken from ``spark.checkpoint.dir`` when the cluster names one; otherwise
    the warehouse folder, which is shared storage on a cluster as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
        base = base.rstrip("/") + "/_telemark_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for tables that jobs write."""
    return "/".join([shared_dir(spark), WORK_SUBDIR, *parts])


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record committed batches)."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath, True).close()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, sorted; none if it does not exist."""
    fs, hpath = _fs_path(spark, path)
    return sorted(found.getPath().getName() for found in fs.listStatus(hpath)) if fs.exists(hpath) else []


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


_opened: list[Scratch] = []


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove at the end all intermediate tables that jobs write inside.

    Results that were computed lazily from them must be written before.
    """
    before = len(_opened)
    try:
        yield
    finally:
        for scratch in _opened[before:]:
            scratch.close()
        del _opened[before:]


class Scratch:
    """Folders for intermediate tables of one job run, below the shared work folder.

    ``table`` writes a DataFrame and reads it back, which cuts the lineage and
    the plan (a fresh file scan); ``close`` removes the folders of this run.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        import uuid

        self.spark = spark
        self.base = work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
        self.count = 0
        _opened.append(self)

    def table(self, df):
        self.count += 1
        path = f"{self.base}/t{self.count:05d}"
        df.write.mode("overwrite").parquet(path)
        self.last = path
        return self.spark.read.parquet(path)

    def discard(self, path: str) -> None:
        """Remove one table of this run that no pending plan reads any more."""
        if path.startswith(self.base + "/") and path_exists(self.spark, path):
            remove(self.spark, path)

    def close(self) -> None:
        if path_exists(self.spark, self.base):
            remove(self.spark, self.base)
