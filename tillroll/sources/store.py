"""Stored tables as immutable snapshots.

Every write goes to a new folder ``<table>/v<time>-<id>``; readers
take the newest snapshot that finished (has ``_SUCCESS``).  Nothing is
overwritten in place, so a job may read a table and write its next version
in the same run, a failed write never damages the previous version, and
no job deletes a path it was handed.  Old snapshots stay, except those that
a run published itself and no longer needs (:class:`Publication`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.settings import fresh_folder
from tillroll.sources.csv import RAW_READ_OPTIONS, RAW_TEXT_OPTIONS

#: No ``=`` here: Spark would take the versions for partitions and read all of them at once.
SNAPSHOT_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _complete_snapshots(spark: SparkSession, table: str) -> list[str]:
    fs, root, jvm = _fs(spark, table)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def new_snapshot_path(table: str, label: str = "") -> str:
    """A fresh snapshot folder name; names sort in creation order."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    suffix = f"-{label}" if label else ""
    return f"{table.rstrip('/')}/{SNAPSHOT_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}{suffix}"


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    names = _complete_snapshots(spark, table)
    return f"{table.rstrip('/')}/{names[-1]}" if names else None


def snapshot_labels(spark: SparkSession, table: str) -> list[str]:
    """Labels of the complete snapshots, oldest first."""
    return [n.split("-", 2)[2] if n.count("-") >= 2 else "" for n in _complete_snapshots(spark, table)]


def write_parquet(df: DataFrame, table: str, partition_by: Sequence[str] = (),
                  label: str = "", files: int | None = None) -> str:
    """Write ``df`` as the next Parquet snapshot of ``table``; returns its path.

    ``files`` caps the number of output files for small tables (for example
    1 for a report); it repartitions after the computation, so the work
    before it still runs in parallel.
    """
    path = new_snapshot_path(table, label)
    if files:
        df = df.repartition(files)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_parquet(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete Parquet snapshot of ``table``."""
    path = latest_snapshot(spark, table)
    if path is None:
        raise FileNotFoundError(f"no stored snapshot under {table}")
    return spark.read.parquet(path)


def read_every(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all complete snapshots, for a table whose snapshots add to each other."""
    names = _complete_snapshots(spark, table)
    if not names:
        raise FileNotFoundError(f"no stored snapshot under {table}")
    return spark.read.parquet(*(f"{table.rstrip('/')}/{n}" for n in names))


def exists(spark: SparkSession, table: str) -> bool:
    return latest_snapshot(spark, table) is not None


def write_csv(df: DataFrame, table: str, label: str = "") -> str:
    """Write ``df`` as the next CSV snapshot of ``table`` (header, raw spacing)."""
    path = new_snapshot_path(table, label)
    df.write.mode("errorifexists").options(**RAW_TEXT_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest CSV snapshot of ``table`` read against ``schema``."""
    path = latest_snapshot(spark, table)
    if path is None:
        raise FileNotFoundError(f"no stored snapshot under {table}")
    return spark.read.schema(schema).options(**RAW_READ_OPTIONS).csv(path)


class Publication:
    """Versions of one table that this run publishes, and may remove again.

    Each version is stored whole beside the earlier ones.  Versions made by
    others, or by an earlier run, are never removed.
    """

    def __init__(self, spark: SparkSession, table: str):
        self.spark, self.table = spark, table
        self._own: list[str] = []

    def publish(self, df: DataFrame, label: str) -> str:
        """Store ``df`` as the newest version; readers see it once it is complete."""
        self._own.append(write_parquet(df, self.table, label=label, files=1))
        return self._own[-1]

    def versions(self) -> dict[str, str]:
        """Label and path of all complete versions, oldest first."""
        names = _complete_snapshots(self.spark, self.table)
        return {n.split("-", 2)[2]: f"{self.table.rstrip('/')}/{n}" for n in names if n.count("-") >= 2}

    def prune(self, keep: int) -> list[str]:
        """Remove this run's versions that are older than the ``keep`` newest; returns their paths."""
        if keep < 1:
            raise ValueError("the newest version must stay readable")
        newest = set([*self.versions().values()][-keep:])
        old = [p for p in self._own if p not in newest]
        for path in old:
            fs, folder, _ = _fs(self.spark, path)
            fs.delete(folder, True)
        self._own = [p for p in self._own if p in newest]
        return old


def stored_step(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps start from the files: nothing upstream runs twice, and a
    lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored.step_folder = path
    return stored


def discard_step(stored: DataFrame) -> None:
    """Remove the files of a stored step that no later plan reads."""
    fs, folder, _ = _fs(stored.sparkSession, stored.step_folder)
    fs.delete(folder, True)
