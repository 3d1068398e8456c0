"""Session-level conventions shared by every job.

Invoice times carry no zone, so the jobs read them as UTC wall-clock time;
output folders for stored tables live under the cluster's shared
checkpoint folder unless the caller names one.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Interpret zone-less invoice times as UTC for the rest of the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Folder for tables the jobs store: the session's ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that every executor sees.  Only
    a local-mode session without the setting gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that store tables"
            )
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run Python on executors (pandas UDFs, stateful stream
    operators) need the package there.  Unless it is installed on every
    node, it is zipped once per Spark context and shipped with
    ``addPyFile``, as ``spark-submit --py-files`` would.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tillroll_code_shipped", False):
        return
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(
        f"{tempfile.mkdtemp(prefix='tillroll-code-')}/tillroll", "zip", package.parent, package.name
    )
    sc.addPyFile(archive)
    sc._tillroll_code_shipped = True
