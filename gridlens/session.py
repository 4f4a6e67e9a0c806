"""Session helpers: the UTC session clock and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC so timestamps print as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; jobs write their
    intermediate tables and streaming checkpoints below it.  When the session
    has none (a local run), a fresh local folder is created and registered.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        path = tempfile.mkdtemp(prefix="gridlens-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers (the equivalent of ``--py-files``).

    Python functions that run on executors (grouped-map state functions) are
    pickled by reference to their module, so workers need the package.  It is
    zipped once per session into the shared folder and added to the session.
    """
    if spark.conf.get("spark.gridlens.shipped", "false") == "true":
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = fresh_dir(spark, "pyfiles")
    if "://" in target:
        # The archive is built where this code runs and handed to Spark, which serves it
        # to every executor; an object-store folder cannot be written with local file calls.
        target = tempfile.mkdtemp(prefix="gridlens-pyfiles-")
    os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(os.path.join(target, "gridlens"), "zip", os.path.dirname(pkg_dir), "gridlens")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.gridlens.shipped", "true")
