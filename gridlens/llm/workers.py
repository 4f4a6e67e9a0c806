"""Preparation of a session for column functions that run in Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gridlens.session import ship_code

#: Rows handed to a worker at once: texts are long, and a worker holds several batches.
BATCH_ROWS = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors and keep the batches of texts small."""
    ship_code(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, min(int(spark.conf.get(setting)), BATCH_ROWS))
