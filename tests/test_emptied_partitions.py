"""Partitions whose rows all disappear must not keep old ones."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.plans.writes import replace_partitions, write_table
from gridlens.session import fresh_dir


def test_touched_partitions_without_rows_are_emptied(spark):
    path = fresh_dir(spark, "emptied")
    rows = spark.createDataFrame([(1, "a b/c", dt.date(2024, 1, 1)), (2, "x", dt.date(2024, 1, 2)), (3, None, dt.date(2024, 1, 3))],
                                 "v long, name string, day date")
    write_table(rows, path, ["day", "name"])
    replace_partitions(rows.where("v = 2").withColumn("v", F.lit(9).cast("long")), path, ["day", "name"], touched=rows.select("day", "name"))
    assert [(r.v, r.name) for r in spark.read.parquet(path).collect()] == [(9, "x")]
