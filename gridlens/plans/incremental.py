"""Incremental refreshes of the energy mix and the hourly fact on partitioned Parquet.

Both rewrite only the partitions they touch, through a staging copy (see
``plans.writes``).  A touched partition that has no rows left is emptied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.functions import clock
from gridlens.operators import balance, mix
from gridlens.plans.writes import _remove_own, partition_predicate, replace_partitions, table_exists, write_table
from gridlens.session import fresh_dir, shared_dir
from gridlens.settings import DEFAULT, Settings

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class SchemaChanged(ValueError):
    """The recomputed rows no longer have the target table's columns and types."""


def _types(df: DataFrame) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}


def _replace_via_staging(spark: SparkSession, content: DataFrame, target: str, partition_by: list[str],
                         sort_by: list[str], touched: DataFrame) -> None:
    staging = fresh_dir(spark, "upsert-staging")
    content.write.mode("overwrite").parquet(staging)
    replace_partitions(spark.read.parquet(staging), target, partition_by, sort_by, touched)
    _remove_own(spark, staging)


def upsert_energy_mix(spark: SparkSession, gen: DataFrame, load: DataFrame, prices: DataFrame, target: str,
                      settings: Settings = DEFAULT) -> None:
    """Refresh the mix table at ``target`` from its high-water mark.

    h is the greatest timestamp in the target (1970-01-01 when absent or empty).
    Mix rows at or after h are recomputed from the current inputs and merged by
    key; target rows before h are kept, target rows at or after h are replaced.
    Without a target this is a full build.  A schema change fails before writing.
    """
    fresh = mix.energy_mix(gen, load, prices, settings)
    if not table_exists(spark, target):
        write_table(fresh, target, ["berlin_date"], ["energy_type", "area", "timestamp_utc"])
        _write_mark(spark, target, "_high_water_mark", read_mix(spark, target).agg(F.max("timestamp_utc")))
        return
    current = spark.read.parquet(target)
    if _types(current) != _types(fresh):
        raise SchemaChanged(f"mix schema changed: {_types(current)} != {_types(fresh)}")
    h = _read_mark(spark, target, "_high_water_mark")
    if h is None:
        h = current.agg(F.max("timestamp_utc")).first()[0]
    h = h or EPOCH
    # Rows at or after h lie in local dates from the day before h's UTC date on.
    since = F.col("berlin_date") >= F.lit((h - dt.timedelta(days=1)).date())
    new = fresh.where(F.col("timestamp_utc") >= F.lit(h))
    recent = current.where(since)
    touched = new.select("berlin_date").union(
        recent.where(F.col("timestamp_utc") >= F.lit(h)).select("berlin_date"))
    kept = current.where(partition_predicate(touched, ["berlin_date"])).where(F.col("timestamp_utc") < F.lit(h))
    content = kept.select(*fresh.columns).unionByName(new)
    _replace_via_staging(spark, content, target, ["berlin_date"], ["energy_type", "area", "timestamp_utc"], touched)
    _write_mark(spark, target, "_high_water_mark", read_mix(spark, target).where(since).agg(F.max("timestamp_utc")))


def _write_mark(spark: SparkSession, target: str, name: str, one_row: DataFrame) -> None:
    """Store a one-value mark beside the table (names starting with '_' are not read as table data)."""
    one_row.toDF("mark").write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")


def _read_mark(spark: SparkSession, target: str, name: str):
    path = f"{target.rstrip('/')}/{name}"
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).first()[0]


def _midnight(day: dt.date, days: int) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=days), dt.time(), dt.timezone.utc)


def _watermark_path(target: str) -> str:
    # Files starting with "_" are ignored by Parquet readers of the table itself.
    return f"{target.rstrip('/')}/_watermark"


def read_watermark(spark: SparkSession, target: str):
    path = _watermark_path(target)
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).first()[0]


def upsert_energy_balance(spark: SparkSession, gen: DataFrame, load: DataFrame, prices: DataFrame,
                          catalog: DataFrame, target: str, settings: Settings = DEFAULT) -> None:
    """Refresh the hourly fact at ``target``, recomputing only (area, local date) pairs with new rows.

    The watermark (greatest ``loaded_at`` applied) is stored with the table.  A
    row loaded after it marks its area and local date as touched, however old
    the slot; touched dates are recomputed over all input rows, so after any
    sequence of runs the table equals a full build over the inputs.
    """
    shared_dir(spark)
    w = read_watermark(spark, target)
    new_mark = gen.select("loaded_at").union(load.select("loaded_at")).union(prices.select("loaded_at")) \
        .agg(F.max("loaded_at")).first()[0]
    if w is None or not table_exists(spark, target):
        write_table(balance.energy_balance(gen, load, prices, catalog, settings), target, ["date"], ["area", "hour_berlin"])
    else:
        def touched_of(df):
            return df.where(F.col("loaded_at") > F.lit(w)).select(
                "area", clock.local_date(F.col("timestamp_utc"), settings.zone).alias("date"))

        touched = touched_of(gen).union(touched_of(load)).union(touched_of(prices)).distinct().checkpoint()
        first, last = touched.agg(F.min("date"), F.max("date")).first()

        def of_touched(df):
            """Rows of the touched dates; the time range, a day wider than they are, reaches the scan."""
            if first is None:
                return df.limit(0)
            near = df.where(F.col("timestamp_utc").between(F.lit(_midnight(first, -1)), F.lit(_midnight(last, 2))))
            day = clock.local_date(F.col("timestamp_utc"), settings.zone)
            keys = touched.select(F.col("area").alias("_area"), F.col("date").alias("_date"))
            return near.join(keys, (F.col("area") == F.col("_area")) & (day == F.col("_date")), "left_semi")

        # Touched dates are bounded by the calendar; a literal predicate prunes the target's partitions.
        current = spark.read.parquet(target).where(partition_predicate(touched, ["date"])).select(
            *balance.FACT_COLUMNS)
        kept = current.join(touched, ["area", "date"], "left_anti")
        new = balance.energy_balance(of_touched(gen), of_touched(load), of_touched(prices), catalog, settings)
        _replace_via_staging(spark, kept.unionByName(new), target, ["date"], ["area", "hour_berlin"], touched)
    if new_mark is not None:
        spark.createDataFrame([(new_mark,)], "loaded_at timestamp").write.mode("overwrite") \
            .parquet(_watermark_path(target))


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*balance.FACT_COLUMNS)


def read_mix(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*mix.MIX_COLUMNS)
