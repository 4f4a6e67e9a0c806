"""Hourly figures kept current from streams of raw readings.

Readings of generation, consumption and prices arrive as files, in any order
and in batches of any size.  A batch first merges its rows into a store that
holds the latest delivery of every slot, partitioned by local date.  Then the
dates that it touched are computed anew from the store by the batch code, and
replace their partitions of the result.  No reading is ever too late: one that
arrives after years corrects its date like any other.

Both steps give the same tables when a batch is repeated after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.functions import clock
from gridlens.functions.numeric import count_when
from gridlens.operators import balance
from gridlens.plans.writes import merge_into_partitions, partition_predicate, replace_partitions, table_exists
from gridlens.session import shared_dir
from gridlens.settings import DEFAULT, Settings

GEN_SCHEMA = ("timestamp_utc TIMESTAMP, energy_type STRING, value_mwh DOUBLE, category STRING, date STRING, "
              "area STRING, loaded_at TIMESTAMP")
LOAD_SCHEMA = ("timestamp_utc TIMESTAMP, grid_load DOUBLE, residual_load DOUBLE, pumped_storage_consumption DOUBLE, "
               "date STRING, area STRING, loaded_at TIMESTAMP")
PRICE_SCHEMA = "timestamp_utc TIMESTAMP, price_eur_mwh DOUBLE, price_type STRING, date STRING, area STRING, " \
               "loaded_at TIMESTAMP"

BALANCE_SCHEMA = ("area STRING, date DATE, hour_berlin BIGINT, total_generation_mwh DOUBLE, energy_types_count BIGINT, "
                  "energy_categories_count BIGINT, total_grid_load_mwh DOUBLE, avg_residual_load_mwh DOUBLE, "
                  "avg_price_eur_mwh DOUBLE, min_price_eur_mwh DOUBLE, max_price_eur_mwh DOUBLE, "
                  "negative_price_blocks BIGINT, supply_ratio DOUBLE, balance_gap_mwh DOUBLE, is_surplus BIGINT, "
                  "year BIGINT, month BIGINT, quarter BIGINT")
NEGATIVE_SCHEMA = "area STRING, date DATE, priced_hours BIGINT, negative_hours BIGINT, min_hour_price DOUBLE"

#: What the slot store keeps of each kind of reading.
VALUES = {"generation": ["energy_type", "value_mwh"], "consumption": ["grid_load", "residual_load"], "price": ["price_eur_mwh"]}
TYPES = {"energy_type": "string", "value_mwh": "double", "grid_load": "double", "residual_load": "double",
         "price_eur_mwh": "double"}
SLOT = ["date", "area", "timestamp_utc", "kind", "energy_type"]


def _arriving(spark: SparkSession, kind: str, schema: str, path: str, max_files: int | None, settings: Settings) -> DataFrame:
    """Stream of one kind of reading with the columns of the slot store."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    values = [F.col(c) if c in VALUES[kind] else F.lit(None).cast(t).alias(c) for c, t in TYPES.items()]
    return reader.parquet(path).select(
        clock.local_date(F.col("timestamp_utc"), settings.zone).alias("date"), "area", "timestamp_utc",
        F.lit(kind).alias("kind"), *values, "loaded_at")


def _keep_current(rows: DataFrame, out_dir: str, checkpoint: str, sort_by: list[str],
                  figures: Callable[[DataFrame], DataFrame]) -> None:
    """Process all newly arrived rows and recompute the dates that they touch with ``figures``; then stop."""
    shared_dir(rows.sparkSession)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        spark, slots = batch.sparkSession, f"{out_dir}/slots"
        touched = batch.select("date").distinct().checkpoint()
        if touched.isEmpty():
            return
        merge_into_partitions(spark, batch, slots, ["date"], SLOT, "loaded_at", ["area", "timestamp_utc"])
        current = figures(spark.read.parquet(slots).where(partition_predicate(touched, ["date"]))).checkpoint()
        replace_partitions(current, f"{out_dir}/figures", ["date"], sort_by, touched)

    (rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def streaming_hourly_balance(spark: SparkSession, gen_dir: str, load_dir: str, price_dir: str, catalog: DataFrame,
                             out_dir: str, checkpoint: str, settings: Settings = DEFAULT,
                             max_files_per_trigger: int | None = None) -> None:
    """Process all newly arrived reading files and update the hourly energy balance; then stop."""
    sources = [("generation", GEN_SCHEMA, gen_dir), ("consumption", LOAD_SCHEMA, load_dir), ("price", PRICE_SCHEMA, price_dir)]
    gen, load, price = [_arriving(spark, *source, max_files_per_trigger, settings) for source in sources]

    def figures(slots: DataFrame) -> DataFrame:
        return balance.energy_balance(*[slots.where(F.col("kind") == kind) for kind in VALUES], catalog, settings)

    _keep_current(gen.unionByName(load).unionByName(price), out_dir, checkpoint, ["area", "hour_berlin"], figures)


def negative_price_hours(prices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Priced hours, hours with a negative mean price and the lowest mean per area and local date."""
    slots = balance.latest_prices_by_hour(prices, settings).where(F.col("price_eur_mwh").isNotNull())
    hours = slots.groupBy(*balance.HOUR_KEY).agg(F.avg("price_eur_mwh").alias("mean_price"))
    return hours.groupBy("area", "date").agg(
        F.count("*").alias("priced_hours"), count_when(F.col("mean_price") < 0).cast("bigint").alias("negative_hours"),
        F.min("mean_price").alias("min_hour_price"))


def streaming_negative_price_hours(spark: SparkSession, price_dir: str, out_dir: str, checkpoint: str,
                                   settings: Settings = DEFAULT, max_files_per_trigger: int | None = None) -> None:
    """Process all newly arrived price files and update negative-price hours per area and local date."""
    rows = _arriving(spark, "price", PRICE_SCHEMA, price_dir, max_files_per_trigger, settings)
    _keep_current(rows, out_dir, checkpoint, ["area"], lambda slots: negative_price_hours(slots, settings))


def _read(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    path = f"{out_dir}/figures"
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if table_exists(spark, path) else empty


def read_hourly_balance(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly fact."""
    return _read(spark, out_dir, BALANCE_SCHEMA)


def read_negative_price_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current negative-price hours per area and local date (dates with at least one priced hour)."""
    return _read(spark, out_dir, NEGATIVE_SCHEMA)
