"""The hourly energy-balance fact.

One row per (area, local date, local hour) that has generation: summed
generation, summed grid load, mean residual load, price statistics and the
supply ratio.  Both autumn 02:00 hours share one row, as the local clock has
only one 02:00 label.

Plan shape: every input is hash-partitioned once on (area, date, hour_berlin).
Deduplication (a finer key), the hourly aggregation and the three-way join all
require a distribution that this partitioning already satisfies, so the whole
fact costs exactly one shuffle per input table and no shuffle at the joins.
The key holds at most a few dozen rows per input, so no hot key can form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gridlens.functions import clock
from gridlens.functions.numeric import count_when, ratio
from gridlens.settings import DEFAULT, Settings
from gridlens.sources.tables import generation_categories

HOUR_KEY = ["area", "date", "hour_berlin"]

FACT_COLUMNS = [
    "area", "date", "hour_berlin", "total_generation_mwh", "energy_types_count",
    "energy_categories_count", "total_grid_load_mwh", "avg_residual_load_mwh",
    "avg_price_eur_mwh", "min_price_eur_mwh", "max_price_eur_mwh", "negative_price_blocks",
    "supply_ratio", "balance_gap_mwh", "is_surplus", "year", "month", "quarter",
]


def _local_hour_of(df: DataFrame, wall: Column) -> DataFrame:
    return df.withColumn("date", F.to_date(wall)).withColumn("hour_berlin", F.hour(wall).cast("bigint"))


def _by_hour(df: DataFrame, settings: Settings) -> DataFrame:
    wall = clock.wall_time(F.col("timestamp_utc"), settings.zone)
    return _local_hour_of(df, wall).repartition(*HOUR_KEY)


def latest_generation_by_hour(gen: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Latest generation value per (area, slot, type), tagged with its local hour.

    A latest delivery whose value is NULL stays NULL: it replaces older values.
    """
    g = gen.select("area", "timestamp_utc", "energy_type", "value_mwh", "loaded_at")
    return _by_hour(g, settings).groupBy(*HOUR_KEY, "timestamp_utc", "energy_type").agg(
        F.max_by("value_mwh", "loaded_at").alias("value_mwh")
    )


def latest_consumption_by_hour(load: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    c = load.select("area", "timestamp_utc", "grid_load", "residual_load", "loaded_at")
    return _by_hour(c, settings).groupBy(*HOUR_KEY, "timestamp_utc").agg(
        F.max_by("grid_load", "loaded_at").alias("grid_load"),
        F.max_by("residual_load", "loaded_at").alias("residual_load"),
    )


def latest_prices_by_hour(prices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    p = prices.select("area", "timestamp_utc", "price_eur_mwh", "loaded_at")
    return _by_hour(p, settings).groupBy(*HOUR_KEY, "timestamp_utc").agg(
        F.max_by("price_eur_mwh", "loaded_at").alias("price_eur_mwh")
    )


def hourly_generation_by_type(latest_gen: DataFrame) -> DataFrame:
    """Generation per (area, date, hour_berlin, energy_type): sum of non-NULL slot values."""
    return (
        latest_gen.where(F.col("value_mwh").isNotNull())
        .groupBy(*HOUR_KEY, "energy_type")
        .agg(F.sum("value_mwh").alias("generation_mwh"))
    )


def _generation_hours(by_type: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        by_type.join(generation_categories(catalog), "energy_type", "left")
        .groupBy(*HOUR_KEY)
        .agg(
            F.sum("generation_mwh").alias("total_generation_mwh"),
            F.count("energy_type").cast("bigint").alias("energy_types_count"),
            F.count_distinct("category").cast("bigint").alias("energy_categories_count"),
        )
    )


def _price_hours(price_slots: DataFrame) -> DataFrame:
    p = F.col("price_eur_mwh")
    return price_slots.groupBy(*HOUR_KEY).agg(
        F.avg(p).alias("avg_price_eur_mwh"),
        F.min(p).alias("min_price_eur_mwh"),
        F.max(p).alias("max_price_eur_mwh"),
        count_when(p < 0).alias("negative_price_blocks"),
    )


def _finish(gen_h: DataFrame, load_h: DataFrame, price_h: DataFrame) -> DataFrame:
    gen, load = F.col("total_generation_mwh"), F.col("total_grid_load_mwh")
    d = F.col("date")
    return (
        gen_h.join(load_h, HOUR_KEY, "left")
        .join(price_h, HOUR_KEY, "left")
        .select(
            *HOUR_KEY, "total_generation_mwh", "energy_types_count", "energy_categories_count",
            "total_grid_load_mwh", "avg_residual_load_mwh", "avg_price_eur_mwh",
            "min_price_eur_mwh", "max_price_eur_mwh",
            F.coalesce("negative_price_blocks", F.lit(0)).cast("bigint").alias("negative_price_blocks"),
            ratio(gen, load).alias("supply_ratio"),
            (gen - load).alias("balance_gap_mwh"),
            F.when(gen > load, 1).otherwise(0).cast("bigint").alias("is_surplus"),
            F.year(d).cast("bigint").alias("year"),
            F.month(d).cast("bigint").alias("month"),
            F.quarter(d).cast("bigint").alias("quarter"),
        )
    )


def energy_balance(gen: DataFrame, load: DataFrame, prices: DataFrame, catalog: DataFrame,
                   settings: Settings = DEFAULT, by_type: DataFrame | None = None) -> DataFrame:
    """Hourly energy-balance fact from deduplicated inputs (latest delivery wins).

    total_grid_load_mwh sums the slot loads so that it is comparable with summed
    generation; supply_ratio = generation / load (NULL for a NULL or zero load);
    is_surplus = 1 when generation exceeds load.  A slot without a grid load is left
    out altogether, its residual load too.  ``by_type`` may pass in the
    hourly generation per type when the caller needs it too, so it is built once.
    """
    if by_type is None:
        by_type = hourly_generation_by_type(latest_generation_by_hour(gen, settings))
    load_slots = latest_consumption_by_hour(load, settings).where(F.col("grid_load").isNotNull())
    load_h = load_slots.groupBy(*HOUR_KEY).agg(
        F.sum("grid_load").alias("total_grid_load_mwh"),
        F.avg("residual_load").alias("avg_residual_load_mwh"),
    )
    price_h = _price_hours(latest_prices_by_hour(prices, settings).where(F.col("price_eur_mwh").isNotNull()))
    return _finish(_generation_hours(by_type, catalog), load_h, price_h)


def _compat_by_hour(df: DataFrame, settings: Settings) -> DataFrame:
    """Local hour as the warehouse computed it: the zone offset applied twice."""
    ts = F.col("timestamp_utc")
    offset = clock.wall_time(ts, settings.zone) - clock.utc_wall(ts)
    shifted = ts + offset
    return _local_hour_of(df, clock.wall_time(shifted, settings.zone)).repartition(*HOUR_KEY)


def energy_balance_compat(gen: DataFrame, load: DataFrame, prices: DataFrame, catalog: DataFrame,
                          settings: Settings = DEFAULT) -> DataFrame:
    """The hourly fact in the legacy arithmetic.

    No deduplication (every delivered row counts), local time shifted twice by
    the zone offset, and the hourly load averaged instead of summed.  Kept to
    reproduce headline numbers computed that way; use ``energy_balance`` otherwise.
    """
    g = _compat_by_hour(gen.select("area", "timestamp_utc", "energy_type", "value_mwh")
                        .where(F.col("value_mwh").isNotNull()), settings)
    gen_h = (
        g.join(generation_categories(catalog), "energy_type", "left")
        .groupBy(*HOUR_KEY)
        .agg(
            F.sum("value_mwh").alias("total_generation_mwh"),
            F.count_distinct("energy_type").cast("bigint").alias("energy_types_count"),
            F.count_distinct("category").cast("bigint").alias("energy_categories_count"),
        )
    )
    c = _compat_by_hour(load.select("area", "timestamp_utc", "grid_load", "residual_load")
                        .where(F.col("grid_load").isNotNull()), settings)
    load_h = c.groupBy(*HOUR_KEY).agg(
        F.avg("grid_load").alias("total_grid_load_mwh"),
        F.avg("residual_load").alias("avg_residual_load_mwh"),
    )
    p = _compat_by_hour(prices.select("area", "timestamp_utc", "price_eur_mwh")
                        .where(F.col("price_eur_mwh").isNotNull()), settings)
    return _finish(gen_h, load_h, _price_hours(p))
