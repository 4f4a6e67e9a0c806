"""Slot-level energy mix and the energy-type dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions import clock
from gridlens.functions.numeric import ratio
from gridlens.functions.scales import price_category
from gridlens.settings import DEFAULT, Settings

SLOT_KEY = ["area", "timestamp_utc"]

MIX_COLUMNS = [
    "area", "timestamp_utc", "berlin_date", "berlin_time", "hour_berlin", "energy_type", "category",
    "generation_mwh", "grid_load", "residual_load", "pumped_storage_consumption", "price_eur_mwh",
    "price_type", "price_category", "generation_share_pct", "generation_revenue_eur",
    "year", "month", "quarter",
]


def energy_mix(gen: DataFrame, load: DataFrame, prices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Latest generation per (area, slot, type) with that slot's load and price.

    generation_share_pct is generation / grid load as a fraction (NULL for a
    NULL or zero load); generation_revenue_eur = price * generation.

    Each input is hash-partitioned once on (area, timestamp_utc); deduplication
    and both left joins reuse that partitioning.  Generation values are held in a
    struct, which Spark aggregates in sorted order: one sort, which can spill, serves
    the deduplication and the joins, instead of hash tables and another sort.
    """
    g = gen.select("area", "timestamp_utc", "energy_type", "value_mwh", "category", "loaded_at")
    g = g.repartition(*SLOT_KEY).groupBy(*SLOT_KEY, "energy_type").agg(
        F.max_by(F.struct("value_mwh"), "loaded_at").getField("value_mwh").alias("generation_mwh"),
        F.max_by("category", "loaded_at").alias("category"),
    ).where(F.col("generation_mwh").isNotNull())
    c = load.select("area", "timestamp_utc", "grid_load", "residual_load",
                    "pumped_storage_consumption", "loaded_at")
    c = c.repartition(*SLOT_KEY).groupBy(*SLOT_KEY).agg(
        F.max_by("grid_load", "loaded_at").alias("grid_load"),
        F.max_by("residual_load", "loaded_at").alias("residual_load"),
        F.max_by("pumped_storage_consumption", "loaded_at").alias("pumped_storage_consumption"),
    )
    p = prices.select("area", "timestamp_utc", "price_eur_mwh", "price_type", "loaded_at")
    p = p.repartition(*SLOT_KEY).groupBy(*SLOT_KEY).agg(
        F.max_by("price_eur_mwh", "loaded_at").alias("price_eur_mwh"),
        F.max_by("price_type", "loaded_at").alias("price_type"),
    )
    ts = F.col("timestamp_utc")
    wall = clock.wall_time(ts, settings.zone)
    gen_v, price = F.col("generation_mwh"), F.col("price_eur_mwh")
    return g.join(c, SLOT_KEY, "left").join(p, SLOT_KEY, "left").select(
        "area", "timestamp_utc", F.to_date(wall).alias("berlin_date"), wall.alias("berlin_time"),
        F.hour(wall).cast("bigint").alias("hour_berlin"), "energy_type", "category",
        "generation_mwh", "grid_load", "residual_load", "pumped_storage_consumption",
        "price_eur_mwh", "price_type", price_category(price).alias("price_category"),
        ratio(gen_v, F.col("grid_load")).alias("generation_share_pct"),
        (price * gen_v).alias("generation_revenue_eur"),
        clock.utc_year(ts).alias("year"), clock.utc_month(ts).alias("month"),
        clock.utc_quarter(ts).alias("quarter"),
    )


def dim_energy_types(gen: DataFrame) -> DataFrame:
    """Distinct (energy_type, category) pairs with a value, numbered by (category, energy_type).

    The distinct pairs are few (one per published series), so the global
    numbering window runs over a bounded handful of rows.
    """
    pairs = (
        gen.where(F.col("value_mwh").isNotNull() & F.col("category").isNotNull())
        .select("energy_type", "category").distinct()
    )
    w = Window.orderBy(F.col("category").cast("binary"), F.col("energy_type").cast("binary"))
    return pairs.select(
        "energy_type", "category",
        F.when(F.col("category") == "renewable", 1).otherwise(0).cast("bigint").alias("is_renewable"),
        F.row_number().over(w).cast("bigint").alias("energy_type_key"),
    )
