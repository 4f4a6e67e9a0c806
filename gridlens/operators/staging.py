"""Staging tables: raw readings with local calendar columns.

berlin_time, berlin_date and hour_berlin follow the market's local clock;
year, month and quarter follow the UTC timestamp, as the warehouse staging
layer defines them.  Rows whose main value is NULL are dropped; repeated rows
stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gridlens.functions import clock
from gridlens.functions.scales import price_category
from gridlens.settings import DEFAULT, Settings


def _calendar(settings: Settings):
    ts = F.col("timestamp_utc")
    wall = clock.wall_time(ts, settings.zone)
    return {
        "berlin_time": wall,
        "berlin_date": F.to_date(wall),
        "date_string": F.date_format(wall, "yyyy-MM-dd"),
        "year": clock.utc_year(ts),
        "month": clock.utc_month(ts),
        "hour_berlin": F.hour(wall).cast("bigint"),
        "quarter": clock.utc_quarter(ts),
    }


def stg_generation(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    c = _calendar(settings)
    return raw.where(F.col("value_mwh").isNotNull()).select(
        "area", "timestamp_utc",
        c["berlin_time"].alias("berlin_time"), c["berlin_date"].alias("berlin_date"),
        "energy_type", "category", F.col("value_mwh").alias("generation_mwh"),
        c["date_string"].alias("date_string"), c["year"].alias("year"), c["month"].alias("month"),
        c["hour_berlin"].alias("hour_berlin"), c["quarter"].alias("quarter"),
        F.lit(None).cast("double").alias("renewable_share_pct"),
    )


def stg_consumption(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    c = _calendar(settings)
    return raw.where(F.col("grid_load").isNotNull()).select(
        "area", "timestamp_utc",
        c["berlin_time"].alias("berlin_time"), c["berlin_date"].alias("berlin_date"),
        "grid_load", "residual_load", "pumped_storage_consumption",
        c["date_string"].alias("date_string"), c["year"].alias("year"), c["month"].alias("month"),
        c["hour_berlin"].alias("hour_berlin"), c["quarter"].alias("quarter"),
    )


def stg_prices(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    c = _calendar(settings)
    return raw.where(F.col("price_eur_mwh").isNotNull()).select(
        "area", "timestamp_utc",
        c["berlin_time"].alias("berlin_time"), c["berlin_date"].alias("berlin_date"),
        "price_eur_mwh", "price_type",
        c["date_string"].alias("date_string"), c["year"].alias("year"), c["month"].alias("month"),
        c["hour_berlin"].alias("hour_berlin"), c["quarter"].alias("quarter"),
        price_category(F.col("price_eur_mwh")).alias("price_category"),
    )
