"""Access to the warehouse input tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

GENERATION_TYPES = [
    # The twelve published generation series, in catalog order.
    "biomass", "hydropower", "wind_offshore", "wind_onshore", "photovoltaics",
    "other_renewable", "nuclear", "lignite", "hard_coal", "fossil_gas",
    "hydro_pumped_storage", "other_conventional",
]
CONSUMPTION_SERIES = ["grid_load", "residual_load", "pumped_storage_consumption"]
PRICE_SERIES = "day_ahead"


# Declared schemas of the input tables; reading with them skips footer inference.
SCHEMAS = {
    "series_catalog": "series_id BIGINT, series_name STRING, domain STRING, category STRING, unit STRING",
    "chunk_index": "series_id BIGINT, area STRING, resolution STRING, timestamps ARRAY<BIGINT>, fetched_at TIMESTAMP",
    "chunk_payloads": ("area STRING, series_id BIGINT, chunk_start_ms BIGINT, file_path STRING, "
                       "landed_at TIMESTAMP, body STRING"),
    "gen_readings": ("timestamp_utc TIMESTAMP, energy_type STRING, value_mwh DOUBLE, category STRING, date STRING, "
                     "area STRING, loaded_at TIMESTAMP"),
    "load_readings": ("timestamp_utc TIMESTAMP, grid_load DOUBLE, residual_load DOUBLE, "
                      "pumped_storage_consumption DOUBLE, date STRING, area STRING, loaded_at TIMESTAMP"),
    "price_readings": ("timestamp_utc TIMESTAMP, price_eur_mwh DOUBLE, price_type STRING, date STRING, area STRING, "
                       "loaded_at TIMESTAMP"),
    "export_lines": "file_name STRING, line_no BIGINT, line STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``, read with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def generation(spark, folder):
    return read_table(spark, folder, "gen_readings")


def consumption(spark, folder):
    return read_table(spark, folder, "load_readings")


def prices(spark, folder):
    return read_table(spark, folder, "price_readings")


def catalog(spark, folder):
    return read_table(spark, folder, "series_catalog")


def chunk_index(spark, folder):
    return read_table(spark, folder, "chunk_index")


def chunk_payloads(spark, folder):
    return read_table(spark, folder, "chunk_payloads")


def export_lines(spark, folder):
    return read_table(spark, folder, "export_lines")


def generation_categories(catalog_df: DataFrame) -> DataFrame:
    """(energy_type, category) of the catalog's generation series.

    The catalog is a fixed list of series (16 rows), so it is always broadcast.
    """
    return F.broadcast(
        catalog_df.where(F.col("domain") == "generation")
        .select(F.col("series_name").alias("energy_type"), F.col("category"))
    )
