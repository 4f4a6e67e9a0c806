"""Wide generation frames: one row per area and slot with a column per generation type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.functions import clock
from gridlens.sources.tables import GENERATION_TYPES

WIDE_COLUMNS = ["area", "timestamp_utc", *GENERATION_TYPES]


def widen_generation(gen: DataFrame, fill: float = 0.0) -> DataFrame:
    """Latest delivery per (area, slot, type), pivoted to one column per catalog type.

    A type without a kept row, or whose kept value is NULL, reads ``fill``.
    Types outside the twelve catalog names are ignored.  The input is
    partitioned once on (area, slot); deduplication and the pivot reuse it.
    """
    g = gen.where(F.col("energy_type").isin(*GENERATION_TYPES)).select(
        "area", "timestamp_utc", "energy_type", "value_mwh", "loaded_at").repartition("area", "timestamp_utc")
    latest = g.groupBy("area", "timestamp_utc", "energy_type").agg(F.max_by("value_mwh", "loaded_at").alias("v"))
    return latest.groupBy("area", "timestamp_utc").agg(
        *[F.coalesce(F.max(F.when(F.col("energy_type") == t, F.col("v"))), F.lit(fill)).alias(t)
          for t in GENERATION_TYPES])


CSV_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss"


def series_csv_roundtrip(spark: SparkSession, wide: DataFrame, path: str) -> DataFrame:
    """Write the wide frame as comma-separated CSV with a header and read it back typed.

    The files carry two helper columns, ``timestamp`` (epoch milliseconds) and
    ``datetime`` (naive UTC wall time).  On reading, ``datetime`` becomes the UTC
    instant ``timestamp_utc`` and the helpers are dropped.
    """
    out = wide.select(
        "area", F.unix_millis("timestamp_utc").alias("timestamp"), *GENERATION_TYPES,
        clock.utc_wall(F.col("timestamp_utc")).alias("datetime"))
    (out.write.mode("overwrite").option("header", True).option("sep", ",")
     .option("timestampNTZFormat", CSV_NTZ_FORMAT).csv(path))
    schema = ("area STRING, timestamp BIGINT, " + ", ".join(f"{t} DOUBLE" for t in GENERATION_TYPES)
              + ", datetime TIMESTAMP_NTZ")
    back = (spark.read.schema(schema).option("header", True).option("sep", ",")
            .option("timestampNTZFormat", CSV_NTZ_FORMAT).option("enforceSchema", False).csv(path))
    utc = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("datetime")).cast("timestamp")
    return back.select("area", utc.alias("timestamp_utc"), *GENERATION_TYPES)
