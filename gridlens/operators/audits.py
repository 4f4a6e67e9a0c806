"""Delivery audits: late rows, restated values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions import clock
from gridlens.functions.numeric import count_when
from gridlens.settings import DEFAULT, Settings


def late_arrival_report(tables: dict[str, DataFrame], lag_hours: int = 48, settings: Settings = DEFAULT) -> DataFrame:
    """Rows delivered more than ``lag_hours`` after the end of their local day.

    A high-water-mark refresh that only looks at new slots misses such rows.
    One row per (table, area, date) with at least one late row.
    """
    out = None
    for name, df in tables.items():
        day = F.to_date(clock.wall_time(F.col("timestamp_utc"), settings.zone))
        day_end = clock.instant_of_wall(F.date_add(day, 1).cast("timestamp_ntz"), settings.zone)
        delay = F.unix_micros("loaded_at") - F.unix_micros(day_end)
        agg = df.select("area", "date", delay.alias("_delay")).groupBy("area", "date").agg(
            count_when(F.col("_delay") > lag_hours * 3_600_000_000).alias("late_rows"),
            F.count(F.lit(1)).cast("bigint").alias("total_rows"),
            F.floor(F.max("_delay") / 3_600_000_000).cast("bigint").alias("max_delay_hours"),
        ).where(F.col("late_rows") > 0).select(F.lit(name).alias("table_name"), "*")
        out = agg if out is None else out.unionByName(agg)
    return out


def restatement_audit(gen: DataFrame) -> DataFrame:
    """Generation keys delivered with more than one distinct value (NULL counts as a value)."""
    v = F.col("value_mwh")
    key = ["area", "timestamp_utc", "energy_type"]
    # One shuffle by key and one sort, which can spill, serve all steps: equal values come after each other,
    # and values in structs are aggregated in sorted order instead of in hash tables.
    held = F.struct(v.alias("value"))
    other = ~held.eqNullSafe(F.lag(held).over(Window.partitionBy(*key).orderBy(v)))
    rows = gen.select(*key, "value_mwh", "loaded_at").repartition(*key).withColumn("other", other)
    agg = rows.groupBy(*key).agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_if("other").cast("bigint").alias("distinct_values"),
        F.min_by(held, "loaded_at").getField("value").alias("first_value"),
        F.max_by(held, "loaded_at").getField("value").alias("latest_value"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
    )
    return agg.where(F.col("distinct_values") > 1).select(
        "area", "timestamp_utc", "energy_type", "deliveries", "distinct_values", "first_value", "latest_value",
        "first_loaded_at", "latest_loaded_at", (F.col("latest_value") - F.col("first_value")).alias("change"))
