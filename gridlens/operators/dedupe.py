"""Latest-delivery deduplication of restated readings.

Readings are restated by later loads.  Per key the row with the greatest
``loaded_at`` wins; the data guarantees that rows tied there are copies, so
taking each column with ``max_by`` is exact.  ``max_by`` on primitive columns
runs as a hash aggregate with map-side partial aggregation, so exact repeats
collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, all columns kept."""
    others = [c for c in df.columns if c not in keys and c != order]
    aggs = [F.max_by(c, order).alias(c) for c in others] + [F.max(order).alias(order)]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


GEN_KEY = ["area", "timestamp_utc", "energy_type"]
SLOT_KEY = ["area", "timestamp_utc"]


def dedupe_readings(gen: DataFrame) -> DataFrame:
    """Raw generation reduced to one row per (area, timestamp_utc, energy_type), latest delivery kept."""
    return latest_per_key(gen, GEN_KEY).select(
        "timestamp_utc", "energy_type", "value_mwh", "category", "date", "area", "loaded_at"
    )
