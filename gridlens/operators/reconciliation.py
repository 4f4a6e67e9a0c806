"""Comparing what several deliveries of the same series say, slot by slot.

The deliveries are put below each other with a tag and aggregated by slot once, so a
slot that one of them lacks needs no outer join, and nothing is read twice.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, functions as F

from gridlens.functions import clock
from gridlens.functions.numeric import count_when

#: Differences up to half a cent, or half a unit of the last published decimal, are rounding.
TOLERANCE = 0.005
VALUE_KEY = ["area", "series_name", "timestamp_utc"]


def warehouse_values(gen: DataFrame, load: DataFrame, prices: DataFrame, consumption_series: list[str], price_series: str) -> DataFrame:
    """The three raw tables as one: area, series_name, timestamp_utc, value and loaded_at, restatements included."""
    series = F.array(*[F.struct(F.lit(s).alias("series_name"), F.col(s).alias("value")) for s in consumption_series])
    parts = [gen.select("area", F.col("energy_type").alias("series_name"), "timestamp_utc", F.col("value_mwh").alias("value"), "loaded_at"),
             load.select("area", "timestamp_utc", "loaded_at", F.inline(series)),
             prices.select("area", F.lit(price_series).alias("series_name"), "timestamp_utc", F.col("price_eur_mwh").alias("value"), "loaded_at")]
    return reduce(DataFrame.unionByName, parts)


def reconcile_sources(sources: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Gaps and conflicts between ``sources`` for each area, series and UTC month.

    Each source has ``VALUE_KEY``, ``value`` and ``version``; of several versions of a
    slot the latest counts, and if that is null the source has no value there.
    ``slots`` counts those with a value in any source, ``<source>_slots`` those in one,
    ``complete_slots`` those in all, and ``conflicts`` those where two differ by more
    than ``tolerance``.
    """
    tagged = [df.select(*VALUE_KEY, "value", "version", F.lit(name).alias("source")) for name, df in sources.items()]
    latest = lambda name: F.max_by("value", F.when(F.col("source") == name, F.struct("version", "value"))).alias(name)
    # Dealt by slot first: a source hardly repeats one, so aggregating before the shuffle would sort each source once more.
    slots = reduce(DataFrame.union, tagged).repartition(*VALUE_KEY).groupBy(*VALUE_KEY).agg(*[latest(name) for name in sources])
    known = {name: F.col(name).isNotNull() for name in sources}
    apart = F.greatest(*[F.abs(F.col(a) - F.col(b)) for a, b in combinations(sources, 2)])
    month = F.trunc(F.to_date(clock.utc_wall(F.col("timestamp_utc"))), "month").alias("month")
    slots = slots.where(reduce(lambda a, b: a | b, known.values())).select("area", "series_name", month, *sources, apart.alias("apart"))
    return slots.groupBy("area", "series_name", "month").agg(
        F.count("*").alias("slots"), *[F.count(name).alias(f"{name}_slots") for name in sources],
        count_when(reduce(lambda a, b: a & b, known.values())).alias("complete_slots"),
        count_when(F.col("apart") > tolerance).alias("conflicts"), F.max("apart").alias("max_difference"))
