"""Comparing three made-up deliveries of a series with figures worked out by hand."""

import datetime as dt

from gridlens.operators.reconciliation import reconcile_sources, warehouse_values
from gridlens.streaming import hourly

NEW_YEAR = dt.datetime(2024, 1, 1)


def values(spark, *rows):
    """(slot, value, version) of one series; slots before 0 lie in December."""
    return spark.createDataFrame([("Z1", "lignite", NEW_YEAR + dt.timedelta(minutes=15 * slot), value, version) for slot, value, version in rows],
                                 "area string, series_name string, timestamp_utc timestamp, value double, version int")


def test_gaps_and_conflicts(spark):
    sources = {
        "chunk": values(spark, (-1, 1.0, 1), (0, 5.0, 1), (1, 6.0, 1), (2, 7.0, 1), (4, 9.0, 1)),
        # Slot 0 differs by rounding only; slot 1 was restated and now agrees; slot 2 was taken back.
        "export": values(spark, (0, 5.004, 1), (1, 8.0, 1), (1, 6.0, 2), (2, 7.0, 1), (2, None, 2), (3, None, 1)),
        "warehouse": values(spark, (0, 5.0, 1), (0, 5.0, 1), (1, 6.5, 1), (4, 4.0, 1)),
    }
    found = sorted(map(tuple, reconcile_sources(sources).collect()), key=lambda r: r[2])
    assert found == [("Z1", "lignite", dt.date(2023, 12, 1), 1, 1, 0, 0, 0, 0, None),
                     ("Z1", "lignite", dt.date(2024, 1, 1), 4, 4, 2, 3, 2, 2, 5.0)]


def test_warehouse_tables_become_one(spark):
    load = spark.createDataFrame([(NEW_YEAR, 8.0, None, 3.0, "", "Z1", NEW_YEAR)], hourly.LOAD_SCHEMA)
    gen = spark.createDataFrame([(NEW_YEAR, "lignite", 1.0, "fossil", "", "Z1", NEW_YEAR)], hourly.GEN_SCHEMA)
    price = spark.createDataFrame([(NEW_YEAR, -2.0, "day_ahead", "", "Z1", NEW_YEAR)], hourly.PRICE_SCHEMA)
    found = warehouse_values(gen, load, price, ["grid_load", "residual_load"], "day_ahead").collect()
    assert {(r.series_name, r.value) for r in found} == {("lignite", 1.0), ("grid_load", 8.0), ("residual_load", None), ("day_ahead", -2.0)}
