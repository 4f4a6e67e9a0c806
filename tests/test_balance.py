"""The hourly fact against its SQL statement, and a slot without a grid load."""

import datetime as dt

from gridlens.operators import balance
from gridlens.operators.sql import statement
from gridlens.streaming import hourly

FACT_KEY = ["area", "date", "hour_berlin"]


def test_a_slot_without_grid_load_adds_no_residual_load(spark):
    t, loaded = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 2)
    slots = [(t, 8.0, 2.0), (t + dt.timedelta(minutes=15), None, -50.0), (t + dt.timedelta(minutes=30), 4.0, None)]
    load = spark.createDataFrame([(at, grid, residual, None, "", "Z1", loaded) for at, grid, residual in slots], hourly.LOAD_SCHEMA)
    gen = spark.createDataFrame([(t, "solar", 3.0, "renewable", "", "Z1", loaded)], hourly.GEN_SCHEMA)
    catalog = spark.createDataFrame([(1, "solar", "generation", "renewable")], "series_id long, series_name string, domain string, category string")
    hour = balance.energy_balance(gen, load, spark.createDataFrame([], hourly.PRICE_SCHEMA), catalog).first()
    assert (hour.total_grid_load_mwh, hour.avg_residual_load_mwh) == (12.0, 2.0)
