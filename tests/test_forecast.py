"""The residual load forecast on a made-up area whose load follows the week and whose wind follows the day before."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from gridlens.operators import forecast
from gridlens.streaming import hourly

START, DAYS = dt.datetime(2023, 1, 1, 23), 200


def readings(area, days, seed):
    rng, wind, rows = random.Random(seed), 30.0, []
    for h in range(24 * days):
        t = START + dt.timedelta(hours=h)
        wind = 30 + 0.97 * (wind - 30) + rng.gauss(0, 3)
        grid = 60 + 15 * math.sin(2 * math.pi * t.hour / 24) - 12 * (t.weekday() >= 5)
        rows.append((t, grid, grid - wind, None, "", area, t + dt.timedelta(days=1)))
    return rows


@pytest.fixture(scope="module")
def load(spark):
    rows = readings("Z1", DAYS, 1) + readings("Z2", DAYS, 2)[:24 * 30] + readings("Z3", DAYS, 3)[-48:]
    # A restated slot, one without a grid load, and a day that was never delivered.
    rows += [(START, None, 5.0, None, "", "Z1", START + dt.timedelta(days=9)), (START + dt.timedelta(minutes=15), None, 5.0, None, "", "Z1", START)]
    return spark.createDataFrame([r for r in rows if r[0].date() != dt.date(2023, 7, 1)], hourly.LOAD_SCHEMA)


def test_forecast_beats_the_day_before(spark, load):
    hours = forecast.residual_hours(load).cache()
    cutoff = forecast.default_cutoff(hours)
    dates = sorted({r.date for r in hours.collect()})
    assert cutoff == dates[len(dates) * 4 // 5] and hours.where(F.col("hour") == START).where("area = 'Z1'").count() == 0
    found = forecast.forecast_residual_load(hours, cutoff).cache()
    assert found.count() == hours.where(F.col("date") >= cutoff).count()
    # Nothing is known of the third area before its first day.
    assert [r.area for r in found.where("predicted is null").collect()] == ["Z3"] * 24
    error = {r.area: r for r in forecast.forecast_errors(found).collect()}
    assert error["Z1"].predicted_error < 0.9 * error["Z1"].baseline_error


def test_later_slots_do_not_change_a_forecast(spark, load):
    hours = forecast.residual_hours(load)
    cutoff = forecast.default_cutoff(hours)
    asked = dt.datetime(2023, 7, 10, 12)
    changed = load.withColumn("residual_load", F.when(F.col("timestamp_utc") >= asked - dt.timedelta(hours=12), -999.0).otherwise(F.col("residual_load")))
    values = [{(r.area, r.hour): r.predicted for r in forecast.forecast_residual_load(forecast.residual_hours(x), cutoff).where(F.col("hour") <= asked).collect()}
              for x in (load, changed)]
    assert values[0] == pytest.approx(values[1]) and ("Z1", asked) in values[0]
    nothing = forecast.residual_hours(load.limit(0))
    assert forecast.default_cutoff(nothing) is None and forecast.forecast_residual_load(nothing, cutoff).count() == 0
