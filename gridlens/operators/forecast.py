"""Forecast of hourly residual load half a day ahead, so that flexible loads can move into green hours.

Each area has a linear model of its own, fitted by least squares on the hours before a
cutoff date.  It knows the calendar and what the market did up to twelve hours before
the hour begins.  The sums that least squares needs are added up in every task first,
so an area's hours never have to come together.  Lags are taken by window over the
hours of an area, which the calendar bounds (8,760 a year).
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlens.functions import clock
from gridlens.session import ship_code
from gridlens.settings import DEFAULT, Settings

#: Hours between the end of the last hour known and the beginning of the one forecast.
HORIZON = 12


def residual_hours(load: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Mean residual load and mean wind and solar output of each area and UTC hour, from the latest deliveries.

    Slots without a grid load or a residual load are left out.  ``at`` numbers the hours and ``date`` is local.
    """
    slots = load.groupBy("area", "timestamp_utc").agg(F.max_by(F.struct("grid_load", "residual_load"), "loaded_at").alias("latest"))
    slots = slots.select("area", "timestamp_utc", "latest.*").where("grid_load is not null and residual_load is not null")
    at = F.floor(F.unix_seconds("timestamp_utc") / 3600).alias("at")
    hours = slots.groupBy("area", at).agg(F.avg("residual_load").alias("actual"), F.avg(F.col("grid_load") - F.col("residual_load")).alias("green"))
    hour = F.timestamp_seconds(F.col("at") * 3600)
    return hours.select("area", "at", hour.alias("hour"), clock.local_date(hour, settings.zone).alias("date"), "actual", "green")


def _features(settings: Settings) -> list[Column]:
    """What the model knows about an hour; numbers that are missing are null."""
    hours = Window.partitionBy("area").orderBy("at")
    last = HORIZON + 1
    ago = lambda name, first, to=None: F.avg(name).over(hours.rangeBetween(-(to or first), -first))
    load = F.col("actual") + F.col("green")
    wall = clock.wall_time(F.col("hour"), settings.zone)
    waves = [wave(F.hour(wall) * F.lit(2 * math.pi * k / 24)) for k in (1, 2, 3) for wave in (F.sin, F.cos)]
    return [F.lit(1.0), ago("actual", last), ago("actual", 24), ago("actual", 48), ago("actual", 168), ago("actual", last, last + 23),
            ago("actual", last, last + 167), ago("green", last), ago("green", 24), ago("green", last, last + 23), ago(load, 168),
            (F.dayofweek(wall) == 1).cast("double"), (F.dayofweek(wall) == 7).cast("double"), *waves]


def _moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of the features, and of features and outcome, for each area of a task."""
    sums = {}
    for batch in batches:
        x = np.stack(batch["features"].to_numpy(zero_copy_only=False))
        rows, areas = np.column_stack([x, batch["actual"]]), np.array(batch["area"].to_pylist(), object)
        for area in dict.fromkeys(areas):
            own = rows[areas == area]
            sums[area] = sums.get(area, 0) + own.T @ own
    for area, s in sums.items():
        yield pa.RecordBatch.from_pydict({"area": [area] * s.size, "place": pa.array(range(s.size), pa.int32()), "total": s.ravel()})


def _weights(totals: pa.Array) -> pa.Array:
    """Least-squares weights from the sums of an area."""
    out = []
    for total in totals:
        s = np.array(total.as_py())
        s = s.reshape(math.isqrt(len(s)), -1)
        # Columns are brought to one scale; the small ridge keeps features that say the same from cancelling out.
        scale = 1 / np.sqrt(np.maximum(np.diag(s)[:-1], 1e-12))
        left = s[:-1, :-1] * np.outer(scale, scale) + 1e-6 * np.eye(len(scale))
        out.append(np.linalg.solve(left, s[:-1, -1] * scale) * scale)
    return pa.array(out, pa.list_(pa.float64()))


def default_cutoff(hours: DataFrame, share: float = 0.8) -> dt.date | None:
    """The date that has ``share`` of all dates before it."""
    dates = sorted(row["date"] for row in hours.select("date").distinct().collect())
    return dates[int(len(dates) * share)] if dates else None


def forecast_residual_load(hours: DataFrame, cutoff: dt.date, settings: Settings = DEFAULT) -> DataFrame:
    """Forecasts for the hours of ``residual_hours`` from ``cutoff`` on, by models fitted on those before.

    ``baseline`` is the residual load of a day earlier.  Features that are missing count
    as the area's mean before the cutoff; an area without hours before it gets the
    baseline as its forecast.
    """
    ship_code(hours.sparkSession)
    day = Window.partitionBy("area").orderBy("at").rangeBetween(-24, -24)
    known = hours.select("area", "at", "hour", "date", "actual", F.max("actual").over(day).alias("baseline"), F.array(*_features(settings)).alias("features"))
    before = F.col("date") < F.lit(cutoff)
    size = len(_features(settings))
    means = known.where(before).groupBy("area").agg(F.array(*[F.coalesce(F.avg(F.col("features")[i]), F.lit(0.0)) for i in range(size)]).alias("means"))
    filled = known.join(means, "area", "left").withColumn("features", F.zip_with("features", "means", lambda x, mean: F.coalesce(x, mean))).checkpoint()
    sums = filled.where(before).select("area", "features", "actual").mapInArrow(_moments, "area string, place int, total double")
    sums = sums.groupBy("area", "place").agg(F.sum("total").alias("total")).groupBy("area").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "total"))), lambda x: x["total"]).alias("totals"))
    weights = sums.select("area", F.arrow_udf(_weights, "array<double>")("totals").alias("weights"))
    predicted = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    found = filled.where(~before).join(weights, "area", "left").withColumn("predicted", F.coalesce(predicted, "baseline"))
    return found.select("area", "hour", "actual", "predicted", "baseline", (F.col("predicted") < 0).alias("predicted_green"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean absolute error of forecast and baseline for each area, over the hours that have both."""
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
    return forecast.where("predicted is not null and baseline is not null").groupBy("area").agg(
        F.count("*").alias("hours"), error("predicted"), error("baseline"))
