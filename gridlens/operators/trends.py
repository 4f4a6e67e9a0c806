"""Streaks, area rankings, approximate distributions and a price model over the hourly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions import clock
from gridlens.functions.numeric import count_when
from gridlens.settings import DEFAULT, Settings


def _hour_start(settings: Settings):
    """UTC start of a local (date, hour_berlin) row; the merged autumn hour starts at its first instant."""
    wall = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour_berlin").cast("int"))
    return clock.instant_of_wall(wall, settings.zone)


def green_streaks(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Runs of consecutive green local hours (negative mean residual load) per area.

    The ordering window is partitioned by area over hourly rows, at most 25 rows
    per day of data for one area.
    """
    g = fact.where(F.col("avg_residual_load_mwh") < 0).select(
        "area", "date", "hour_berlin", "avg_residual_load_mwh", "balance_gap_mwh",
        _hour_start(settings).alias("_start"))
    w = Window.partitionBy("area").orderBy("_start")
    prev = F.lag("_start").over(w)
    new = (prev.isNull() | (F.unix_seconds("_start") - F.unix_seconds(prev) != 3600)).cast("int")
    g = g.withColumn("_new", new).withColumn(
        "_streak", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    agg = g.groupBy("area", "_streak").agg(
        F.min_by("date", "_start").alias("start_date"), F.min_by("hour_berlin", "_start").alias("start_hour"),
        F.max_by("date", "_start").alias("end_date"), F.max_by("hour_berlin", "_start").alias("end_hour"),
        F.count(F.lit(1)).cast("bigint").alias("hours"),
        F.min("avg_residual_load_mwh").alias("min_residual"),
        F.sum("balance_gap_mwh").alias("total_gap_mwh"),
    )
    return agg.select("area", "start_date", "start_hour", "end_date", "end_hour", "hours", "min_residual",
                      "total_gap_mwh")


def area_green_ranking(fact: DataFrame) -> DataFrame:
    """Areas ranked by share of green hours within each local month."""
    agg = fact.groupBy(F.year("date").cast("bigint").alias("year"), F.month("date").cast("bigint").alias("month"),
                       "area").agg(
        F.count(F.lit(1)).cast("bigint").alias("hours"),
        count_when(F.col("avg_residual_load_mwh") < 0).alias("green_hours"),
        F.avg("avg_price_eur_mwh").alias("avg_price"),
    ).withColumn("green_pct", F.lit(100.0) * F.col("green_hours") / F.col("hours"))
    month = Window.partitionBy("year", "month")
    return agg.select(
        "year", "month", "area", "hours", "green_hours", "green_pct", "avg_price",
        F.row_number().over(month.orderBy(F.col("green_pct").desc(), F.col("area").asc()))
        .cast("bigint").alias("area_rank"),
        F.count(F.lit(1)).over(month).cast("bigint").alias("areas_in_month"),
    )


PRICE_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def latest_slot_values(df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Latest delivery per (area, timestamp_utc) of the given value columns."""
    return df.groupBy("area", "timestamp_utc").agg(
        *[F.max_by(c, "loaded_at").alias(c) for c in value_cols])


def approx_price_quantiles(prices: DataFrame, settings: Settings = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate monthly price percentiles per area (rank error at most n / accuracy).

    ``percentile_approx`` keeps a mergeable sketch per group, so memory does not
    grow with the number of prices.
    """
    p = latest_slot_values(prices, ["price_eur_mwh"]).where(F.col("price_eur_mwh").isNotNull())
    d = F.to_date(clock.wall_time(F.col("timestamp_utc"), settings.zone))
    agg = p.groupBy("area", F.year(d).cast("bigint").alias("year"), F.month(d).cast("bigint").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("price_eur_mwh", PRICE_QUANTILES, accuracy).alias("_q"),
        F.avg("price_eur_mwh").alias("mean_price"),
    )
    names = ["p05", "p25", "p50", "p75", "p95"]
    return agg.select("area", "year", "month", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
                      "mean_price")


def approx_residual_duration(load: DataFrame, settings: Settings = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of quarter-hour residual load per area and local hour of day."""
    r = latest_slot_values(load, ["residual_load"]).where(F.col("residual_load").isNotNull())
    hour = clock.local_hour(F.col("timestamp_utc"), settings.zone)
    agg = r.groupBy("area", hour.alias("hour_berlin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("residual_load", [i / 10 for i in range(1, 10)], accuracy).alias("_q"),
        (count_when(F.col("residual_load") < 0) / F.count(F.lit(1))).alias("negative_share"),
    )
    return agg.select("area", "hour_berlin", "n", F.posexplode("_q").alias("_i", "value"), "negative_share").select(
        "area", "hour_berlin", (F.col("_i") + 1).cast("bigint").alias("decile"), "n", "value", "negative_share")


def price_model_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("avg_price_eur_mwh").isNotNull() & F.col("avg_residual_load_mwh").isNotNull()).select(
        "area", "date", "hour_berlin", F.col("avg_residual_load_mwh").alias("x"),
        F.col("avg_price_eur_mwh").alias("y"))


def split_date(rows: DataFrame, fraction: float = 0.8) -> DataFrame:
    """One-row frame with the cutoff: the distinct date at ``fraction`` of the sorted distinct dates.

    Distinct dates are bounded by the calendar span (one per day), so the
    numbering window runs over a few thousand rows at most.
    """
    dates = rows.select("date").distinct()
    numbered = dates.select("date", F.row_number().over(Window.orderBy("date")).alias("_i"),
                            F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    return numbered.where(F.col("_i") == F.floor(F.col("_n") * fraction) + 1).select(F.col("date").alias("cutoff"))


def fit_price_model(train: DataFrame) -> DataFrame:
    """Least-squares line of price on residual load per (area, hour_berlin), in closed form.

    Each group's slope and intercept come from sums the aggregation merges
    partially; a group whose residual load never varies gets slope 0.  The
    baseline is the group's mean training price.
    """
    agg = train.groupBy("area", "hour_berlin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"))
    slope = F.coalesce(F.try_divide(F.col("cxy"), F.col("vx")), F.lit(0.0))
    return agg.select("area", "hour_berlin", "n", slope.alias("slope"),
                      (F.col("my") - slope * F.col("mx")).alias("intercept"), F.col("my").alias("baseline"))


def price_from_residual_load(fact: DataFrame, cutoff=None) -> DataFrame:
    """Held-out hourly price predictions from residual load, with the naive baseline.

    Dates before the cutoff train the model, later dates are predicted; the split
    is by date, never by random row.
    """
    return train_price_model(fact, cutoff)[0]


def train_price_model(fact: DataFrame, cutoff=None) -> tuple[DataFrame, DataFrame]:
    """(held-out predictions, fitted parameters per area and hour) of the residual-load price model."""
    from gridlens.session import shared_dir

    shared_dir(fact.sparkSession)
    # Hourly rows are used three times (cutoff, training, testing): checkpoint them
    # once to the shared folder so the fact is computed once and lineage stays short.
    rows = price_model_rows(fact).checkpoint()
    if cutoff is None:
        cutoff = split_date(rows).first()[0]
    cut = F.lit(cutoff).cast("date")
    train = rows.where(F.col("date") < cut)
    test = rows.where(F.col("date") >= cut)
    model = fit_price_model(train)
    overall = train.groupBy("area").agg(F.avg("y").alias("_area_mean"))
    out = test.join(model, ["area", "hour_berlin"], "left").join(overall, "area", "left")
    fallback = F.coalesce(F.col("baseline"), F.col("_area_mean"))
    predictions = out.select(
        "area", "date", "hour_berlin", F.col("y").alias("actual"),
        F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), fallback).alias("predicted"),
        fallback.alias("baseline"))
    return predictions, model.withColumn("cutoff", cut)


def price_model_error(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the baseline over the held-out rows."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"))
