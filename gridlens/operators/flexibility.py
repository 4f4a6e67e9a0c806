"""What moving supply or demand in time is worth: market values, cheap windows, negative-price runs and ramps.

Windows over an area's hours hold one row per hour; those over prices, one day of an area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions import clock
from gridlens.functions.numeric import ratio
from gridlens.operators.trends import latest_slot_values
from gridlens.settings import DEFAULT, Settings


def capture_prices(mix: DataFrame, prices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per area, local month and type, the price its generation earned against the plain mean price.

    ``mix`` is the slot-level energy mix; slots without a price are left out.
    """
    price, generation = F.col("price_eur_mwh"), F.col("generation_mwh")
    earned = mix.where(price.isNotNull()).groupBy(
        "area", F.trunc("berlin_date", "month").alias("month"), "energy_type").agg(
        F.sum(generation).alias("generation_mwh"), F.sum("generation_revenue_eur").alias("revenue_eur"),
        F.sum(F.when(price < 0, generation).otherwise(0.0)).alias("at_negative"))
    month = F.trunc(clock.local_date(F.col("timestamp_utc"), settings.zone), "month")
    base = latest_slot_values(prices, ["price_eur_mwh"]).groupBy("area", month.alias("month")).agg(F.avg(price).alias("base_price"))
    capture = ratio(F.col("revenue_eur"), generation)
    return earned.join(base, ["area", "month"], "left").select(
        "area", "month", "energy_type", "generation_mwh", "revenue_eur", capture.alias("capture_price"), "base_price",
        ratio(capture, F.col("base_price")).alias("capture_rate"),
        ratio(F.col("at_negative"), generation).alias("negative_price_share"))


def cheapest_price_windows(prices: DataFrame, hours: int = 4, settings: Settings = DEFAULT) -> DataFrame:
    """Per area and local date, the unbroken stretch of ``hours`` with the lowest prices; the earliest on ties."""
    slots, step = hours * 60 // settings.slot_minutes, settings.slot_minutes * 60
    p = latest_slot_values(prices, ["price_eur_mwh"]).where("price_eur_mwh is not null").withColumn(
        "date", clock.local_date(F.col("timestamp_utc"), settings.zone))
    ahead = Window.partitionBy("area", "date").orderBy("timestamp_utc").rowsBetween(0, slots - 1)
    length = F.unix_seconds(F.max("timestamp_utc").over(ahead)) - F.unix_seconds("timestamp_utc")
    whole = (F.count("*").over(ahead) == slots) & (length == (slots - 1) * step)
    found = p.select("area", "date", "price_eur_mwh", F.when(whole, F.struct(
        F.round(F.sum("price_eur_mwh").over(ahead), 2).alias("total"), F.col("timestamp_utc").alias("start"),
        F.avg("price_eur_mwh").over(ahead).alias("price"))).alias("window"))
    best = found.groupBy("area", "date").agg(F.min("window").alias("best"), F.avg("price_eur_mwh").alias("day_price"))
    return best.where("best is not null").select(
        "area", "date", F.col("best.start").alias("window_start"), F.col("best.price").alias("window_price"), "day_price")


def negative_price_streaks(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Runs of local hours with a negative mean price, each beginning when the one before it ends.

    The repeated autumn hour is one row of two hours, and no hour is missing in spring.
    """
    wall = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour_berlin").cast("int"))
    rows = fact.where("avg_price_eur_mwh < 0").select(
        "area", "date", "hour_berlin", "avg_price_eur_mwh", "is_surplus",
        clock.instant_of_wall(wall, settings.zone).alias("start"),
        clock.instant_of_wall(wall + F.make_dt_interval(hours=F.lit(1)), settings.zone).alias("end"))
    order = Window.partitionBy("area").orderBy("start")
    rows = rows.withColumn("fresh", (~F.col("start").eqNullSafe(F.lag("end").over(order))).cast("int"))
    return rows.withColumn("streak", F.sum("fresh").over(order)).groupBy("area", "streak").agg(
        F.min_by("date", "start").alias("start_date"), F.min_by("hour_berlin", "start").alias("start_hour"),
        F.max_by("date", "start").alias("end_date"), F.max_by("hour_berlin", "start").alias("end_hour"),
        F.count("*").alias("hours"), F.min("avg_price_eur_mwh").alias("min_price"), F.avg("avg_price_eur_mwh").alias("mean_price"),
        F.avg(F.when(F.col("is_surplus") == 1, 1.0).otherwise(0.0)).alias("surplus_share")).drop("streak")


def residual_load_ramps(load: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Changes of residual load from one hour to the next, per area and season.

    ``fade_share`` is the part of the upward ramps that falling wind and solar output explains.
    """
    slots = latest_slot_values(load, ["grid_load", "residual_load"]).where("grid_load is not null and residual_load is not null")
    hours = slots.groupBy("area", F.date_trunc("hour", "timestamp_utc").alias("hour")).agg(
        F.avg("residual_load").alias("residual"), F.avg(F.col("grid_load") - F.col("residual_load")).alias("green"))
    order = Window.partitionBy("area").orderBy("hour")
    before = F.lag(F.struct("hour", "residual", "green")).over(order)
    month = F.month(clock.wall_time(F.col("hour"), settings.zone))
    season = F.element_at(F.array(*map(F.lit, ("winter", "spring", "summer", "autumn"))), (F.floor(month % 12 / 3) + 1).cast("int"))
    ramps = hours.withColumn("before", before).where(F.unix_seconds("hour") - F.unix_seconds("before.hour") == 3600).select(
        "area", season.alias("season"), "hour", (F.col("residual") - F.col("before.residual")).alias("ramp"),
        (F.col("before.green") - F.col("green")).alias("fade"))
    up = F.col("ramp") > 0
    return ramps.groupBy("area", "season").agg(
        F.count("*").alias("ramps"), F.avg(F.abs("ramp")).alias("mean_abs_ramp"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY abs(ramp))").alias("p95_abs_ramp"),
        F.max("ramp").alias("max_up_ramp"), F.max_by("hour", F.struct("ramp", -F.unix_seconds("hour"))).alias("max_up_hour"),
        F.min("ramp").alias("max_down_ramp"), F.min_by("hour", F.struct("ramp", "hour")).alias("max_down_hour"),
        (F.sum(F.when(up, F.col("fade"))) / F.sum(F.when(up, F.col("ramp")))).alias("fade_share"))
