"""Reports limited to a period of local dates (by default 2019-01-01 to 2025-12-31).

Per-area rankings run a window partitioned by area over daily rows, so each
window partition holds at most one row per day of the period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions.numeric import count_when, r2, ratio
from gridlens.session import shared_dir
from gridlens.settings import DEFAULT, Settings

def _gen():
    return F.col("total_generation_mwh")


def _load():
    return F.col("total_grid_load_mwh")


def _res():
    return F.col("avg_residual_load_mwh")


def _price():
    return F.col("avg_price_eur_mwh")


def _gap():
    return F.col("balance_gap_mwh")


def _ratio():
    return F.col("supply_ratio")


def _surplus():
    return F.col("is_surplus")


def _green():
    return F.col("avg_residual_load_mwh") < 0


def in_period(df: DataFrame, settings: Settings = DEFAULT, col: str = "date") -> DataFrame:
    return df.where(F.col(col).between(F.lit(settings.period_start), F.lit(settings.period_end)))


def _day_figures(fact: DataFrame) -> DataFrame:
    return fact.groupBy("area", "date").agg(
        count_when(_green()).alias("_green"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg(ratio(_gen() - _load(), _load())).alias("_share"),
        F.avg(_load()).alias("_load"),
        F.sum(_gen()).alias("_gen"),
        F.sum(_gap()).alias("_gap"),
        F.avg(_price()).alias("_price"),
    )


def top_greenest_days(fact: DataFrame, k: int = 10, settings: Settings = DEFAULT,
                      hours_divisor: float | None = None) -> DataFrame:
    """The k local dates per area with the most green hours in the period.

    ``hours_divisor=4`` reproduces the legacy report, which divided hourly
    counts by four as if they were quarter-hours (the count becomes a decimal).
    """
    days = _day_figures(in_period(fact, settings))
    hours = F.col("_green") if hours_divisor is None else F.col("_green") / F.lit(float(hours_divisor))
    w = Window.partitionBy("area").orderBy(F.col("_hours").desc(), F.col("date").asc())
    ranked = days.withColumn("_hours", hours).withColumn("green_rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("green_rank") <= k).select(
        "area", "green_rank", "date", F.year("date").cast("bigint").alias("year"),
        F.month("date").cast("bigint").alias("month"),
        F.date_format("date", "yyyy-MM-dd").alias("date_str"), F.date_format("date", "EEEE").alias("day_name"),
        F.col("_hours").alias("green_sufficient_hours"),
        r2(F.lit(100.0) * F.col("_green") / F.col("_rows")).alias("green_sufficient_pct"),
        r2(F.col("_share") * 100).alias("avg_renewable_share_pct"),
        r2(F.col("_load")).alias("avg_grid_load_mwh"),
        r2(F.col("_gen")).alias("total_generation_mwh"),
        r2(F.col("_gap")).alias("total_surplus_mwh"),
        r2(F.col("_price")).alias("avg_price_eur_mwh"),
    )


def greenest_day_detail(fact: DataFrame, gen_by_type: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Hour-by-type breakdown of each area's day with the highest share of green hours.

    ``gen_by_type`` is hourly generation per (area, date, hour_berlin, energy_type).
    The period's hourly rows are read three times, so they are checkpointed to
    the shared folder once.
    """
    shared_dir(fact.sparkSession)
    f = in_period(fact, settings).checkpoint()
    days = f.groupBy("area", "date").agg(
        count_when(_green()).alias("day_green_hours"), F.count(F.lit(1)).alias("_rows"),
        F.sum(_gen()).alias("_gen"), F.sum(_gap()).alias("_gap"),
    ).withColumn("_pct", F.lit(100.0) * F.col("day_green_hours") / F.col("_rows"))
    w = Window.partitionBy("area").orderBy(F.col("_pct").desc(), F.col("date").asc())
    best = days.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    hours = f.join(best.select("area", "date"), ["area", "date"], "left_semi")
    types = gen_by_type.join(best.select("area", "date"), ["area", "date"], "left_semi")
    rows = hours.join(types, ["area", "date", "hour_berlin"], "left").join(best, ["area", "date"])
    return rows.select(
        "area", "date", F.date_format("date", "yyyy-MM-dd").alias("date_str"),
        F.col("hour_berlin").alias("hour"), F.lpad(F.col("hour_berlin").cast("string"), 2, "0").alias("hour_str"),
        "energy_type", r2(F.coalesce(F.col("generation_mwh"), F.lit(0.0))).alias("generation_mwh"),
        r2(_load()).alias("grid_load_mwh"), r2(_gap()).alias("surplus_mwh"),
        F.when(_green(), "Green").otherwise("Non-Green").alias("green_flag"),
        F.col("day_green_hours").cast("bigint").alias("day_green_hours"),
        r2(F.col("_pct")).alias("day_green_pct"),
        r2(F.col("_gen")).alias("day_total_generation"), r2(F.col("_gap")).alias("day_total_surplus"),
    )


def hourly_distribution(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per area and local hour of day: green frequency, mean loads and green versus other prices."""
    agg = in_period(fact, settings).groupBy("area", F.col("hour_berlin").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_intervals"),
        count_when(_green()).alias("green_sufficient_intervals"),
        r2(F.avg(_res())).alias("avg_residual_load_mwh"),
        r2(F.avg(_load())).alias("avg_grid_load_mwh"),
        r2(F.avg(_gen())).alias("avg_generation_mwh"),
        r2(F.avg(F.when(_green(), _price()))).alias("avg_price_green"),
        r2(F.avg(F.when(_res() >= 0, _price()))).alias("avg_price_non_green"),
    )
    # The fact has one row per date and hour, so hours count days.
    agg = agg.withColumn("green_days", F.col("green_sufficient_intervals")).withColumn("total_days", F.col("total_intervals"))
    t, g = F.col("total_intervals"), F.col("green_sufficient_intervals")
    return agg.select(
        "area", "hour", F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour_str"),
        "total_intervals", "green_sufficient_intervals", (t - g).cast("bigint").alias("non_green_intervals"),
        r2(F.lit(100.0) * g / t).alias("green_sufficient_pct"),
        "avg_residual_load_mwh", "avg_grid_load_mwh", "avg_generation_mwh",
        "avg_price_green", "avg_price_non_green",
        r2(F.col("avg_price_non_green") - F.col("avg_price_green")).alias("price_diff_non_green_vs_green"),
        "green_days", "total_days",
        r2(F.lit(100.0) * F.col("green_days") / F.col("total_days")).alias("green_days_pct"),
    )


def monthly_surplus_distribution(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per area and calendar month: surplus hours, surplus versus other prices, days with surplus."""
    surplus = _surplus() == 1
    agg = in_period(fact, settings).groupBy(
        "area", F.year("date").cast("bigint").alias("year"), F.month("date").cast("bigint").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_intervals"),
        count_when(surplus).alias("surplus_intervals"),
        r2(F.avg(F.when(surplus, _price()))).alias("avg_price_surplus"),
        r2(F.avg(F.when(_surplus() == 0, _price()))).alias("avg_price_non_surplus"),
        F.count_distinct(F.when(surplus, F.col("date"))).cast("bigint").alias("surplus_days"),
        F.count_distinct("date").cast("bigint").alias("total_days"),
    )
    t, s = F.col("total_intervals"), F.col("surplus_intervals")
    first = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1))
    return agg.select(
        "area", "year", "month", F.date_format(first, "MMMM").alias("month_name"),
        F.date_format(first, "yyyy-MM").alias("year_month"),
        "total_intervals", "surplus_intervals", (t - s).cast("bigint").alias("non_surplus_intervals"),
        r2(F.lit(100.0) * s / t).alias("surplus_pct"), "avg_price_surplus", "avg_price_non_surplus",
        r2(F.col("avg_price_surplus") - F.col("avg_price_non_surplus")).alias("price_diff_surplus_vs_non"),
        "surplus_days", "total_days",
        r2(F.lit(100.0) * F.col("surplus_days") / F.col("total_days")).alias("surplus_days_pct"),
    )


def price_distribution(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Hourly price scatter rows with load, generation, gap, residual and surplus/green labels."""
    return in_period(fact, settings).where(_price().isNotNull()).select(
        "area", "date", F.date_format("date", "yyyy-MM-dd").alias("date_str"),
        F.year("date").cast("bigint").alias("year"), F.month("date").cast("bigint").alias("month"),
        F.col("hour_berlin").alias("hour"), _price().alias("price_eur_mwh"), _load().alias("grid_load_mwh"),
        _gen().alias("generation_mwh"), _gap().alias("surplus_mwh"), "is_surplus",
        F.when(_surplus() == 1, "Surplus").otherwise("Non-Surplus").alias("surplus_flag"),
        _res().alias("residual_load_mwh"), F.when(_green(), "Green").otherwise("Non-Green").alias("green_flag"),
        r2(ratio(_gen(), _load()) * 100).alias("renewable_share_pct"),
    )


def residual_load_summary(fact: DataFrame, settings: Settings = DEFAULT,
                          hours_divisor: float | None = None) -> DataFrame:
    """One row per area: green hours over the period, their share and days with any green hour.

    ``hours_divisor=4`` reproduces the legacy figure of green hours per day
    divided by four.
    """
    agg = in_period(fact, settings).groupBy("area").agg(
        F.count_distinct("date").cast("bigint").alias("total_days"),
        F.count(F.lit(1)).cast("bigint").alias("total_15min_intervals"),
        count_when(_green()).alias("green_sufficient_intervals"),
        F.count_distinct(F.when(_green(), F.col("date"))).cast("bigint").alias("days_with_some_green_hours"),
        F.min("date").alias("period_start_date"),
        F.max("date").alias("period_end_date"),
    )
    g, days = F.col("green_sufficient_intervals"), F.col("total_days")
    per_day = g / days if hours_divisor is None else g / days / F.lit(float(hours_divisor))
    return agg.select(
        "area", F.lit(settings.period_label).alias("period"), "total_days", "total_15min_intervals",
        "green_sufficient_intervals",
        r2(F.lit(100.0) * g / F.col("total_15min_intervals")).alias("green_sufficient_pct"),
        r2(per_day).alias("avg_green_hours_per_day"), "days_with_some_green_hours",
        r2(F.lit(100.0) * F.col("days_with_some_green_hours") / days).alias("days_with_green_pct"),
        "period_start_date", "period_end_date",
    )


def _hourly_type_with_load(gen_by_type: DataFrame, fact: DataFrame, settings: Settings) -> DataFrame:
    loads = fact.select("area", "date", "hour_berlin", "total_grid_load_mwh")
    return (
        in_period(gen_by_type, settings)
        .join(in_period(loads, settings), ["area", "date", "hour_berlin"], "left")
        .withColumn("_load", F.coalesce(_load(), F.lit(0.0)))
    )


def energy_production_stacked_daily(gen_by_type: DataFrame, fact: DataFrame,
                                    settings: Settings = DEFAULT) -> DataFrame:
    """Daily generation per area and type with the mean hourly load (missing load counted as 0)."""
    rows = _hourly_type_with_load(gen_by_type, fact, settings)
    agg = rows.groupBy("area", "date", "energy_type").agg(
        F.sum("generation_mwh").alias("total_generation_mwh"), F.avg("_load").alias("avg_grid_load_mwh"))
    d = F.col("date")
    return agg.select(
        "area", "date", F.year(d).cast("bigint").alias("year"), F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMM").alias("month_short"), F.dayofweek(d).cast("bigint").alias("day_of_week_num"),
        F.date_format(d, "EEEE").alias("day_of_week_name"), "energy_type",
        "total_generation_mwh", "avg_grid_load_mwh", F.lit("DAILY").alias("granularity"),
    )


def energy_production_stacked(gen_by_type: DataFrame, fact: DataFrame,
                              settings: Settings = DEFAULT) -> DataFrame:
    """Generation per type with mean hourly load at DAILY, MONTHLY and YEARLY grain.

    One grouping-sets pass computes all three grains.  ``date`` is the day, the
    month's last day or 31 December; yearly rows carry the year in ``month`` and
    ``month_short``; weekday columns are NULL above the daily grain.
    """
    rows = _hourly_type_with_load(gen_by_type, fact, settings).select(
        "area", "energy_type", "date", F.year("date").alias("y"), F.month("date").alias("m"),
        "generation_mwh", "_load")
    agg = rows.groupingSets(
        [["area", "energy_type", "date", "y", "m"], ["area", "energy_type", "y", "m"], ["area", "energy_type", "y"]],
        "area", "energy_type", "date", "y", "m",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.sum("generation_mwh").alias("total_generation_mwh"),
        F.avg("_load").alias("avg_grid_load_mwh"),
    )
    daily = F.col("_gid") == 0
    monthly = F.col("_gid") == 4
    y, m = F.col("y").cast("int"), F.col("m").cast("int")
    out_date = (F.when(daily, F.col("date"))
                .when(monthly, F.last_day(F.make_date(y, m, F.lit(1))))
                .otherwise(F.make_date(y, F.lit(12), F.lit(31))))
    return agg.select(
        "area", out_date.alias("date"), F.col("y").cast("bigint").alias("year"),
        F.when(daily | monthly, F.col("m")).otherwise(F.col("y")).cast("bigint").alias("month"),
        F.when(daily | monthly, F.date_format(F.make_date(y, m, F.lit(1)), "MMM"))
        .otherwise(F.col("y").cast("string")).alias("month_short"),
        F.when(daily, F.dayofweek("date")).cast("bigint").alias("day_of_week_num"),
        F.when(daily, F.date_format("date", "EEEE")).alias("day_of_week_name"),
        "energy_type", "total_generation_mwh", "avg_grid_load_mwh",
        F.when(daily, "DAILY").when(monthly, "MONTHLY").otherwise("YEARLY").alias("granularity"),
    )


def period_from(start: str | dt.date, end: str | dt.date, label: str | None = None,
                base: Settings = DEFAULT) -> Settings:
    """Settings with another report period."""
    s = dt.date.fromisoformat(start) if isinstance(start, str) else start
    e = dt.date.fromisoformat(end) if isinstance(end, str) else end
    return Settings(zone=base.zone, slot_minutes=base.slot_minutes, period_start=s, period_end=e,
                    period_label=label or f"{s.year}-{e.year}")
