"""Daily, hourly, monthly and yearly reports over the hourly fact and the energy mix.

Reports aggregate the hourly fact (at most 25 rows per area and day) or the
slot-level mix.  Windows are only ever partitioned by area and a calendar unit
over already-aggregated rows, so each window partition is bounded by the
number of days or hours in that unit, never by the data volume.

Percentages of a day divide by a nominal 24 hours even on 23- and 25-hour
days, as the published reports do.  Means and extremes skip NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions import clock, scales
from gridlens.functions.numeric import count_when, pct_of_day, r2, ratio, round_half_away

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


def _cal(with_weekday_num: bool = True):
    return clock.calendar_columns(F.col("date"), with_weekday_num)


def daily_summary(fact: DataFrame) -> DataFrame:
    """Per area and local date: generation, load, surplus hours, prices and green hours.

    A green (renewable-sufficient) hour has a negative mean residual load.
    """
    surplus_hours = count_when(_surplus() == 1)
    green_hours = count_when(_res() < 0)
    agg = fact.groupBy("area", "date").agg(
        F.sum(_gen()).alias("total_generation_mwh"),
        F.avg(_gen()).alias("avg_hourly_generation_mwh"),
        F.max(_gen()).alias("max_hourly_generation_mwh"),
        F.min(_gen()).alias("min_hourly_generation_mwh"),
        F.stddev_samp(_gen()).alias("stddev_generation_mwh"),
        F.sum(_load()).alias("total_grid_load_mwh"),
        F.avg(_load()).alias("avg_hourly_load_mwh"),
        F.max(_load()).alias("max_hourly_load_mwh"),
        F.min(_load()).alias("min_hourly_load_mwh"),
        F.sum(_gap()).alias("total_balance_gap_mwh"),
        surplus_hours.alias("surplus_hours"),
        F.avg(_ratio()).alias("avg_supply_ratio"),
        F.avg(_price()).alias("avg_price_eur_mwh"),
        F.min(_price()).alias("min_price_eur_mwh"),
        F.max(_price()).alias("max_price_eur_mwh"),
        count_when(_price() < 0).alias("negative_price_hours"),
        green_hours.alias("renewable_sufficient_hours"),
    )
    sh = F.col("surplus_hours")
    return agg.select(
        "area", "date", *_cal(),
        "total_generation_mwh", "avg_hourly_generation_mwh", "max_hourly_generation_mwh",
        "min_hourly_generation_mwh", "stddev_generation_mwh", "total_grid_load_mwh",
        "avg_hourly_load_mwh", "max_hourly_load_mwh", "min_hourly_load_mwh", "total_balance_gap_mwh",
        "surplus_hours", (F.lit(24) - sh).cast("bigint").alias("deficit_hours"),
        pct_of_day(sh).alias("surplus_pct"), "avg_supply_ratio", "avg_price_eur_mwh",
        "min_price_eur_mwh", "max_price_eur_mwh", "negative_price_hours",
        "renewable_sufficient_hours",
        pct_of_day(F.col("renewable_sufficient_hours")).alias("renewable_sufficient_pct"),
    )


def hourly_summary(fact: DataFrame) -> DataFrame:
    """The hourly fact with calendar columns and supply, renewable and price labels."""
    return fact.select(
        "area", "date", "hour_berlin", *_cal(),
        "total_generation_mwh", "total_grid_load_mwh", "avg_residual_load_mwh", "balance_gap_mwh",
        "supply_ratio", "is_surplus", "avg_price_eur_mwh", "min_price_eur_mwh", "max_price_eur_mwh",
        "negative_price_blocks",
        scales.above(_ratio(), scales.SUPPLY_STATUS).alias("supply_status"),
        scales.below(_res(), scales.RENEWABLE_STATUS).alias("renewable_status"),
        scales.below(_price(), scales.HOURLY_PRICE_TIER).alias("price_tier"),
    )


def daily_residual_load(daily: DataFrame) -> DataFrame:
    """Daily balance, green-sufficiency flag (12+ green hours) and (gen - load) / load in percent."""
    gen, load = _gen(), _load()
    return daily.where(F.col("date").isNotNull()).select(
        "area", "date", "year", "month", "quarter", "week", "day_of_week_num", "day_of_week_name",
        "total_generation_mwh", "total_grid_load_mwh", r2(gen - load).alias("balance_gap_mwh"),
        "surplus_hours", "deficit_hours", "surplus_pct", r2(F.col("avg_supply_ratio")).alias("avg_supply_ratio"),
        "renewable_sufficient_hours", "renewable_sufficient_pct",
        F.when(F.col("renewable_sufficient_hours") >= 12, 1).otherwise(0).cast("bigint").alias("is_green_sufficient"),
        r2(ratio(gen - load, load) * 100).alias("renewable_share_pct"),
        "avg_price_eur_mwh", "min_price_eur_mwh", "max_price_eur_mwh", "negative_price_hours",
    )


def energy_mix_daily(mix: DataFrame) -> DataFrame:
    """Per area, local date, energy type and category: totals, peak, revenue and mean share."""
    g = F.col("generation_mwh")
    agg = mix.groupBy("area", F.col("berlin_date").alias("date"), "energy_type", "category").agg(
        F.sum(g).alias("total_generation_mwh"),
        F.avg(g).alias("avg_hourly_generation_mwh"),
        F.max(g).alias("max_hourly_generation_mwh"),
        F.count_distinct("hour_berlin").cast("bigint").alias("data_points"),
        F.sum("generation_revenue_eur").alias("total_revenue_eur"),
        F.avg("generation_share_pct").alias("avg_share_pct"),
    )
    cat = F.col("category")
    return agg.select(
        "area", "date", *_cal(with_weekday_num=False), "energy_type", "category",
        "total_generation_mwh", "avg_hourly_generation_mwh", "max_hourly_generation_mwh",
        "data_points", "total_revenue_eur", "avg_share_pct",
        r2(F.col("avg_share_pct") * 100).alias("share_pct_display"),
        F.when(cat == "renewable", 1).when(cat == "nuclear", 2).when(cat == "fossil", 3)
        .otherwise(4).cast("bigint").alias("energy_category_priority"),
    )


def green_energy_kpi(daily: DataFrame) -> DataFrame:
    """Whole-period and latest-year counts and shares of green-sufficient days per area.

    One aggregation computes both rows: the area's latest year comes from a
    window over its daily rows (one row per day), and the latest-year figures
    are conditional aggregates over the same pass.
    """
    green = F.col("renewable_sufficient_hours") >= 12
    gen, load = _gen(), _load()
    latest = F.year("date") == F.max(F.year("date")).over(Window.partitionBy("area"))
    d = daily.withColumn("_latest", latest)
    agg = d.groupBy("area").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_days"),
        count_when(green).alias("green_sufficient_days"),
        r2(F.avg(ratio(gen - load, load) * 100)).alias("avg_renewable_share_pct"),
        r2(F.avg(gen - load)).alias("avg_balance_gap_mwh"),
        r2(F.avg("avg_price_eur_mwh")).alias("avg_price_eur_mwh"),
        count_when(F.col("_latest")).alias("days_in_period"),
        count_when(F.col("_latest") & green).alias("green_days_in_period"),
    )
    null_long, null_double = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    full = F.struct(
        F.lit("FULL_PERIOD").alias("metric_type"), F.col("total_days"), F.col("green_sufficient_days"),
        r2(F.lit(100.0) * F.col("green_sufficient_days") / F.col("total_days")).alias("green_sufficient_pct"),
        F.col("avg_renewable_share_pct"), F.col("avg_balance_gap_mwh"), F.col("avg_price_eur_mwh"),
        null_long.alias("days_in_period"), null_long.alias("green_days_in_period"),
        null_double.alias("green_pct_in_period"))
    year = F.struct(
        F.lit("LATEST_YEAR").alias("metric_type"), null_long.alias("total_days"),
        null_long.alias("green_sufficient_days"), null_double.alias("green_sufficient_pct"),
        null_double.alias("avg_renewable_share_pct"), null_double.alias("avg_balance_gap_mwh"),
        null_double.alias("avg_price_eur_mwh"), F.col("days_in_period"), F.col("green_days_in_period"),
        r2(F.lit(100.0) * F.col("green_days_in_period") / F.col("days_in_period")).alias("green_pct_in_period"))
    return agg.select("area", F.explode(F.array(full, year)).alias("_r")).select("area", "_r.*")


def negative_price_analysis(fact: DataFrame) -> DataFrame:
    """Daily negative-price hours, their depth, link to surplus, surplus price bands and time of day."""
    p = _price()
    neg = p < 0
    surplus = _surplus() == 1
    agg = fact.groupBy("area", "date").agg(
        count_when(neg).alias("negative_price_hours"),
        count_when(p < -100).alias("extreme_negative_price_hours"),
        F.min(F.when(neg, p)).alias("min_negative_price"),
        F.avg(F.when(neg, p)).alias("avg_negative_price"),
        F.max(F.when(neg, p)).alias("max_negative_price"),
        F.avg(F.when(neg, _ratio())).alias("avg_supply_ratio_negative_price"),
        count_when(neg & surplus).alias("negative_price_in_surplus_hours"),
        count_when(surplus & (p >= -50)).alias("surplus_high_price_hours"),
        count_when(surplus & (p >= -150) & (p < -50)).alias("surplus_low_price_hours"),
        count_when(surplus & (p < -150)).alias("surplus_extreme_price_hours"),
        count_when(neg & (F.col("hour_berlin") < 12)).alias("negative_price_morning_hours"),
        count_when(neg & (F.col("hour_berlin") >= 12)).alias("negative_price_evening_hours"),
        F.avg(p).alias("avg_daily_price"),
        F.stddev_samp(p).alias("stddev_daily_price"),
        F.avg(F.when(neg, _res())).alias("avg_residual_load_negative_price"),
        F.min(F.when(neg, _res())).alias("min_residual_load_negative_price"),
    )
    nh = F.col("negative_price_hours")
    return agg.select(
        "area", "date", *_cal(with_weekday_num=False),
        "negative_price_hours", pct_of_day(nh).alias("negative_price_pct"),
        "extreme_negative_price_hours",
        pct_of_day(F.col("extreme_negative_price_hours")).alias("extreme_negative_price_pct"),
        "min_negative_price", "avg_negative_price", "max_negative_price",
        "avg_supply_ratio_negative_price", "negative_price_in_surplus_hours",
        F.when(nh > 0, r2(F.col("negative_price_in_surplus_hours") * F.lit(100.0) / nh))
        .alias("negative_price_in_surplus_pct"),
        "surplus_high_price_hours", "surplus_low_price_hours", "surplus_extreme_price_hours",
        "negative_price_morning_hours", "negative_price_evening_hours", "avg_daily_price",
        "stddev_daily_price", "avg_residual_load_negative_price", "min_residual_load_negative_price",
    )


def price_analysis(fact: DataFrame) -> DataFrame:
    """Hourly prices with daily high/low ranks, the monthly mean, deviation from it and a tier."""
    day = Window.partitionBy("area", "date")
    month = Window.partitionBy("area", F.year("date"), F.month("date"))
    p = _price()
    return fact.select(
        "area", "date", "hour_berlin", *_cal(),
        "avg_price_eur_mwh", "min_price_eur_mwh", "max_price_eur_mwh",
        F.row_number().over(day.orderBy(p.desc_nulls_last(), F.col("hour_berlin").asc()))
        .cast("bigint").alias("daily_price_rank_high"),
        F.row_number().over(day.orderBy(p.asc_nulls_first(), F.col("hour_berlin").asc()))
        .cast("bigint").alias("daily_price_rank_low"),
        F.avg(p).over(month).alias("monthly_avg_price"),
        (p - F.avg(p).over(month)).alias("price_vs_monthly_avg"),
        scales.below(p, scales.PRICE_REPORT_TIER).alias("price_tier"),
        "negative_price_blocks",
    )


def price_correlation(fact: DataFrame) -> DataFrame:
    """Daily green fraction, price spread, surplus versus deficit prices and extreme-price counts."""
    p = _price()
    surplus, deficit = _surplus() == 1, _surplus() == 0
    agg = fact.groupBy("area", "date").agg(
        (count_when(_res() < 0) / F.count(F.lit(1))).alias("renewable_share_above_demand"),
        F.stddev_samp(_res()).alias("stddev_residual_load"),
        F.avg(p).alias("avg_price_eur_mwh"),
        F.min(p).alias("min_price_eur_mwh"),
        F.max(p).alias("max_price_eur_mwh"),
        F.stddev_samp(p).alias("stddev_price_eur_mwh"),
        F.avg(_ratio()).alias("avg_supply_ratio"),
        count_when(surplus).alias("surplus_hours_count"),
        count_when(deficit).alias("deficit_hours_count"),
        F.avg(F.when(surplus, p)).alias("avg_price_surplus_hours"),
        F.avg(F.when(deficit, p)).alias("avg_price_deficit_hours"),
        count_when(p < 0).alias("negative_price_hours"),
        count_when(p < -100).alias("extreme_negative_price_hours"),
        count_when(p > 300).alias("extreme_high_price_hours"),
        count_when(_res() < 0).alias("renewable_sufficient_hours"),
    )
    s, d = F.col("avg_price_surplus_hours"), F.col("avg_price_deficit_hours")
    return agg.select(
        "area", "date", *_cal(with_weekday_num=False),
        "renewable_share_above_demand", "stddev_residual_load", "avg_price_eur_mwh",
        "min_price_eur_mwh", "max_price_eur_mwh", "stddev_price_eur_mwh", "avg_supply_ratio",
        "surplus_hours_count", "deficit_hours_count", "avg_price_surplus_hours",
        "avg_price_deficit_hours", r2(ratio(s - d, d) * 100).alias("price_diff_pct_surplus_vs_deficit"),
        "negative_price_hours", pct_of_day(F.col("negative_price_hours")).alias("negative_price_pct"),
        "extreme_negative_price_hours", "extreme_high_price_hours", "renewable_sufficient_hours",
        pct_of_day(F.col("renewable_sufficient_hours")).alias("renewable_sufficient_pct"),
    )


def renewable_trend(mix: DataFrame) -> DataFrame:
    """Daily renewable share of generation with trailing 7/30-row means, month/year means and change.

    The trailing windows count rows (days present), not calendar days.
    """
    g = F.col("generation_mwh")
    daily = mix.groupBy("area", F.col("berlin_date").alias("date")).agg(
        F.sum(F.when(F.col("category") == "renewable", g)).alias("renewable_gen_mwh"),
        F.sum(g).alias("total_gen_mwh"),
    ).withColumn("_s", ratio(F.col("renewable_gen_mwh"), F.col("total_gen_mwh")))
    by_area = Window.partitionBy("area").orderBy("date")
    s = F.col("_s")

    def pct(x):
        return round_half_away(x * 100)

    return daily.select(
        "area", "date", *_cal(with_weekday_num=False), "renewable_gen_mwh", "total_gen_mwh",
        pct(s).alias("renewable_share_pct_display"),
        pct(F.avg(s).over(by_area.rowsBetween(-6, 0))).alias("renewable_share_7day_avg_pct"),
        pct(F.avg(s).over(by_area.rowsBetween(-29, 0))).alias("renewable_share_30day_avg_pct"),
        pct(F.avg(s).over(Window.partitionBy("area", F.year("date"), F.month("date"))))
        .alias("monthly_renewable_avg_pct"),
        pct(F.avg(s).over(Window.partitionBy("area", F.year("date")))).alias("yearly_renewable_avg_pct"),
        pct(s - F.lag(s).over(by_area)).alias("daily_change_pct"),
    )


def residual_load_analysis(daily: DataFrame) -> DataFrame:
    """YEARLY and MONTHLY roll-up of daily green sufficiency, share, ratio and price.

    The daily share and ratio are rounded before averaging (2 and 4 decimals).
    Both grains come from one grouping-sets aggregation (a single pass).
    """
    gen, load = _gen(), _load()
    days = daily.select(
        "area", F.year("date").alias("y"), F.month("date").alias("m"),
        F.when(F.col("renewable_sufficient_hours") >= 12, 1).otherwise(0).alias("green"),
        round_half_away(ratio(gen - load, load) * 100, 2).alias("share"),
        round_half_away(ratio(gen - load, load), 4).alias("ratio"),
        F.col("avg_price_eur_mwh").alias("price"),
    )
    agg = days.groupingSets([["area", "y"], ["area", "y", "m"]], "area", "y", "m").agg(
        F.grouping("m").alias("_yearly"),
        F.count(F.lit(1)).cast("bigint").alias("total_days"),
        F.sum("green").cast("bigint").alias("green_sufficient_days"),
        F.avg("share").alias("_share"), F.avg("ratio").alias("_ratio"),
        F.min("ratio").alias("_min_ratio"), F.max("ratio").alias("_max_ratio"),
        F.avg("price").alias("_price"), F.stddev_samp("price").alias("_sd_price"),
    )
    yearly = F.col("_yearly") == 1
    ystr = F.col("y").cast("string")
    return agg.select(
        "area",
        F.when(yearly, "YEARLY").otherwise("MONTHLY").alias("report_type"),
        F.when(yearly, ystr).otherwise(F.concat(ystr, F.lit("-"), F.lpad(F.col("m").cast("string"), 2, "0")))
        .alias("period"),
        ystr.alias("year_str"),
        F.when(yearly, "Full Year").otherwise(clock.month_name_of_number(F.col("m"))).alias("month_name"),
        F.when(~yearly, F.col("m")).cast("bigint").alias("month_num"),
        "total_days", "green_sufficient_days",
        r2(F.lit(100.0) * F.col("green_sufficient_days") / F.col("total_days")).alias("green_sufficient_pct"),
        r2(F.col("_share")).alias("avg_renewable_share_pct"),
        round_half_away(F.col("_ratio"), 4).alias("avg_residual_ratio"),
        F.when(yearly, round_half_away(F.col("_min_ratio"), 4)).alias("min_residual_ratio"),
        F.when(yearly, round_half_away(F.col("_max_ratio"), 4)).alias("max_residual_ratio"),
        r2(F.col("_price")).alias("avg_price_eur_mwh"),
        F.when(yearly, r2(F.col("_sd_price"))).alias("stddev_price_eur_mwh"),
    )


def surplus_temporal_pattern(fact: DataFrame) -> DataFrame:
    """Month-of-year by hour-of-day surplus rate, surplus/deficit prices and negative prices.

    Counts are of hourly rows, although the column names say 15-minute intervals.
    """
    p = _price()
    surplus, deficit = _surplus() == 1, _surplus() == 0
    agg = fact.groupBy("area", F.month("date").cast("bigint").alias("month_num"), "hour_berlin").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_15min_intervals"),
        count_when(surplus).alias("surplus_15min_intervals"),
        F.avg(F.when(surplus, _ratio())).alias("avg_supply_ratio_surplus"),
        F.avg(F.when(deficit, _ratio())).alias("avg_supply_ratio_deficit"),
        F.avg(F.when(surplus, p)).alias("avg_price_surplus"),
        F.avg(F.when(deficit, p)).alias("avg_price_deficit"),
        count_when(surplus & (p < 0)).alias("negative_price_in_surplus"),
        F.avg(F.when(surplus, _res())).alias("avg_residual_load_surplus"),
        F.min(F.when(surplus, _res())).alias("min_residual_load_surplus"),
    )
    s, d = F.col("avg_price_surplus"), F.col("avg_price_deficit")
    n_s = F.col("surplus_15min_intervals")
    return agg.select(
        "area", "month_num", clock.month_name_of_number(F.col("month_num")).alias("month_name"),
        "hour_berlin", scales.below(F.col("hour_berlin"), scales.TIME_PERIOD).alias("time_period"),
        "total_15min_intervals", "surplus_15min_intervals",
        r2(F.lit(100.0) * n_s / F.col("total_15min_intervals")).alias("surplus_rate_pct"),
        "avg_supply_ratio_surplus", "avg_supply_ratio_deficit", "avg_price_surplus", "avg_price_deficit",
        F.coalesce(r2(ratio(s - d, F.abs(d)) * 100), F.lit(0.0)).alias("price_diff_pct"),
        "negative_price_in_surplus",
        F.when(n_s > 0, r2(F.lit(100.0) * F.col("negative_price_in_surplus") / n_s))
        .alias("negative_price_rate_in_surplus_pct"),
        "avg_residual_load_surplus", "min_residual_load_surplus",
    )
