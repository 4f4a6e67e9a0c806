"""Build every model from the raw tables, in dependency order, writing each one.

Staging tables and the two marts are written first; reports then read the
written fact and mix instead of recomputing them, so each expensive shuffle
runs once per build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.operators import balance, mix, period_reports, reports, staging
from gridlens.plans.writes import write_table
from gridlens.session import fresh_dir, use_utc
from gridlens.settings import DEFAULT, Settings
from gridlens.sources import tables

DAILY_REPORTS = {
    "rpt_daily_residual_load": reports.daily_residual_load,
    "rpt_green_energy_kpi": reports.green_energy_kpi,
    "rpt_residual_load_analysis": reports.residual_load_analysis,
}
FACT_REPORTS = {
    "rpt_hourly_summary": reports.hourly_summary,
    "rpt_negative_price_analysis": reports.negative_price_analysis,
    "rpt_price_analysis": reports.price_analysis,
    "rpt_price_correlation": reports.price_correlation,
    "rpt_surplus_temporal_pattern": reports.surplus_temporal_pattern,
}
MIX_REPORTS = {
    "rpt_energy_mix_daily": reports.energy_mix_daily,
    "rpt_renewable_trend": reports.renewable_trend,
}


def build_all_models(spark: SparkSession, folder: str, root: str | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Write all staging tables, marts and reports below ``root``; return (model, rows) of each."""
    use_utc(spark)
    root = root or fresh_dir(spark, "models")
    gen, load = tables.generation(spark, folder), tables.consumption(spark, folder)
    price, cat = tables.prices(spark, folder), tables.catalog(spark, folder)
    written: list[str] = []

    def put(name, df, partition_by=None, sort_by=None):
        write_table(df, f"{root}/{name}", partition_by, sort_by)
        written.append(name)
        return spark.read.parquet(f"{root}/{name}")

    put("stg_generation", staging.stg_generation(gen, settings), ["year", "month"], ["energy_type", "timestamp_utc"])
    put("stg_consumption", staging.stg_consumption(load, settings), ["year", "month"], ["timestamp_utc"])
    put("stg_prices", staging.stg_prices(price, settings), ["year", "month"], ["timestamp_utc"])
    put("dim_energy_types", mix.dim_energy_types(gen))
    by_type = put("hourly_generation_by_type", balance.hourly_generation_by_type(
        balance.latest_generation_by_hour(gen, settings)), ["date"])
    fact = put("fct_energy_balance", balance.energy_balance(gen, load, price, cat, settings), ["date"],
               ["area", "hour_berlin"])
    mart = put("mart_energy_mix", mix.energy_mix(gen, load, price, settings), ["berlin_date"],
               ["energy_type", "area", "timestamp_utc"])
    daily = put("rpt_daily_summary", reports.daily_summary(fact))
    for name, fn in DAILY_REPORTS.items():
        put(name, fn(daily))
    for name, fn in FACT_REPORTS.items():
        put(name, fn(fact))
    for name, fn in MIX_REPORTS.items():
        put(name, fn(mart))
    put("rpt_energy_production_stacked", period_reports.energy_production_stacked(by_type, fact, settings))
    put("rpt_top_greenest_days", period_reports.top_greenest_days(fact, 10, settings))
    put("rpt_greenest_day_detail", period_reports.greenest_day_detail(fact, by_type, settings))
    put("rpt_hourly_distribution", period_reports.hourly_distribution(fact, settings))
    put("rpt_monthly_surplus_distribution", period_reports.monthly_surplus_distribution(fact, settings))
    put("rpt_price_distribution", period_reports.price_distribution(fact, settings))
    put("rpt_residual_load_summary", period_reports.residual_load_summary(fact, settings))
    counts = None
    for name in written:
        c = spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
            .select(F.lit(name).alias("model"), F.lit(f"{root}/{name}").alias("path"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
