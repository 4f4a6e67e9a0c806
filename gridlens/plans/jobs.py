"""Job entry points: each takes a SparkSession and the folder holding the input tables.

These are the functions a scheduler calls.  Each reads the Parquet tables it
needs from ``folder`` and returns the job's result as a lazy DataFrame; jobs
that write tables write below the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.operators import balance, dedupe, flexibility, mix, period_reports, reports
from gridlens.operators import quality as _quality
from gridlens.operators import staging as _staging
from gridlens.operators import wide as _wide
from gridlens.plans import writes as _writes
from gridlens.session import fresh_dir as _fresh_dir, shared_dir, use_utc
from gridlens.settings import DEFAULT, Settings
from gridlens.sources import tables


def _inputs(spark: SparkSession, folder: str):
    use_utc(spark)
    return (tables.generation(spark, folder), tables.consumption(spark, folder),
            tables.prices(spark, folder), tables.catalog(spark, folder))


def _period_inputs(spark: SparkSession, folder: str, settings: Settings):
    """The inputs around the report period: whole UTC days, wide enough for its local dates, so that scans skip the rest."""
    gen, load, price, cat = _inputs(spark, folder)
    first, last = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (settings.period_start, settings.period_end))
    near = F.col("timestamp_utc").between(F.lit(first - dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=2)))
    return gen.where(near), load.where(near), price.where(near), cat


def _period_balance(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    return balance.energy_balance(*_period_inputs(spark, folder, settings), settings)


def _period_balance_compat(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    return balance.energy_balance_compat(*_period_inputs(spark, folder, settings), settings)


def energy_balance(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Hourly energy-balance fact from the raw readings (latest delivery wins)."""
    gen, load, price, cat = _inputs(spark, folder)
    return balance.energy_balance(gen, load, price, cat, settings)


def energy_balance_compat(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Hourly fact with the legacy arithmetic (see ``balance.energy_balance_compat``)."""
    gen, load, price, cat = _inputs(spark, folder)
    return balance.energy_balance_compat(gen, load, price, cat, settings)


def energy_mix(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    gen, load, price, _ = _inputs(spark, folder)
    return mix.energy_mix(gen, load, price, settings)


def energy_types(spark: SparkSession, folder: str) -> DataFrame:
    """Energy-type dimension numbered by (category, energy_type)."""
    gen, _, _, _ = _inputs(spark, folder)
    return mix.dim_energy_types(gen)


def latest_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw generation with one row per (area, slot, type), latest delivery kept."""
    gen, _, _, _ = _inputs(spark, folder)
    return dedupe.dedupe_readings(gen)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_summary(energy_balance(spark, folder))


def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_summary(energy_balance(spark, folder))


def daily_residual_load(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_residual_load(daily_summary(spark, folder))


def energy_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.energy_mix_daily(energy_mix(spark, folder))


def green_energy_kpi(spark: SparkSession, folder: str) -> DataFrame:
    return reports.green_energy_kpi(daily_summary(spark, folder))


def negative_price_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.negative_price_analysis(energy_balance(spark, folder))


def price_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_analysis(energy_balance(spark, folder))


def price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_correlation(energy_balance(spark, folder))


def renewable_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.renewable_trend(energy_mix(spark, folder))


def residual_load_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.residual_load_analysis(daily_summary(spark, folder))


def surplus_temporal_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return reports.surplus_temporal_pattern(energy_balance(spark, folder))


def top_greenest_days(spark: SparkSession, folder: str, k: int = 10, settings: Settings = DEFAULT) -> DataFrame:
    return period_reports.top_greenest_days(_period_balance(spark, folder, settings), k, settings)


def top_greenest_days_compat(spark: SparkSession, folder: str, k: int = 10,
                             settings: Settings = DEFAULT) -> DataFrame:
    """Top greenest days in the legacy arithmetic: compat fact and green hours divided by four."""
    return period_reports.top_greenest_days(_period_balance_compat(spark, folder, settings), k, settings,
                                            hours_divisor=4)


def _fact_and_types(spark, folder, settings):
    """The hourly fact and the hourly generation per type it is built from.

    Both are used by the caller, so the per-type frame is checkpointed to the
    shared folder once and the fact is built on top of it.
    """
    gen, load, price, cat = _period_inputs(spark, folder, settings)
    shared_dir(spark)
    by_type = balance.hourly_generation_by_type(balance.latest_generation_by_hour(gen, settings)).checkpoint()
    return balance.energy_balance(gen, load, price, cat, settings, by_type=by_type), by_type


def greenest_day_detail(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    fact, by_type = _fact_and_types(spark, folder, settings)
    return period_reports.greenest_day_detail(fact, by_type, settings)


def hourly_distribution(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return period_reports.hourly_distribution(_period_balance(spark, folder, settings), settings)


def monthly_surplus_distribution(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return period_reports.monthly_surplus_distribution(_period_balance(spark, folder, settings), settings)


def price_distribution(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return period_reports.price_distribution(_period_balance(spark, folder, settings), settings)


def residual_load_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    return period_reports.residual_load_summary(_period_balance(spark, folder, settings), settings)


def residual_load_summary_compat(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Residual-load summary in the legacy arithmetic: compat fact, green hours per day divided by four."""
    return period_reports.residual_load_summary(_period_balance_compat(spark, folder, settings), settings,
                                                hours_divisor=4)


def energy_production_stacked(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    fact, by_type = _fact_and_types(spark, folder, settings)
    return period_reports.energy_production_stacked(by_type, fact, settings)


def energy_production_stacked_daily(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    fact, by_type = _fact_and_types(spark, folder, settings)
    return period_reports.energy_production_stacked_daily(by_type, fact, settings)


def capture_prices(spark: SparkSession, folder: str) -> DataFrame:
    return flexibility.capture_prices(energy_mix(spark, folder), tables.prices(spark, folder))


def cheapest_price_windows(spark: SparkSession, folder: str, hours: int = 4) -> DataFrame:
    return flexibility.cheapest_price_windows(_inputs(spark, folder)[2], hours)


def negative_price_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return flexibility.negative_price_streaks(energy_balance(spark, folder))


def residual_load_ramps(spark: SparkSession, folder: str) -> DataFrame:
    return flexibility.residual_load_ramps(_inputs(spark, folder)[1])


# ---------------------------------------------------------------- table builds

def _written(spark, df: DataFrame, name: str, partition_by, sort_by=None) -> DataFrame:
    path = _fresh_dir(spark, name)
    _writes.write_table(df, path, partition_by, sort_by)
    # Read back with the written schema so partition columns keep their declared types.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def build_staging_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staging generation table partitioned by UTC year and month, sorted by type and time."""
    gen, _, _, _ = _inputs(spark, folder)
    stg = _staging.stg_generation(gen)
    out = _written(spark, stg, "stg_generation", ["year", "month"], ["energy_type", "timestamp_utc"])
    _quality.require_not_null(out, ["timestamp_utc", "energy_type", "generation_mwh"], "stg_generation")
    return out


def build_staging_consumption(spark: SparkSession, folder: str) -> DataFrame:
    _, load, _, _ = _inputs(spark, folder)
    out = _written(spark, _staging.stg_consumption(load), "stg_consumption", ["year", "month"], ["timestamp_utc"])
    _quality.require_not_null(out, ["timestamp_utc"], "stg_consumption")
    return out


def build_staging_prices(spark: SparkSession, folder: str) -> DataFrame:
    _, _, price, _ = _inputs(spark, folder)
    out = _written(spark, _staging.stg_prices(price), "stg_prices", ["year", "month"], ["timestamp_utc"])
    _quality.require_not_null(out, ["timestamp_utc"], "stg_prices")
    return out


def build_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly fact partitioned by local date."""
    return _written(spark, energy_balance(spark, folder), "fct_energy_balance", ["date"], ["area", "hour_berlin"])


def build_energy_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the energy mix partitioned by local date and clustered by energy type."""
    return _written(spark, energy_mix(spark, folder), "mart_energy_mix", ["berlin_date"],
                    ["energy_type", "area", "timestamp_utc"])


def build_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily summary, sorted by area and date."""
    return _written(spark, daily_summary(spark, folder), "rpt_daily_summary", None, ["area", "date"])


def widen_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Wide generation frame: one row per area and slot, a column per type, missing values as 0."""
    gen, _, _, _ = _inputs(spark, folder)
    return _wide.widen_generation(gen)


def api_series_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide generation frame as CSV below the shared folder and read it back typed."""
    return _wide.series_csv_roundtrip(spark, widen_generation(spark, folder), _fresh_dir(spark, "series_csv"))
