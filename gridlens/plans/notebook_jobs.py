"""Job entry points for the CSV-export analyses, ingestion, quality checks and trends.

Each function takes a SparkSession and the folder with the input tables.
Parameters with data-dependent defaults (a year, a date range) default to the
span of the data itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.functions import clock
from gridlens.operators import audits, forecast, market, quality, reconciliation, trends
from gridlens.plans import export_load, jobs, year_load
from gridlens.plans.writes import write_table
from gridlens.session import fresh_dir, shared_dir, use_utc
from gridlens.settings import DEFAULT, Settings
from gridlens.sources import bronze, chunks, exports, tables, warehouse


# ----------------------------------------------------------------- CSV exports

def clean_exports(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    use_utc(spark)
    return exports.clean_export_file(tables.export_lines(spark, folder), settings)


def checked_exports(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """The cleaned exports; lines that don't follow the line before by one slot are kept below the shared folder."""
    dq_time_gaps(spark, folder, settings.slot_minutes).write.parquet(fresh_dir(spark, "export-time-gaps"))
    return clean_exports(spark, folder, settings)


def parsed_export_lines(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    use_utc(spark)
    return exports.export_lines_parsed(tables.export_lines(spark, folder), settings)


def market_frame(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_frame(parsed_export_lines(spark, folder))


def _reused_market_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The market frame checkpointed to the shared folder, for jobs that read it more than once."""
    shared_dir(spark)
    return market_frame(spark, folder).checkpoint()


def reconcile_residual_load(spark, folder):
    return market.reconcile_residual_load(market_frame(spark, folder))


def surplus_moments(spark, folder):
    return market.surplus_moments(market_frame(spark, folder))


def surplus_calendar_counts(spark, folder, clock_name: str = "utc"):
    return market.surplus_calendar_counts(_reused_market_frame(spark, folder), clock_name)


def record_share_moment(spark, folder):
    return market.record_share_moment(market_frame(spark, folder))


def record_day_mix(spark, folder):
    return market.record_day_mix(_reused_market_frame(spark, folder))


def theoretical_export(spark, folder):
    return market.theoretical_export(_reused_market_frame(spark, folder))


def theoretical_export_compat(spark, folder):
    """Theoretical export in the legacy arithmetic, with the extra division by four."""
    return market.theoretical_export(_reused_market_frame(spark, folder), divisor=4.0)


def green_sufficiency(spark, folder):
    return market.green_sufficiency(market_frame(spark, folder))


def daily_green_stats(spark, folder):
    return market.daily_green_stats(market_frame(spark, folder))


def green_day_extremes(spark, folder, k: int = 10):
    shared_dir(spark)
    return market.green_day_extremes(daily_green_stats(spark, folder).checkpoint(), k)


def price_driver_correlation(spark, folder):
    return market.price_driver_correlation(market_frame(spark, folder))


def price_by_surplus(spark, folder):
    return market.price_by_surplus(market_frame(spark, folder))


def price_box_stats(spark, folder):
    return market.price_box_stats(_reused_market_frame(spark, folder))


def share_price_sample(spark, folder, n: int = 8000, seed: int = 42):
    return market.share_price_sample(market_frame(spark, folder), n, seed)


def negative_price_calendar(spark, folder):
    return market.negative_price_calendar(clean_exports(spark, folder))


def series_window(spark, folder, start=None, end=None, series=None, kind=None):
    """Chosen series over local dates [start, end]; by default the whole span of the exports."""
    clean = clean_exports(spark, folder)
    if start is None or end is None:
        lo, hi = clean.agg(F.min(F.to_date("start_wall")), F.max(F.to_date("start_wall"))).first()
        start, end = start or lo, end or hi
    return market.series_window(clean, start, end, series, kind)


def event_mix_shift(spark, folder, before=("2023-03-15", "2023-04-14"), after=("2023-04-16", "2023-05-15")):
    return market.event_mix_shift(clean_exports(spark, folder), before, after)


def dq_negative_counts(spark, folder):
    return quality.dq_negative_counts(clean_exports(spark, folder))


def dq_time_gaps(spark, folder, minutes: int = 15):
    return quality.dq_time_gaps(parsed_export_lines(spark, folder), minutes)


def dq_interval_length(spark, folder, minutes: int = 15):
    return quality.dq_interval_length(parsed_export_lines(spark, folder), minutes)


def export_generation_rows(spark: SparkSession, folder: str, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned generation exports in the raw long generation schema (later file line wins per key)."""
    clean = clean_exports(spark, folder, settings)
    gen = clean.where((F.col("kind") == "generation") & F.col("series").isin(*tables.GENERATION_TYPES)
                      & F.col("value").isNotNull())
    latest = gen.groupBy("area", "timestamp_utc", F.col("series").alias("energy_type")).agg(
        F.max_by("value", F.struct("file_name", "line_no")).alias("value_mwh"))
    cat = tables.generation_categories(tables.catalog(spark, folder))
    return latest.join(cat, "energy_type", "left").select(
        "area", "timestamp_utc", "energy_type", "value_mwh", "category",
        F.date_format(clock.wall_time(F.col("timestamp_utc"), settings.zone), "yyyy-MM-dd").alias("date"))


def export_to_raw_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Load cleaned CSV generation into the raw generation table, partitioned by UTC year."""
    rows = export_generation_rows(spark, folder).withColumn(
        "year", F.year(clock.utc_wall(F.col("timestamp_utc"))))
    path = fresh_dir(spark, "raw_generation_from_exports")
    write_table(rows, path, ["year"], ["area", "timestamp_utc"])
    return spark.read.parquet(path).select(*warehouse.GENERATION_COLUMNS)


# ------------------------------------------------------------- landed chunks

def _landed(spark, folder):
    use_utc(spark)
    return tables.chunk_index(spark, folder), tables.chunk_payloads(spark, folder), tables.catalog(spark, folder)


def landed_span(payloads: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last date covered by landed weekly chunks (00:00 UTC dates)."""
    lo, hi = payloads.agg(F.min("chunk_start_ms"), F.max("chunk_start_ms")).first()
    first = dt.datetime.fromtimestamp(lo / 1000, dt.timezone.utc).date()
    last = dt.datetime.fromtimestamp(hi / 1000, dt.timezone.utc).date() + dt.timedelta(days=8)
    return first, last


def first_landed_year(payloads: DataFrame) -> int:
    return landed_span(payloads)[0].year


def select_chunks(spark, folder, start=None, end=None):
    index, payloads, _ = _landed(spark, folder)
    if start is None or end is None:
        lo, hi = landed_span(payloads)
        start, end = start or lo + dt.timedelta(days=3), end or hi
    return chunks.select_chunks(index, start, end)


def backfill_landed_chunks(spark: SparkSession, folder: str, start=None, end=None,
                           root: str | None = None) -> DataFrame:
    """Decode landed chunks of [start, end] and merge them into the bronze store at ``root``.

    Undecodable bodies are skipped; ``bronze.undecodable_chunks`` counts them.
    """
    index, payloads, catalog = _landed(spark, folder)
    if start is None or end is None:
        lo, hi = landed_span(payloads)
        start, end = start or lo, end or hi
    root = root or fresh_dir(spark, "bronze")
    selected = payloads.join(chunks.select_chunks(index, start, end), chunks.CHUNK_KEY, "left_semi")
    bronze.write_bronze(spark, selected, root, catalog)
    lo_ts = dt.datetime.fromtimestamp(chunks.epoch_ms(start) / 1000, dt.timezone.utc)
    hi_ts = dt.datetime.fromtimestamp(chunks.epoch_ms(end) / 1000, dt.timezone.utc)
    return bronze.read_bronze(spark, root).where(F.col("datetime").between(F.lit(lo_ts), F.lit(hi_ts))) \
        .select(*chunks.READING_COLUMNS)


def _year_readings(spark, folder, year: int | None, around: int = 0):
    """Readings of the chunks that reach into a UTC year and ``around`` years beside it, and the year.

    By default the first landed year.
    """
    index, payloads, catalog = _landed(spark, folder)
    year = year or first_landed_year(payloads)
    return chunks.landed_readings(index, chunks.reaching_years(payloads, year - around, year + around), catalog), year


def load_generation_year(spark: SparkSession, folder: str, year: int | None = None,
                         table: str | None = None) -> DataFrame:
    """Replace one UTC year of the raw generation table from the landed chunks."""
    readings, year = _year_readings(spark, folder, year)
    rows = warehouse.generation_rows(readings, tables.catalog(spark, folder))
    table = table or fresh_dir(spark, "raw_generation")
    loaded = warehouse.load_year(spark, rows, table, year)
    # Types without a reading that year (nuclear after its exit, say) are accepted and reported.
    warehouse.missing_generation_types(loaded, _landed(spark, folder)[0], year).write.mode("overwrite").parquet(
        f"{table}/_missing_types/year={year}")
    return loaded.select(*warehouse.GENERATION_COLUMNS)


def missing_generation_types(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Generation types without any reading in the year, as the year load reports them."""
    readings, year = _year_readings(spark, folder, year)
    rows = warehouse.generation_rows(readings, tables.catalog(spark, folder))
    return warehouse.missing_generation_types(
        rows.where(F.year(clock.utc_wall(F.col("timestamp_utc"))) == year), _landed(spark, folder)[0], year)


def load_consumption_year(spark, folder, year: int | None = None, table: str | None = None):
    readings, year = _year_readings(spark, folder, year)
    return warehouse.load_year(spark, warehouse.consumption_rows(readings),
                               table or fresh_dir(spark, "raw_consumption"), year) \
        .select(*warehouse.CONSUMPTION_COLUMNS)


def load_prices_year(spark, folder, year: int | None = None, table: str | None = None):
    readings, year = _year_readings(spark, folder, year)
    return warehouse.load_year(spark, warehouse.price_rows(readings),
                               table or fresh_dir(spark, "raw_prices"), year) \
        .select(*warehouse.PRICE_COLUMNS)


def load_warehouse_year(spark: SparkSession, folder: str, year: int = 2023, store: str | None = None,
                        root: str | None = None) -> DataFrame:
    """Load a year of all series into the raw tables at ``root``, except for areas with missing series.

    Without a bronze ``store``, one is filled from all landed chunks first.
    """
    index, _, catalog = _landed(spark, folder)
    if store is None:
        store = fresh_dir(spark, "bronze")
        backfill_landed_chunks(spark, folder, root=store)
    return year_load.load_warehouse_year(spark, store, index, catalog, root or fresh_dir(spark, "raw"), year)


def missing_series_report(spark, folder, year: int | None = None):
    index, _, catalog = _landed(spark, folder)
    readings, year = _year_readings(spark, folder, year)
    # The catalog is a fixed dimension of published series (16 rows).
    rows = [(r.series_id, r.series_name, r.domain) for r in catalog.select("series_id", "series_name", "domain").collect()]
    return warehouse.missing_series_report(readings, index, rows, year)


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare landed chunks, CSV exports and warehouse tables slot by slot, by area, series and month."""
    index, payloads, catalog = _landed(spark, folder)
    gen, load, price, _ = jobs._inputs(spark, folder)
    landed = chunks.landed_readings(index, payloads, catalog, extra=("chunk_start_ms",)).where("domain <> 'unknown'")
    exported = export_load.loaded_readings(export_load.export_readings(tables.export_lines(spark, folder)))
    stored = reconciliation.warehouse_values(gen, load, price, tables.CONSUMPTION_SERIES, tables.PRICE_SERIES)
    at = F.col("datetime").alias("timestamp_utc")
    return reconciliation.reconcile_sources({
        "chunk": landed.select("area", "series_name", at, "value", F.struct("landed_at", "chunk_start_ms").alias("version")),
        "export": exported.select("area", "series_name", at, "value", F.struct(F.lit(None).cast("timestamp"), F.lit(None).cast("bigint")).alias("version")),
        "warehouse": stored.withColumn("version", F.struct("loaded_at", F.lit(None).cast("bigint")))})


def chunk_landing_audit(spark, folder):
    index, payloads, _ = _landed(spark, folder)
    return chunks.chunk_landing_audit(index, payloads)


def reload_idempotence_check(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Load years Y-1, Y, Y+1, reload Y, and compare per-year counts with the single load."""
    readings, year = _year_readings(spark, folder, year, around=1)
    work = fresh_dir(spark, "reload-check")
    # Decode the landed chunks once; the four loads read the decoded rows.
    write_table(warehouse.generation_rows(readings, tables.catalog(spark, folder)), f"{work}/decoded")
    rows = spark.read.parquet(f"{work}/decoded")
    table = f"{work}/raw_generation"
    for y in (year - 1, year, year + 1):
        warehouse.load_year(spark, rows, table, y)
    schema = rows.withColumn("year", F.lit(year)).schema
    snap = f"{work}/counts_single"
    warehouse.read_raw(spark, table, schema).groupBy("year").agg(F.count(F.lit(1)).alias("rows_after_single")) \
        .write.mode("overwrite").parquet(snap)
    warehouse.load_year(spark, rows, table, year)
    after = warehouse.read_raw(spark, table, schema)
    counts = after.groupBy("year").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_after_reload"),
        F.count(F.when(F.year(F.to_date("date")) != F.col("year"), 1)).cast("bigint").alias("boundary_rows"))
    dups = after.groupBy("year", "area", "timestamp_utc", "energy_type").count().where(F.col("count") > 1) \
        .groupBy("year").agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"))
    years = spark.range(year - 1, year + 2).select(F.col("id").cast("int").alias("year"))
    out = years.join(spark.read.parquet(snap), "year", "left").join(counts, "year", "left").join(dups, "year", "left")
    return out.select("year",
                      F.coalesce("rows_after_single", F.lit(0)).cast("bigint").alias("rows_after_single"),
                      F.coalesce("rows_after_reload", F.lit(0)).cast("bigint").alias("rows_after_reload"),
                      F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
                      F.coalesce("boundary_rows", F.lit(0)).cast("bigint").alias("boundary_rows"))


# ---------------------------------------------------------------- raw quality

def _first_reading_year(gen: DataFrame) -> int:
    return gen.agg(F.min(clock.utc_year(F.col("timestamp_utc")))).first()[0]


def quality_check_year(spark, folder, year: int | None = None):
    gen, load, price, _ = jobs._inputs(spark, folder)
    return quality.quality_check_year(gen, load, price, year or _first_reading_year(gen))


def dq_completeness(spark, folder, year: int | None = None, energy_type: str = "biomass"):
    gen, _, _, _ = jobs._inputs(spark, folder)
    return quality.dq_completeness(gen, year or _first_reading_year(gen), energy_type)


def dq_constraints(spark, folder):
    gen, load, price, _ = jobs._inputs(spark, folder)
    return quality.dq_constraints(gen, load, price)


def dq_domain_gates(spark, folder):
    gen, load, _, _ = jobs._inputs(spark, folder)
    return quality.dq_domain_gates(gen, load)


def late_arrival_report(spark, folder, lag_hours: int = 48):
    gen, load, price, _ = jobs._inputs(spark, folder)
    return audits.late_arrival_report({"gen_readings": gen, "load_readings": load, "price_readings": price},
                                      lag_hours)


def restatement_audit(spark, folder):
    gen, _, _, _ = jobs._inputs(spark, folder)
    return audits.restatement_audit(gen)


# --------------------------------------------------------------------- trends

def green_streaks(spark, folder):
    return trends.green_streaks(jobs.energy_balance(spark, folder))


def area_green_ranking(spark, folder):
    return trends.area_green_ranking(jobs.energy_balance(spark, folder))


def approx_price_quantiles(spark, folder):
    _, _, price, _ = jobs._inputs(spark, folder)
    return trends.approx_price_quantiles(price)


def approx_residual_duration(spark, folder):
    _, load, _, _ = jobs._inputs(spark, folder)
    return trends.approx_residual_duration(load)


def price_from_residual_load_model(spark, folder, cutoff=None):
    """Held-out price predictions; the fitted parameters and the test error are recorded below the shared folder."""
    predictions, model = trends.train_price_model(jobs.energy_balance(spark, folder), cutoff)
    run = fresh_dir(spark, "price-model")
    model.write.mode("overwrite").parquet(f"{run}/parameters")
    write_table(predictions, f"{run}/predictions")
    stored = spark.read.parquet(f"{run}/predictions")
    trends.price_model_error(stored).write.mode("overwrite").parquet(f"{run}/test_error")
    return stored


def green_hour_forecast(spark: SparkSession, folder: str, cutoff: dt.date | None = None) -> DataFrame:
    """Residual load forecast 12 hours ahead, for dates from ``cutoff`` on (by default the last fifth of all dates).

    The forecast and its error are recorded below the shared folder.
    """
    _, load, _, _ = jobs._inputs(spark, folder)
    shared_dir(spark)
    hours = forecast.residual_hours(load).checkpoint()
    run = fresh_dir(spark, "green-hours")
    write_table(forecast.forecast_residual_load(hours, cutoff or forecast.default_cutoff(hours)), f"{run}/forecast")
    stored = spark.read.parquet(f"{run}/forecast")
    forecast.forecast_errors(stored).write.parquet(f"{run}/errors")
    return stored
