"""Physical-plan checks: built-in expressions only, pushdown, and the intended shuffles."""

import re

import pytest

from gridlens.operators import period_reports, quality
from gridlens.plans import export_load, jobs, notebook_jobs
from gridlens.sources import tables


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_aqe(spark):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", old)


BATCH_JOBS = [jobs.energy_balance, jobs.energy_mix, jobs.daily_summary, jobs.price_analysis, jobs.renewable_trend,
              jobs.top_greenest_days, notebook_jobs.market_frame, notebook_jobs.dq_time_gaps,
              notebook_jobs.restatement_audit, notebook_jobs.approx_price_quantiles]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_run_without_python_workers(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_fact_shuffles_each_input_once(no_aqe, sf001):
    plan = physical(jobs.energy_balance(no_aqe, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 3
    assert all(e.startswith("area") and "date" in e and "hour_berlin" in e for e in exchanges)


def test_market_frame_shuffles_each_line_once(no_aqe, sf001):
    plan = physical(notebook_jobs.market_frame(no_aqe, sf001))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert sum(1 for k in keys if k.startswith("area") and "timestamp_utc" in k) == 1
    assert "SortMergeJoin" not in plan and "Generate" not in plan
    # Besides the pivot, only the lines of days with a repeated hour move.
    others = [part for part in plan.split("Exchange ")[1:] if part.startswith("hashpartitioning(file_name")]
    assert len(keys) == 2 and len(others) == 1 and re.search(r"Filter [^\n]*substring_index", others[0])


def test_year_filter_reaches_the_scan(spark, sf001):
    df = quality.in_utc_year(tables.generation(spark, sf001), 2023)
    plan = physical(df)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(timestamp_utc", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical(jobs.energy_balance(spark, sf001))
    gen_scan = [s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", plan) if "energy_type" in s][0]
    assert "category" not in gen_scan and "date" not in gen_scan


def test_slot_level_windows_are_partitioned(spark, sf001):
    for job in (notebook_jobs.dq_time_gaps, notebook_jobs.clean_exports, jobs.price_analysis):
        plan = physical(job(spark, sf001))
        assert "Exchange SinglePartition" not in plan


def test_report_period_reaches_every_readings_scan(spark, sf001):
    june = period_reports.period_from("2023-06-01", "2023-06-30")
    plan = physical(jobs.hourly_distribution(spark, sf001, june))
    scans = re.findall(r"FileScan parquet \[[^\]]*timestamp_utc.*", plan)
    assert len(scans) == 3 and all("GreaterThanOrEqual(timestamp_utc" in s for s in scans)


def test_year_load_scans_only_chunks_of_the_year(spark, sf001):
    readings, _ = notebook_jobs._year_readings(spark, sf001, 2023)
    assert "GreaterThanOrEqual(chunk_start_ms" in physical(readings)


def test_restatements_are_found_with_one_sort(no_aqe, sf001):
    plan = physical(notebook_jobs.restatement_audit(no_aqe, sf001))
    assert "HashAggregate" not in plan and len(re.findall(r"\bSort \[", plan)) == 1 and plan.count("Exchange ") == 1


def test_latest_generation_is_joined_in_the_order_it_was_aggregated_in(no_aqe, sf001):
    plan = physical(jobs.capture_prices(no_aqe, sf001))
    assert not re.search(r"HashAggregate\(keys=\[area#\d+, timestamp_utc#\d+, energy_type", plan)
    assert len(re.findall(r"\bSort \[area[^\]]*energy_type", plan)) == 1


def test_repeated_keys_are_not_counted_in_hash_tables(no_aqe, sf001):
    plan = physical(notebook_jobs.dq_constraints(no_aqe, sf001))
    assert not re.search(r"HashAggregate\(keys=\[area#\d+, timestamp_utc#\d+, energy_type", plan)


def test_sources_are_aggregated_only_after_the_shuffle(no_aqe, sf001):
    plan = physical(notebook_jobs.source_reconciliation(no_aqe, sf001))
    dealt = re.search(r"Exchange hashpartitioning\(area#\d+, series_name#\d+, timestamp_utc#\d+[^)]*\), REPARTITION_BY_COL", plan)
    assert dealt and "partial_max_by(value" in plan[:dealt.start()]


def test_exported_values_are_aggregated_only_after_the_shuffle(no_aqe, sf001):
    plan = physical(export_load.loaded_readings(export_load.export_readings(tables.export_lines(no_aqe, sf001))))
    values, dealt = plan.index("partial_max_by(value"), plan.index("REPARTITION_BY_COL")
    assert values < dealt
    # The order of the aggregation also serves the search for slots with a grid load.
    assert len(re.findall(r"\bSort \[", plan[:dealt])) == 1
