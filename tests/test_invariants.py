"""Invariants: incremental equals full, streaming equals batch, reloads and reruns are idempotent."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens.operators import balance, mix
from gridlens.plans import incremental, jobs, notebook_jobs
from gridlens.sources import tables
from gridlens.streaming import hourly
from tests.staging_files import cut_points, land
from tests.support import rows_equal


def same_rows(a, b, key, abs_tol=1e-6):
    cols = a.columns
    assert cols == b.columns
    ra = sorted(a.collect(), key=lambda r: tuple(str(r[k]) for k in key))
    rb = sorted(b.collect(), key=lambda r: tuple(str(r[k]) for k in key))
    assert len(ra) == len(rb)
    bad = [(x, y) for x, y in zip(ra, rb) if not rows_equal(tuple(x), tuple(y), 1e-9, abs_tol)]
    assert not bad, bad[:2]


def inputs(spark, folder):
    return (tables.generation(spark, folder), tables.consumption(spark, folder), tables.prices(spark, folder),
            tables.catalog(spark, folder))


def test_incremental_fact_equals_full_build(spark, folder):
    gen, load, price, cat = inputs(spark, folder)
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "fact")
    for c in cut_points(gen, "loaded_at", 3):
        early = [d.where(F.unix_micros("loaded_at") <= c) for d in (gen, load, price)]
        incremental.upsert_energy_balance(spark, *early, cat, target)
    incremental.upsert_energy_balance(spark, gen, load, price, cat, target)
    same_rows(incremental.read_fact(spark, target), balance.energy_balance(gen, load, price, cat),
              ["area", "date", "hour_berlin"])


def test_mix_refresh_follows_the_high_water_mark(spark, sf001):
    gen, load, price, _ = inputs(spark, sf001)
    c = cut_points(gen, "loaded_at", 2)[0]
    early = [d.where(F.unix_micros("loaded_at") <= c) for d in (gen, load, price)]
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "mix")
    incremental.upsert_energy_mix(spark, *early, target)
    first = incremental.read_mix(spark, target)
    h = first.agg(F.max("timestamp_utc")).first()[0]
    before = spark.createDataFrame(first.where(F.col("timestamp_utc") < F.lit(h)).collect(), first.schema)
    incremental.upsert_energy_mix(spark, gen, load, price, target)
    after = incremental.read_mix(spark, target)
    key = ["area", "timestamp_utc", "energy_type"]
    same_rows(after.where(F.col("timestamp_utc") < F.lit(h)), before, key)
    fresh = mix.energy_mix(gen, load, price)
    same_rows(after.where(F.col("timestamp_utc") >= F.lit(h)), fresh.where(F.col("timestamp_utc") >= F.lit(h)), key)
    # Running again with the same inputs changes nothing.
    snapshot = spark.createDataFrame(after.collect(), after.schema)
    incremental.upsert_energy_mix(spark, gen, load, price, target)
    same_rows(incremental.read_mix(spark, target), snapshot, key)


def test_mix_refresh_fails_on_schema_change(spark, sf001):
    gen, load, price, _ = inputs(spark, sf001)
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "mix")
    incremental.upsert_energy_mix(spark, gen, load, price, target)
    n = incremental.read_mix(spark, target).count()
    with pytest.raises(incremental.SchemaChanged):
        incremental.upsert_energy_mix(spark, gen.withColumn("value_mwh", F.col("value_mwh").cast("float")),
                                      load, price, target)
    assert incremental.read_mix(spark, target).count() == n


def test_streamed_fact_equals_batch_build(spark, folder):
    gen, load, price, cat = inputs(spark, folder)
    work = tempfile.mkdtemp(prefix="run-")
    cuts = cut_points(gen.select("loaded_at").union(load.select("loaded_at")).union(price.select("loaded_at")),
                      "loaded_at", 4)
    for parts in (range(0, 2), range(2, 4)):
        for name, df in (("g", gen), ("c", load), ("p", price)):
            land(df, "loaded_at", cuts, f"{work}/{name}", parts)
        hourly.streaming_hourly_balance(spark, f"{work}/g/*", f"{work}/c/*", f"{work}/p/*", cat, f"{work}/out",
                                        f"{work}/ckpt", max_files_per_trigger=1)
    same_rows(hourly.read_hourly_balance(spark, f"{work}/out"), balance.energy_balance(gen, load, price, cat),
              ["area", "date", "hour_berlin"])


def test_streamed_negative_price_hours_equal_batch(spark, folder):
    _, _, price, _ = inputs(spark, folder)
    work = tempfile.mkdtemp(prefix="run-")
    cuts = cut_points(price, "loaded_at", 4)
    for parts in (range(0, 2), range(2, 4)):
        land(price, "loaded_at", cuts, f"{work}/p", parts)
        hourly.streaming_negative_price_hours(spark, f"{work}/p/*", f"{work}/out", f"{work}/ckpt",
                                              max_files_per_trigger=1)
    got = hourly.read_negative_price_hours(spark, f"{work}/out")
    hours = balance.latest_prices_by_hour(price).where(F.col("price_eur_mwh").isNotNull()) \
        .groupBy("area", "date", "hour_berlin").agg(F.avg("price_eur_mwh").alias("p"))
    want = hours.groupBy("area", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("priced_hours"),
        F.count(F.when(F.col("p") < 0, 1)).cast("bigint").alias("negative_hours"),
        F.min("p").alias("min_hour_price"))
    same_rows(got, want, ["area", "date"])


def test_backfill_rerun_leaves_the_store_unchanged(spark, sf001):
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "bronze")
    first = notebook_jobs.backfill_landed_chunks(spark, sf001, root=root)
    snapshot = spark.createDataFrame(first.collect(), first.schema)
    second = notebook_jobs.backfill_landed_chunks(spark, sf001, root=root)
    same_rows(second, snapshot, ["area", "series_id", "datetime"])
    assert second.groupBy("area", "series_id", "datetime").count().where("count > 1").count() == 0


def test_year_reload_is_idempotent(spark, sf001):
    for r in notebook_jobs.reload_idempotence_check(spark, sf001).collect():
        assert r.rows_after_single == r.rows_after_reload and r.duplicate_keys == 0


def test_fact_does_not_depend_on_partitioning(spark, sf001):
    full = jobs.energy_balance(spark, sf001)
    base = spark.createDataFrame(full.collect(), full.schema)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        same_rows(jobs.energy_balance(spark, sf001), base, ["area", "date", "hour_berlin"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_csv_round_trip_is_exact(spark, folder):
    wide = jobs.widen_generation(spark, folder)
    snapshot = spark.createDataFrame(wide.collect(), wide.schema)
    back = jobs.api_series_csv_roundtrip(spark, folder)
    same_rows(back, snapshot, ["area", "timestamp_utc"], abs_tol=0.0)


def test_year_load_reports_missing_types(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "raw")
    loaded = notebook_jobs.load_generation_year(spark, sf001, table=table)
    present = {r.energy_type for r in loaded.select("energy_type").distinct().collect()}
    missing = {r.energy_type for r in spark.read.parquet(f"{table}/_missing_types").collect()}
    assert present.isdisjoint(missing) and len(present | missing) == len(tables.GENERATION_TYPES)


def test_full_build_writes_every_model(spark, sf001):
    from gridlens.plans.build import build_all_models
    root = os.path.join(tempfile.mkdtemp(prefix="run-"), "models")
    counts = {r.model: r.rows for r in build_all_models(spark, sf001, root=root).collect()}
    assert counts["fct_energy_balance"] == jobs.energy_balance(spark, sf001).count()
    assert counts["rpt_daily_summary"] == jobs.daily_summary(spark, sf001).count()
    assert counts["mart_energy_mix"] == jobs.energy_mix(spark, sf001).count()
    assert len(counts) == 25
