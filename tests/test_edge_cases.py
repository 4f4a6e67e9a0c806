"""Small hand-built inputs for daylight-saving days, thresholds, duplicates and parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlens.functions import clock
from gridlens.operators import balance, dedupe, market, mix, reports, staging
from gridlens.sources import exports, tables

UTC = dt.timezone.utc
GEN = tables.SCHEMAS["gen_readings"]
LOAD = tables.SCHEMAS["load_readings"]
PRICE = tables.SCHEMAS["price_readings"]
CAT = tables.SCHEMAS["series_catalog"]


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


LOADED = ts(2024, 6, 1)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(i + 1, t, "generation", "renewable" if i < 5 else "fossil", "MWh")
            for i, t in enumerate(tables.GENERATION_TYPES)]
    return spark.createDataFrame(rows, CAT)


def slots(start, n):
    return [start + dt.timedelta(minutes=15 * i) for i in range(n)]


def frames(spark, instants, gen_value=1.0, load_value=1.0, price=10.0):
    g = spark.createDataFrame([(t, "biomass", gen_value, "renewable", "x", "A", LOADED) for t in instants], GEN)
    c = spark.createDataFrame([(t, load_value, -1.0, 0.0, "x", "A", LOADED) for t in instants], LOAD)
    p = spark.createDataFrame([(t, price, "day_ahead", "x", "A", LOADED) for t in instants], PRICE)
    return g, c, p


def test_autumn_change_merges_both_two_oclock_hours(spark, catalog):
    # 00:00-01:45 UTC on 2023-10-29 are the summer and the winter 02:00 local hour.
    g, c, p = frames(spark, slots(ts(2023, 10, 28, 23), 12))
    rows = {(r.date, r.hour_berlin): r for r in balance.energy_balance(g, c, p, catalog).collect()}
    assert sorted(h for (_, h) in rows) == [1, 2]
    two = rows[(dt.date(2023, 10, 29), 2)]
    assert two.total_generation_mwh == 8.0 and two.total_grid_load_mwh == 8.0


def test_spring_change_has_no_two_oclock_hour(spark, catalog):
    g, c, p = frames(spark, slots(ts(2024, 3, 30, 23), 96 - 4))
    fact = balance.energy_balance(g, c, p, catalog)
    hours = sorted(r.hour_berlin for r in fact.collect())
    assert len(hours) == 23 and 2 not in hours
    daily = reports.daily_summary(fact).first()
    assert daily.deficit_hours == 24 - daily.surplus_hours  # nominal 24-hour day even with 23 rows


def test_summed_load_and_the_compat_average(spark, catalog):
    g, c, p = frames(spark, slots(ts(2024, 1, 10, 10), 4), gen_value=100.0, load_value=100.0)
    fixed = balance.energy_balance(g, c, p, catalog).first()
    assert fixed.supply_ratio == 1.0 and fixed.is_surplus == 0
    compat = balance.energy_balance_compat(g, c, p, catalog).first()
    assert compat.supply_ratio == 4.0 and compat.is_surplus == 1
    # 10:00 UTC is 11:00 local; applying the offset twice gives 12:00.
    assert fixed.hour_berlin == 11 and compat.hour_berlin == 12


def test_latest_delivery_wins_and_null_counts_as_missing(spark, catalog):
    t = ts(2024, 1, 10, 10)
    g = spark.createDataFrame([
        (t, "biomass", 5.0, "renewable", "x", "A", ts(2024, 1, 11)),
        (t, "biomass", 7.0, "renewable", "x", "A", ts(2024, 1, 12)),
        (t, "lignite", 3.0, "fossil", "x", "A", ts(2024, 1, 11)),
        (t, "lignite", None, "fossil", "x", "A", ts(2024, 1, 12)),
        (t, "lignite", None, "fossil", "x", "A", ts(2024, 1, 12)),
    ], GEN)
    _, c, p = frames(spark, [t])
    row = balance.energy_balance(g, c, p, catalog).first()
    assert row.total_generation_mwh == 7.0 and row.energy_types_count == 1 and row.energy_categories_count == 1
    kept = dedupe.dedupe_readings(g).orderBy("energy_type").collect()
    assert [(r.energy_type, r.value_mwh) for r in kept] == [("biomass", 7.0), ("lignite", None)]
    m = mix.energy_mix(g, c, p).collect()
    assert [(r.energy_type, r.generation_mwh) for r in m] == [("biomass", 7.0)]


def test_missing_and_zero_load_take_the_else_labels(spark, catalog):
    t = ts(2024, 1, 10, 10)
    g, _, _ = frames(spark, [t, t + dt.timedelta(hours=1)])
    c = spark.createDataFrame([(t, 0.0, None, 0.0, "x", "A", LOADED)], LOAD)
    p = spark.createDataFrame([], PRICE)
    fact = balance.energy_balance(g, c, p, catalog)
    rows = {r.hour_berlin: r for r in reports.hourly_summary(fact).collect()}
    for r in rows.values():
        assert r.supply_ratio is None
        assert (r.supply_status, r.renewable_status, r.price_tier) == ("缺口", "需补充", "极高价")
    zero_load, no_load = rows[11], rows[12]
    assert zero_load.is_surplus == 1 and no_load.is_surplus == 0 and no_load.balance_gap_mwh is None


@pytest.mark.parametrize("price,category,tier", [
    (-150.0, "negative", "负价格"), (-0.01, "negative", "负价格"), (0.0, "low", "极低价"), (20.0, "medium", "极低价"),
    (30.0, "medium", "低价"), (50.0, "high", "中价"), (80.0, "high", "高价"), (100.0, "very_high", "高价"),
    (120.0, "very_high", "极高价"), (300.0, "very_high", "极高价"),
])
def test_price_thresholds(spark, catalog, price, category, tier):
    t = ts(2024, 1, 10, 10)
    g, c, p = frames(spark, [t], price=price)
    assert staging.stg_prices(p).first().price_category == category
    assert reports.price_analysis(balance.energy_balance(g, c, p, catalog)).first().price_tier == tier


def test_week_and_weekday_numbers(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1),), (dt.date(2022, 1, 2),)], "date DATE")
    got = df.select(*clock.calendar_columns(F.col("date"))).orderBy("week").collect()
    assert [(r.week, r.day_of_week_num, r.day_of_week_name) for r in got] == [(0, 7, "Saturday"), (1, 1, "Sunday")]


def test_staging_keeps_utc_year_and_local_date(spark):
    g = spark.createDataFrame([(ts(2023, 12, 31, 23), "biomass", 1.0, "renewable", "x", "A", LOADED)], GEN)
    r = staging.stg_generation(g).first()
    assert (r.year, r.month, r.quarter) == (2023, 12, 4)
    assert r.berlin_date == dt.date(2024, 1, 1) and r.hour_berlin == 0 and r.date_string == "2024-01-01"


def test_export_values_and_headers(spark):
    # Made-up export lines for the test.
    lines = [
        ("exports/A/generation_A_2023.csv", 1,
         "Start date;End date;Wind onshore [MWh] Original resolutions;Ø Neighbour zones [€/MWh] x;Bidding zone A [€/MWh] y"),
        ("exports/A/generation_A_2023.csv", 2, "Jan 5, 2024 1:00 PM;Jan 5, 2024 1:15 PM;1,234.50;-;nan"),
        ("exports/A/generation_A_2023.csv", 3, "Jan 5, 2024 1:15 PM;Jan 5, 2024 1:30 PM;None;;abc"),
        ("exports/A/generation_A_2023.csv", 4, "Jan 5, 2024 1:30 PM;Jan 5, 2024 1:45 PM; 5,120.25 ;-3.5;n/a"),
    ]
    df = spark.createDataFrame(lines, tables.SCHEMAS["export_lines"])
    got = {(r.line_no, r.series): r.value for r in exports.clean_export_file(df).collect()}
    assert got[(2, "wind_onshore")] == 1234.5 and got[(4, "wind_onshore")] == 5120.25
    assert got[(4, "neighbour_zones")] == -3.5
    assert {k[1] for k in got} == {"wind_onshore", "neighbour_zones", "bidding_zone_a"}
    nulls = [(2, "neighbour_zones"), (2, "bidding_zone_a"), (3, "wind_onshore"), (3, "neighbour_zones"),
             (3, "bidding_zone_a"), (4, "bidding_zone_a")]
    assert all(got[k] is None for k in nulls)


def test_export_clock_changes(spark):
    f = "exports/A/prices_A_2023.csv"
    lines = [(f, 1, "Start date;End date;Bidding zone A [€/MWh]")]
    walls = ["Oct 29, 2023 1:45 AM", "Oct 29, 2023 2:00 AM", "Oct 29, 2023 2:45 AM", "Oct 29, 2023 2:00 AM",
             "Oct 29, 2023 2:45 AM", "Oct 29, 2023 3:00 AM", "Mar 31, 2024 2:15 AM"]
    lines += [(f, i + 2, f"{w};x;1") for i, w in enumerate(walls)]
    df = spark.createDataFrame(lines, tables.SCHEMAS["export_lines"])
    got = [r.timestamp_utc for r in exports.export_lines_parsed(df).orderBy("line_no").collect()]
    want = [dt.datetime(2023, 10, 28, 23, 45), dt.datetime(2023, 10, 29, 0, 0), dt.datetime(2023, 10, 29, 0, 45),
            dt.datetime(2023, 10, 29, 1, 0), dt.datetime(2023, 10, 29, 1, 45), dt.datetime(2023, 10, 29, 2, 0),
            dt.datetime(2024, 3, 31, 1, 0)]
    assert got == want
    clean = exports.clean_export_file(df).orderBy("line_no").first()
    assert clean.end_wall == dt.datetime(2023, 10, 29, 2, 0)


def test_green_streaks_break_at_gaps_and_at_the_merged_autumn_hour(spark, catalog):
    from gridlens.operators import trends
    # Made-up readings: residual load is negative in every listed hour.
    hours = [ts(2023, 10, 27, 21), ts(2023, 10, 27, 22), ts(2023, 10, 27, 23),   # 23:00-01:00 local, over midnight
             ts(2023, 10, 28, 2),                                               # after a gap
             ts(2023, 10, 29, 0), ts(2023, 10, 29, 1), ts(2023, 10, 29, 2)]     # 02:00 summer+winter, then 03:00
    instants = [h + dt.timedelta(minutes=15 * i) for h in hours for i in range(4)]
    g, _, p = frames(spark, instants)
    c = spark.createDataFrame([(t, 10.0, -5.0, 0.0, "x", "A", LOADED) for t in instants], LOAD)
    fact = balance.energy_balance(g, c, p, catalog)
    runs = sorted((r.start_date, r.start_hour, r.end_date, r.end_hour, r.hours)
                  for r in trends.green_streaks(fact).collect())
    assert runs == [
        (dt.date(2023, 10, 27), 23, dt.date(2023, 10, 28), 1, 3),
        (dt.date(2023, 10, 28), 4, dt.date(2023, 10, 28), 4, 1),
        (dt.date(2023, 10, 29), 2, dt.date(2023, 10, 29), 2, 1),
        (dt.date(2023, 10, 29), 3, dt.date(2023, 10, 29), 3, 1),
    ]


def test_not_null_rule_fails_on_nulls(spark):
    from gridlens.operators import quality
    df = spark.createDataFrame([(None, "biomass"), (ts(2024, 1, 1), "biomass")], "timestamp_utc TIMESTAMP, energy_type STRING")
    quality.require_not_null(df, ["energy_type"], "t")
    with pytest.raises(quality.ConstraintViolated):
        quality.require_not_null(df, ["timestamp_utc", "energy_type"], "t")


def test_event_mix_compares_both_windows(spark):
    # Made-up output of one area: nuclear ends between the windows, lignite doubles.
    rows = [("Z1", "generation", dt.datetime(2023, 4, day, hour), series, value)
            for day, values in ((14, {"nuclear": 10.0, "lignite": 30.0, "biomass": 99.0}), (15, {"lignite": 1000.0}), (16, {"nuclear": None, "lignite": 60.0}))
            for series, value in values.items() for hour in (0, 23)]
    clean = spark.createDataFrame(rows, "area string, kind string, start_wall timestamp_ntz, series string, value double")
    found = {(r.phase, r.energy_type): (r.mean_mwh, r.share) for r in market.event_mix_shift(clean).collect()}
    assert found["before", "nuclear"] == (10.0, 0.25) and found["before", "lignite"] == (30.0, 0.75)
    assert found["after", "lignite"] == (60.0, 1.0) and found["after", "nuclear"] == (None, None)
