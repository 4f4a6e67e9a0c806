"""Rankings and deciles on small tables with figures worked out by hand."""

import datetime as dt

import pytest

from gridlens.operators import trends


def test_areas_are_ranked_within_each_month(spark):
    day, later = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
    hours = [("A", day, -1.0, 10.0), ("A", day, 5.0, 30.0), ("B", day, -1.0, None), ("B", day, -2.0, 4.0), ("C", day, 0.0, 1.0), ("C", day, -3.0, 2.0),
             ("C", later, None, None), ("A", later, -1.0, -5.0)]
    fact = spark.createDataFrame(hours, "area string, date date, avg_residual_load_mwh double, avg_price_eur_mwh double")
    found = {(r.month, r.area): (r.area_rank, r.areas_in_month, r.green_hours, r.green_pct, r.avg_price) for r in trends.area_green_ranking(fact).collect()}
    assert found == {
        (5, "B"): (1, 3, 2, 100.0, 4.0), (5, "A"): (2, 3, 1, 50.0, 20.0), (5, "C"): (3, 3, 1, 50.0, 1.5),
        (6, "A"): (1, 2, 1, 100.0, -5.0), (6, "C"): (2, 2, 0, 0.0, None)}


def test_deciles_of_residual_load_count_the_latest_value_of_each_slot(spark):
    noon = dt.datetime(2023, 1, 1, 11, tzinfo=dt.timezone.utc)  # 12 o'clock in Berlin
    loaded = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
    rows = [("A", noon + dt.timedelta(days=i), float(i - 10), loaded) for i in range(1, 51)]
    rows += [("A", rows[0][1], 1e6, loaded - dt.timedelta(days=1)), ("A", noon + dt.timedelta(hours=3), None, loaded)]
    load = spark.createDataFrame(rows, "area string, timestamp_utc timestamp, residual_load double, loaded_at timestamp")
    found = trends.approx_residual_duration(load).orderBy("decile").collect()
    assert [(r.hour_berlin, r.decile, r.n, r.value) for r in found] == [(12, k, 50, 5.0 * k - 10) for k in range(1, 10)]
    assert all(r.negative_share == pytest.approx(9 / 50) for r in found)
