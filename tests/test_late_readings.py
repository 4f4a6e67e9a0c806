"""Streams whose files arrive out of step must give the figures of a batch build. All readings are made up."""

import datetime as dt

from gridlens.operators import balance
from gridlens.session import fresh_dir
from gridlens.streaming import hourly

SLOTS = [dt.datetime(2023, 12, 31, 22, 0), dt.datetime(2023, 12, 31, 22, 15), dt.datetime(2023, 12, 31, 23, 0), dt.datetime(2024, 1, 1, 5)]
CATALOG = [(1, "solar", "generation", "renewable"), (2, "lignite", "generation", "conventional")]


def loaded(day):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def generation(spark, day, value, slots=SLOTS, areas=("Z1", "Z2", "Z3")):
    return spark.createDataFrame([(t, kind, value, "x", "", a, loaded(day)) for t in slots for kind in ("solar", "lignite") for a in areas],
                                 hourly.GEN_SCHEMA)


def prices(spark, day, values, areas=("Z1", "Z2")):
    return spark.createDataFrame([(t, v, "day_ahead", "", a, loaded(day)) for t, v in zip(SLOTS, values) for a in areas], hourly.PRICE_SCHEMA)


def test_unaligned_streams_lose_no_reading(spark):
    work = fresh_dir(spark, "late")
    catalog = spark.createDataFrame(CATALOG, "series_id long, series_name string, domain string, category string")
    load = spark.createDataFrame([(t, 5.0, 2.0, None, "", "Z1", loaded(300)) for t in SLOTS], hourly.LOAD_SCHEMA)
    # The load is far ahead; the last delivery is older than the one before it, which restates one slot after 200 days.
    gen = [generation(spark, 1, 1.0, SLOTS[:2]), generation(spark, 200, 7.0, SLOTS[:1], ["Z1"]), generation(spark, 2, 3.0)]
    price = prices(spark, 5, [1.0, -3.0, None, 4.0])
    load.coalesce(1).write.parquet(f"{work}/load/0")
    price.coalesce(1).write.parquet(f"{work}/price/0")
    for i, part in enumerate(gen):  # each run is a restart
        part.coalesce(1).write.parquet(f"{work}/gen/{i}")
        hourly.streaming_hourly_balance(spark, f"{work}/gen/*", f"{work}/load/*", f"{work}/price/*", catalog,
                                        f"{work}/out", f"{work}/checkpoint", max_files_per_trigger=1)
    found = hourly.read_hourly_balance(spark, f"{work}/out")
    wanted = balance.energy_balance(gen[0].union(gen[1]).union(gen[2]), load, price, catalog)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, wanted.select(*found.columns).collect()), key=str)
    total = {(r.area, str(r.date), r.hour_berlin): r.total_generation_mwh for r in found.collect()}
    assert total["Z1", "2023-12-31", 23] == 20.0 and total["Z2", "2023-12-31", 23] == 12.0 and total["Z3", "2024-01-01", 6] == 6.0


def test_a_late_restatement_keeps_the_rest_of_its_day(spark):
    work = fresh_dir(spark, "late-price")
    for i, part in enumerate([prices(spark, 0, [1.0, -3.0, 2.0, 4.0]), prices(spark, 400, [None, None, None, -9.0], ["Z1"]).where("price_eur_mwh < 0")]):
        part.coalesce(1).write.parquet(f"{work}/price/{i}")
        hourly.streaming_negative_price_hours(spark, f"{work}/price/*", f"{work}/out", f"{work}/checkpoint")
    found = {(r.area, str(r.date)): (r.priced_hours, r.negative_hours, r.min_hour_price)
             for r in hourly.read_negative_price_hours(spark, f"{work}/out").collect()}
    assert found == {("Z1", "2023-12-31"): (1, 1, -1.0), ("Z2", "2023-12-31"): (1, 1, -1.0),
                     ("Z1", "2024-01-01"): (2, 1, -9.0), ("Z2", "2024-01-01"): (2, 0, 2.0)}
