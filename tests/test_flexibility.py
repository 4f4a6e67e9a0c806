"""Market values, cheap windows, negative-price runs and ramps on made-up readings with figures worked out by hand."""

import datetime as dt

from gridlens.operators import flexibility

LOADED = dt.datetime(2024, 6, 1)


def at(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def slot_prices(spark, rows):
    return spark.createDataFrame([("Z1", t, p, LOADED + dt.timedelta(days=n)) for t, p, n in rows],
                                 "area string, timestamp_utc timestamp, price_eur_mwh double, loaded_at timestamp")


def test_capture_price_uses_the_latest_price_of_each_slot(spark):
    mix = spark.createDataFrame(
        [("Z1", dt.date(2024, 1, 5), "wind", 10.0, -2.0, -20.0), ("Z1", dt.date(2024, 1, 6), "wind", 30.0, 6.0, 180.0),
         ("Z1", dt.date(2024, 1, 6), "wind", 99.0, None, None), ("Z1", dt.date(2024, 1, 6), "coal", 0.0, 6.0, 0.0)],
        "area string, berlin_date date, energy_type string, generation_mwh double, price_eur_mwh double, generation_revenue_eur double")
    prices = slot_prices(spark, [(at(5, 1), 50.0, 0), (at(5, 1), -2.0, 1), (at(6, 1), 6.0, 0), (at(6, 1), 6.0, 0), (at(7, 1), None, 0)])
    found = {r["energy_type"]: tuple(r)[3:] for r in flexibility.capture_prices(mix, prices).collect()}
    assert found == {"wind": (40.0, 160.0, 4.0, 2.0, 2.0, 0.25), "coal": (0.0, 0.0, None, 2.0, None, None)}


def test_cheapest_window_is_unbroken_and_earliest(spark):
    price = {0: 5.0, 1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 1.0, 7: -9.0, 8: -9.0, 9: -9.0}
    rows = [(at(5, 8 + k // 4, k % 4 * 15), p, 0) for k, p in price.items()]
    found = flexibility.cheapest_price_windows(slot_prices(spark, [*rows, (at(5, 9, 30), None, 0), (at(6, 8), 1.0, 0)]), hours=1).collect()
    assert [tuple(r)[1:4] for r in found] == [(dt.date(2024, 1, 5), at(5, 8, 15), 1.0)]
    assert abs(found[0]["day_price"] - sum(price.values()) / 9) < 1e-9


def test_negative_price_streaks_cross_midnight_and_clock_changes(spark):
    hours = [("2023-10-28", 23), ("2023-10-29", 0), ("2023-10-29", 1), ("2023-10-29", 2), ("2023-10-29", 3), ("2023-10-29", 5),
             ("2024-03-31", 1), ("2024-03-31", 3)]
    fact = spark.createDataFrame([("Z1", dt.date.fromisoformat(d), h, -float(h + 1), h % 2) for d, h in hours] + [("Z1", dt.date(2023, 10, 29), 4, None, 1)],
                                 "area string, date date, hour_berlin long, avg_price_eur_mwh double, is_surplus long")
    found = sorted(tuple(r)[1:] for r in flexibility.negative_price_streaks(fact).collect())
    autumn, spring = dt.date(2023, 10, 29), dt.date(2024, 3, 31)
    assert found == [(dt.date(2023, 10, 28), 23, autumn, 3, 5, -24.0, -6.8, 0.6), (autumn, 5, autumn, 5, 1, -6.0, -6.0, 1.0),
                     (spring, 1, spring, 3, 2, -4.0, -3.0, 1.0)]


def test_ramps_need_both_hours(spark):
    rows = [(at(5, 0), 100.0, 50.0), (at(5, 0, 15), 100.0, 70.0), (at(5, 1), 110.0, 90.0), (at(5, 2), 110.0, 60.0), (at(5, 3), 100.0, None),
            (at(5, 4), 100.0, 10.0), (at(5, 5), 100.0, 40.0)]
    load = spark.createDataFrame([("Z1", *r, LOADED) for r in rows], "area string, timestamp_utc timestamp, grid_load double, residual_load double, loaded_at timestamp")
    (row,) = flexibility.residual_load_ramps(load).collect()
    # Ramps: +30 at 1:00 (wind and solar fall by 20), -30 at 2:00, +30 at 5:00 (they fall by 30).
    assert tuple(row) == ("Z1", "winter", 3, 30.0, 30.0, 30.0, at(5, 1), -30.0, at(5, 2), 50 / 60)
