"""Loading export files from a folder. The files are made up for the test."""

import datetime as dt

from gridlens.plans.export_load import load_export_folder
from gridlens.session import fresh_dir

FILES = {
    "generation_Z1_2023.csv": 'Start date;End date;Wind onshore [MWh] x;"Odd" [MWh]\nOct 29, 2023 2:45 AM;;1,000.50;1\nOct 29, 2023 2:45 AM;;2;1\nsoon;;3;1\n',
    "consumption_Z1_2023.csv": "Start date;End date;Residual load [MWh];Grid load [MWh]\r\nJan 1, 2023 12:00 AM;;5;7\r\nJan 1, 2023 12:15 AM;;6;-\r\n",
    "prices_Z1_2023.csv": "Start date;End date;Bidding zone Z2 [€/MWh];Bidding zone Z1 [€/MWh]\nJul 1, 2023 12:00 AM;;1;-2\nJul 1, 2023 12:00 AM;;1;-3",
}


def test_files_fill_the_raw_tables(spark, tmp_path):
    (tmp_path / "exports" / "Z1").mkdir(parents=True)
    for name, text in FILES.items():
        (tmp_path / "exports" / "Z1" / name).write_bytes(text.encode())
    catalog = spark.createDataFrame([(1, "wind_onshore", "generation", "renewable")], "series_id long, series_name string, domain string, category string")
    tables = fresh_dir(spark, "exports")
    found = load_export_folder(spark, str(tmp_path), catalog, tables)
    assert sorted(map(tuple, found.collect())) == [
        ("Z1", "day_ahead", dt.datetime(2023, 6, 30, 22), "price", -3.0, "2023-07-01"),
        ("Z1", "grid_load", dt.datetime(2022, 12, 31, 23), "consumption", 7.0, "2023-01-01"),
        ("Z1", "residual_load", dt.datetime(2022, 12, 31, 23), "consumption", 5.0, "2023-01-01"),
        ("Z1", "wind_onshore", dt.datetime(2023, 10, 29, 0, 45), "generation", 1000.5, "2023-10-29"),
        ("Z1", "wind_onshore", dt.datetime(2023, 10, 29, 1, 45), "generation", 2.0, "2023-10-29")]
    assert [tuple(r) for r in spark.read.parquet(f"{tables}/unreadable").collect()] == [("exports/Z1/generation_Z1_2023.csv", 4, "soon;;3;1")]
    assert spark.read.parquet(f"{tables}/generation").where("loaded_at is null").count() == 0
