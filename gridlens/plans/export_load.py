"""Loading a folder of CSV exports into the raw warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridlens.functions import clock
from gridlens.plans.writes import write_table
from gridlens.session import shared_dir, use_utc
from gridlens.settings import DEFAULT, Settings
from gridlens.sources import exports, warehouse
from gridlens.sources.tables import CONSUMPTION_SERIES, GENERATION_TYPES, PRICE_SERIES


def export_readings(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Catalog series of the exports, one reading per area, series and slot; the later line wins.

    A price file lists several bidding zones, of which only the file's own area counts.
    """
    kind, series = F.col("kind"), F.col("series")
    own_zone = series == exports.normalize_header(F.concat(F.lit("Bidding zone "), F.col("area")))
    name = (F.when((kind == "generation") & series.isin(*GENERATION_TYPES), series)
            .when((kind == "consumption") & series.isin(*CONSUMPTION_SERIES), series)
            .when((kind == "prices") & own_zone, PRICE_SERIES))
    rows = exports.clean_export_file(lines, settings).withColumn("series_name", name).withColumn(
        "domain", F.when(kind == "prices", "price").otherwise(kind))
    rows = rows.where("series_name is not null and value is not null and timestamp_utc is not null")
    # Keys hardly repeat, so aggregating before the shuffle would only sort all values of a scan split in memory.
    # Dealt and sorted by slot, the readings also suit ``loaded_readings``.
    slot = ["area", "domain", "datetime"]
    rows = rows.select("area", "domain", F.col("timestamp_utc").alias("datetime"), "series_name", "value", "file_name", "line_no").repartition(*slot)
    return rows.groupBy(*slot, "series_name").agg(F.max_by("value", F.struct("file_name", "line_no")).alias("value")).select(
        "area", "series_name", "domain", "datetime", "value")


def loaded_readings(readings: DataFrame) -> DataFrame:
    """The exported readings that the raw tables take in: other consumption series need a grid load at their slot."""
    alone = Window.partitionBy("area", "domain", "datetime")
    has_load = F.max(F.col("series_name") == "grid_load").over(alone)
    return readings.withColumn("_kept", (F.col("domain") != "consumption") | has_load).where("_kept").drop("_kept")


def load_export_folder(spark: SparkSession, folder: str, catalog: DataFrame, tables: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write ``generation``, ``consumption`` and ``prices`` below ``tables`` from the exports in ``folder``.

    Lines without a readable start time go to ``unreadable`` beside them.  Returns
    the stored values, one row per area, series and slot.
    """
    use_utc(spark)
    shared_dir(spark)
    lines = exports.read_export_lines(spark, folder)
    exports.unreadable_lines(lines).write.mode("overwrite").parquet(f"{tables}/unreadable")
    readings = export_readings(lines, settings).checkpoint()
    for table, rows in (("generation", warehouse.generation_rows(readings, catalog, settings)),
                        ("consumption", warehouse.consumption_rows(readings, settings)),
                        ("prices", warehouse.price_rows(readings, settings))):
        year = F.year(clock.utc_wall(F.col("timestamp_utc")))
        write_table(rows.withColumn("loaded_at", F.current_timestamp()).withColumn("year", year), f"{tables}/{table}",
                    ["year"], ["area", "timestamp_utc"])
    return _stored_values(spark, tables)


def _stored_values(spark: SparkSession, tables: str) -> DataFrame:
    raw = "area string, timestamp_utc timestamp, date string, "
    read = lambda table, columns: spark.read.schema(raw + columns).parquet(f"{tables}/{table}")
    long = lambda rows, name, domain, value: rows.select(
        "area", name.alias("series_name"), "timestamp_utc", F.lit(domain).alias("domain"), F.col(value).alias("value"), "date")
    found = long(read("generation", "energy_type string, value_mwh double"), F.col("energy_type"), "generation", "value_mwh")
    found = found.union(long(read("prices", "price_eur_mwh double"), F.lit(PRICE_SERIES), "price", "price_eur_mwh"))
    wide = read("consumption", ", ".join(f"{s} double" for s in CONSUMPTION_SERIES))
    for series in CONSUMPTION_SERIES:
        found = found.union(long(wide.where(F.col(series).isNotNull()), F.lit(series), "consumption", series))
    return found
