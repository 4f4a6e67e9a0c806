"""Semicolon-separated CSV exports, stored as one row per file line.

Line 1 of each file is the header: ``Start date;End date;`` followed by value
columns such as ``Wind onshore [MWh] Original resolutions``.  Data lines carry
local wall-clock start and end times like ``Oct 29, 2023 2:45 AM`` and values
with thousands commas.  Everything is read as text and typed explicitly.
"""

from __future__ import annotations

import datetime as dt
from functools import cache
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from gridlens.functions import clock
from gridlens.settings import DEFAULT, Settings

WALL_FORMAT = "MMM d, yyyy h:mm a"
# Value texts that stand for a missing value.
MISSING_TEXTS = ["-", "nan", "None"]
#: Header text that is broadcast at most; a file has about 1,000 characters of it.
HEADER_CHARS = 32_000_000
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all export files below ``folder`` (``.../exports/<area>/<file>``): ``file_name``, ``line_no``, ``line``.

    A file holds one area's series for a year, so it is read whole; that keeps its
    lines numbered and its header with them.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    files = files.select(F.substring_index("_metadata.file_path", "/", -3).alias("file_name"),
                         F.regexp_replace("value", r"\r?\n\z", "").alias("text"))
    lines = files.select("file_name", F.posexplode(F.split("text", r"\r?\n", -1)).alias("at", "line"))
    return lines.select("file_name", (F.col("at") + 1).cast("bigint").alias("line_no"), "line")


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose start time does not parse."""
    return lines.where((F.col("line_no") > 1) & parse_wall(F.split("line", ";", -1)[0]).isNull())


def normalize_header(h):
    """Series name of a header: text before ' [', trimmed, lower-cased, non-alphanumeric runs to '_'."""
    base = F.lower(F.trim(F.substring_index(h, " [", 1)))
    return F.regexp_replace(F.regexp_replace(base, "[^0-9a-zA-Z]+", "_"), "^_+|_+$", "")


def parse_wall(text):
    """Wall-clock time of an export field, NULL when it does not parse."""
    return F.try_to_timestamp(F.trim(text), F.lit(WALL_FORMAT)).cast("timestamp_ntz")


def parse_value(text):
    """Number of a value field: trimmed, missing markers to NULL, commas removed, non-numbers to NULL."""
    t = F.trim(text)
    plain = F.regexp_replace(t, ",", "")
    return F.when(~t.isin(*MISSING_TEXTS) & plain.rlike(DECIMAL), plain.cast("double"))


@cache
def _days_with_repeated_hours(zone: str) -> list[str]:
    """Days from 1970 to 2100 on which the clocks of a zone go back, as the exports write them."""
    days = [dt.datetime(1970, 1, 1, tzinfo=ZoneInfo(zone)) + dt.timedelta(days=i) for i in range(365 * 130)]
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    return [f"{months[a.month - 1]} {a.day}, {a.year}" for a, b in zip(days, days[1:]) if b.utcoffset() < a.utcoffset()]


def _broadcast_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``headers``, sent to every task if they are small, so that the lines need not be shuffled to meet them."""
    size = lines.where(F.col("line_no") == 1).agg(F.sum(F.length("line"))).first()[0] or 0
    return F.broadcast(headers) if size <= HEADER_CHARS else headers


def export_lines_parsed(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Data lines with their file's series names, wall times and UTC start.

    Columns: file_name, line_no, area, kind, start_text, end_text, start_wall,
    end_wall_raw, names (array), fields (array of value texts), timestamp_utc.

    UTC start: an ambiguous autumn wall time is summer time at its first
    occurrence in the file (line order) and winter time at later ones; a wall
    time inside the spring gap becomes the first instant after the gap.
    """
    split = lines.select("file_name", "line_no", F.split("line", ";", -1).alias("_f"))
    values = F.slice("_f", 3, F.greatest(F.size("_f") - 2, F.lit(0)))
    header = split.where(F.col("line_no") == 1).select(
        "file_name", F.transform(values, normalize_header).alias("names"))
    data = split.where(F.col("line_no") > 1).join(_broadcast_headers(lines, header), "file_name", "left")
    seg = F.split("file_name", "/")
    start_wall = parse_wall(F.col("_f")[0])
    d = data.select(
        "file_name", "line_no",
        F.element_at(seg, 2).alias("area"),
        F.regexp_extract("file_name", r"(generation|consumption|prices)_[^/]*$", 1).alias("kind"),
        F.col("_f")[0].alias("start_text"), F.try_element_at("_f", F.lit(2)).alias("end_text"),
        start_wall.alias("start_wall"), parse_wall(F.try_element_at("_f", F.lit(2))).alias("end_wall_raw"),
        "names", values.alias("fields"),
    )
    first = clock.instant_of_wall(F.col("start_wall"), settings.zone)
    in_gap = clock.wall_time(first, settings.zone) != F.col("start_wall")
    gap_snapped = first - (F.col("start_wall") - F.date_trunc("hour", F.col("start_wall")))
    one_hour = F.expr("INTERVAL 1 HOUR")
    ambiguous = clock.wall_time(first + one_hour, settings.zone) == F.col("start_wall")
    d = d.withColumn("timestamp_utc", F.when(in_gap, gap_snapped).otherwise(first))
    # Only on the day the clocks go back can a time come twice, so only that day's lines are numbered.
    # A zero before a number would hide the day, so such lines are looked at too.
    text = F.trim("start_text")
    repeating = F.coalesce(F.substring_index(text, " ", 3).isin(_days_with_repeated_hours(settings.zone)) | text.contains(" 0"), F.lit(False))
    unparsed = F.when(F.col("start_wall").isNull(), F.col("line_no"))
    place = F.row_number().over(Window.partitionBy("file_name", "start_wall", unparsed).orderBy("line_no"))
    later = d.where(repeating).withColumn("_later", ambiguous & (place > 1)).withColumn(
        "timestamp_utc", F.when(F.col("_later"), F.col("timestamp_utc") + one_hour).otherwise(F.col("timestamp_utc")))
    return d.where(~repeating).unionByName(later.drop("_later"))


def clean_export_file(lines: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One typed row per data line and value column of the CSV exports.

    end_wall is repaired to start_wall + slot length on the wall clock.
    """
    p = export_lines_parsed(lines, settings)
    pairs = F.explode(F.arrays_zip(F.col("names").alias("series"), F.col("fields").alias("raw")))
    ex = p.select("file_name", "line_no", "area", "kind", "start_wall", "timestamp_utc", pairs.alias("_p"))
    return ex.where(F.col("_p.series").isNotNull()).select(
        "file_name", "line_no", "area", "kind", "start_wall",
        (F.col("start_wall") + F.make_dt_interval(mins=F.lit(settings.slot_minutes))).alias("end_wall"),
        "timestamp_utc", F.col("_p.series").alias("series"), parse_value(F.col("_p.raw")).alias("value"),
    )
