"""Local-clock and calendar expressions.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation.  Wall-clock conversions go through the session zone
explicitly, which makes them independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def wall_time(ts: Column, zone: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) in ``zone`` of the instant ``ts``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))


def instant_of_wall(wall: Column, zone: str) -> Column:
    """Instant (TIMESTAMP) of a wall-clock time in ``zone``.

    An ambiguous autumn wall time maps to its first (summer-time) instant; a
    wall time inside the spring gap is shifted forward by the gap.
    """
    return F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")


def utc_wall(ts: Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) of an instant."""
    return wall_time(ts, "UTC")


def local_date(ts: Column, zone: str) -> Column:
    return F.to_date(wall_time(ts, zone))


def local_hour(ts: Column, zone: str) -> Column:
    return F.hour(wall_time(ts, zone)).cast("bigint")


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall(ts)).cast("bigint")


def utc_month(ts: Column) -> Column:
    return F.month(utc_wall(ts)).cast("bigint")


def utc_quarter(ts: Column) -> Column:
    return F.quarter(utc_wall(ts)).cast("bigint")


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall(ts))


def utc_hour(ts: Column) -> Column:
    return F.hour(utc_wall(ts)).cast("bigint")


def week_from_sunday(d: Column) -> Column:
    """Week of the year with weeks starting on Sunday; days before the first Sunday are week 0."""
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def calendar_columns(d: Column, with_weekday_num: bool = True) -> list[Column]:
    """year, month, quarter, week, [day_of_week_num,] day_of_week_name of a date."""
    cols = [
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.quarter(d).cast("bigint").alias("quarter"),
        week_from_sunday(d).alias("week"),
    ]
    if with_weekday_num:
        cols.append(F.dayofweek(d).cast("bigint").alias("day_of_week_num"))
    cols.append(F.date_format(d, "EEEE").alias("day_of_week_name"))
    return cols


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def month_name_of_number(m: Column) -> Column:
    return F.date_format(F.make_date(F.lit(2000), m.cast("int"), F.lit(1)), "MMMM")
