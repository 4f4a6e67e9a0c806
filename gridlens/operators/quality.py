"""Data-quality checks: volume, nulls, ranges, completeness, constraints and physical gates.

Checks count problems and never reject rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions import clock
from gridlens.functions.numeric import count_when
from gridlens.functions.ordering import with_previous
from gridlens.operators import mix as mix_ops
from gridlens.settings import DEFAULT, Settings


def in_utc_year(df: DataFrame, year: int, col: str = "timestamp_utc") -> DataFrame:
    """Rows whose instant falls in UTC year ``year``, written as a range so it reaches the scan."""
    lo = dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc)
    return df.where((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))


def _rows(agg: DataFrame, structs: list) -> DataFrame:
    """Turn one aggregated row into several rows without recomputing the aggregate."""
    return agg.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def quality_check_year(gen: DataFrame, load: DataFrame, prices: DataFrame, year: int) -> DataFrame:
    """Volume, null, range and completeness figures per raw table for one UTC year."""
    specs = [("electricity_generation", gen, "value_mwh", True),
             ("grid_consumption", load, "grid_load", False),
             ("electricity_prices", prices, "price_eur_mwh", False)]
    out = None
    for name, df, value, typed in specs:
        d = in_utc_year(df, year)
        v = F.col(value)
        types = F.count_distinct("energy_type") if typed else F.lit(0)
        agg = d.agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            types.cast("bigint").alias("distinct_types"),
            F.count_distinct("timestamp_utc").cast("bigint").alias("distinct_timestamps"),
            F.min("timestamp_utc").alias("min_ts"), F.max("timestamp_utc").alias("max_ts"),
            count_when(F.col("timestamp_utc").isNull()).alias("null_timestamps"),
            count_when(v.isNull()).alias("null_values"),
            (count_when(F.col("energy_type").isNull()) if typed else F.lit(0)).cast("bigint").alias("null_types"),
            F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("avg_value"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = agg if out is None else out.unionByName(agg)
    return out.withColumn("rows_per_type", F.when(F.col("distinct_types") > 0,
                                                  F.col("row_count") / F.col("distinct_types")))


class ConstraintViolated(ValueError):
    """A declared not-null rule does not hold on a written table."""


def require_not_null(df: DataFrame, columns: list[str], model: str) -> None:
    """Fail when any of ``columns`` holds a NULL; one aggregation over the table."""
    counts = df.agg(*[count_when(F.col(c).isNull()).alias(c) for c in columns]).first().asDict()
    bad = {c: n for c, n in counts.items() if n}
    if bad:
        raise ConstraintViolated(f"{model}: NULL values in {bad}")


def dq_completeness(gen: DataFrame, year: int, energy_type: str = "biomass") -> DataFrame:
    """Rows, distinct timestamps and missing slots of one generation type in one UTC year."""
    slots = ((dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days * 24 * 60) // DEFAULT.slot_minutes
    d = in_utc_year(gen, year).where(F.col("energy_type") == energy_type)
    agg = d.groupBy("area").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_records"),
        F.count_distinct("timestamp_utc").cast("bigint").alias("unique_timestamps"),
        F.count_distinct("energy_type").alias("_types"),
    )
    return agg.select(
        "area", "total_records", "unique_timestamps",
        (F.col("total_records") / F.col("_types")).cast("double").alias("expected_per_type"),
        F.lit(slots).cast("bigint").alias("expected_slots"),
        (F.lit(slots) - F.col("unique_timestamps")).cast("bigint").alias("missing_slots"),
    )


def dq_negative_counts(clean: DataFrame) -> DataFrame:
    """Negative values per export file kind and series, only for series that have some."""
    agg = clean.groupBy("area", "kind", "series").agg(count_when(F.col("value") < 0).alias("negative_values"))
    return agg.where(F.col("negative_values") > 0)


def _fmt(col, is_instant: bool):
    w = clock.utc_wall(col) if is_instant else col
    return F.date_format(w, "yyyy-MM-dd HH:mm")


def dq_time_gaps(parsed_lines: DataFrame, minutes: int = 15) -> DataFrame:
    """Export lines whose step from the previous line of the same file is not ``minutes``.

    Checked on the local start, the raw local end and the UTC start.
    """
    bases = [("start_wall", False), ("end_wall_raw", False), ("timestamp_utc", True)]
    d = with_previous(parsed_lines.select("file_name", "line_no", "start_wall", "end_wall_raw", "timestamp_utc"),
                      ["file_name"], "line_no", [b for b, _ in bases]).where(F.col("has_prev"))
    rows = F.array(*[
        F.struct(F.lit(b).alias("basis"),
                 F.timestamp_diff("MINUTE", F.col(f"prev_{b}"), F.col(b)).alias("step_minutes"),
                 _fmt(F.col(f"prev_{b}"), inst).alias("previous_value"),
                 _fmt(F.col(b), inst).alias("current_value"))
        for b, inst in bases])
    ex = d.select("file_name", "line_no", F.explode(rows).alias("_r")).select("file_name", "line_no", "_r.*")
    return ex.where(F.col("step_minutes") != minutes).withColumn("step_minutes", F.col("step_minutes").cast("bigint"))


def dq_interval_length(parsed_lines: DataFrame, minutes: int = 15) -> DataFrame:
    """Export lines whose raw end is not ``minutes`` after the start on the wall clock."""
    length = F.timestamp_diff("MINUTE", F.col("start_wall"), F.col("end_wall_raw"))
    return parsed_lines.select(
        "file_name", "line_no", "start_text", "end_text", length.cast("bigint").alias("length_minutes")
    ).where(F.col("length_minutes").isNull() | (F.col("length_minutes") != minutes))


UNIQUE_RULES = [("stg_generation", ["area", "timestamp_utc", "energy_type"])]


def dq_constraints(gen: DataFrame, load: DataFrame, prices: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Violations of the declared not-null and uniqueness rules on raw, staging and mix tables.

    A staging table is its raw table restricted to rows with a main value, so one
    pass over each raw table counts the rules of both layers.
    """
    staged = {"gen": F.col("value_mwh").isNotNull(), "load": F.col("grid_load").isNotNull(),
              "price": F.col("price_eur_mwh").isNotNull()}
    # (model, raw table, staged only, rule column, column in the raw table)
    plan = [
        ("raw_generation", "gen", False, "timestamp_utc", "timestamp_utc"),
        ("raw_generation", "gen", False, "energy_type", "energy_type"),
        ("raw_generation", "gen", False, "value_mwh", "value_mwh"),
        ("stg_generation", "gen", True, "timestamp_utc", "timestamp_utc"),
        ("stg_generation", "gen", True, "energy_type", "energy_type"),
        ("stg_generation", "gen", True, "generation_mwh", "value_mwh"),
        ("raw_consumption", "load", False, "timestamp_utc", "timestamp_utc"),
        ("raw_consumption", "load", False, "grid_load", "grid_load"),
        ("stg_consumption", "load", True, "timestamp_utc", "timestamp_utc"),
        ("raw_prices", "price", False, "timestamp_utc", "timestamp_utc"),
        ("raw_prices", "price", False, "price_eur_mwh", "price_eur_mwh"),
        ("stg_prices", "price", True, "timestamp_utc", "timestamp_utc"),
    ]
    frames = {"gen": gen, "load": load, "price": prices}
    out = None
    for table, df in frames.items():
        rules = [r for r in plan if r[1] == table]
        aggs = [count_when((staged[table] if only else F.lit(True)) & F.col(raw).isNull()).alias(f"_{i}")
                for i, (_, _, only, _, raw) in enumerate(rules)]
        rows = _rows(df.agg(*aggs), [
            F.struct(F.lit(model).alias("model"), F.lit("not_null").alias("rule"), F.lit(col).alias("columns"),
                     F.col(f"_{i}").alias("violations"))
            for i, (model, _, _, col, _) in enumerate(rules)])
        out = rows if out is None else out.unionByName(rows)
    mix_cols = ["timestamp_utc", "energy_type", "generation_mwh"]
    m = mix_ops.energy_mix(gen, load, prices, settings).agg(
        *[count_when(F.col(c).isNull()).alias(c) for c in mix_cols])
    out = out.unionByName(_rows(m, [
        F.struct(F.lit("mart_energy_mix").alias("model"), F.lit("not_null").alias("rule"), F.lit(c).alias("columns"),
                 F.col(c).alias("violations")) for c in mix_cols]))
    for model, key in UNIQUE_RULES:
        # Keys hardly repeat, so they are sorted, which can spill, and not counted in hash tables: a repeated key has a second row.
        place = F.row_number().over(Window.partitionBy(*key).orderBy(key[-1]))
        dup = gen.where(staged["gen"]).select(place.alias("place")).agg(count_when(F.col("place") == 2).alias("violations"))
        out = out.unionByName(dup.select(F.lit(model).alias("model"), F.lit("unique").alias("rule"),
                                         F.lit(",".join(key)).alias("columns"), "violations"))
    return out


NIGHT_HOURS_UTC = [22, 23, 0, 1, 2, 3, 4]


def dq_domain_gates(gen: DataFrame, load: DataFrame) -> DataFrame:
    """Per area: photovoltaics at night, negative total generation and non-positive grid load.

    Inputs are deduplicated (latest delivery); NULL values are ignored.
    """
    g = gen.select("area", "timestamp_utc", "energy_type", "value_mwh", "loaded_at").repartition(
        "area", "timestamp_utc")
    latest = g.groupBy("area", "timestamp_utc", "energy_type").agg(
        F.max_by("value_mwh", "loaded_at").alias("v")).where(F.col("v").isNotNull())
    pv = latest.where((F.col("energy_type") == "photovoltaics") & (F.col("v") != 0)
                      & clock.utc_hour(F.col("timestamp_utc")).isin(*NIGHT_HOURS_UTC))
    pv_n = pv.groupBy("area").agg(F.count(F.lit(1)).alias("pv_night_nonzero"))
    neg = latest.groupBy("area", "timestamp_utc").agg(F.sum("v").alias("t")).where(F.col("t") < 0)
    neg_n = neg.groupBy("area").agg(F.count(F.lit(1)).alias("negative_total_generation"))
    c = load.select("area", "timestamp_utc", "grid_load", "loaded_at").groupBy("area", "timestamp_utc").agg(
        F.max_by("grid_load", "loaded_at").alias("gl"))
    gl_n = c.where(F.col("gl") <= 0).groupBy("area").agg(F.count(F.lit(1)).alias("nonpositive_grid_load"))
    areas = gen.select("area").union(load.select("area")).distinct()
    out = areas.join(pv_n, "area", "left").join(neg_n, "area", "left").join(gl_n, "area", "left")
    return out.select("area", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ["pv_night_nonzero", "negative_total_generation", "nonpositive_grid_load"]])
