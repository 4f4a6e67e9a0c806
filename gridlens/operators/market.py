"""Slot-level market frame from the CSV exports, and the analyses built on it.

The market frame puts generation, consumption and the bidding-zone price of
each (area, UTC slot) side by side.  Each export line gives one row with a column for
each series, and a single aggregation keyed on (area, timestamp_utc) puts the lines
of all three file kinds together: presence flags express the inner join of
generation with consumption and the left join of prices, so the whole frame costs
one shuffle of one row for each line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from gridlens.functions import clock
from gridlens.functions.numeric import count_when, ratio
from gridlens.session import shared_dir
from gridlens.settings import DEFAULT, Settings
from gridlens.sources.exports import parse_value
from gridlens.sources.tables import CONSUMPTION_SERIES, GENERATION_TYPES

MARKET_COLUMNS = ["area", "timestamp_utc", *GENERATION_TYPES, *CONSUMPTION_SERIES,
                  "price_eur_mwh", "re_share", "is_surplus"]
WIND_SOLAR = ["wind_onshore", "wind_offshore", "photovoltaics"]
RECORD_DAY_SOURCES = ["photovoltaics", "wind_onshore", "wind_offshore", "lignite", "fossil_gas", "hard_coal"]
EVENT_SOURCES = ["nuclear", "lignite", "hard_coal", "fossil_gas", "wind_onshore", "photovoltaics"]


def market_frame(lines: DataFrame) -> DataFrame:
    """Wide quarter-hour frame: generation and consumption (inner join) with the price (left join), from parsed export lines.

    re_share = (wind onshore + wind offshore + photovoltaics) / grid load, NULL if
    a term is NULL or the load is 0; is_surplus = re_share > 1 (false when NULL).
    When a slot occurs twice in one kind and area, the later line wins.  Lines
    whose start time can't be read are left out.
    """
    kind = F.col("kind")
    # Later line wins; the file-name hash only breaks exact ties deterministically.
    order = F.col("line_no") * F.lit(1024) + F.pmod(F.xxhash64("file_name"), F.lit(1024))
    columns = {"generation": GENERATION_TYPES, "consumption": CONSUMPTION_SERIES, "prices": ["price_eur_mwh"]}
    zone = F.get(F.filter("names", lambda x: x.startswith("bidding_zone")), F.lit(0))
    place = lambda name: F.array_position("names", zone if name == "price_eur_mwh" else F.lit(name)) - 1
    rows = lines.where("timestamp_utc is not null").select("area", "timestamp_utc", kind, "names", F.transform("fields", parse_value).alias("_v"), order.alias("_o"))
    rows = rows.select("area", "timestamp_utc", "kind", "_o", *[F.when(kind == k, F.get("_v", place(name))).alias(name)
                                                                for k, names in columns.items() for name in names])

    aggs = [F.max_by(name, F.when(kind == k, F.col("_o"))).alias(name) for k, names in columns.items() for name in names]
    aggs += [F.max((kind == "generation").cast("int")).alias("_gen"), F.max((kind == "consumption").cast("int")).alias("_cons")]
    wide = rows.groupBy("area", "timestamp_utc").agg(*aggs).where((F.col("_gen") == 1) & (F.col("_cons") == 1))
    share = ratio(F.col("wind_onshore") + F.col("wind_offshore") + F.col("photovoltaics"), F.col("grid_load"))
    return wide.select(
        "area", "timestamp_utc", *GENERATION_TYPES, *CONSUMPTION_SERIES, "price_eur_mwh",
        share.alias("re_share"), F.coalesce(share > 1, F.lit(False)).alias("is_surplus"),
    )


def reconcile_residual_load(m: DataFrame) -> DataFrame:
    """Published residual load against grid load minus wind and solar, per area."""
    recomputed = F.col("grid_load") - (F.col("wind_onshore") + F.col("wind_offshore") + F.col("photovoltaics"))
    err = F.col("residual_load") - recomputed
    return m.groupBy("area").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_when(recomputed.isNull()).alias("recomputed_nulls"),
        count_when(F.col("residual_load").isNull()).alias("published_nulls"),
        count_when(err.isNotNull() & (err != 0)).alias("mismatch_rows"),
        F.avg(err).alias("mean_error"),
    )


def surplus_moments(m: DataFrame) -> DataFrame:
    """Quarter-hours where wind and solar output exceeds grid load."""
    return m.where(F.col("re_share") > 1).select(
        "area", "timestamp_utc", "re_share", "grid_load", "wind_onshore", "wind_offshore", "photovoltaics")


def surplus_calendar_counts(m: DataFrame, clock_name: str = "utc", settings: Settings = DEFAULT) -> DataFrame:
    """Surplus quarter-hours per area by month of year and hour of day, all 36 buckets present.

    The bucket spine is generated per area with ``sequence`` and joined by key,
    so there is no cross join.
    """
    zone = "UTC" if clock_name == "utc" else settings.zone
    wall = clock.wall_time(F.col("timestamp_utc"), zone)
    moments = surplus_moments(m).select(
        "area", F.month(wall).cast("bigint").alias("_m"), F.hour(wall).cast("bigint").alias("_h"))
    counts = moments.groupBy("area", F.lit("month").alias("grain"), F.col("_m").alias("bucket")).count().unionByName(
        moments.groupBy("area", F.lit("hour").alias("grain"), F.col("_h").alias("bucket")).count())
    areas = m.select("area").distinct()
    spine = areas.select("area", F.lit("month").alias("grain"),
                         F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(12).cast("bigint"))).alias("bucket")
                         ).unionByName(
        areas.select("area", F.lit("hour").alias("grain"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias("bucket")))
    return spine.join(counts, ["area", "grain", "bucket"], "left").select(
        "area", F.lit(clock_name).alias("clock"), "grain", "bucket",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("surplus_slots"))


def record_share_moment(m: DataFrame) -> DataFrame:
    """Per area, the slot with the highest re_share (earliest among ties) and its UTC date."""
    best = m.where(F.col("re_share").isNotNull()).groupBy("area").agg(
        F.max(F.struct(F.col("re_share").alias("s"), (-F.unix_micros("timestamp_utc")).alias("t"))).alias("_b"))
    ts = F.timestamp_micros(-F.col("_b.t"))
    return best.select("area", ts.alias("timestamp_utc"), F.col("_b.s").alias("re_share"),
                       clock.utc_date(ts).alias("record_date"))


def record_day_mix(m: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every slot of each area's record-share UTC date, with the main sources in local time."""
    rec = record_share_moment(m).select("area", "record_date")
    day = m.withColumn("record_date", clock.utc_date(F.col("timestamp_utc"))).join(rec, ["area", "record_date"])
    return day.select(
        "area", "timestamp_utc", clock.wall_time(F.col("timestamp_utc"), settings.zone).alias("start_local"),
        "photovoltaics", "wind_onshore", "wind_offshore", "lignite", "fossil_gas", "hard_coal", "grid_load")


def theoretical_export(m: DataFrame, divisor: float = 1.0, settings: Settings = DEFAULT) -> DataFrame:
    """Energy by which six main sources exceeded grid load on each area's record day.

    Values are already MWh per slot; ``divisor=4`` reproduces the legacy
    figure, which divided by four once more.
    """
    day = record_day_mix(m, settings).withColumn("record_date", clock.utc_date(F.col("timestamp_utc")))
    six = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in RECORD_DAY_SOURCES), F.lit(0.0))
    excess = F.when(F.col("grid_load").isNull(), F.lit(0.0)).otherwise(
        F.greatest(six - F.col("grid_load"), F.lit(0.0)))
    return day.groupBy("area", "record_date").agg((F.sum(excess) / F.lit(float(divisor))).alias("export_mwh"))


def green_sufficiency(m: DataFrame) -> DataFrame:
    """Share of slots with negative residual load: overall, by UTC year and by UTC month of year."""
    d = m.select("area", clock.utc_year(F.col("timestamp_utc")).alias("_y"),
                 clock.utc_month(F.col("timestamp_utc")).alias("_m"),
                 (F.col("residual_load") < 0).alias("_g"), (F.col("re_share") * 100).alias("_s"),
                 "residual_load")
    agg = d.groupingSets([["area"], ["area", "_y"], ["area", "_m"]], "area", "_y", "_m").agg(
        F.grouping_id().alias("_gid"),
        count_when(F.col("_g")).alias("green_slots"),
        F.count(F.lit(1)).cast("bigint").alias("total_slots"),
        F.avg("_s").alias("avg_renewable_share"),
        F.avg("residual_load").alias("avg_residual_load"),
    )
    gid = F.col("_gid")
    pct = F.lit(100.0) * F.col("green_slots") / F.col("total_slots")
    return agg.select(
        "area", F.when(gid == 3, "all").when(gid == 1, "year").otherwise("month").alias("grain"),
        F.when(gid == 1, F.col("_y")).when(gid == 2, F.col("_m")).cast("bigint").alias("bucket"),
        "green_slots", "total_slots", pct.alias("green_pct"), "avg_renewable_share", "avg_residual_load",
        F.when(gid == 3, F.lit(24.0) * pct / 100).alias("hours_per_day"),
    )


def daily_green_stats(m: DataFrame) -> DataFrame:
    """Per area and UTC date: green slots and hours, share, mean residual and daily energy sums."""
    g = F.col("residual_load") < 0
    agg = m.groupBy("area", clock.utc_date(F.col("timestamp_utc")).alias("date")).agg(
        count_when(g).alias("green_slots"),
        F.count(F.lit(1)).cast("bigint").alias("total_slots"),
        F.avg(F.col("re_share") * 100).alias("avg_renewable_share"),
        F.avg("residual_load").alias("avg_residual_load"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_mwh")
          for c in ["wind_onshore", "wind_offshore", "photovoltaics", "grid_load"]],
    )
    return agg.select(
        "area", "date", "green_slots", "total_slots", (F.col("green_slots") / 4.0).alias("green_hours"),
        (F.lit(100.0) * F.col("green_slots") / F.col("total_slots")).alias("green_pct"),
        "avg_renewable_share", "avg_residual_load", "wind_onshore_mwh", "wind_offshore_mwh",
        "photovoltaics_mwh", "grid_load_mwh",
    )


def green_day_extremes(days: DataFrame, k: int = 10) -> DataFrame:
    """Per area the k days with most and fewest green hours, with counts of full and zero days.

    Windows are partitioned by area over daily rows (one row per day).
    """
    by_area = Window.partitionBy("area")
    d = days.withColumn("full_green_days", F.sum((F.col("green_hours") == 24).cast("long")).over(by_area)) \
            .withColumn("zero_green_days", F.sum((F.col("green_hours") == 0).cast("long")).over(by_area))
    best = d.withColumn("rank", F.row_number().over(by_area.orderBy(F.col("green_hours").desc(), "date"))) \
            .withColumn("side", F.lit("best"))
    worst = d.withColumn("rank", F.row_number().over(by_area.orderBy(F.col("green_hours").asc(), "date"))) \
             .withColumn("side", F.lit("worst"))
    cols = ["area", "side", F.col("rank").cast("bigint").alias("rank"), "date", "green_hours", "green_pct",
            "avg_renewable_share", "grid_load_mwh", F.col("full_green_days").cast("bigint").alias("full_green_days"),
            F.col("zero_green_days").cast("bigint").alias("zero_green_days")]
    return best.where(F.col("rank") <= k).select(*cols).unionByName(worst.where(F.col("rank") <= k).select(*cols))


def _pearson(x, y):
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy)), count_when(both)


def price_driver_correlation(m: DataFrame) -> DataFrame:
    """Pearson correlation of price with re_share and with residual load, over pairwise-complete rows.

    NULL when fewer than two pairs exist or a variable is constant.
    """
    p = F.col("price_eur_mwh")
    c1, n1 = _pearson(F.col("re_share"), p)
    c2, n2 = _pearson(F.col("residual_load"), p)
    return m.groupBy("area").agg(
        c1.alias("corr_re_share_price"), c2.alias("corr_residual_price"),
        n1.alias("pairs_re_share"), n2.alias("pairs_residual"))


def price_by_surplus(m: DataFrame) -> DataFrame:
    """Price count, mean, median, extremes and negative-price rate per area and surplus flag.

    ``median`` is exact: Spark's percentile aggregate keeps a count per distinct
    price and merges partial results, so its memory grows with distinct prices,
    not with rows.
    """
    p = F.col("price_eur_mwh")
    return m.groupBy("area", "is_surplus").agg(
        F.count(p).cast("bigint").alias("price_count"), F.avg(p).alias("mean_price"),
        F.median(p).alias("median_price"), F.min(p).alias("min_price"), F.max(p).alias("max_price"),
        (count_when(p < 0) / F.count(F.lit(1))).alias("negative_rate"))


def _surplus_label():
    return F.when(F.col("is_surplus"), "Surplus").otherwise("No surplus")


def price_box_stats(m: DataFrame) -> DataFrame:
    """Box-plot figures of price per area and surplus label: quartiles, 1.5-IQR whiskers, outliers."""
    p = F.col("price_eur_mwh")
    rows = m.where(p.isNotNull() & F.col("re_share").isNotNull()).select(
        "area", _surplus_label().alias("surplus_label"), p)
    q = rows.groupBy("area", "surplus_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile(p, F.lit(0.25)).alias("q1"), F.percentile(p, F.lit(0.5)).alias("median"),
        F.percentile(p, F.lit(0.75)).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    # No price lies between a fence and its whisker, so a price is an outlier
    # exactly when it falls outside the fences: one pass gives both.
    return rows.join(q, ["area", "surplus_label"]).groupBy(
        "area", "surplus_label", "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(p >= lo, p)).alias("lower_whisker"), F.max(F.when(p <= hi, p)).alias("upper_whisker"),
        count_when((p < lo) | (p > hi)).alias("outliers"))


def share_price_sample(m: DataFrame, n: int = 8000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly min(n, complete rows) complete (re_share, price) rows.

    Rows are ranked by a seeded 64-bit hash of their key: a random permutation
    that does not depend on partitioning.  They are computed once and counted by the
    first 16 bits of the hash, which tells where the n-th row lies.  All rows before
    that are taken as they are; only its own share, 1 in 65,536 rows, is sorted.
    """
    shared_dir(m.sparkSession)
    h = F.xxhash64(F.lit(seed), F.col("area"), F.col("timestamp_utc"))
    rows = m.where(F.col("re_share").isNotNull() & F.col("price_eur_mwh").isNotNull()).select(
        "area", "timestamp_utc", "re_share", "price_eur_mwh", _surplus_label().alias("surplus_label"), h.alias("_h")).checkpoint()
    part = F.shiftright("_h", 48)
    chosen = rows
    for at, count in sorted(map(tuple, rows.groupBy(part).count().collect())):
        if count > n:
            last = rows.where(part == at).orderBy("_h", "area", "timestamp_utc").limit(n)
            chosen = rows.where(part < at).union(last)
            break
        n -= count
    return chosen.drop("_h")


WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def negative_price_calendar(clean: DataFrame) -> DataFrame:
    """Negative-price slots per area: total and by local year, month, hour and weekday (all seven)."""
    # The bidding-zone price rows feed four aggregations; checkpoint them once.
    shared_dir(clean.sparkSession)
    prices = clean.where((F.col("kind") == "prices") & F.col("series").startswith("bidding_zone")).select(
        "area", "start_wall", "value").checkpoint()
    neg = prices.where(F.col("value") < 0)
    w = F.col("start_wall")
    d = neg.select("area", F.year(w).cast("string").alias("_y"), F.month(w).cast("string").alias("_m"),
                   F.hour(w).cast("string").alias("_h"), F.date_format(w, "EEEE").alias("_wd"))
    agg = d.groupingSets([["area", "_y"], ["area", "_m"], ["area", "_h"], ["area", "_wd"]],
                         "area", "_y", "_m", "_h", "_wd").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n"))
    gid = F.col("_gid")
    grain = F.when(gid == 7, "year").when(gid == 11, "month").when(gid == 13, "hour").otherwise("weekday")
    bucket = F.coalesce("_y", "_m", "_h", "_wd")
    counted = agg.select("area", grain.alias("grain"), bucket.alias("bucket"), "n")
    areas = prices.select("area").distinct()
    totals = areas.join(neg.groupBy("area").count(), "area", "left").select(
        "area", F.lit("total").alias("grain"), F.lit("all").alias("bucket"),
        F.coalesce(F.col("count"), F.lit(0)).alias("n"))
    names = F.array(*[F.lit(x) for x in WEEKDAYS])
    spine = areas.select("area", F.lit("weekday").alias("grain"), F.posexplode(names).alias("_pos", "bucket"))
    weekdays = spine.join(counted.where(F.col("grain") == "weekday"), ["area", "grain", "bucket"], "left").select(
        "area", "grain", "bucket", F.coalesce(F.col("n"), F.lit(0)).alias("n"), (F.col("_pos") + 1).alias("_o"))
    others = counted.where(F.col("grain") != "weekday").withColumn("_o", F.lit(None).cast("int"))
    out = totals.withColumn("_o", F.lit(None).cast("int")).unionByName(others).unionByName(weekdays)
    return out.select("area", "grain", "bucket", F.col("n").cast("bigint").alias("negative_slots"),
                      F.col("_o").cast("bigint").alias("weekday_order"))


def series_window(clean: DataFrame, start: dt.date | str, end: dt.date | str,
                  series: list[str] | None = None, kind: str | None = None) -> DataFrame:
    """Chosen export series over local dates [start, end], both days whole."""
    d = F.to_date(F.col("start_wall"))
    out = clean.where(d.between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    if series:
        out = out.where(F.col("series").isin(*series))
    if kind:
        out = out.where(F.col("kind") == kind)
    return out.select("area", "kind", "timestamp_utc", "start_wall", "series", "value")


def event_mix_shift(clean: DataFrame,
                    before: tuple[str, str] = ("2023-03-15", "2023-04-14"),
                    after: tuple[str, str] = ("2023-04-16", "2023-05-15")) -> DataFrame:
    """Mean output and share of six sources before and after an event (default: the nuclear exit)."""
    d = F.to_date(F.col("start_wall"))

    def within(w):
        return d.between(F.lit(w[0]).cast("date"), F.lit(w[1]).cast("date"))

    rows = clean.where((F.col("kind") == "generation") & F.col("series").isin(*EVENT_SOURCES)).select(
        "area", F.when(within(before), "before").when(within(after), "after").alias("phase"),
        F.col("series").alias("energy_type"), "value").where(F.col("phase").isNotNull())
    means = rows.groupBy("area", "phase", "energy_type").agg(F.avg("value").alias("mean_mwh"))
    total = F.sum("mean_mwh").over(Window.partitionBy("area", "phase"))
    return means.select("area", "phase", "energy_type", "mean_mwh",
                        F.try_divide(F.col("mean_mwh"), total).alias("share"))
