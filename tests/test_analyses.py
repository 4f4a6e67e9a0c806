"""Slot-level analyses checked against brute-force pandas/numpy computations on the same rows."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window, functions as F

from gridlens.functions.ordering import with_previous
from gridlens.operators import market, trends
from gridlens.plans import jobs, notebook_jobs
from gridlens.sources import tables


@pytest.fixture(scope="module")
def frame(spark, sf001):
    m = notebook_jobs.market_frame(spark, sf001)
    return m, m.toPandas()


def test_market_frame_matches_a_pandas_pivot(spark, sf001, frame):
    _, got = frame
    clean = notebook_jobs.clean_exports(spark, sf001).toPandas()
    clean = clean.sort_values(["line_no"]).drop_duplicates(["area", "kind", "timestamp_utc", "series"], keep="last")
    gen = clean[clean.kind == "generation"].pivot_table(index=["area", "timestamp_utc"], columns="series",
                                                        values="value", aggfunc="first", dropna=False)
    cons = clean[clean.kind == "consumption"].pivot_table(index=["area", "timestamp_utc"], columns="series",
                                                          values="value", aggfunc="first", dropna=False)
    assert len(got) == len(gen.index.intersection(cons.index))
    share = (got.wind_onshore + got.wind_offshore + got.photovoltaics) / got.grid_load.replace(0, np.nan)
    assert np.allclose(got.re_share.astype(float), share.astype(float), equal_nan=True)
    assert (got.is_surplus == (share > 1)).all()


def test_price_by_surplus_median_and_rate(frame, spark):
    m, pdf = frame
    got = {r.is_surplus: r for r in market.price_by_surplus(m).collect()}
    for flag, g in pdf.groupby("is_surplus"):
        p = g.price_eur_mwh.dropna()
        r = got[flag]
        assert r.price_count == len(p) and math.isclose(r.median_price, p.median())
        assert math.isclose(r.negative_rate, (g.price_eur_mwh < 0).sum() / len(g))


def test_box_stats_follow_linear_quartiles(frame):
    m, pdf = frame
    got = {r.surplus_label: r for r in market.price_box_stats(m).collect()}
    rows = pdf[pdf.price_eur_mwh.notna() & pdf.re_share.notna()]
    for flag, g in rows.groupby("is_surplus"):
        p = g.price_eur_mwh.to_numpy()
        q1, q3 = np.percentile(p, 25), np.percentile(p, 75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got["Surplus" if flag else "No surplus"]
        assert math.isclose(r.q1, q1) and math.isclose(r.q3, q3) and math.isclose(r.median, np.median(p))
        assert r.lower_whisker == p[p >= lo].min() and r.upper_whisker == p[p <= hi].max()
        assert r.outliers == int(((p < lo) | (p > hi)).sum())


def test_correlation_uses_pairwise_complete_rows(frame):
    m, pdf = frame
    r = market.price_driver_correlation(m).first()
    both = pdf[["re_share", "price_eur_mwh"]].dropna()
    assert r.pairs_re_share == len(both)
    assert math.isclose(r.corr_re_share_price, both.re_share.astype(float).corr(both.price_eur_mwh), rel_tol=1e-9)


def test_constant_price_gives_null_correlation(spark):
    df = spark.createDataFrame([("A", 1.0, 5.0, 1.0), ("A", 2.0, 5.0, 3.0), ("A", None, 5.0, 2.0)],
                               "area STRING, re_share DOUBLE, price_eur_mwh DOUBLE, residual_load DOUBLE")
    r = market.price_driver_correlation(df).first()
    assert r.corr_re_share_price is None and r.corr_residual_price is None and r.pairs_re_share == 2


def test_sample_size_and_repeatability(frame):
    m, pdf = frame
    complete = pdf[pdf.re_share.notna() & pdf.price_eur_mwh.notna()]
    a = market.share_price_sample(m, n=100, seed=7).collect()
    b = market.share_price_sample(m.repartition(5), n=100, seed=7).collect()
    assert len(a) == min(100, len(complete))
    assert sorted((r.area, r.timestamp_utc) for r in a) == sorted((r.area, r.timestamp_utc) for r in b)
    assert len(market.share_price_sample(m, n=10 ** 9).collect()) == len(complete)


def test_previous_row_lookup_matches_a_plain_lag(spark):
    rng = np.random.default_rng(1)
    keys = rng.choice(10_000, size=3000, replace=False)
    df = spark.createDataFrame(pd.DataFrame({"g": rng.integers(0, 3, 3000), "k": keys, "v": rng.normal(size=3000)}))
    got = with_previous(df, ["g"], "k", ["v"], bucket_width=64)
    want = df.withColumn("w", F.lag("v").over(Window.partitionBy("g").orderBy("k")))
    rows = got.join(want, ["g", "k", "v"]).collect()
    assert len(rows) == 3000
    assert all((r.prev_v is None and r.w is None and not r.has_prev) or (r.prev_v == r.w and r.has_prev)
               for r in rows)


def test_approximate_quantiles_stay_within_one_percent_of_rank(spark, sf001):
    got = notebook_jobs.approx_price_quantiles(spark, sf001).collect()
    prices = trends.latest_slot_values(tables.prices(spark, sf001), ["price_eur_mwh"]) \
        .where(F.col("price_eur_mwh").isNotNull()).toPandas()
    prices["month"] = pd.to_datetime(prices.timestamp_utc).dt.tz_localize("UTC").dt.tz_convert("Europe/Berlin").dt.month
    for r in got:
        v = np.sort(prices[prices.month == r.month].price_eur_mwh.to_numpy())
        assert len(v) == r.n
        for q, x in zip([0.05, 0.25, 0.5, 0.75, 0.95], [r.p05, r.p25, r.p50, r.p75, r.p95]):
            target = math.ceil(q * r.n)
            lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
            assert lo - 0.01 * r.n <= target <= hi + 0.01 * r.n


def test_price_model_beats_the_baseline(spark, sf001):
    err = trends.price_model_error(notebook_jobs.price_from_residual_load_model(spark, sf001)).first()
    assert err.test_rows > 0 and err.model_mae < err.baseline_mae


def test_green_streaks_match_a_python_scan(spark, sf001):
    fact = jobs.energy_balance(spark, sf001).toPandas()
    wall = pd.to_datetime(fact.date) + pd.to_timedelta(fact.hour_berlin, unit="h")
    fact["start"] = wall.dt.tz_localize("Europe/Berlin", ambiguous=True, nonexistent="shift_forward")
    green = fact[fact.avg_residual_load_mwh < 0].sort_values("start")
    runs, last = [], None
    for _, r in green.iterrows():
        if last is not None and (r.start - last) == pd.Timedelta(hours=1):
            runs[-1] += 1
        else:
            runs.append(1)
        last = r.start
    got = sorted(r.hours for r in notebook_jobs.green_streaks(spark, sf001).collect())
    assert got == sorted(runs)
