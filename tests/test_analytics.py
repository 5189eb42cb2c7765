"""Approximate, sampled, flow and predictive jobs against exact answers,
brute-force versions and held-out data."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwise.operators import models
from shopwise.operators.flow import stationary_shares
from shopwise.plans import analytics
from shopwise.sources.tables import read_table

from .compare import assert_same
from .conftest import duckdb_views


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (analytics.approx_co_view, analytics.APPROX_CO_VIEW_SQL),
    (analytics.sampled_co_view, analytics.SAMPLED_CO_VIEW_SQL),
], ids=["approx_co_view", "sampled_co_view"])
def test_matches_reference_sql(spark, job, sql, data):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same(job(spark, data_dir), duckdb_views(data_dir).sql(sql))


def test_approx_country_buyers_within_bounds(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duckdb_views(sf001).sql("""
        WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
        u AS (SELECT DISTINCT user_id, upper(trim(geo_data.country)) AS country FROM users)
        SELECT country, COUNT(*), COUNT(DISTINCT o.user_id) FROM o JOIN u USING (user_id) GROUP BY 1
    """).fetchall()}
    got = analytics.approx_country_buyers(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        orders, buyers = exact[r.country]
        assert r.orders == orders
        bound = 0.05 * buyers if buyers >= 1000 else 50
        assert abs(r.est_buyers - buyers) <= bound


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    got = analytics.approx_duration_quantiles(spark, sf001).collect()
    con = duckdb_views(sf001)
    for r in got:
        cond = "device_profile.type IS NULL" if r.device_type is None else \
            f"device_profile.type = '{r.device_type}'"
        durs = sorted(x[0] for x in con.sql(
            f"SELECT duration_seconds FROM (SELECT DISTINCT ON (session_id) * FROM sessions) WHERE {cond}"
        ).fetchall())
        n = len(durs)
        assert r.sessions == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = np.searchsorted(durs, v, side="left")
            hi = np.searchsorted(durs, v, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_steady_state_is_stationary(spark, sf001):
    rows = duckdb_views(sf001).sql("""
        WITH s AS (SELECT DISTINCT ON (session_id) * FROM sessions),
        p AS (SELECT ['entry'] || list_transform(page_views, lambda x: x.page_type) || ['exit'] AS path FROM s)
        SELECT path[i], path[i + 1], COUNT(*) FROM (SELECT path, unnest(range(1, len(path))) AS i FROM p)
        GROUP BY 1, 2""").fetchall()
    got = {r.page_type: r.share for r in analytics.page_flow_steady_state(spark, sf001).collect()}
    assert len(got) == 7 and abs(sum(got.values()) - 1) < 1e-9
    assert all(v >= 0 for v in got.values())
    want = stationary_shares(rows)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    # independent check: left eigenvector of the chain for eigenvalue 1
    pages = sorted(got)
    idx = {p: i for i, p in enumerate(pages)}
    m = np.zeros((len(pages), len(pages)))
    entry = np.zeros(len(pages))
    for a, b, n in rows:
        if a == "entry":
            entry[idx[b]] += n
    entry /= entry.sum()
    for a, b, n in rows:
        if a in idx and b in idx:
            m[idx[a], idx[b]] += n
        elif a in idx and b == "exit":
            m[idx[a]] += n * entry
    m /= m.sum(axis=1, keepdims=True)
    vals, vecs = np.linalg.eig(m.T)
    v = np.real(vecs[:, np.argmin(np.abs(vals - 1))])
    v /= v.sum()
    for p in pages:
        assert abs(got[p] - v[idx[p]]) < 1e-8


def test_conversion_model_beats_baseline_on_held_out_sessions(spark, sf001):
    scored = analytics.session_conversion_model(spark, sf001).collect()
    assert len(scored) > 100
    actual = np.array([r.converted for r in scored])
    pred = np.array([r.predicted for r in scored])
    majority = max(actual.mean(), 1 - actual.mean())
    assert (pred == actual).mean() > majority
    p = np.array([r.p_convert for r in scored])
    pos, neg = p[actual == 1], p[actual == 0]
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.8


def test_demand_forecast_beats_naive_baselines_on_held_out_week(spark, sf001):
    daily = models.daily_units(read_table(spark, sf001, "purchases"))
    last = daily.agg(F.max("day")).first()[0]
    import datetime as dt
    origin = last - dt.timedelta(days=7)
    fc = models.demand_forecast(daily.where(F.col("day") <= F.lit(origin)), origin)
    actual = daily.where(F.col("day") > F.lit(origin)).withColumnRenamed("day", "forecast_date")
    week_before = (daily.where((F.col("day") > F.lit(origin - dt.timedelta(days=7)))
                               & (F.col("day") <= F.lit(origin)))
                   .select("product_id", F.date_add("day", 7).alias("forecast_date"),
                           F.col("units").alias("naive")))
    j = (fc.join(actual, ["product_id", "forecast_date"], "full")
         .join(week_before, ["product_id", "forecast_date"], "full")
         .fillna(0, ["units", "forecast_units", "naive"]).collect())

    def rmse(pred):
        return np.sqrt(np.mean([(pred(r) - r.units) ** 2 for r in j]))

    model = rmse(lambda r: r.forecast_units)
    assert model < rmse(lambda r: 0.0)
    assert model < rmse(lambda r: r.naive)
    weekly = {}
    for r in j:
        f, a = weekly.get(r.product_id, (0.0, 0.0))
        weekly[r.product_id] = (f + r.forecast_units, a + r.units)
    assert np.mean([abs(f - a) for f, a in weekly.values()]) < np.mean([a for _, a in weekly.values()])
    assert {r.forecast_date for r in fc.collect()} == {origin + dt.timedelta(days=i) for i in range(1, 8)}


@pytest.mark.parametrize("data,tracked", [("sf0.01", 10_000), ("odd", 10_000), ("sf0.01", 100)])
def test_top_viewed_products_within_sketch_bounds(spark, data, tracked):
    from shopwise.operators.approximate import approx_top_viewed_products
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    exact = dict(duckdb_views(data_dir).sql("""
        SELECT product_id, COUNT(*) FROM (SELECT DISTINCT ON (hit_id) * FROM page_hits)
        WHERE page_type = 'product_detail' AND product_id IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(exact.values())
    got = approx_top_viewed_products(read_table(spark, data_dir, "page_hits"), 20, tracked).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(abs(r.est_views - exact[r.product_id]) <= 3.5 / tracked * total for r in got)
    heavy = {p for p, n in exact.items() if n > max(0.01, 3.5 / tracked) * total}
    assert len(heavy) > 20 or heavy <= {r.product_id for r in got}
