"""The spending forecast: better than the plain guess, blind to later orders, right on simulated buyers."""

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwise.operators import spending
from shopwise.plans.customers import customer_spend_forecast

from .conftest import data_root, duckdb_views


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1", "odd", "sf0.001"])
def test_totals_are_exact_and_the_backtest_beats_the_plain_guess(spark, data):
    folder = os.path.join(data_root(), data)
    orders = duckdb_views(folder).sql("SELECT DISTINCT transaction_id, user_id, timestamp, total FROM purchases").fetchall()
    cut = max(o[2] for o in orders) - dt.timedelta(days=30)
    observed = (cut - min(o[2] for o in orders)) / dt.timedelta(days=1)
    want = defaultdict(lambda: [Decimal("0.00"), Decimal("0.00"), 0])
    for _, user, t, total in orders:
        want[user][t > cut] += Decimal(repr(total)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        want[user][2] += t <= cut
    rows = customer_spend_forecast(spark, folder).collect()
    assert {r.user_id: [r.past_spent, r.actual_spent, r.backtest_spent is not None] for r in rows} == {
        u: [past, later, n > 0] for u, (past, later, n) in want.items()}
    assert all(np.isfinite(x) and x >= 0 for r in rows for x in (r.next_spent, r.backtest_spent or 0.0))
    error = lambda guess: sum((guess(r) - float(r.actual_spent)) ** 2 for r in rows if r.backtest_spent is not None)
    if len(orders) >= 1000:
        assert error(lambda r: r.backtest_spent) < 0.85 * error(lambda r: float(r.past_spent) * 30 / observed)


def test_later_orders_do_not_change_the_backtest(spark, sf001):
    purchases = spark.read.parquet(os.path.join(sf001, "purchases.parquet"))
    latest = purchases.agg(F.max("timestamp")).first()[0]
    later = (F.col("timestamp") > F.lit(latest - dt.timedelta(days=30))) & (F.col("timestamp") < F.lit(latest))
    folder = tempfile.mkdtemp(prefix="shopwise-spend-")
    (purchases.where(~later | (F.xxhash64("transaction_id") % 2 == 0)).withColumn("total", F.when(later, F.col("total") * 9).otherwise(F.col("total")))
     .withColumn("user_id", F.when(later, F.lit("user_new")).otherwise(F.col("user_id"))).write.parquet(f"{folder}/purchases.parquet"))
    before, after = ({r.user_id: r.backtest_spent for r in customer_spend_forecast(spark, d).collect()} for d in (sf001, folder))
    assert after.pop("user_new") is None
    assert after == {u: before[u] for u in after} and sum(x is not None for x in after.values()) > 300


def test_simulated_buyers_are_told_apart():
    draw = np.random.default_rng(1)
    # made-up buyers: many order twice in the observed time, some forty times, and half of these leave midway
    rate = np.where(draw.random(20_000) < 0.9, 2.0, 40.0)
    until = np.where((rate == 40) & (draw.random(20_000) < 0.5), draw.random(20_000), 1.0)
    orders = draw.poisson(rate * until)
    seen = orders > 0
    last = until * draw.random(20_000) ** (1 / np.maximum(orders, 1))
    part = np.minimum(last * spending.PARTS, spending.PARTS - 1).astype(int)
    histories, buyers = np.unique(np.stack([orders, part])[:, seen], axis=1, return_counts=True)
    histories, buyers = np.append(histories, [[1000], [23]], axis=1), np.append(buyers, 1)
    kinds = spending.fit_buyers(*histories.astype(float), buyers.astype(float))
    ask = lambda n, p: float(spending.expected_orders(kinds, np.array([n], float), np.array([p], float), 0.5)[0])
    assert 0.8 < ask(1, 3) < 1.2 and 0.8 < ask(3, 23) < 1.3     # one kind of buyer, whatever chance brought
    assert 15 < ask(40, 23) < 21 and ask(20, 11) < 2            # still buying, and gone
    assert 400 < ask(1000, 23) < 600                            # a single buyer unlike all others


def test_no_orders_and_a_single_order(spark):
    folder = tempfile.mkdtemp(prefix="shopwise-spend-")
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "purchases.parquet"))
    source.limit(0).write.parquet(f"{folder}/none/purchases.parquet")
    source.limit(1).write.parquet(f"{folder}/one/purchases.parquet")
    assert customer_spend_forecast(spark, f"{folder}/none").count() == 0
    row, = customer_spend_forecast(spark, f"{folder}/one").collect()
    assert row.backtest_spent is None and row.past_spent == 0 and row.next_spent >= 0
