"""Fitted segment bounds against a search over every split."""

import math
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shopwise.operators.segments import best_bounds
from shopwise.plans.customers import fitted_segments

from .conftest import data_root, duckdb_views


def search(histogram):
    counts = sorted(histogram)

    def spread(part):
        n = sum(histogram[c] for c in part)
        mean = math.fsum(histogram[c] * math.log(c) for c in part) / n
        return math.fsum(histogram[c] * (math.log(c) - mean) ** 2 for c in part)

    splits = [(spread(counts[:i]) + spread(counts[i:j]) + spread(counts[j:]), i, j)
              for i, j in combinations(range(1, len(counts)), 2)]
    least = min(splits)[0]
    return next((i, j) for s, i, j in splits if s <= least * (1 + 1e-9))


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.1"])
def test_segments_equal_a_full_search(spark, data):
    folder = os.path.join(data_root(), data)
    orders = duckdb_views(folder).sql("SELECT COUNT(DISTINCT transaction_id) FROM purchases GROUP BY user_id").fetchall()
    histogram = Counter(n for n, in orders)
    counts, (i, j) = sorted(histogram), search(histogram)
    want = []
    for ordinal, (name, part) in enumerate(zip(("low", "medium", "high"), (counts[:i], counts[i:j], counts[j:])), 1):
        n = sum(histogram[c] for c in part)
        want.append((ordinal, name, part[0], part[-1], n, sum(c * histogram[c] for c in part) / n))
    assert sorted(map(tuple, fitted_segments(spark, folder).collect())) == want


def test_random_histograms_and_ties():
    draw = np.random.default_rng(8)
    for _ in range(200):
        counts = np.sort(draw.choice(np.arange(1, 200), draw.integers(3, 12), replace=False))
        buyers = draw.integers(1, 50, len(counts))
        assert best_bounds(counts, buyers) == search(dict(zip(counts.tolist(), buyers.tolist())))
    assert best_bounds(np.array([1, 2, 4, 8]), np.array([1, 1, 1, 1])) == (1, 2)


def test_few_different_counts(spark, tmp_path):
    source = spark.read.parquet(os.path.join(data_root(), "sf0.001", "purchases.parquet"))
    for name, users, want in [("none", [], []), ("one", "a", [(1, "low", 1, 1, 1, 1.0)]),
                              ("two", "aab", [(1, "low", 1, 1, 1, 1.0), (2, "medium", 2, 2, 1, 2.0)])]:
        rows = [(f"t{i}", u) for i, u in enumerate(users)]
        frame = spark.createDataFrame(rows, "transaction_id string, user_id string")
        source.drop("transaction_id", "user_id").limit(1).crossJoin(frame).write.parquet(f"{tmp_path}/{name}/purchases.parquet")
        assert sorted(map(tuple, fitted_segments(spark, f"{tmp_path}/{name}").collect())) == want
