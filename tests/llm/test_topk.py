import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopwise.llm import queries, topk
from tests.llm.helpers import table_rows, test_dirs


def brute_force(rows, k):
    whole = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    asked = {}
    for i, v in sorted(whole):
        if i % 50 == 0:
            asked.setdefault(i, v)
    return {(q, n + 1, i, -s) for q, v in asked.items() for n, (s, i) in enumerate(sorted(
        (-max(-topk.LIMIT, min(topk.LIMIT, sum(a * b for a, b in zip(v, w)))), i) for i, w in whole if i != q and len(w) == len(v))[:k])}


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_neighbours_equal_brute_force(spark, data_dir):
    got = {tuple(r) for r in queries.nearest_vectors(spark, data_dir).collect()}
    assert got == brute_force(table_rows(data_dir, "embeddings", ["vec_id", "embedding"]), 5)


def search(spark, rows, k=5):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    return {tuple(r) for r in topk.top_k(spark, topk.whole_vectors(frame), F.col("key") % 50 == 0, k).collect()}


def test_ties_and_odd_vectors(spark):
    same = [1.0, 0.5]
    rows = [(i, same) for i in range(120)] + [(7, same), (200, None), (201, [None, 1.0]), (202, [float("nan"), 1.0]),
                                             (203, [float("inf"), 1.0]), (204, []), (None, same), (250, [1.0]), (300, [1e6, -1e6])]
    assert search(spark, rows) == brute_force(rows, 5)
    assert search(spark, []) == set()


def test_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(4)]) for i in range(0, 1000, 10)]
    assert search(spark, rows, 7) == brute_force(rows, 7)


def test_very_large_components(spark):
    rows = [(0, [1e18, 1.0]), (1, [1e18, -1.0]), (2, [-1e18, 0.5]), (3, [0.25, 2.0]), (50, [1e30, -1e30]),
            (51, [1e30, 1e30]), (52, [3e38, 3e38]), (100, [0.0, 0.5]), (150, [3.0, -2.0])]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    assert search(spark, rows, 4) == brute_force(rows, 4)
