"""Recommendations dealt into many groups, with one buyer and one product that are everywhere."""

import numpy as np
import pyarrow as pa
import pytest

from shopwise.operators import recommend
from shopwise.plans.affinity import PRODUCT_RECOMMENDATIONS_SQL
from shopwise.sources.tables import read_table

from .compare import assert_same
from .conftest import duckdb_views


@pytest.mark.parametrize("limits", [(50, 10**9, 10**12), (10**9, 300, 10**12), (200, 700, 10**12), (10**9, 10**9, 20_000)])
def test_any_grouping_gives_the_same_result(spark, sf001, limits):
    found = recommend.product_recommendations(spark, read_table(spark, sf001, "purchases"),
                                              read_table(spark, sf001, "products"), 10, *limits)
    assert_same(found, duckdb_views(sf001).sql(PRODUCT_RECOMMENDATIONS_SQL))


def test_best_scores_equal_plain_sums(monkeypatch):
    monkeypatch.setattr(recommend, "CELLS", 40)
    draw = np.random.default_rng(3)
    baskets = [sorted(draw.choice(30, draw.integers(1, 6), replace=False).tolist()) for _ in range(60)] + [list(range(0, 30, 2))]
    counts = {(a, b): int(draw.integers(1, 4)) for a in range(30) for b in range(10, 30) if a != b and draw.random() < 0.3}
    want = set()
    for user, own in enumerate(baskets):
        score = {b: sum(counts.get((a, b), 0) for a in own) for b in range(30) if b not in own}
        want |= {(f"u{user}", b, s) for b, s in sorted(score.items(), key=lambda x: (-x[1], x[0]))[:4] if s}
    table = pa.table({"user_id": [f"u{i}" for i in range(len(baskets))], "numbers": pa.array(baskets, pa.list_(pa.int64()))})
    a, b = zip(*counts)
    got = recommend.best_scores(table, pa.table({"number": a, "partner": b, "n": list(counts.values())}), 4)
    assert set(zip(*got.to_pydict().values())) == want
    none = pa.table({c: pa.array([], pa.int64()) for c in ("number", "partner", "n")})
    assert recommend.best_scores(table, none, 4).num_rows == 0


def test_many_buyers_of_a_best_seller_do_not_add_up_its_whole_list(monkeypatch):
    added, bincount = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda x, *rest, **named: added.append(len(x)) or bincount(x, *rest, **named))
    buyers, products = 500, 20_000
    baskets = pa.table({"user_id": [f"u{i}" for i in range(buyers)], "numbers": pa.array([[0, 1]] * buyers, pa.list_(pa.int64()))})
    partner = np.arange(2, products)
    n = np.where(partner < 50, 1_000 - partner, 1)
    partners = pa.table({"number": np.repeat([0, 1], len(partner)), "partner": np.tile(partner, 2), "n": np.tile(n, 2)})
    got = recommend.best_scores(baskets, partners, 3).to_pydict()
    assert set(zip(*got.values())) == {(f"u{i}", p, 2 * (1_000 - p)) for i in range(buyers) for p in (2, 3, 4)}
    assert sum(added) < buyers * products / 10
