"""Elasticities against a plain fit of each product over its single days."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from shopwise.operators.elasticity import poisson_slopes, price_elasticity
from shopwise.plans import catalog

from .conftest import data_root, duckdb_views


def slope(points):
    """The best b for (price, units) of every day, by halving the range of the score's sign."""
    x = [math.log(p) for p, _ in points]
    total = sum(u for _, u in points)
    ends = [sum(u for p, u in points if p == end) for end in (min(p for p, _ in points), max(p for p, _ in points))]
    if total in (0, *ends):
        return None
    want = sum(v * u for v, (_, u) in zip(x, points)) / total
    low, high = -1e7, 1e7
    for _ in range(300):
        b = (low + high) / 2
        top = max(b * v for v in x)
        w = [math.exp(b * v - top) for v in x]
        low, high = (b, high) if sum(a * v for a, v in zip(w, x)) / sum(w) < want else (low, b)
    return b


def plain(products, orders):
    days = [t.date() for _, t, _ in orders]
    first, last = min(days), max(days)
    sold = defaultdict(Counter)
    for _, t, items in {o[0]: o for o in orders}.values():
        for i in items or []:
            if i["quantity"] and i["quantity"] > 0:
                sold[i["product_id"]][t.date()] += i["quantity"]
    out = {}
    for product, history in products.items():
        entries = sorted((e for e in history or [] if e["date"] and e["price"] and e["price"] >= 0.01), key=lambda e: e["date"])
        points = []
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(n)
            if held := [e for e in entries if e["date"].date() <= day]:
                price = Decimal(repr(held[-1]["price"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
                points.append((price, sold[product][day]))
        if len({p for p, _ in points}) > 1:
            out[product] = (len(points), len({p for p, _ in points}), sum(u for _, u in points), slope(points))
    return out


def compare(rows, want):
    got = {r.product_id: tuple(r)[1:] for r in rows}
    assert {p: v[:3] for p, v in got.items()} == {p: v[:3] for p, v in want.items()}
    for product, (*_, b) in want.items():
        assert got[product][3] is None if b is None else abs(got[product][3] - b) < 1.01e-4, (product, got[product], b)


@pytest.mark.parametrize("data", ["sf0.01", "odd", "sf0.001"])
def test_equals_a_fit_over_single_days(spark, data):
    folder = os.path.join(data_root(), data)
    con = duckdb_views(folder)
    want = plain(dict(con.sql("SELECT product_id, price_history FROM products").fetchall()),
                 con.sql("SELECT transaction_id, timestamp, items FROM purchases").fetchall())
    compare(catalog.price_elasticity(spark, folder).collect(), want)
    assert any(b for *_, b in want.values())


def test_odd_histories(spark):
    # made-up products: unsorted and tied dates, unusable entries, prices equal in cents, sales at one end only
    day = lambda n, hour=0: dt.datetime(2026, 7, 1 + n, hour)
    e = lambda price, date: {"price": price, "date": date}
    products = {
        "a": [e(3.0, day(4)), e(2.0, day(0)), e(5.0, day(4, 9)), e(4.0, day(4, 9))], "b": [e(2.0, day(0)), e(2.001, day(3))],
        "c": [e(9.0, day(20)), e(1.0, day(1))], "d": [e(0.001, day(0)), e(None, day(1)), e(7.0, None), e(1.0, day(2)), e(2.0, day(5))],
        "e": [], "f": None, "g": [e(1.0, day(0)), e(1.01, day(3)), e(500.0, day(6))], "h": [e(1.0, day(0)), e(2.0, day(3))]}
    line = lambda p, n: {"product_id": p, "quantity": n}
    orders = [("t0", day(0, 23), [line("a", 5), line("g", 2), line("h", 1)]), ("t1", day(4, 1), [line("a", 1), line("g", 9)]),
              ("t1", day(4, 1), [line("a", 1), line("g", 9)]), ("t2", day(6), [line("d", 3), line("g", 1), line("g", None)]),
              ("t3", day(9, 23), None), ("t4", day(2), [line("d", 2), line("a", -3), line(None, 2)])]
    frames = (spark.createDataFrame(list(products.items()), "product_id string, price_history array<struct<price: double, date: timestamp_ntz>>"),
              spark.createDataFrame([(i, None, t, [{**x, "unit_price": 1.0, "subtotal": 1.0} for x in items] if items else items) for i, t, items in orders],
                                    "transaction_id string, user_id string, timestamp timestamp_ntz,"
                                    " items array<struct<product_id: string, quantity: int, unit_price: double, subtotal: double>>"))
    want = plain(products, orders)
    assert set(want) == {"a", "d", "g", "h"}
    compare(price_elasticity(*frames).collect(), want)
    assert price_elasticity(frames[0], frames[1].limit(0)).count() == 0


def test_steep_and_flat_slopes_are_found():
    draw = np.random.default_rng(4)
    for _ in range(50):
        sizes = draw.integers(2, 6, 20)
        starts = np.cumsum(sizes) - sizes
        x = np.log(np.concatenate([draw.choice(np.arange(1, 3000), n, replace=False) / 100 for n in sizes]))
        days = draw.integers(1, 500, len(x)).astype(float)
        units = draw.poisson(draw.choice([0.3, 5, 1e4], len(x))).astype(float)
        for b, part in zip(poisson_slopes(x, days, units, starts), np.split(np.arange(len(x)), starts[1:])):
            if not np.isnan(b):
                w = days[part] * np.exp(b * x[part] - (b * x[part]).max())
                assert abs((w * x[part]).sum() / w.sum() - (units[part] * x[part]).sum() / units[part].sum()) < 1e-9
