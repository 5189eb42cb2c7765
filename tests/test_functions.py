"""Column helpers against plain-Python statements of the same rules."""

import calendar
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopwise.functions.dates import iso_key_time, iso_weekday, months_since, whole_seconds_between
from shopwise.functions.money import cents, mean_half_up

stamps = st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2027, 12, 31))


def months_rule(t: dt.datetime, r: dt.datetime) -> int:
    def month_end(x):
        return x.day == calendar.monthrange(x.year, x.month)[1]
    m = 12 * (t.year - r.year) + t.month - r.month
    if t.day < r.day and not (month_end(t) and month_end(r)):
        m -= 1
    return m


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=50, max_size=200))
def test_months_since_follows_calendar_rule(spark, pairs):
    pairs += [(dt.datetime(2026, 2, 28, 1), dt.datetime(2026, 1, 31, 23)),
              (dt.datetime(2026, 3, 30), dt.datetime(2026, 1, 31)),
              (dt.datetime(2025, 12, 31), dt.datetime(2026, 6, 30))]
    df = spark.createDataFrame(pairs, "t timestamp_ntz, r timestamp_ntz")
    got = [(row.t, row.r, row.m) for row in df.select("t", "r", months_since(F.col("t"), F.col("r")).alias("m")).collect()]
    for t, r, m in got:
        assert m == months_rule(t, r), (t, r)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000_000), min_size=50, max_size=200))
def test_cents_round_half_up(spark, values):
    floats = [v / 1000 for v in values] + [1.005, 2.675, 0.125, 50.989999999999995]
    df = spark.createDataFrame([(x,) for x in floats], "x double")
    for row in df.select("x", cents(F.col("x")).alias("c")).collect():
        assert row.c == Decimal(repr(row.x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10 ** 9), st.integers(min_value=1, max_value=10 ** 5)),
                min_size=20, max_size=100))
def test_mean_half_up_is_exact(spark, rows):
    df = spark.createDataFrame([(Decimal(c) / 100, n) for c, n in rows], "total decimal(18,2), n long")
    for row in df.select("total", "n", mean_half_up(F.col("total"), F.col("n")).alias("m")).collect():
        want = (row.total / row.n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        exact = Decimal(int(row.total * 100) * 2 + row.n) // (2 * row.n) / 100
        assert row.m == exact.quantize(Decimal("0.01"))
        assert abs(row.m - want) <= Decimal("0.01")


def test_key_time_weekday_and_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 8, 3, 9, 5, 7), dt.datetime(2026, 8, 3, 9, 6, 6, 999999)),
                                (dt.datetime(2026, 8, 9, 23, 59, 59, 120000), dt.datetime(2026, 8, 9, 23, 59, 59, 120000))],
                               "a timestamp_ntz, b timestamp_ntz")
    rows = df.select(iso_key_time(F.col("a")).alias("k"), iso_weekday(F.col("a")).alias("w"),
                     whole_seconds_between(F.col("a"), F.col("b")).alias("s")).collect()
    assert [(r.k, r.w, r.s) for r in rows] == [("2026-08-03T09:05:07", 1, 59),
                                               ("2026-08-09T23:59:59.120000", 7, 0)]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"])),
                                              max_size=8)), min_size=1, max_size=40))
def test_position_pairs_match_brute_force(spark, baskets):
    from collections import Counter
    from shopwise.functions.pairs import explode_pairs
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "id int, items array<string>")
    got = Counter((r.product_1, r.product_2) for r in explode_pairs(df, "items").collect())
    want = Counter()
    for b in baskets:
        vals = [x for x in (b or []) if x is not None]
        for i in range(len(vals)):
            for j in range(i + 1, len(vals)):
                if vals[i] != vals[j]:
                    want[(min(vals[i], vals[j]), max(vals[i], vals[j]))] += 1
    assert got == want
