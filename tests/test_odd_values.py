"""Hand-written rows for values that real feeds hold now and then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopwise.operators import affinity, clickstream, models, revenue
from shopwise.operators.flow import stationary_shares
from shopwise.plans import serving


def test_payment_methods_lose_all_white_space_around_them(spark):
    rows = spark.createDataFrame([("paypal\t",), ("\n PayPal",), ("gift card ",)], "m string")
    got = {r[0] for r in rows.select(revenue.normalised_payment_method(F.col("m"))).collect()}
    assert got == {"paypal", "gift card"}


def test_pair_export_keeps_ids_as_they_are(spark, tmp_path):
    schema = affinity.VIEW_VS_BUY_SCHEMA
    pairs = spark.createDataFrame([("a ", 'b"x', 1, 0), (" c", "d\ne", 2, 1), ("f\\", "g,h", 3, 1)], schema)
    affinity.write_pair_csv(pairs, f"{tmp_path}/pairs")
    assert sorted(affinity.read_pair_csv(spark, f"{tmp_path}/pairs").collect()) == sorted(pairs.collect())


def test_sessions_without_pages_make_no_transitions(spark):
    sessions = spark.createDataFrame([("s1", []), ("s2", [("home",)])], "session_id string, page_views array<struct<page_type string>>")
    assert {tuple(r) for r in clickstream.transition_edges(sessions).collect()} == {("entry", "home"), ("home", "exit")}


def test_alternating_page_flow_has_a_steady_state():
    got = stationary_shares([("entry", "a", 3), ("a", "b", 2), ("a", "c", 1), ("b", "exit", 2), ("c", "exit", 1)])
    assert got == pytest.approx({"a": 1 / 2, "b": 1 / 3, "c": 1 / 6})


def test_every_product_sold_has_a_forecast(spark):
    day = dt.date(2026, 9, 1)
    daily = spark.createDataFrame([("old", day - dt.timedelta(60), 5), ("new", day, 28)], "product_id string, day date, units long")
    got = {(r.product_id, r.forecast_date): r.level_units for r in models.demand_forecast(daily).collect()}
    assert len(got) == 14
    assert {p: v for (p, _), v in got.items()} == {"old": 0, "new": 1}


def test_lookups_in_a_stored_table_equal_those_in_raw_rows(spark, sf001):
    sessions, metrics = serving.load_user_sessions(spark, sf001), serving.load_product_metrics(spark, sf001)
    for job, table in ((serving.user_history, sessions), (serving.session_key_scan, sessions),
                       (serving.product_history, metrics), (serving.product_summary, metrics)):
        assert sorted(job(spark, sf001, table=table).collect()) == sorted(job(spark, sf001).collect())
