"""Correctness and balance when one user and one product hold a third of the rows.

The skewed tables are built by the test from the sf0.01 tables: a third of the
orders are reassigned to one made-up user and a third of the lines to one
existing product.
"""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shopwise.operators.ordered import time_bucket
from shopwise.plans import catalog, customers

from .compare import assert_same
from .conftest import duckdb_views

HOT_USER = "user_hot_test"
HOT_PRODUCT = "prod_0000000"


@pytest.fixture(scope="module")
def skewed_dir(spark, sf001):
    out = tempfile.mkdtemp(prefix="shopwise-skew-")
    p = spark.read.parquet(os.path.join(sf001, "purchases.parquet"))
    third = F.pmod(F.xxhash64("transaction_id"), F.lit(3)) == 0
    items = F.transform("items", lambda x: x.withField(
        "product_id", F.when(F.pmod(F.xxhash64(x["product_id"], F.col("transaction_id")), F.lit(3)) == 0,
                             F.lit(HOT_PRODUCT)).otherwise(x["product_id"])))
    (p.withColumn("user_id", F.when(third, F.lit(HOT_USER)).otherwise(F.col("user_id")))
     .withColumn("items", items)
     .coalesce(1).write.parquet(os.path.join(out, "purchases.parquet")))
    for t in ("products", "users", "sessions", "categories", "session_updates", "page_hits",
              "product_subcategories"):
        shutil.copy(os.path.join(sf001, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    return out


def test_hot_keys_hold_a_third(spark, skewed_dir):
    p = spark.read.parquet(os.path.join(skewed_dir, "purchases.parquet")).dropDuplicates(["transaction_id"])
    share = p.where(F.col("user_id") == HOT_USER).count() / p.count()
    assert 0.28 < share < 0.39
    # the day buckets split the hot user into groups of a few percent at most
    per_day = (p.where(F.col("user_id") == HOT_USER)
               .groupBy(time_bucket(F.col("timestamp"))).count().agg(F.max("count")).first()[0])
    assert per_day / p.count() < 0.02


@pytest.mark.parametrize("job,sql", [
    (customers.repeat_purchase_gaps, customers.REPEAT_PURCHASE_GAPS_SQL),
    (catalog.stock_ledger, catalog.STOCK_LEDGER_SQL),
    (catalog.stockout_report, catalog.STOCKOUT_REPORT_SQL),
    (customers.customer_value, customers.CUSTOMER_VALUE_SQL),
    (customers.cohort_spending, customers.COHORT_SPENDING_SQL),
], ids=["repeat_purchase_gaps", "stock_ledger", "stockout_report", "customer_value", "cohort_spending"])
def test_skewed_results_match_reference_sql(spark, skewed_dir, job, sql):
    assert_same(job(spark, skewed_dir), duckdb_views(skewed_dir).sql(sql))
