"""Physical plans: no Cartesian products or Python UDFs, fused top-k, filters
pushed into Parquet scans, ordered per-key work split by time bucket."""

import pytest

from shopwise.operators import serving
from shopwise.operators.customers import repeat_purchase_gaps
from shopwise.operators.quality import null_profile
from shopwise.plans import affinity, catalog, clickstream, customers, revenue
from shopwise.session import new_output_dir
from shopwise.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [revenue.product_revenue, revenue.top_products, revenue.category_revenue,
        revenue.country_revenue, customers.cohort_spending, customers.customer_value,
        customers.user_activity_profile, affinity.co_purchase, affinity.co_view,
        affinity.category_co_purchase, affinity.product_view_conversion,
        clickstream.page_transitions, clickstream.page_dwell, clickstream.derive_conversion_status,
        catalog.stock_ledger, catalog.current_price]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_or_python_udf(spark, sf001, job):
    text = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString() + plan_text(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_top_k_is_fused(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(revenue.top_products(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(revenue.country_revenue(spark, sf001))
    assert "items" not in text.split("ReadSchema")[1].split("\n")[0]


def test_null_profile_reads_one_field_of_listed_records(spark, sf001):
    pages = read_table(spark, sf001, "sessions").select("page_views")
    scan = plan_text(null_profile(pages, "sessions")).split("ReadSchema")[1].split("\n")[0]
    assert "timestamp" in scan and "page_type" not in scan


def test_key_and_prefix_filters_reach_parquet(spark, sf001):
    path = new_output_dir(spark, "plan_keyed")
    serving.write_keyed(serving.user_sessions(read_table(spark, sf001, "sessions")), path)
    table = spark.read.parquet(path)
    scan = plan_text(serving.key_prefix_scan(table, "user_00000007#2026-08"))
    assert "StringStartsWith(row_key,user_00000007#2026-08)" in scan
    eq = plan_text(table.where("user_id = 'user_00000007'"))
    assert "EqualTo(user_id,user_00000007)" in eq


def test_ordered_per_key_work_is_split_by_time_bucket(spark, sf001):
    text = plan_text(repeat_purchase_gaps(read_table(spark, sf001, "purchases")))
    windows = [line for line in text.split("\n") if "Window [" in line]
    assert windows and all("_bucket" in line for line in windows if "user_id" in line)
