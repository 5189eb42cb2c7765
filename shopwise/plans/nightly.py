"""The nightly refresh: load raw files, rebuild stored tables and reports.

Steps run in a fixed order from one entry point.  Each step writes its dataset
to a fresh folder and is then recorded in the run's commit log; a failing step
stops the run.  Starting the same run again skips the recorded steps and
continues at the first unfinished one, giving the same outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopwise.plans import affinity, customers, quality, revenue, serving
from shopwise.session import new_output_dir
from shopwise.sources.storage import CommitLog

Step = tuple[str, Callable[[SparkSession, str, str], DataFrame]]


def _written(job):
    """A job returning a DataFrame, adapted to write it to the step folder."""
    def run(spark, tables_dir, out):
        job(spark, tables_dir).write.mode("errorifexists").parquet(out)
        return spark.read.parquet(out)
    return run


def _ingest(spark, raw_dir, out):
    """Ingest, then fail the step (and so the run) when a key that should be
    unique repeats with different content in the stored tables."""
    report = quality.ingest_tables(spark, raw_dir, out + "/tables")
    quality.assert_load_consistent(quality.find_duplicate_keys(spark, out + "/tables"))
    return report


REPORTS = [
    revenue.product_revenue, revenue.top_products, revenue.category_revenue, revenue.payment_summary,
    revenue.country_revenue, revenue.daily_revenue, revenue.basket_size_distribution, revenue.discount_summary,
    revenue.sales_by_price_level,
    customers.purchase_frequency, customers.frequency_segments, customers.segment_report, customers.cohort_sizes,
    customers.cohort_spending, customers.cohort_retention, customers.customer_value,
    customers.repeat_purchase_gaps, customers.user_activity_profile, customers.daily_active_users,
]


def default_steps() -> list[Step]:
    return [
        ("ingest_shop_files", _ingest),
        ("merge_session_updates", lambda s, d, o: quality.merge_session_updates(s, d, o)),
        ("load_user_sessions", lambda s, d, o: serving.load_user_sessions(s, d, out_dir=o)),
        ("load_product_metrics", lambda s, d, o: serving.load_product_metrics(s, d, out_dir=o)),
        ("order_lines", lambda s, d, o: revenue.order_lines(s, d, out_dir=o)),
        ("view_vs_buy", lambda s, d, o: affinity.read_pair_csv_export(s, d, o)),
    ] + [(report.__name__, _written(report)) for report in REPORTS]


def run_refresh(spark: SparkSession, raw_dir: str, run_dir: str,
                steps: list[Step] | None = None) -> DataFrame:
    """Run (or resume) the refresh in ``run_dir``; returns one row per
    produced dataset with its row count."""
    steps = steps or default_steps()
    log = CommitLog(spark, run_dir)
    done = log.committed()
    tables_dir = None
    for i, (name, step) in enumerate(steps):
        if name in done:
            if name == "ingest_shop_files":
                tables_dir = [e for e in log.entries() if e["unit"] == name][0]["path"] + "/tables"
            continue
        out = log.new_unit_path(name)
        result = step(spark, raw_dir if i == 0 else (tables_dir or raw_dir), out)
        log.commit(name, i, out, result.count())
        if name == "ingest_shop_files":
            tables_dir = out + "/tables"
    rows = [(e["unit"], e["rows"]) for e in log.entries()]
    return spark.createDataFrame(rows, "dataset string, row_count bigint")


def nightly_refresh(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the whole refresh and report each produced dataset with its row count.  Naming the
    ``run_dir`` of a stopped run continues it; by default a run has a fresh folder."""
    return run_refresh(spark, data_dir, run_dir or new_output_dir(spark, "nightly"))
