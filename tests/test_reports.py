"""Reports kept up to date by deliveries equal a rebuild from all orders."""

import os

import pytest
from pyspark.sql import functions as F

from shopwise.plans import reports
from shopwise.session import new_output_dir
from shopwise.sources.storage import CommitLog
from shopwise.sources.tables import read_table

from .compare import assert_same
from .conftest import duckdb_views


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_deliveries_late_repeated_and_stopped(spark, data, monkeypatch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    orders, users = (read_table(spark, data_dir, t) for t in ("purchases", "users"))
    part = F.abs(F.hash("transaction_id")) % 3
    root = new_output_dir(spark, "test-reports")
    reports.add_delivery(spark, root, "first", orders.where(part == 0), users)
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise KeyboardInterrupt
        stopped.setattr(CommitLog, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            reports.add_delivery(spark, root, "second", orders.where(part <= 1), users)
    for name, rows in [("second", part <= 1), ("second", part <= 1), ("again", part == 1), ("last", part >= 1)]:
        reports.add_delivery(spark, root, name, orders.where(rows), users)
    assert_same(reports.current_reports(spark, root), duckdb_views(data_dir).sql(reports.UPDATE_REPORTS_SQL))


def test_days_without_new_orders_stay_unread(spark, sf001):
    orders, users = (read_table(spark, sf001, t) for t in ("purchases", "users"))
    root = new_output_dir(spark, "test-reports")
    day = F.to_date("timestamp")
    last = orders.agg(F.max(day)).first()[0]
    reports.add_delivery(spark, root, "old", orders.where(day < last), users)
    # a stored day that cannot be read any more does not matter to a delivery for another day
    hadoop = spark._jvm.org.apache.hadoop.fs
    attempt = CommitLog(spark, root).entries()[0]["path"]
    first = orders.agg(F.min(day)).first()[0]
    folder = hadoop.Path(f"{root}/orders/attempt={attempt}/day={first}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        files.create(status.getPath(), True).close()
    reports.add_delivery(spark, root, "new", orders.where(day == last), users)
    assert_same(reports.current_reports(spark, root), duckdb_views(sf001).sql(reports.UPDATE_REPORTS_SQL))
