"""Streaming jobs: final tables against reference SQL, restarts and replays."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from shopwise.operators.ordered import numbered
from shopwise.sources.tables import read_table
from shopwise.streaming import jobs
from shopwise.streaming.tables import AppendOnlyTable, KeyedDeltaTable

from .compare import assert_same
from .conftest import duckdb_views

CASES = [
    (jobs.stream_product_daily_metrics, jobs.STREAM_PRODUCT_DAILY_METRICS_SQL),
    (jobs.stream_hourly_revenue, jobs.STREAM_HOURLY_REVENUE_SQL),
    (jobs.stream_user_visits, jobs.STREAM_USER_VISITS_SQL),
    (jobs.stream_user_visits_incremental, jobs.STREAM_USER_VISITS_SQL),
    (jobs.stream_assemble_sessions, jobs.STREAM_ASSEMBLE_SESSIONS_SQL),
    (jobs.stream_merge_session_updates, jobs.STREAM_MERGE_SESSION_UPDATES_SQL),
    (jobs.stream_product_views, jobs.STREAM_PRODUCT_VIEWS_SQL),
    (jobs.stream_validate_purchases, jobs.STREAM_VALIDATE_PURCHASES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_table_matches_reference_sql(spark, job, sql, data):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same(job(spark, data_dir), duckdb_views(data_dir).sql(sql))


def _split_in_file_order(spark, src_file, out_dir, parts):
    """Write a table as ``parts`` files that follow its file order."""
    df = spark.read.parquet(src_file)
    n = numbered(spark, df.select("*", F.col("_metadata.row_index").alias("_row")), ["_row"], name="_pos")
    total = n.count()
    size = -(-total // parts)
    for i in range(parts):
        (n.where((F.col("_pos") > i * size) & (F.col("_pos") <= (i + 1) * size))
         .drop("_row", "_pos").coalesce(1).write.parquet(os.path.join(out_dir, f"part-{i:03d}")))


def _validate(spark, feed, root, max_files=None):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    known = [read_table(spark, odd, t) for t in ("products", "users", "sessions")]
    return jobs.stream_validate_purchases_into(spark, feed, root, *known, max_files)


def _merge(spark, feed, root, max_files=None):
    stored = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "sessions")
    return jobs.stream_merge_session_updates_into(spark, stored, feed, root, max_files)


@pytest.mark.parametrize("run,table,sql", [
    (jobs.stream_product_daily_metrics_into, "purchases", jobs.STREAM_PRODUCT_DAILY_METRICS_SQL),
    (jobs.stream_hourly_revenue_into, "purchases", jobs.STREAM_HOURLY_REVENUE_SQL),
    (_validate, "purchases", jobs.STREAM_VALIDATE_PURCHASES_SQL),
    (jobs.stream_user_visits_into, "page_hits", jobs.STREAM_USER_VISITS_SQL),
    (jobs.stream_user_visits_incremental_into, "page_hits", jobs.STREAM_USER_VISITS_SQL),
    (jobs.stream_assemble_sessions_into, "page_hits", jobs.STREAM_ASSEMBLE_SESSIONS_SQL),
], ids=["product_daily_metrics", "hourly_revenue", "validate_purchases", "user_visits", "user_visits_incremental",
        "assemble_sessions"])
def test_restart_continues_without_loss_or_double_count(spark, odd_dir, run, table, sql):
    staging = tempfile.mkdtemp(prefix="shopwise-stream-src-")
    _split_in_file_order(spark, os.path.join(odd_dir, f"{table}.parquet"), staging, 4)
    feed = tempfile.mkdtemp(prefix="shopwise-stream-feed-")
    root = tempfile.mkdtemp(prefix="shopwise-stream-out-")
    parts = sorted(os.listdir(staging))

    def land(name):
        for f in os.listdir(os.path.join(staging, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staging, name, f), os.path.join(feed, f"{name}.parquet"))

    for name in parts[:2]:
        land(name)
    run(spark, feed, root, max_files=1)
    for name in parts[2:]:
        land(name)
    assert_same(run(spark, feed, root, max_files=1), duckdb_views(odd_dir).sql(sql))


@pytest.mark.parametrize("run,table,sql", [
    (jobs.stream_assemble_sessions_into, "page_hits", jobs.STREAM_ASSEMBLE_SESSIONS_SQL),
    (jobs.stream_hourly_revenue_into, "purchases", jobs.STREAM_HOURLY_REVENUE_SQL),
    (jobs.stream_product_daily_metrics_into, "purchases", jobs.STREAM_PRODUCT_DAILY_METRICS_SQL),
    (jobs.stream_product_views_into, "page_hits", jobs.STREAM_PRODUCT_VIEWS_SQL),
    (jobs.stream_user_visits_incremental_into, "page_hits", jobs.STREAM_USER_VISITS_SQL),
    (_validate, "purchases", jobs.STREAM_VALIDATE_PURCHASES_SQL),
    (_merge, "session_updates", jobs.STREAM_MERGE_SESSION_UPDATES_SQL),
    (jobs.stream_user_visits_into, "page_hits", jobs.STREAM_USER_VISITS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_backlog_of_small_files_is_one_batch(spark, odd_dir, run, table, sql):
    feed, root = tempfile.mkdtemp(prefix="shopwise-backlog-"), tempfile.mkdtemp(prefix="shopwise-backlog-out-")
    for i in range(3):  # the same records delivered three times
        shutil.copyfile(os.path.join(odd_dir, f"{table}.parquet"), os.path.join(feed, f"part-{i}.parquet"))
    assert_same(run(spark, feed, root), duckdb_views(odd_dir).sql(sql))
    assert [f for f in os.listdir(f"{root}/_checkpoint/commits") if f.isdigit()] == ["0"]


@pytest.mark.parametrize("run,table", [(_validate, "purchases"), (jobs.stream_user_visits_incremental_into, "page_hits")],
                         ids=["validate_purchases", "user_visits_incremental"])
def test_each_batch_is_computed_once(spark, odd_dir, monkeypatch, run, table):
    feed, root = tempfile.mkdtemp(prefix="shopwise-once-"), tempfile.mkdtemp(prefix="shopwise-once-out-")
    for i in range(2):
        shutil.copyfile(os.path.join(odd_dir, f"{table}.parquet"), os.path.join(feed, f"part-{i}.parquet"))
    start, started = jobs._start, []
    monkeypatch.setattr(jobs, "_start", lambda *a: started.append(start(*a)) or started[-1])
    run(spark, feed, root, max_files=1)
    rows = spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
    assert [p["numInputRows"] for p in started[0].recentProgress if p["numInputRows"]] == [rows, rows]


def test_replayed_batch_is_ignored(spark):
    root = tempfile.mkdtemp(prefix="shopwise-delta-")
    table = KeyedDeltaTable(spark, root, ["k"])
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), 0)
    table.write_batch(spark.createDataFrame([("b", 5)], "k string, v int"), 1)
    table.write_batch(spark.createDataFrame([("b", 99)], "k string, v int"), 1)
    assert sorted((r.k, r.v) for r in table.current().collect()) == [("a", 1), ("b", 5)]
    table.compact()
    table.write_batch(spark.createDataFrame([("c", 3)], "k string, v int"), 2)
    assert sorted((r.k, r.v) for r in table.current().collect()) == [("a", 1), ("b", 5), ("c", 3)]


def test_session_merge_stream_over_several_batches(spark, odd_dir):
    staging = tempfile.mkdtemp(prefix="shopwise-upd-src-")
    _split_in_file_order(spark, os.path.join(odd_dir, "session_updates.parquet"), staging, 3)
    feed = tempfile.mkdtemp(prefix="shopwise-upd-feed-")
    for name in sorted(os.listdir(staging)):
        for f in os.listdir(os.path.join(staging, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staging, name, f), os.path.join(feed, f"{name}.parquet"))
    root = tempfile.mkdtemp(prefix="shopwise-upd-out-")
    stored = spark.read.parquet(os.path.join(odd_dir, "sessions.parquet"))
    first = jobs.stream_merge_session_updates_into(spark, stored, feed, root, max_files=1)
    again = jobs.stream_merge_session_updates_into(spark, stored, feed, root, max_files=1)
    want = duckdb_views(odd_dir).sql(jobs.STREAM_MERGE_SESSION_UPDATES_SQL)
    assert_same(first, want)
    assert sorted(again.collect()) == sorted(first.collect())


def test_long_running_stream_can_be_started_and_stopped(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="shopwise-live-")
    hits = jobs.distinct_hit_stream(spark, jobs.table_files(odd_dir, "page_hits"), 1)
    table = KeyedDeltaTable(spark, f"{root}/table", ["session_id"])
    per_session = hits.groupBy("session_id").agg(F.count("*").alias("hits"))
    q = jobs.start_stream(per_session, table, f"{root}/_checkpoint", every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    want = duckdb_views(odd_dir).sql(
        "SELECT session_id, COUNT(*) AS hits FROM (SELECT DISTINCT ON (hit_id) * FROM page_hits) GROUP BY 1")
    assert_same(table.current().select("session_id", "hits"), want)


def test_compaction_while_a_stream_writes(spark, monkeypatch):
    table = KeyedDeltaTable(spark, tempfile.mkdtemp(prefix="shopwise-delta-"), ["k"])
    rows = lambda: sorted((r.k, r.v) for r in table.read().collect())
    batch = lambda *pairs: spark.createDataFrame(pairs, "k string, v int").coalesce(1)
    for i in range(3):
        table.write_batch(batch(("a", i), (f"b{i}", i)), i)
    before, files = rows(), table.data_files()

    with monkeypatch.context() as m:  # stopped after the new base was written, before its commit
        m.setattr(table.log, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            table.compact()
    assert rows() == before and table.data_files() == files == 3

    write_base = table._write_base
    with monkeypatch.context() as m:  # a batch is committed while the base is being written
        m.setattr(table, "_write_base", lambda *a: (table.write_batch(batch(("a", 9), ("c", 9)), 3), write_base(*a)))
        table.compact()
    assert rows() == [("a", 9), ("b0", 0), ("b1", 1), ("b2", 2), ("c", 9)] and table.data_files() == 2
    table.write_batch(batch(("a", 1)), 2)  # replayed, and folded long ago
    table.compact()
    table.compact()
    assert rows() == [("a", 9), ("b0", 0), ("b1", 1), ("b2", 2), ("c", 9)] and table.data_files() == 1


def test_tables_fold_by_themselves_after_some_batches(spark):
    table = AppendOnlyTable(spark, tempfile.mkdtemp(prefix="shopwise-append-"), compact_every=3)
    for i in range(7):
        table.write_batch(spark.range(i, i + 1).coalesce(1), i)
    assert sorted(r.id for r in table.read().collect()) == list(range(7)) and table.data_files() <= 4


@pytest.mark.parametrize("run,name,table,sql", [
    (jobs.stream_hourly_revenue_into, "stream_hourly_revenue", "purchases", jobs.STREAM_HOURLY_REVENUE_SQL),
    (_validate, "stream_validate_purchases", "purchases", jobs.STREAM_VALIDATE_PURCHASES_SQL),
], ids=["hourly_revenue", "validate_purchases"])
def test_streams_continue_on_a_new_base(spark, odd_dir, run, name, table, sql):
    feed, root, staging = (tempfile.mkdtemp(prefix="shopwise-fold-") for _ in range(3))
    _split_in_file_order(spark, os.path.join(odd_dir, f"{table}.parquet"), staging, 4)
    for i, part in enumerate(sorted(os.listdir(staging))):
        for f in os.listdir(os.path.join(staging, part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staging, part, f), os.path.join(feed, f"{part}.parquet"))
        if i % 2:
            result = run(spark, feed, root)
            row, = jobs.compact_stream_tables(spark, {name: root}).collect()
            assert row.rows_before == row.rows_after == result.count() and row.files_after < row.files_before
    open_table, read = jobs.STORED[name]
    assert_same(read(open_table(spark, root)), duckdb_views(odd_dir).sql(sql))


@pytest.mark.parametrize("run,table,ids", [
    (jobs.stream_product_daily_metrics_into, "purchases", "SELECT DISTINCT transaction_id FROM purchases"),
    (jobs.stream_hourly_revenue_into, "purchases", "SELECT DISTINCT transaction_id FROM purchases"),
    (jobs.stream_assemble_sessions_into, "page_hits", "SELECT DISTINCT hit_id FROM page_hits"),
    (jobs.stream_user_visits_into, "page_hits", "SELECT DISTINCT hit_id FROM page_hits WHERE user_id IS NOT NULL"),
    (jobs.stream_product_views_into, "page_hits",
     "SELECT DISTINCT hit_id FROM page_hits WHERE page_type = 'product_detail' AND product_id IS NOT NULL"),
], ids=lambda x: getattr(x, "__name__", ""))
def test_state_holds_only_the_ids_that_count(spark, odd_dir, monkeypatch, run, table, ids):
    start, started = jobs._start, []
    monkeypatch.setattr(jobs, "_start", lambda *a: started.append(start(*a)) or started[-1])
    run(spark, jobs.table_files(odd_dir, table), tempfile.mkdtemp(prefix="shopwise-state-"))
    updated = [[op["numRowsUpdated"] for op in p["stateOperators"]] for p in started[0].recentProgress if p["numInputRows"]]
    assert updated == [[duckdb_views(odd_dir).sql(f"SELECT COUNT(*) FROM ({ids})").fetchall()[0][0]]]


def test_a_folded_table_is_not_merged_again(spark):
    merged = []
    table = AppendOnlyTable(spark, tempfile.mkdtemp(prefix="shopwise-merged-"),
                            lambda parts: merged.append(1) or parts.groupBy("k").agg(F.sum("v").alias("v")))
    rows = lambda: sorted(tuple(r) for r in table.read().collect())
    table.start_with(spark.createDataFrame([("a", 1), ("a", 2)], "k string, v long"))
    assert rows() == [("a", 3)]
    table.write_batch(spark.createDataFrame([("a", 4), ("b", 5)], "k string, v long"), 0)
    table.compact()
    merged.clear()
    assert rows() == [("a", 7), ("b", 5)] and not merged
    table.write_batch(spark.createDataFrame([("b", 1)], "k string, v long"), 1)
    assert rows() == [("a", 7), ("b", 6)] and merged
