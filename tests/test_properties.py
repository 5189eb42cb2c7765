"""Properties and round trips of the jobs, on small hand-built rows and on the
odd tables."""

import os
import tempfile

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from shopwise.functions.pairs import explode_pairs
from shopwise.operators import affinity, serving
from shopwise.operators.ordered import numbered, previous_in_key, running_total
from shopwise.plans import affinity as affinity_jobs
from shopwise.plans import clickstream, customers, nightly, quality, revenue
from shopwise.plans import serving as serving_jobs
from shopwise.schemas import PURCHASES
from shopwise.sources.files import read_json_table
from shopwise.sources.tables import read_table


def _scratch():
    return tempfile.mkdtemp(prefix="shopwise-test-")


def test_in_array_pairs_equal_self_join(spark):
    baskets = [("a", ["p1", "p2", "p3"]), ("b", ["p2", "p2", "p1"]), ("c", ["p1"]),
               ("d", []), ("e", None), ("f", ["p3", None, "p1", "p3"]), ("g", ["p1", "p1"])]
    df = spark.createDataFrame(baskets, "id string, items array<string>")
    fast = explode_pairs(df, "items").groupBy("product_1", "product_2").count()
    lines = df.select("id", F.posexplode("items").alias("pos", "p")).where("p IS NOT NULL")
    a, b = lines.alias("a"), lines.alias("b")
    slow = (a.join(b, (F.col("a.id") == F.col("b.id")) & (F.col("a.p") < F.col("b.p")))
            .groupBy(F.col("a.p").alias("product_1"), F.col("b.p").alias("product_2")).count())
    assert sorted(fast.collect()) == sorted(slow.collect())
    # p2 twice with p1 in basket b, and p3 twice with p1 in basket f
    counts = {(r.product_1, r.product_2): r["count"] for r in fast.collect()}
    assert counts[("p1", "p2")] == 3 and counts[("p1", "p3")] == 3


def test_previous_in_key_matches_plain_window(spark):
    from pyspark.sql import Window
    rows = [("u1", f"t{i:03d}", f"2026-07-{1 + i % 20:02d} 0{i % 10}:00:00") for i in range(60)]
    rows += [("u2", "x1", "2026-07-01 00:00:00"), ("u2", "x0", "2026-07-01 00:00:00")]
    df = spark.createDataFrame(rows, "user string, id string, ts string").withColumn(
        "ts", F.to_timestamp_ntz("ts"))
    got = previous_in_key(df, "user", ["ts", "id"], ["id"], ts="ts").select("id", "previous_id")
    w = Window.partitionBy("user").orderBy("ts", "id")
    want = df.select("id", F.lag("id").over(w).alias("previous_id"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_total_matches_plain_window(spark):
    from pyspark.sql import Window
    rows = [("p1", f"o{i:03d}", f"2026-07-{1 + i % 9:02d} 1{i % 10}:00:00", i % 4) for i in range(50)]
    rows += [("p2", "z", "2026-08-01 00:00:00", None)]
    df = spark.createDataFrame(rows, "k string, id string, ts string, q int").withColumn(
        "ts", F.to_timestamp_ntz("ts"))
    got = running_total(df, "k", ["ts", "id"], "q", ts="ts", out="run").select("id", "run")
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum(F.coalesce("q", F.lit(0))).over(w).cast("long").alias("run"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_numbered_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    out = numbered(spark, df, ["v"], partitions=7).collect()
    assert sorted((r.seq, r.v) for r in out) == [(i + 1, i) for i in range(1000)]


def test_cells_round_trip(spark, odd_dir):
    table = serving.user_sessions(read_table(spark, odd_dir, "sessions"))
    back = serving.user_sessions_from_cells(serving.user_session_cells(table))
    assert sorted(back.collect()) == sorted(table.select(*back.columns).collect())


def test_cell_decoding_fails_on_bad_text(spark):
    # made-up cell with a non-numeric duration
    cells = spark.createDataFrame([("u#2026-07-01T00:00:00", "session_info", "duration", "ten")],
                                  "row_key string, family string, qualifier string, value string")
    with pytest.raises(Exception):
        serving.user_sessions_from_cells(cells).collect()


def test_upsert_is_idempotent_and_replaces_equal_keys(spark):
    cur = spark.createDataFrame([("k1", 1), ("k2", 2)], "row_key string, v int")
    upd = spark.createDataFrame([("k2", 20), ("k3", 30)], "row_key string, v int")
    once = serving.upsert_by_key(cur, upd, ["row_key"])
    twice = serving.upsert_by_key(once, upd, ["row_key"])
    assert sorted(once.collect()) == [("k1", 1), ("k2", 20), ("k3", 30)]
    assert sorted(twice.collect()) == sorted(once.collect())


def test_merge_session_updates_is_idempotent(spark, odd_dir):
    sessions = read_table(spark, odd_dir, "sessions")
    updates = read_table(spark, odd_dir, "session_updates")
    once = quality.merge_session_versions(sessions, updates)
    twice = quality.merge_session_versions(once, updates)
    assert sorted(quality.merge_summary(once).collect()) == sorted(quality.merge_summary(twice).collect())


def test_product_metrics_sum_to_product_revenue(spark, sf001):
    from shopwise.operators.revenue import product_revenue
    purchases = read_table(spark, sf001, "purchases")
    daily = serving.product_daily_metrics(purchases).groupBy("product_id").agg(
        F.sum("revenue").cast("decimal(18,2)").alias("r"), F.sum("units_sold").alias("u"))
    total = product_revenue(purchases).select("product_id", F.col("total_revenue").alias("r"),
                                              F.col("total_units_sold").alias("u"))
    assert sorted(daily.collect()) == sorted(total.collect())


def test_segments_sum_to_buyers(spark, sf001):
    from shopwise.operators.customers import frequency_segments, purchase_frequency
    purchases = read_table(spark, sf001, "purchases")
    seg = frequency_segments(purchases, (8, 13)).collect()
    assert sum(r.user_count for r in seg) == purchase_frequency(purchases).count()


def test_view_vs_buy_has_one_row_per_co_view_pair(spark, sf001):
    sessions = read_table(spark, sf001, "sessions")
    purchases = read_table(spark, sf001, "purchases")
    assert affinity.view_vs_buy(sessions, purchases).count() == affinity.co_view(sessions).count()


def test_describe_schemas_paths(spark, sf001):
    rows = {(r.table_name, r.path): r.data_type for r in quality.describe_schemas(spark, sf001).collect()}
    assert rows[("sessions", "cart_contents{key}")] == "string"
    assert rows[("sessions", "cart_contents{value}.quantity")] == "int"
    assert rows[("sessions", "cart_contents{value}.price")] == "double"
    assert rows[("sessions", "viewed_products[]")] == "string"
    assert rows[("sessions", "page_views[].timestamp")] == "timestamp_ntz"
    assert rows[("page_hits", "hit_id")] == "bigint"


def test_ingest_fails_on_mistyped_value(spark):
    bad = _scratch()
    # made-up order whose total is text instead of a number
    spark.createDataFrame([("t1", "oops")], "transaction_id string, total string").write.parquet(
        os.path.join(bad, "purchases.parquet"))
    with pytest.raises(Exception):
        read_table(spark, bad, "purchases").collect()


def test_json_export_keeps_microseconds(spark, odd_dir):
    from shopwise.schemas import SESSIONS
    from shopwise.sources.files import read_json_records, write_json_records
    path = os.path.join(_scratch(), "json")
    src = read_table(spark, odd_dir, "sessions")
    write_json_records(src, path, max_records=50)
    back = read_json_records(spark, path, SESSIONS)

    def cmp(df):
        return sorted(df.select("session_id", "start_time", "end_time", F.to_json("page_views"),
                                F.to_json("cart_contents")).collect())

    assert cmp(back) == cmp(src)
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    assert len(files) >= src.count() // 50


def test_shard_appends_resume_without_repeats(spark, odd_dir, monkeypatch):
    root = _scratch()
    src = read_table(spark, odd_dir, "sessions")
    commit, left = quality.CommitLog.commit, [3]  # the cut and two shards

    def failing(self, *entry):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        commit(self, *entry)

    monkeypatch.setattr(quality.CommitLog, "commit", failing)
    with pytest.raises(RuntimeError):
        quality.append_shards(spark, src, root, shard_rows=100)
    monkeypatch.undo()
    assert len(quality.CommitLog(spark, root).paths()) == 2
    final = quality.append_shards(spark, src, root, shard_rows=100)
    assert final[-1]["running_rows"] == src.count()
    assert all(e["rows"] <= 100 for e in final)
    stored = quality.stored_shards(spark, root)
    assert sorted(stored.groupBy("session_id").count().collect()) == sorted(
        src.groupBy("session_id").count().collect())


def test_nightly_refresh_resumes_after_failed_step(spark, odd_dir):
    run_dir = _scratch()
    steps = nightly.default_steps()[:3]

    def broken(spark, d, o):
        raise RuntimeError("step failed")

    with pytest.raises(RuntimeError):
        nightly.run_refresh(spark, odd_dir, run_dir, steps[:2] + [("load_user_sessions", broken)])
    out = {r.dataset: r.row_count for r in nightly.run_refresh(spark, odd_dir, run_dir, steps).collect()}
    assert list(out) == ["ingest_shop_files", "merge_session_updates", "load_user_sessions"]
    assert out["load_user_sessions"] == serving_jobs.load_user_sessions(spark, odd_dir).count()
    assert out["merge_session_updates"] == quality.merge_session_updates(spark, odd_dir).count()


def test_stock_ledger_drops_unknown_products(spark):
    from shopwise.operators.catalog import stock_ledger
    orders = spark.createDataFrame([
        Row(transaction_id="t1", session_id=None, user_id="u", timestamp=None, items=[
            Row(product_id="known", quantity=2, unit_price=1.0, subtotal=2.0),
            Row(product_id="ghost", quantity=1, unit_price=1.0, subtotal=1.0)],
            subtotal=3.0, discount=0.0, total=3.0, payment_method="paypal", status="completed")],
        PURCHASES).withColumn("timestamp", F.to_timestamp_ntz(F.lit("2026-07-01 10:00:00")))
    products = spark.createDataFrame([("known", 1)], "product_id string, current_stock int")
    rows = stock_ledger(orders, products).collect()
    assert [(r.product_id, r.units_so_far, r.short) for r in rows] == [("known", 2, True)]


def test_next_in_key_matches_plain_lead(spark):
    from pyspark.sql import Window
    rows = [("s1", i, f"2026-07-01 {i % 5:02d}:{(i * 7) % 60:02d}:00") for i in range(40)]
    rows += [("s2", 100, "2026-07-02 00:00:00"), ("s2", 99, "2026-07-02 00:00:00")]
    df = spark.createDataFrame(rows, "k string, id int, ts string").withColumn("ts", F.to_timestamp_ntz("ts"))
    got = previous_in_key(df, "k", ["ts", "id"], ["id"], ts="ts", unit="hour", prefix="next_",
                          reverse=True).select("id", "next_id")
    w = Window.partitionBy("k").orderBy("ts", "id")
    want = df.select("id", F.lead("id").over(w).alias("next_id"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_order_totals_reproduce_recorded_totals(spark, sf001):
    from shopwise.operators.revenue import order_totals
    rows = order_totals(read_table(spark, sf001, "purchases")).collect()
    agree = sum(1 for r in rows if r.agrees)
    assert agree >= 0.99 * len(rows)
    # made-up order: two lines, 10% off
    one = spark.createDataFrame([
        Row(transaction_id="t", session_id=None, user_id="u", timestamp=None, items=[
            Row(product_id="a", quantity=1, unit_price=10.05, subtotal=10.05),
            Row(product_id="b", quantity=2, unit_price=4.0, subtotal=8.0)],
            subtotal=18.05, discount=1.81, total=16.24, payment_method="paypal", status="completed")],
        PURCHASES)
    r = order_totals(one, 10).first()
    from decimal import Decimal
    assert (r.subtotal, r.discount, r.total) == (Decimal("18.05"), Decimal("1.81"), Decimal("16.24"))


def test_json_array_files_read_one_row_per_element(spark):
    from shopwise.schemas import USERS
    from shopwise.sources.files import read_json_array_files
    folder = _scratch()
    # made-up users, one file holding a top-level JSON array
    with open(os.path.join(folder, "users.json"), "w") as f:
        f.write('[{"user_id": "u1", "geo_data": {"city": "Zürich", "state": null, "country": "CH"},'
                ' "registration_date": "2026-01-31T10:00:00.123456", "last_active": null},'
                ' {"user_id": "u2", "geo_data": null, "registration_date": "2026-02-28T00:00:00"}]')
    rows = sorted(read_json_array_files(spark, folder, USERS).collect())
    assert [r.user_id for r in rows] == ["u1", "u2"]
    assert rows[0].geo_data.city == "Zürich" and rows[1].geo_data is None
    assert rows[0].registration_date.microsecond == 123456


def test_assembled_sessions_hold_their_pages_in_order(spark, odd_dir):
    out = os.path.join(_scratch(), "sessions")
    clickstream.assemble_sessions(spark, odd_dir, out)
    stored = {r.session_id: [p.hit_id for p in r.pages] for r in spark.read.parquet(out).collect()}
    want = {}
    for r in read_table(spark, odd_dir, "page_hits").distinct().orderBy("session_id", "ts", "hit_id").collect():
        want.setdefault(r.session_id, []).append(r.hit_id)
    assert stored == want


def test_a_long_basket_makes_one_pair_a_row(spark):
    df = spark.createDataFrame([(list(range(2000)),)], "items array<int>")
    assert explode_pairs(df, "items").count() == 2000 * 1999 // 2


def test_refresh_reports_the_rows_of_every_job(spark, odd_dir):
    jobs = {k: v for m in (quality, serving_jobs, revenue, customers, affinity_jobs) for k, v in vars(m).items()}
    for r in nightly.nightly_refresh(spark, odd_dir).collect():
        assert r.row_count == jobs[r.dataset](spark, odd_dir).count(), r.dataset


def test_later_load_replaces_equal_keys_and_keeps_others(spark, odd_dir):
    root, later = _scratch(), _scratch()
    first = serving_jobs.load_user_sessions(spark, odd_dir, root)
    key = first.orderBy("row_key").first()
    # made-up second delivery: one known session with another length
    (read_table(spark, odd_dir, "sessions").where(F.col("session_id") == key.session_id)
     .withColumn("duration_seconds", F.lit(1)).write.parquet(f"{later}/sessions.parquet"))
    second = serving_jobs.load_user_sessions(spark, later, root)
    assert second.count() == first.count()
    changed = second.exceptAll(first).collect()
    assert [(r.row_key, r.duration) for r in changed] == [(key.row_key, 1)]


@pytest.mark.parametrize("job,table,key", [(quality.validate_purchases, "purchases", "transaction_id"),
                                           (quality.validate_sessions, "sessions", "session_id")])
def test_every_record_is_clean_or_in_quarantine(spark, odd_dir, job, table, key):
    out = os.path.join(_scratch(), "checked")
    failing = {r[0] for r in job(spark, odd_dir, out).collect()}
    stored = spark.read.parquet(out)
    assert stored.count() == quality.ops.drop_exact_copies(read_table(spark, odd_dir, table)).count()
    assert {r[0] for r in stored.where("outcome = 'quarantine'").select(key).collect()} == failing
    assert stored.where("outcome = 'clean' AND size(problems) > 0").count() == 0


def test_ingest_reports_a_missing_column(spark, odd_dir):
    folder = _scratch()
    read_table(spark, odd_dir, "users").drop("last_active").write.parquet(f"{folder}/users.parquet")
    with pytest.raises(ValueError, match="last_active"):
        quality.ingest_tables(spark, folder, _scratch(), names=["users"])


def test_json_shards_load_like_parquet(spark, odd_dir):
    folder, a, b = _scratch(), _scratch(), _scratch()
    rows = read_table(spark, odd_dir, "sessions").select(F.to_json(F.struct("*"), {
        "ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})).collect()
    for i in range(2):
        with open(f"{folder}/sessions_{i}.json", "w") as f:
            f.write("[" + ",\n".join(r[0] for r in rows[i::2]) + "]")
    quality.ingest_tables(spark, folder, a, read_json_table, ["sessions"])
    quality.ingest_tables(spark, odd_dir, b, names=["sessions"])
    left, right = [sorted(map(repr, spark.read.parquet(f"{d}/sessions.parquet").collect())) for d in (a, b)]
    assert left == right
    sample = read_json_table(spark, folder, "sessions", shards=[0])
    assert sample.count() == len(rows[0::2])
    light = clickstream.ops.light_sessions(sample)
    assert {"page_views", "cart_contents", "viewed_products"}.isdisjoint(light.columns) and "geo_data" in light.columns


def test_load_marked_failed_when_key_repeats_with_different_content(spark):
    folder = _scratch()
    # made-up users: u1 appears twice with different countries
    rows = [("u1", ("A", None, "DE"), None, None), ("u1", ("B", None, "FR"), None, None),
            ("u2", None, None, None), ("u2", None, None, None)]
    from shopwise.schemas import USERS
    spark.createDataFrame(rows, USERS).write.parquet(os.path.join(folder, "users.parquet"))
    dups = quality.ops.duplicate_keys(read_table(spark, folder, "users"), "users", "user_id")
    got = {r.key_value: (r.n, r.distinct_rows) for r in dups.collect()}
    assert got == {"u1": (2, 2), "u2": (2, 1)}
    with pytest.raises(ValueError):
        quality.assert_load_consistent(dups)


@pytest.mark.parametrize("job", ["repeat_purchase_gaps", "stock_ledger", "co_view", "user_history"])
def test_partition_count_changes_no_result(spark, odd_dir, job):
    from shopwise.plans import catalog
    jobs = {"repeat_purchase_gaps": customers.repeat_purchase_gaps, "stock_ledger": catalog.stock_ledger,
            "co_view": affinity_jobs.co_view, "user_history": serving_jobs.user_history}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(jobs[job](spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_erasing_users_leaves_the_other_orders_in_place(spark, odd_dir, tmp_path):
    users = spark.createDataFrame([("user_00000007",)], "user_id string")
    quality.erase_user_data(spark, odd_dir, users, str(tmp_path / "erased"))
    ids = lambda folder: [(r.user_id, r.transaction_id) for r in read_table(spark, folder, "purchases").select("user_id", "transaction_id").collect()]
    assert ids(str(tmp_path / "erased")) == [r for r in ids(odd_dir) if r[0] != "user_00000007"]
