"""Loading, layout, export and data-quality jobs."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwise.operators import quality as ops
from shopwise.schemas import SESSIONS, SHOP_TABLES
from shopwise.session import new_output_dir
from shopwise.sources.files import read_json_records, read_json_table, write_json_records
from shopwise.sources.storage import CommitLog
from shopwise.sources.tables import read_complete_table, read_table, table_path

KEY_CHECKS = [("products", "product_id"), ("users", "user_id"), ("sessions", "session_id"),
              ("purchases", "transaction_id"), ("page_hits", "hit_id")]


#: Up to so many hashes of repeated rows, 8 bytes each, are sent to all tasks.
MOST_HASHES = 2_000_000


def without_copies(df: DataFrame, scratch: str) -> DataFrame:
    """``df`` with exact repeated rows dropped.  Only rows whose hash repeats are shuffled to be
    compared; the hashes are stored under ``scratch``.  Where very many repeat, all rows are."""
    rows = df.withColumn("_hash", ops.row_hash(df))
    rows.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash").write.mode("errorifexists").parquet(scratch)
    repeated = df.sparkSession.read.schema("_hash long").parquet(scratch)
    if repeated.count() > MOST_HASHES:
        return ops.drop_exact_copies(df)
    alone = rows.join(F.broadcast(repeated), "_hash", "left_anti")
    copies = rows.join(F.broadcast(repeated), "_hash", "left_semi")
    return alone.select(df.columns).unionByName(ops.drop_exact_copies(copies.select(df.columns)))


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str, read=read_complete_table,
                  names=tuple(SHOP_TABLES)) -> DataFrame:
    """Load raw tables with their declared schemas, drop exact
    repeated rows, store one Parquet table per input under ``out_dir`` (as
    ``<name>.parquet``) and report rows read and kept per table.  ``read`` opens a table of
    ``data_dir``: Parquet by default, ``read_json_table`` for files of JSON arrays."""
    rows = []
    for name in names:
        raw = read(spark, data_dir, name)
        target = table_path(out_dir, name)
        without_copies(raw, f"{out_dir}/_repeated/{name}").write.mode("errorifexists").parquet(target)
        rows.append((name, raw.count(), spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_kept bigint")


EXPORT_TABLES = {"categories": ("subcategories", None), "products": ("price_history", "creation_date"),
                 "users": (None, "registration_date"), "sessions": ("page_views", "start_time"),
                 "purchases": ("items", "timestamp")}


def load_json_export(spark: SparkSession, json_dir: str, out_dir: str) -> DataFrame:
    """Load the shop's original export, files of JSON arrays with any number of shards, into one
    stored table each, every record kept.  Returns control totals of the stored tables: rows,
    entries in the nested list, earliest and latest time."""
    totals = []
    for name, (nested, time) in EXPORT_TABLES.items():
        read_json_table(spark, json_dir, name).write.mode("errorifexists").parquet(table_path(out_dir, name))
        entries = F.lit(0) if nested is None else F.greatest(F.size(F.col(nested)), F.lit(0))
        at = F.lit(None).cast("timestamp_ntz") if time is None else F.col(time)
        totals.append(read_table(spark, out_dir, name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
            F.coalesce(F.sum(entries), F.lit(0)).cast("long").alias("nested_count"),
            F.min(at).alias("first_time"), F.max(at).alias("last_time")))
    return reduce(DataFrame.unionByName, totals)


def ingest_shop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven raw tables into a fresh folder of stored tables (exact
    repeats dropped) and report rows read and kept per table."""
    return ingest_tables(spark, data_dir, new_output_dir(spark, "ingest"))


def describe_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf field of each raw table's schema as stored in its files."""
    rows = []
    for name in SHOP_TABLES:
        schema = spark.read.parquet(table_path(data_dir, name)).schema
        rows += [(name, path, dtype) for path, dtype in ops.leaf_fields(schema)]
    return spark.createDataFrame(rows, "table_name string, path string, data_type string")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per top-level column of every raw table, one pass per table."""
    parts = [ops.null_profile(read_table(spark, data_dir, n), n) for n in SHOP_TABLES]
    return reduce(DataFrame.unionByName, parts)


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row in tables whose key should be unique."""
    out, parts = new_output_dir(spark, "repeated_keys"), []
    for name, key in KEY_CHECKS:
        table = read_table(spark, data_dir, name)
        ops.repeated_keys(table, key).write.mode("errorifexists").parquet(f"{out}/{name}")
        parts.append(ops.duplicate_keys(table, name, key, spark.read.schema("key_value string, n long").parquet(f"{out}/{name}")))
    return reduce(DataFrame.unionByName, parts)


def load_status(dups: DataFrame, spark: SparkSession) -> DataFrame:
    """Per checked table: keys repeated with different content, and the load
    marked ``failed`` when there is any, else ``ok``."""
    checked = spark.createDataFrame([(t,) for t, _ in KEY_CHECKS], "table_name string")
    conflicts = keys_with_conflicts(dups)
    return (checked.join(conflicts, "table_name", "left")
            .select("table_name", F.coalesce("conflicting_keys", F.lit(0)).cast("long").alias("conflicting_keys"))
            .withColumn("status", F.when(F.col("conflicting_keys") > 0, "failed").otherwise("ok")))


def duplicate_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the repeated keys and the load status per table (``failed`` when
    a key repeats with different content); returns the stored repeated keys."""
    out = out_dir or new_output_dir(spark, "duplicate_keys")
    find_duplicate_keys(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/duplicates")
    dups = spark.read.parquet(f"{out}/duplicates")
    load_status(dups, spark).write.mode("errorifexists").parquet(f"{out}/load_status")
    return dups


def keys_with_conflicts(dups: DataFrame) -> DataFrame:
    """Tables whose repeated keys carry different content: such a load fails."""
    return dups.where(F.col("distinct_rows") > 1).groupBy("table_name").agg(
        F.count("*").alias("conflicting_keys"))


def assert_load_consistent(dups: DataFrame) -> None:
    bad = keys_with_conflicts(dups).collect()
    if bad:
        raise ValueError("load failed, keys repeat with different content: "
                         + ", ".join(f"{r.table_name} ({r.conflicting_keys})" for r in bad))


def _store_checked(spark: SparkSession, checked: DataFrame, out: str, key: str) -> DataFrame:
    """Write records without problems to ``outcome=clean`` and the others to ``outcome=quarantine``
    under ``out``, in one pass; returns one row per quarantined record and problem."""
    outcome = F.when(F.size("problems") > 0, "quarantine").otherwise("clean")
    split = checked.withColumn("outcome", outcome)
    split.write.mode("errorifexists").partitionBy("outcome").parquet(out)
    stored = spark.read.schema(split.schema).parquet(out)
    return ops.problem_rows(stored.where(F.col("outcome") == "quarantine"), key)


def validate_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every distinct order; failing orders are stored in quarantine with their
    problems, passing ones in the clean table.  Returns one row per order and problem."""
    orders = ops.drop_exact_copies(read_table(spark, data_dir, "purchases").repartition("transaction_id"))
    known = ops.known_ids(*[read_table(spark, data_dir, t) for t in ("products", "users", "sessions")])
    return _store_checked(spark, ops.check_purchases(orders, known),
                          out_dir or new_output_dir(spark, "validate_purchases"), "transaction_id")


def validate_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every distinct session; inconsistent ones are stored in quarantine,
    the rest in the clean table.  Returns one row per session and problem."""
    sessions = ops.drop_exact_copies(read_table(spark, data_dir, "sessions").repartition("session_id"))
    return _store_checked(spark, ops.check_sessions(sessions, read_table(spark, data_dir, "users")),
                          out_dir or new_output_dir(spark, "validate_sessions"), "session_id")


def write_clustered(df: DataFrame, path: str, day, sort_cols: list[str]) -> None:
    """Partition by calendar day and sort within by ``sort_cols``.  Rows are
    range-partitioned on (day, sort columns) first, so a busy day spreads over
    several balanced tasks and files instead of one."""
    (df.withColumn("day", day)
     .repartitionByRange("day", *sort_cols)
     .sortWithinPartitions("day", *sort_cols)
     .write.mode("errorifexists").partitionBy("day").parquet(path))


def write_clustered_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store sessions (repeats kept) by start day sorted by user and time, and
    distinct orders by order day sorted by user; report rows per stored day."""
    out = out_dir or new_output_dir(spark, "clustered")
    sessions = read_table(spark, data_dir, "sessions")
    orders = ops.drop_exact_copies(read_table(spark, data_dir, "purchases"))
    write_clustered(sessions, f"{out}/sessions", F.to_date("start_time"), ["user_id", "start_time"])
    write_clustered(orders, f"{out}/purchases", F.to_date("timestamp"), ["user_id"])
    parts = [spark.read.parquet(f"{out}/{t}").groupBy("day").agg(F.count("*").alias("row_count"))
             .select(F.lit(t).alias("table_name"), "day", "row_count")
             for t in ("sessions", "purchases")]
    return parts[0].unionByName(parts[1])


def export_session_json(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        max_records: int = 100_000) -> DataFrame:
    """Export every session row as nested JSON in bounded files and summarise
    what reads back with the sessions schema."""
    path = out_dir or new_output_dir(spark, "session_json")
    write_json_records(read_table(spark, data_dir, "sessions"), path, max_records)
    back = read_json_records(spark, path, SESSIONS)
    cart_units = F.aggregate(F.map_values("cart_contents"), F.lit(0).cast("long"),
                             lambda a, v: a + F.coalesce(v["quantity"].cast("long"), F.lit(0)))
    return (back.select("session_id", F.size("page_views").cast("int").alias("page_count"),
                        cart_units.alias("cart_units"), "start_time")
            .groupBy("session_id")
            .agg(F.count("*").alias("copies"), F.first("page_count").alias("page_count"),
                 F.first("cart_units").alias("cart_units"), F.first("start_time").alias("start_time")))


# ---------------------------------------------------------------- session merge

MERGE_COLUMNS = ["session_id", "end_time", "duration_seconds", "conversion_status", "page_count",
                 "source", "delivered_at"]


def as_versioned(sessions: DataFrame) -> DataFrame:
    """Stored sessions as versions: source ``stored``, no delivery time."""
    if "source" in sessions.columns:
        return sessions
    return (sessions.withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
            .withColumn("source", F.lit("stored")))


def merge_session_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: per session id the version with the latest delivery wins; stored
    rows (no delivery time) lose to any update.  Ties on the delivery time are
    broken on content, so merging the same updates again changes nothing."""
    cur = as_versioned(current)
    upd = updates.withColumn("source", F.lit("update"))
    return newest_versions(cur.unionByName(upd.select(*cur.columns)))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Of each session's versions, stored or delivered, the one that ``merge_session_versions`` keeps."""
    order = [F.col("delivered_at").desc_nulls_last(), F.col("end_time").desc(),
             F.col("duration_seconds").desc(), F.col("_pages").desc(),
             F.col("conversion_status").desc(), F.col("source").desc()]
    w = Window.partitionBy("session_id").orderBy(*order)
    # pages are counted before the shuffle, so readers that need no more do not shuffle the pages
    return (versions.withColumn("_pages", F.size("page_views"))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_pages"))


def merge_summary(merged: DataFrame) -> DataFrame:
    return merged.select("session_id", "end_time", "duration_seconds", "conversion_status",
                         F.size("page_views").cast("int").alias("page_count"), "source",
                         "delivered_at")


def merge_session_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge re-delivered and late sessions into the stored sessions, writing
    the merged table as a new version; returns its summary columns."""
    merged = merge_session_versions(read_table(spark, data_dir, "sessions"),
                                    read_table(spark, data_dir, "session_updates"))
    path = out_dir or new_output_dir(spark, "sessions_merged")
    merged.write.mode("errorifexists").parquet(path)
    return merge_summary(spark.read.parquet(path))


# ---------------------------------------------------------------- shard appends

def cut_into_shards(spark: SparkSession, df: DataFrame, shard_rows: int) -> DataFrame:
    """Give each row its shard: position in file order div ``shard_rows``.  The position is the
    number of rows in earlier files plus that inside the file, so nothing is sorted or shuffled."""
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = sorted(tuple(r) for r in rows.groupBy("_file").count().collect())
    before = accumulate((n for _, n in files), initial=0)
    # one small row per file
    offsets = spark.createDataFrame([(f, b) for (f, _), b in zip(files, before)], "_file string, _before long")
    shard = F.floor((F.col("_before") + F.col("_row")) / shard_rows)
    return rows.join(F.broadcast(offsets), "_file").withColumn("shard", shard).drop("_file", "_row", "_before")


def append_shards(spark: SparkSession, df: DataFrame, root: str, shard_rows: int = 100_000) -> list[dict]:
    """Append ``df`` shard by shard to the table under ``root``.

    Shards already in the commit log are skipped, so after a stop the job
    continues with the first shard not yet stored and never stores one twice.
    Returns one entry per stored shard with its rows and the running row count.
    """
    log, stage_log = CommitLog(spark, root), CommitLog(spark, f"{root}/staging")
    entries = {e["unit"]: e for e in log.entries()}
    if not stage_log.paths():
        stage_path = stage_log.new_unit_path("cut")
        cut_into_shards(spark, df, shard_rows).write.mode("errorifexists").partitionBy(
            "shard").parquet(stage_path)
        stage_log.commit("cut", 0, stage_path, None)
    staged = spark.read.parquet(stage_log.paths()[0])
    stored, running = [], 0
    for shard, rows in sorted(tuple(r) for r in staged.groupBy("shard").count().collect()):
        unit = f"shard-{shard:08d}"
        if unit not in entries:
            path = log.new_unit_path(unit)
            staged.where(F.col("shard") == shard).drop("shard").write.mode("errorifexists").parquet(path)
            log.commit(unit, shard, path, rows)
        running += rows
        stored.append({"unit": unit, "rows": rows, "running_rows": running})
    return stored


def stored_shards(spark: SparkSession, root: str) -> DataFrame:
    paths = CommitLog(spark, root).paths()
    return spark.read.parquet(*paths)


def append_session_shards(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the sessions table shard by shard (resumable) and summarise the
    stored table per session id."""
    root = root or new_output_dir(spark, "session_shards")
    append_shards(spark, read_table(spark, data_dir, "sessions"), root)
    table = stored_shards(spark, root)
    return (table.groupBy("session_id")
            .agg(F.count("*").alias("copies"),
                 F.max(F.size("page_views")).cast("int").alias("page_count")))


# ---------------------------------------------------------------- privacy requests

PERSONAL_TABLES = ("users", "sessions", "session_updates", "purchases", "page_hits")
#: Account that a request without a list of users erases, besides those never seen active.
DEFAULT_ERASED = "user_00000007"


def erase_user_data(spark: SparkSession, data_dir: str, user_ids: DataFrame | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write the personal tables anew without the rows of ``user_ids`` and without guest rows of
    sessions that those users' rows name; reports rows before, erased and after per table."""
    out = out_dir or new_output_dir(spark, "erased")
    tables = {t: read_table(spark, data_dir, t) for t in PERSONAL_TABLES}
    if user_ids is None:
        user_ids = (tables["users"].where(F.col("last_active").isNull()).select("user_id")
                    .unionByName(spark.createDataFrame([(DEFAULT_ERASED,)], "user_id string")))
    # stored, so that its size is known: a short list is sent to the tables instead of shuffling them
    user_ids.where(F.col("user_id").isNotNull()).distinct().write.mode("errorifexists").parquet(f"{out}/erased_users")
    gone = spark.read.schema("user_id string").parquet(f"{out}/erased_users")
    theirs = reduce(DataFrame.unionByName, [
        df.select("user_id", "session_id").where(F.col("session_id").isNotNull()).distinct()
        .join(gone, "user_id", "left_semi").select("session_id")
        for t, df in tables.items() if t != "users"]).distinct()
    theirs.write.mode("errorifexists").parquet(f"{out}/sessions_of_erased")
    theirs = spark.read.parquet(f"{out}/sessions_of_erased").withColumnRenamed("session_id", "_session")
    rows = []
    for name, df in tables.items():
        # guests apart: only they are looked up by session, so the other rows are not shuffled for it
        guests = df.where(F.col("user_id").isNull())
        if name != "users":
            guests = guests.join(theirs, F.col("session_id") == F.col("_session"), "left_anti")
        kept = df.where(F.col("user_id").isNotNull()).join(gone, "user_id", "left_anti").select(df.columns).unionByName(guests)
        kept.write.mode("errorifexists").parquet(table_path(out, name))
        before, after = df.count(), spark.read.schema(df.schema).parquet(table_path(out, name)).count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")


# Reference SQL (DuckDB) used by the tests.
ERASE_USER_DATA_SQL = """
WITH g AS (SELECT user_id FROM users WHERE last_active IS NULL AND user_id IS NOT NULL UNION SELECT 'user_00000007'),
r AS (SELECT 'users' AS t, user_id, NULL AS session_id FROM users
      UNION ALL SELECT 'sessions', user_id, session_id FROM sessions
      UNION ALL SELECT 'session_updates', user_id, session_id FROM session_updates
      UNION ALL SELECT 'purchases', user_id, session_id FROM purchases
      UNION ALL SELECT 'page_hits', user_id, session_id FROM page_hits),
s AS (SELECT DISTINCT session_id FROM r WHERE user_id IN (FROM g) AND session_id IS NOT NULL),
m AS (SELECT t, coalesce(user_id IN (FROM g), false) OR (user_id IS NULL AND coalesce(session_id IN (FROM s), false)) AS erased FROM r)
SELECT t AS table_name, COUNT(*) AS rows_before, COUNT(*) FILTER (WHERE erased) AS rows_erased,
       COUNT(*) FILTER (WHERE NOT erased) AS rows_after FROM m GROUP BY 1
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"COUNT(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count, COUNT(*) AS row_count FROM {t}"
    for t, schema in SHOP_TABLES.items() for f in schema.fields)

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS n, "
    f"COUNT(DISTINCT CAST(x AS VARCHAR)) AS distinct_rows FROM {t} x GROUP BY 2 HAVING COUNT(*) > 1"
    for t, k in KEY_CHECKS)

INGEST_SHOP_FILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS rows_read, "
    f"(SELECT COUNT(DISTINCT CAST(x AS VARCHAR)) FROM {t} x) AS rows_kept"
    for t in SHOP_TABLES)

VALIDATE_PURCHASES_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases)
SELECT transaction_id, 'empty_items' AS problem FROM o WHERE items IS NULL OR len(items) = 0
UNION SELECT transaction_id, 'line_mismatch' FROM o
  WHERE coalesce(list_bool_or(list_transform(items,
        lambda x: abs(x.subtotal - x.quantity * x.unit_price) > 0.005)), false)
UNION SELECT transaction_id, 'subtotal_mismatch' FROM o
  WHERE abs(subtotal - coalesce(list_sum(list_transform(items, lambda x: coalesce(x.subtotal, 0.0))), 0.0)) > 0.005
UNION SELECT transaction_id, 'total_mismatch' FROM o WHERE abs(total - (subtotal - discount)) > 0.005
UNION SELECT transaction_id, 'unknown_product' FROM
  (SELECT transaction_id, unnest(items).product_id AS p FROM o)
  WHERE p IS NOT NULL AND p NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION SELECT transaction_id, 'unknown_user' FROM o
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
UNION SELECT transaction_id, 'unknown_session' FROM o
  WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions WHERE session_id IS NOT NULL)
"""

VALIDATE_SESSIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (session_id) *,
                  list_transform(page_views, lambda p: p.page_type) AS t FROM sessions)
SELECT session_id, 'duration_mismatch' AS problem FROM s
  WHERE duration_seconds != (epoch_us(end_time) - epoch_us(start_time)) // 1000000
UNION SELECT session_id, 'pages_mismatch' FROM s
  WHERE coalesce(list_sum(list_transform(page_views, lambda p: coalesce(p.view_duration, 0))), 0) != duration_seconds
UNION SELECT session_id, 'viewed_mismatch' FROM s
  WHERE list_sort(list_distinct(coalesce(viewed_products, []))) IS DISTINCT FROM list_sort(list_distinct(
        list_transform(list_filter(page_views, lambda p: p.page_type = 'product_detail' AND p.product_id IS NOT NULL),
                       lambda p: p.product_id)))
UNION SELECT session_id, 'status_mismatch' FROM s
  WHERE (conversion_status IN ('converted', 'abandoned') AND cardinality(cart_contents) = 0)
     OR (conversion_status = 'browsed' AND cardinality(cart_contents) > 0)
     OR (conversion_status = 'converted' AND NOT list_has_any(t, ['checkout', 'confirmation']))
UNION SELECT session_id, 'unknown_user' FROM s
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
"""

WRITE_CLUSTERED_TABLES_SQL = """
SELECT 'sessions' AS table_name, CAST(start_time AS DATE) AS day, COUNT(*) AS row_count FROM sessions GROUP BY 2
UNION ALL
SELECT 'purchases', CAST(timestamp AS DATE), COUNT(*)
FROM (SELECT DISTINCT ON (transaction_id) * FROM purchases) GROUP BY 2
"""

EXPORT_SESSION_JSON_SQL = """
SELECT session_id, COUNT(*) AS copies, CAST(MIN(len(page_views)) AS INTEGER) AS page_count,
       CAST(MIN(coalesce(list_sum(list_transform(map_values(cart_contents),
            lambda v: coalesce(v.quantity, 0))), 0)) AS BIGINT) AS cart_units,
       MIN(start_time) AS start_time
FROM sessions GROUP BY 1
"""

MERGE_SESSION_UPDATES_SQL = """
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY delivered_at DESC) AS rn
                          FROM session_updates) WHERE rn = 1),
s AS (SELECT DISTINCT ON (session_id) * FROM sessions),
ids AS (SELECT session_id FROM s UNION SELECT session_id FROM u)
SELECT ids.session_id,
       CASE WHEN u.session_id IS NOT NULL THEN u.end_time ELSE s.end_time END AS end_time,
       CASE WHEN u.session_id IS NOT NULL THEN u.duration_seconds ELSE s.duration_seconds END AS duration_seconds,
       CASE WHEN u.session_id IS NOT NULL THEN u.conversion_status ELSE s.conversion_status END AS conversion_status,
       CAST(CASE WHEN u.session_id IS NOT NULL THEN len(u.page_views) ELSE len(s.page_views) END AS INTEGER) AS page_count,
       CASE WHEN u.session_id IS NOT NULL THEN 'update' ELSE 'stored' END AS source,
       u.delivered_at
FROM ids LEFT JOIN u ON ids.session_id = u.session_id LEFT JOIN s ON ids.session_id = s.session_id
"""

APPEND_SESSION_SHARDS_SQL = """
SELECT session_id, COUNT(*) AS copies, CAST(MAX(len(page_views)) AS INTEGER) AS page_count
FROM sessions GROUP BY 1
"""
