"""Streaming jobs over the order and hit feeds."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopwise.functions.dates import whole_seconds_between
from shopwise.functions.money import MONEY, cents
from shopwise.operators import quality
from shopwise.operators.clickstream import merge_visits, visit_pieces, visit_summary
from shopwise.plans.clickstream import ASSEMBLE_SESSIONS_SQL
from shopwise.plans.quality import (MERGE_SESSION_UPDATES_SQL, VALIDATE_PURCHASES_SQL, as_versioned, merge_summary,
                                    newest_versions)
from shopwise.schemas import PAGE_HITS, PURCHASES, SESSION_UPDATES
from shopwise.session import new_output_dir
from shopwise.sources.tables import read_table, table_path
from shopwise.streaming.tables import AppendOnlyTable, KeyedDeltaTable, StreamTable

#: Tables that every batch or reader has to merge are folded after so many batches.
COMPACT_EVERY = 20
#: So many stored tables are folded side by side.
TABLES_AT_ONCE = 3
#: Size of the files that a micro-batch takes.  Every batch opens and commits all partitions of the
#: state, so a backlog of many files is worked off in few batches.
BATCH_BYTES = 1 << 30
#: Ids and groups seen so far are kept on disk, and a commit writes only what a batch changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # counting the rows of the state would look up every key once more
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_files(data_dir: str, name: str) -> str:
    """Stream source pattern for a raw table stored as one file or a folder of
    part files."""
    return table_path(data_dir, name) + "*"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files under ``path`` (a folder or a glob) as a stream, oldest files
    first.  A micro-batch takes ``BATCH_BYTES`` of files, or as many files as given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return (spark.readStream.schema(schema)
            .option(*limit)
            .option("latestFirst", False)
            .parquet(path))


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated records of ``key`` across the whole stream: the feeds promise no bound on how
    late a copy arrives, so the ids seen stay in the state store, on disk."""
    return df.dropDuplicates([key])


def hour_start(ts: str):
    """Start of the one-hour window of ``ts`` as a zone-less time."""
    return F.window(ts, "1 hour").start


_starting = Lock()


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query with ``STATE_STORE``: it keeps the settings that the session has at its start.
    Streams may be started from several threads, so one at a time changes the settings."""
    with _starting:
        before = {key: spark.conf.get(key, None) for key in STATE_STORE}
        try:
            for key, value in STATE_STORE.items():
                spark.conf.set(key, value)
            return writer.start()
        finally:
            for key, value in before.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_stream(stream_df: DataFrame, sink, checkpoint: str, mode: str = "update",
                 every: str = "1 minute"):
    """Start a long-running query that hands a micro-batch to ``sink`` every
    ``every``; returns the StreamingQuery (stop it with ``.stop()``)."""
    write = sink.write_batch if isinstance(sink, StreamTable) else sink
    return _start(stream_df.writeStream.outputMode(mode).foreachBatch(write)
                  .option("checkpointLocation", checkpoint).trigger(processingTime=every), stream_df.sparkSession)


def run_to_end(stream_df: DataFrame, sink, checkpoint: str, mode: str = "update") -> None:
    """Process everything available now in micro-batches, then stop.  The
    checkpoint makes a later run continue where this one ended."""
    write = sink.write_batch if isinstance(sink, StreamTable) else sink
    _start(stream_df.writeStream.outputMode(mode).foreachBatch(write)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True), stream_df.sparkSession).awaitTermination()


def summaries_into(table: StreamTable, summary: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Sink that stores the ``summary`` of each batch's own rows.  The table adds them up when it is
    read or folded, so the stream's state holds only the ids seen, not every group."""
    return lambda batch, batch_id: table.write_batch(summary(batch), batch_id)


def _root(spark, name, root):
    return root or new_output_dir(spark, name)


# ------------------------------------------------------------------ orders

def distinct_order_stream(spark, source: str, max_files: int | None) -> DataFrame:
    orders = read_stream(spark, source, PURCHASES, max_files)
    return distinct_by(orders, "transaction_id")


def stream_product_daily_metrics_into(spark, source: str, root: str,
                                      max_files: int | None = None) -> DataFrame:
    orders = distinct_order_stream(spark, source, max_files)
    table = daily_metrics_table(spark, root)
    run_to_end(orders, summaries_into(table, daily_metrics), f"{root}/_checkpoint", mode="append")
    return read_daily_metrics(table)


def daily_metrics(orders: DataFrame) -> DataFrame:
    lines = orders.select("timestamp", F.explode("items").alias("it"))
    return (lines.groupBy(F.col("it.product_id").alias("product_id"),
                          F.to_date("timestamp").alias("date"))
            .agg(F.sum("it.quantity").cast("long").alias("units_sold"),
                 F.sum(cents("it.subtotal")).cast(MONEY).alias("revenue"),
                 F.count("*").alias("order_count")))


def daily_metrics_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{root}/table", lambda parts: parts.groupBy("product_id", "date").agg(
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("order_count").alias("order_count")))


def read_daily_metrics(table: StreamTable) -> DataFrame:
    return table.read().select("product_id", "date", "units_sold", "revenue", "order_count")


def stream_product_daily_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily product sales kept current from the order stream."""
    return stream_product_daily_metrics_into(spark, table_files(data_dir, "purchases"),
                                             _root(spark, "stream_product_daily", root))


def stream_hourly_revenue_into(spark, source: str, root: str, max_files: int | None = None) -> DataFrame:
    orders = distinct_order_stream(spark, source, max_files)
    table = hourly_revenue_table(spark, root)
    run_to_end(orders, summaries_into(table, hourly_revenue_per_buyer), f"{root}/_checkpoint", mode="append")
    return read_hourly_revenue(table)


def hourly_revenue_per_buyer(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(hour_start("timestamp").alias("window_start"), "user_id")
            .agg(F.count("*").alias("orders"), F.sum(cents("total")).cast(MONEY).alias("net")))


def hourly_revenue_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{root}/table", lambda parts: parts.groupBy("window_start", "user_id").agg(
        F.sum("orders").alias("orders"), F.sum("net").cast(MONEY).alias("net")))


def read_hourly_revenue(table: StreamTable) -> DataFrame:
    return (table.read().groupBy("window_start")
            .agg(F.sum("orders").cast("long").alias("orders"), F.sum("net").cast(MONEY).alias("net"),
                 F.count("*").alias("buyers")))


def stream_hourly_revenue(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders, revenue after discount and buyers per hour from the order
    stream.  Sums are stored per (hour, buyer), so buyers stay an exact count."""
    return stream_hourly_revenue_into(spark, table_files(data_dir, "purchases"),
                                      _root(spark, "stream_hourly_revenue", root))


def stream_validate_purchases_into(spark, source: str, root: str, products: DataFrame, users: DataFrame,
                                   sessions: DataFrame, max_files: int | None = None) -> DataFrame:
    orders = distinct_order_stream(spark, source, max_files)
    quarantine, clean = quarantine_table(spark, root), clean_orders_table(spark, root)
    ids = AppendOnlyTable(spark, f"{root}/known_ids")
    ids.write_batch(quality.known_ids(products, users, sessions), 0)  # once: later runs find it stored
    known = ids.read()

    def sink(batch: DataFrame, batch_id: int) -> None:
        orders = batch.persist()  # the check reads them several times, and each time would go through the state store
        checked = quality.check_purchases(orders, known).persist()
        quarantine.write_batch(checked.where(F.size("problems") > 0), batch_id)
        clean.write_batch(checked.where(F.size("problems") == 0), batch_id)
        checked.unpersist()
        orders.unpersist()

    run_to_end(orders, sink, f"{root}/_checkpoint", mode="append")
    return read_quarantine(quarantine)


def quarantine_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{root}/quarantine")


def clean_orders_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    """The orders that passed, one row each."""
    return AppendOnlyTable(spark, f"{root}/clean")


def read_quarantine(table: StreamTable) -> DataFrame:
    found = table.read()
    if found is None:
        return table.spark.createDataFrame([], "transaction_id string, problem string")
    return quality.problem_rows(found, "transaction_id")


def stream_validate_purchases(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Check orders as they arrive; failing orders are appended to quarantine,
    passing ones to the clean table.  Returns the quarantined problems."""
    return stream_validate_purchases_into(
        spark, table_files(data_dir, "purchases"), _root(spark, "stream_validate_purchases", root),
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "users"),
        read_table(spark, data_dir, "sessions"))


# ------------------------------------------------------------------ hits

def distinct_hit_stream(spark, source: str, max_files: int | None, wanted: Column | None = None) -> DataFrame:
    """Each hit once; of hits that are not ``wanted`` no id is kept in the state."""
    hits = read_stream(spark, source, PAGE_HITS, max_files)
    return distinct_by(hits if wanted is None else hits.where(wanted), "hit_id")


def stream_product_views_into(spark, source: str, root: str, max_files: int | None = None) -> DataFrame:
    hits = distinct_hit_stream(spark, source, max_files,
                               (F.col("page_type") == "product_detail") & F.col("product_id").isNotNull())
    table = product_views_table(spark, root)
    run_to_end(hits, summaries_into(table, product_views_per_session), f"{root}/_checkpoint", mode="append")
    return read_product_views(table)


def product_views_per_session(hits: DataFrame) -> DataFrame:
    return (hits.groupBy("product_id", hour_start("ts").alias("window_start"), "session_id")
            .agg(F.count("*").alias("views"),
                 F.coalesce(F.sum("cart_quantity"), F.lit(0)).cast("long").alias("cart_units")))


def product_views_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{root}/table", lambda parts: parts.groupBy("product_id", "window_start", "session_id").agg(
        F.sum("views").alias("views"), F.sum("cart_units").alias("cart_units")))


def read_product_views(table: StreamTable) -> DataFrame:
    return (table.read().groupBy("product_id", "window_start")
            .agg(F.sum("views").cast("long").alias("views"), F.count("*").alias("sessions"),
                 F.sum("cart_units").cast("long").alias("cart_units")))


def stream_product_views(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Product detail views, distinct sessions and cart units per product and
    hour from the hit stream.  Sums are stored per (product, hour, session), so
    sessions stay an exact count without holding a set per product."""
    return stream_product_views_into(spark, table_files(data_dir, "page_hits"),
                                     _root(spark, "stream_product_views", root))


def stream_assemble_sessions_into(spark, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Sessions from the hit stream: first and last hit (by ts, then hit_id), page count,
    products seen on detail pages and cart units."""
    hits = distinct_hit_stream(spark, source, max_files)
    table = assembled_sessions_table(spark, root)
    run_to_end(hits, summaries_into(table, session_parts), f"{root}/_checkpoint", mode="append")
    return read_assembled_sessions(table)


def session_parts(hits: DataFrame) -> DataFrame:
    detail = F.when(F.col("page_type") == "product_detail", F.col("product_id"))
    return hits.groupBy("session_id").agg(
        F.min(F.struct("ts", "hit_id", "page_type", "user_id")).alias("_first"),
        F.max(F.struct("ts", "hit_id", "page_type")).alias("_last"),
        F.count("*").alias("page_count"),
        F.collect_set(detail).alias("_products"),
        F.coalesce(F.sum("cart_quantity"), F.lit(0)).cast("long").alias("cart_units"))


def assembled_sessions_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{root}/table", lambda parts: parts.groupBy("session_id").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("page_count").alias("page_count"),
        F.array_distinct(F.flatten(F.collect_list("_products"))).alias("_products"),
        F.sum("cart_units").alias("cart_units")))


def read_assembled_sessions(table: StreamTable) -> DataFrame:
    return table.read().select(
        "session_id", F.col("_first.user_id").alias("user_id"),
        F.col("_first.ts").alias("start_time"), F.col("_last.ts").alias("end_time"),
        whole_seconds_between(F.col("_first.ts"), F.col("_last.ts")).alias("duration_seconds"),
        "page_count", F.size("_products").cast("long").alias("product_views"),
        F.col("_first.page_type").alias("entry_page"), F.col("_last.page_type").alias("exit_page"),
        "cart_units")


def stream_assemble_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sessions assembled continuously from the hit feed into a stored table;
    a session may be there early and grow by later hits."""
    return stream_assemble_sessions_into(spark, table_files(data_dir, "page_hits"),
                                         _root(spark, "stream_assemble_sessions", root))


def stream_user_visits_into(spark, source: str, root: str, max_files: int | None = None) -> DataFrame:
    hits = (distinct_hit_stream(spark, source, max_files, F.col("user_id").isNotNull())
            .select("hit_id", "user_id", "session_id", "ts"))
    stored = signed_in_hits_table(spark, root)
    run_to_end(hits, stored, f"{root}/_checkpoint", mode="append")
    return read_user_visits(stored)


def signed_in_hits_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{root}/hits")


def read_user_visits(table: StreamTable) -> DataFrame:
    hits = table.read()
    if hits is None:
        return table.spark.createDataFrame([], "user_id string, visit_start timestamp_ntz, "
                                               "visit_end timestamp_ntz, hits bigint, sessions bigint")
    return visit_summary(merge_visits(visit_pieces(hits)))


def stream_user_visits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Visits per signed-in user: hits no more than 30 minutes apart, in event
    time.  The stream commits de-duplicated hits exactly once; visits are
    sessionized over all committed hits, so a late hit (up to 48 hours) joins
    its visit and can merge two visits."""
    return stream_user_visits_into(spark, table_files(data_dir, "page_hits"),
                                   _root(spark, "stream_user_visits", root))


def stream_user_visits_incremental_into(spark, source: str, root: str, max_files: int | None = None) -> DataFrame:
    hits = distinct_hit_stream(spark, source, max_files, F.col("user_id").isNotNull())
    # every batch reads the visits stored so far, so they are folded often
    table = KeyedDeltaTable(spark, f"{root}/visits", ["user_id"], compact_every=COMPACT_EVERY)

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = pieces = visit_pieces(batch).persist()  # read twice, and each time would go through the state store
        stored = table.current()
        if stored is not None:
            touched = stored.join(new.select("user_id").distinct(), "user_id", "left_semi")
            pieces = new.unionByName(touched.select(*new.columns))
        table.write_batch(merge_visits(pieces), batch_id)
        new.unpersist()

    run_to_end(hits, sink, f"{root}/_checkpoint", mode="append")
    visits = table.current()
    if visits is None:
        return spark.createDataFrame([], "user_id string, visit_start timestamp_ntz, "
                                         "visit_end timestamp_ntz, hits bigint, sessions bigint")
    return visit_summary(visits)


def stream_user_visits_incremental(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Visits per signed-in user, kept current after every micro-batch: the new hits of a batch are
    merged with the stored visits of their users, and only those users' visits are written anew."""
    return stream_user_visits_incremental_into(spark, table_files(data_dir, "page_hits"),
                                               _root(spark, "stream_user_visits_incremental", root))


# ------------------------------------------------------------------ sessions

def stream_merge_session_updates_into(spark, stored: DataFrame, source: str, root: str,
                                      max_files: int | None = None) -> DataFrame:
    """Keep sessions current under ``root``: the table starts as ``stored``, and every micro-batch of
    updates is committed once.  A reader takes each session's newest version, and replaced ones
    are folded away after every ``COMPACT_EVERY`` batches."""
    updates = read_stream(spark, source, SESSION_UPDATES, max_files)
    table = session_versions_table(spark, root)
    table.start_with(as_versioned(stored))
    run_to_end(updates.withColumn("source", F.lit("update")), table, f"{root}/_checkpoint", mode="append")
    return merge_summary(table.read())


def session_versions_table(spark: SparkSession, root: str) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{root}/sessions", newest_versions, COMPACT_EVERY)


def stream_merge_session_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply re-delivered sessions as they arrive: each batch of updates is
    committed once, and the newest delivery per session wins over older ones
    and over the stored row."""
    return stream_merge_session_updates_into(
        spark, read_table(spark, data_dir, "sessions"), table_files(data_dir, "session_updates"),
        _root(spark, "stream_merge_session_updates", root))


# ------------------------------------------------------------------ upkeep

#: Stored streaming tables: how to open them under the folder of their stream, and what readers get.
STORED = {
    "stream_product_daily_metrics": (daily_metrics_table, read_daily_metrics),
    "stream_hourly_revenue": (hourly_revenue_table, read_hourly_revenue),
    "stream_user_visits": (signed_in_hits_table, read_user_visits),
    "stream_assemble_sessions": (assembled_sessions_table, read_assembled_sessions),
    "stream_merge_session_updates": (session_versions_table, StreamTable.read),
    "stream_product_views": (product_views_table, read_product_views),
    "stream_validate_purchases": (quarantine_table, read_quarantine),
    "clean_purchases": (clean_orders_table, StreamTable.read),
}


def compact_stream_tables(spark: SparkSession, roots: dict[str, str]) -> DataFrame:
    """Fold the committed batches of stored streaming tables into new bases.

    ``roots`` has the folder of the stream that feeds each table.  Streams and readers may go on
    meanwhile.  Returns (table_name, rows_before, rows_after, files_before, files_after): the rows
    that readers of the table get, and the data files they open.  Several tables are folded at
    once, so that small ones do not leave the cluster idle."""
    def fold(name: str) -> tuple[str, int, int, int, int]:
        open_table, read = STORED[name]
        table = open_table(spark, roots[name])
        rows = lambda: read(table).count() if table.data_files() else 0
        before = rows(), table.data_files()
        table.compact()
        after = rows(), table.data_files()
        return name, before[0], after[0], before[1], after[1]

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        report = list(pool.map(fold, roots))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, files_before long, files_after long")


# Reference SQL (DuckDB) used by the tests: the final tables equal these.
STREAM_PRODUCT_DAILY_METRICS_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
l AS (SELECT CAST(timestamp AS DATE) AS date, unnest(items) AS it FROM o)
SELECT it.product_id AS product_id, date, CAST(SUM(it.quantity) AS BIGINT) AS units_sold,
       CAST(SUM(CAST(it.subtotal AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS order_count
FROM l GROUP BY 1, 2
"""

STREAM_HOURLY_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases)
SELECT date_trunc('hour', timestamp) AS window_start, COUNT(*) AS orders,
       CAST(SUM(CAST(total AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS net, COUNT(DISTINCT user_id) AS buyers
FROM o GROUP BY 1
"""

STREAM_USER_VISITS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM page_hits WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_visit
      FROM h WINDOW w AS (PARTITION BY user_id ORDER BY ts, hit_id)),
v AS (SELECT *, SUM(new_visit) OVER (PARTITION BY user_id ORDER BY ts, hit_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(*) AS hits,
       COUNT(DISTINCT session_id) AS sessions
FROM v GROUP BY user_id, visit
"""

STREAM_PRODUCT_VIEWS_SQL = """
WITH h AS (SELECT DISTINCT ON (hit_id) * FROM page_hits
           WHERE page_type = 'product_detail' AND product_id IS NOT NULL)
SELECT product_id, date_trunc('hour', ts) AS window_start, COUNT(*) AS views,
       COUNT(DISTINCT session_id) AS sessions, CAST(coalesce(SUM(cart_quantity), 0) AS BIGINT) AS cart_units
FROM h GROUP BY 1, 2
"""

# The final tables of these streams equal their batch counterparts.
STREAM_ASSEMBLE_SESSIONS_SQL = ASSEMBLE_SESSIONS_SQL
STREAM_MERGE_SESSION_UPDATES_SQL = MERGE_SESSION_UPDATES_SQL
STREAM_VALIDATE_PURCHASES_SQL = VALIDATE_PURCHASES_SQL
