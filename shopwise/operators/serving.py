"""Keyed serving tables: per-user sessions and daily product sales.

A wide-column store holds these tables as text cells under a sortable row key
(entity id, ``#``, time).  Here they are typed columnar tables sorted by row
key, so a key or key-prefix filter reaches the Parquet reader and skips row
groups; the cell form is an encoding step for loading such a store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwise.functions.keys import daily_row_key, key_entity, key_time_text, session_row_key
from shopwise.functions.money import MONEY
from shopwise.operators.orders import order_lines

USER_SESSION_COLUMNS = ["row_key", "user_id", "start_time", "session_id", "duration", "conversion",
                        "referrer", "device_type", "os", "browser", "viewed_products", "page_count"]

# Cell layout of the per-user session table: (family, qualifier, column, type).
USER_SESSION_CELLS = [
    ("session_info", "session_id", "session_id", "string"),
    ("session_info", "duration", "duration", "int"),
    ("session_info", "conversion", "conversion", "string"),
    ("session_info", "referrer", "referrer", "string"),
    ("device", "type", "device_type", "string"),
    ("device", "os", "os", "string"),
    ("device", "browser", "browser", "string"),
    ("activity", "viewed_products", "viewed_products", "int"),
    ("activity", "page_count", "page_count", "int"),
]

# Cell layout of the daily product table.
PRODUCT_METRIC_CELLS = [
    ("product_info", "product_id", "product_id"),
    ("product_info", "date", "date"),
    ("metrics", "units_sold", "units_sold"),
    ("metrics", "revenue", "revenue"),
    ("metrics", "order_count", "order_count"),
]


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that sorts first in ``order`` (the winning write)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def user_sessions(sessions: DataFrame) -> DataFrame:
    """The keyed per-user session table: signed-in sessions keyed by user and
    start time; sessions colliding on a key resolve to the greatest session id."""
    s = sessions.where(F.col("user_id").isNotNull())
    rows = s.select(
        session_row_key(F.col("user_id"), F.col("start_time")).alias("row_key"),
        "user_id", "start_time", "session_id",
        F.col("duration_seconds").alias("duration"),
        F.col("conversion_status").alias("conversion"),
        "referrer",
        F.col("device_profile.type").alias("device_type"),
        F.col("device_profile.os").alias("os"),
        F.col("device_profile.browser").alias("browser"),
        F.size("viewed_products").cast("int").alias("viewed_products"),
        F.size("page_views").cast("int").alias("page_count"))
    # one shuffle on the row key serves both the copy removal and the per-key pick
    rows = rows.repartition("row_key").distinct()
    return latest_per_key(rows, ["row_key"], [F.desc("session_id")])


def product_daily_metrics(purchases: DataFrame) -> DataFrame:
    """Units, revenue before discount and line count per product and sale day."""
    lines = order_lines(purchases)
    daily = (lines.groupBy("product_id", F.to_date("order_time").alias("date"))
             .agg(F.sum("quantity").cast("long").alias("units_sold"),
                  F.sum("line_subtotal").cast(MONEY).alias("revenue"),
                  F.count("*").alias("order_count")))
    return daily.select(daily_row_key(F.col("product_id"), F.col("date")).alias("row_key"),
                        "product_id", "date", "units_sold", "revenue", "order_count")


def upsert_by_key(current: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with equal keys; other
    current rows stay.  ``updates`` holds each key once.  Applying the same updates twice gives the same table."""
    if current is None:
        return updates
    cols = updates.columns
    both = (current.select(*cols).withColumn("_v", F.lit(0))
            .unionByName(updates.withColumn("_v", F.lit(1))))
    return latest_per_key(both, keys, [F.desc("_v")]).drop("_v")


def write_keyed(df: DataFrame, path: str, key: str = "row_key") -> None:
    """Write a keyed table range-partitioned and sorted by its key, so key and
    prefix lookups skip files and row groups."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)


def to_cells(df: DataFrame, layout: Sequence[tuple]) -> DataFrame:
    """Typed rows to ``(row_key, family, qualifier, value)`` text cells; null
    values produce no cell."""
    cells = F.array(*[F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"),
                               F.col(c).cast("string").alias("value"))
                      for fam, q, c, *_ in layout])
    return (df.select("row_key", F.inline(cells)).where(F.col("value").isNotNull()))


def user_session_cells(user_session_table: DataFrame) -> DataFrame:
    """The keyed per-user session table as wide-column text cells: families session_info,
    device and activity, nine qualifiers per session; null values make no cell."""
    return to_cells(user_session_table, USER_SESSION_CELLS)


def product_metric_cells(metrics: DataFrame) -> DataFrame:
    """The daily product table as text cells, five per product-day: product_info
    (product_id, date as yyyy-MM-dd) and metrics (units_sold, revenue with two
    decimals, order_count)."""
    df = metrics.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    return to_cells(df, PRODUCT_METRIC_CELLS)


def user_sessions_from_cells(cells: DataFrame) -> DataFrame:
    """Text cells back to typed per-user session rows; a missing cell is null,
    and text that does not parse fails the job."""
    aggs = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.col("value")))
            .alias(c) for fam, q, c, _ in USER_SESSION_CELLS]
    wide = cells.groupBy("row_key").agg(*aggs)
    typed = {c: F.col(c).cast(t) for _, _, c, t in USER_SESSION_CELLS}
    return wide.select(
        "row_key",
        key_entity(F.col("row_key")).alias("user_id"),
        F.to_timestamp_ntz(key_time_text(F.col("row_key"))).alias("start_time"),
        *[typed[c].alias(c) for c in USER_SESSION_COLUMNS[3:]])


def key_prefix_scan(table: DataFrame, prefix: str) -> DataFrame:
    """Rows whose row key starts with ``prefix`` (case-sensitive; an empty
    prefix matches every row).  The filter is pushed to the Parquet reader."""
    return table.where(F.col("row_key").startswith(prefix))


def latest_day_requests(purchases: DataFrame) -> DataFrame:
    """Every buyer and every product of the orders placed on the latest day, once each, as (kind, id)."""
    day = F.to_date("timestamp")
    latest = purchases.where(day == F.lit(purchases.agg(F.max(day)).first()[0]))
    users = latest.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"))
    products = latest.select(F.lit("product").alias("kind"), F.explode("items.product_id").alias("id"))
    return users.unionByName(products).where(F.col("id").isNotNull()).distinct()


def stored_history(requests: DataFrame, sessions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per request (kind, id): rows of exactly that id in the stored table of its kind, their first
    and last row key, and the total of their duration (users) or units sold (products)."""
    def answers(kind, table, key, amount):
        asked = requests.where(F.col("kind") == kind).select(F.col("id").alias(key))
        return (table.join(asked, key, "left_semi").groupBy(F.lit(kind).alias("kind"), F.col(key).alias("id"))
                .agg(F.count("*").alias("rows_found"), F.min("row_key").alias("first_key"),
                     F.max("row_key").alias("last_key"), F.sum(amount).cast("long").alias("total")))

    found = answers("user", sessions, "user_id", "duration").unionByName(
        answers("product", metrics, "product_id", "units_sold"))
    return requests.join(found, ["kind", "id"], "left").fillna(0, ["rows_found", "total"])
