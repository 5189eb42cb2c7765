"""Revenue reports kept up to date delivery by delivery, without a rebuild."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopwise.functions.money import MONEY, cents
from shopwise.operators.dimensions import user_countries
from shopwise.operators.revenue import normalised_payment_method
from shopwise.sources.storage import CommitLog, read_if_exists

GROUP = ["report", "group_key"]
#: Columns of the stored tables.  Declared, since a file to infer them from could be half written.
TABLES = {
    "orders": "transaction_id string, user_id string, payment_method string, total decimal(18,2), "
              "lines array<struct<product_id: string, subtotal: decimal(18,2)>>, day date, attempt string",
    "buyers": "report string, group_key string, user_id string, orders long, revenue decimal(18,2), new boolean, attempt string",
    "reports": "report string, group_key string, orders long, buyers long, revenue decimal(18,2), attempt string",
}


def _stored(spark: SparkSession, root: str, table: str, attempts: list[str]) -> DataFrame | None:
    """What the committed ``attempts`` wrote to a table; folders of stopped ones are never opened."""
    rows = read_if_exists(spark, f"{root}/{table}", StructType.fromDDL(TABLES[table])) if attempts else None
    return None if rows is None else rows.where(F.col("attempt").isin(attempts))


def buyers_by_group(orders: DataFrame, users: DataFrame) -> DataFrame:
    """(report, group_key, user_id, orders, revenue): each buyer's share in each group of the five reports."""
    def keyed(report, key):
        return F.struct(F.lit(report).alias("report"), key.alias("group_key"))

    plain = F.array(keyed("day", F.date_format("day", "yyyy-MM-dd")), keyed("month", F.date_format("day", "yyyy-MM")),
                    keyed("payment_method", normalised_payment_method(F.col("payment_method"))))
    whole = orders.select("user_id", "total", F.inline(plain)).groupBy(*GROUP, "user_id").agg(
        F.count("*").alias("orders"), F.sum("total").alias("revenue"))
    country = (orders.groupBy("user_id").agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"))
               .join(user_countries(users), "user_id")
               .select(F.lit("country").alias("report"), F.coalesce("country", F.lit("")).alias("group_key"),
                       "user_id", "orders", "revenue"))
    product = (orders.select("transaction_id", "user_id", F.inline("lines")).where("product_id is not null")
               .groupBy("transaction_id", "user_id", "product_id").agg(F.sum("subtotal").alias("revenue"))
               .groupBy(F.lit("product").alias("report"), F.col("product_id").alias("group_key"), "user_id")
               .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue")))
    return whole.unionByName(country).unionByName(product).withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY))


def add_delivery(spark: SparkSession, root: str, name: str, purchases: DataFrame, users: DataFrame) -> None:
    """Bring the reports under ``root`` up to date with one delivery of orders.

    Orders stand in the store by day, so only days that the delivery touches are read to find orders
    that came before.  What is left adds to the stored orders and revenue of its groups; a buyer counts
    where the store has not seen them in that group.  A delivery takes effect with its entry in the
    commit log: one that was stopped is done anew, one that is in the log is not done again."""
    log = CommitLog(spark, root)
    done = log.entries()
    if name in {e["unit"] for e in done}:
        return
    earlier, attempt = [e["path"] for e in done], f"run-{uuid.uuid4().hex}"

    def write(rows: DataFrame, table: str, *by: str) -> DataFrame:
        rows.write.partitionBy(*by).parquet(f"{root}/{table}/attempt={attempt}")
        return _stored(spark, root, table, [attempt])

    lines = F.transform(F.coalesce("items", F.array()), lambda x: F.struct(
        x["product_id"].alias("product_id"), F.coalesce(cents(x["subtotal"]), F.lit(0).cast(MONEY)).alias("subtotal")))
    orders = purchases.select("transaction_id", "user_id", "payment_method", cents("total").alias("total"),
                              lines.alias("lines"), F.to_date("timestamp").alias("day")).distinct()
    known = _stored(spark, root, "orders", earlier)
    if known is not None:
        days = [r.day for r in purchases.select(F.to_date("timestamp").alias("day")).distinct().collect()]
        orders = orders.join(known.where(F.col("day").isin(days)).select("transaction_id"), "transaction_id", "left_anti")
    fresh = write(orders.hint("rebalance", "day"), "orders", "day")
    if fresh is None or fresh.isEmpty():
        log.commit(name, len(done), attempt, 0)
        return
    groups, met = buyers_by_group(fresh, users), _stored(spark, root, "buyers", earlier)
    if met is None:
        groups = groups.withColumn("new", F.lit(True))
    else:
        met = met.where("new").select(*GROUP, "user_id", F.lit(False).alias("new"))
        groups = groups.join(met, [*GROUP, "user_id"], "left").fillna(True, ["new"])
    change = write(groups, "buyers").groupBy(*GROUP).agg(
        F.sum("orders").alias("orders"), F.count_if("new").alias("buyers"), F.sum("revenue").alias("revenue"))
    before = current_reports(spark, root)
    if before is not None:
        change = before.unionByName(change).groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in ("orders", "buyers", "revenue")))
    write(change.withColumn("revenue", F.col("revenue").cast(MONEY)), "reports")
    log.commit(name, len(done), attempt, 1)


def current_reports(spark: SparkSession, root: str) -> DataFrame | None:
    """The reports after the last delivery that brought new orders; None before the first."""
    changed = [e["path"] for e in CommitLog(spark, root).entries() if e["rows"]]
    reports = _stored(spark, root, "reports", changed[-1:])
    return None if reports is None else reports.select(*GROUP, "orders", "buyers", "revenue")


# Reference SQL (DuckDB) used by the tests: a rebuild from all orders.
UPDATE_REPORTS_SQL = r"""
WITH o AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
u AS (SELECT DISTINCT ON (user_id) user_id, upper(trim(geo_data.country)) AS country FROM users),
g AS (
  SELECT 'day' AS report, strftime(timestamp, '%Y-%m-%d') AS group_key, transaction_id, user_id, CAST(total AS DECIMAL(18,2)) AS r FROM o
  UNION ALL SELECT 'month', strftime(timestamp, '%Y-%m'), transaction_id, user_id, CAST(total AS DECIMAL(18,2)) FROM o
  UNION ALL SELECT 'payment_method', lower(regexp_replace(payment_method, '^\s+|\s+$', '', 'g')), transaction_id, user_id,
    CAST(total AS DECIMAL(18,2)) FROM o
  UNION ALL SELECT 'country', coalesce(country, ''), transaction_id, user_id, CAST(total AS DECIMAL(18,2)) FROM o JOIN u USING (user_id)
  UNION ALL SELECT 'product', i.product_id, transaction_id, user_id, coalesce(CAST(i.subtotal AS DECIMAL(18,2)), 0)
    FROM (SELECT transaction_id, user_id, unnest(items) AS i FROM o) WHERE i.product_id IS NOT NULL)
SELECT report, group_key, COUNT(DISTINCT transaction_id) AS orders, COUNT(DISTINCT user_id) AS buyers,
  CAST(SUM(r) AS DECIMAL(18,2)) AS revenue
FROM g GROUP BY 1, 2
"""
