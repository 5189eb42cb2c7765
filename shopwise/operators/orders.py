"""Distinct orders and order lines.

Repeated orders in the raw feed are exact copies, so each helper first projects
the columns it needs and then drops repeated rows.  Keeping only flat columns
in the de-duplication lets Spark use a hash aggregate with a map-side partial
step, so copies are removed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwise.functions.money import cents


ORDER_COLUMNS = ["transaction_id", "session_id", "user_id", "timestamp", "subtotal", "discount",
                 "total", "payment_method", "status"]


def _order_column(name: str):
    items = F.coalesce(F.col("items"), F.array())
    if name == "lines":
        return F.size(items).cast("int").alias("lines")
    if name == "units":
        return F.aggregate(items, F.lit(0).cast("long"),
                           lambda acc, x: acc + F.coalesce(x["quantity"].cast("long"), F.lit(0))
                           ).alias("units")
    return F.col(name)


def distinct_orders(purchases: DataFrame, *columns: str) -> DataFrame:
    """One row per distinct order with only the requested columns (flat order
    columns, or ``lines`` and ``units`` of the basket); all flat columns when
    none are named.  Projecting first keeps the scan to those columns."""
    wanted = list(columns) or ORDER_COLUMNS + ["lines", "units"]
    if "transaction_id" not in wanted:
        wanted = ["transaction_id"] + wanted
    return purchases.select(*[_order_column(c) for c in wanted]).distinct()


def order_lines(purchases: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per line of each distinct order (``distinct=False`` leaves the
    lines of repeated orders in, for callers that drop them later in a
    shuffle they need anyway).

    Columns: transaction_id, user_id, order_time, line_no (1-based position),
    product_id, quantity, unit_price and line_subtotal (both exact cents).
    Orders with null or empty items give no rows.
    """
    exploded = purchases.select(
        "transaction_id", "user_id", F.col("timestamp").alias("order_time"),
        F.posexplode("items").alias("pos", "item"))
    lines = exploded.select(
        "transaction_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "user_id", "order_time",
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
        cents("item.unit_price").alias("unit_price"),
        cents("item.subtotal").alias("line_subtotal"),
    )
    return lines.distinct() if distinct else lines


def order_products(purchases: DataFrame) -> DataFrame:
    """One row per distinct order with the product ids of its lines."""
    return purchases.select(
        "transaction_id",
        F.transform(F.coalesce("items", F.array()), lambda x: x["product_id"]).alias("products"),
    ).distinct()
