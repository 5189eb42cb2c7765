"""Customer reports: purchase frequency, segments, cohorts and lifetime value.

Everything is rolled up per buyer (or per buyer and day) before it is joined to
users, so a buyer owning a large share of the orders never makes one join or
window task much larger than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwise.functions.dates import month_label, months_since, whole_seconds_between
from shopwise.functions.money import MONEY, cents, exact_mean_double, mean_half_up, money_sum
from shopwise.operators.catalog import current_price
from shopwise.operators.dimensions import user_registrations
from shopwise.operators.orders import distinct_orders
from shopwise.operators.ordered import previous_in_key

DEFAULT_BOUNDS = (45, 55)
SEGMENTS = ("low", "medium", "high")


def purchase_frequency(purchases: DataFrame) -> DataFrame:
    """Number of distinct orders per buyer (unknown users included)."""
    return (purchases.select("transaction_id", "user_id").distinct()
            .groupBy("user_id").agg(F.count("*").alias("transaction_count")))


def assign_segment(n, bounds=DEFAULT_BOUNDS):
    """``low`` below the first bound, ``medium`` below the second, else ``high``."""
    b1, b2 = bounds
    return F.when(n < b1, "low").when(n < b2, "medium").otherwise("high")


def frequency_segments(purchases: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Buyers and mean order count per frequency segment; empty segments are
    absent."""
    freq = purchase_frequency(purchases)
    return (freq.groupBy(assign_segment(F.col("transaction_count"), bounds).alias("segment"))
            .agg(F.count("*").alias("user_count"),
                 F.avg(F.col("transaction_count").cast("double")).alias("avg_transactions")))


def segment_report(purchases: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Segments in the fixed order low, medium, high with their range labels."""
    b1, b2 = bounds
    seg = F.col("segment")
    ordinal = F.when(seg == "low", 1).when(seg == "medium", 2).otherwise(3).cast("int")
    label = (F.when(seg == "low", F.lit(f"< {b1}"))
             .when(seg == "medium", F.lit(f"{b1}-{b2 - 1}"))
             .otherwise(F.lit(f">= {b2}")))
    return (frequency_segments(purchases, bounds)
            .select(ordinal.alias("ordinal"), "segment", label.alias("label"),
                    "user_count", "avg_transactions")
            .orderBy("ordinal"))


def cohort_sizes(users: DataFrame) -> DataFrame:
    """Registered users per registration month, buyers or not."""
    return (user_registrations(users)
            .groupBy(month_label(F.col("registration_date")).alias("cohort_month"))
            .agg(F.count_distinct("user_id").alias("count")))


def _buyer_days(purchases: DataFrame) -> DataFrame:
    """Orders rolled up per buyer and calendar day: the months-since figure only
    depends on the day, so this is exact and shrinks hot buyers early."""
    return (distinct_orders(purchases, "user_id", "timestamp", "total")
            .groupBy("user_id", F.to_date("timestamp").alias("day"))
            .agg(F.count("*").alias("orders"), F.sum(cents("total")).alias("spent")))


def _with_cohort(buyer_days: DataFrame, users: DataFrame) -> DataFrame:
    return (buyer_days.join(user_registrations(users), "user_id")
            .select("user_id", "orders", "spent",
                    month_label(F.col("registration_date")).alias("cohort_month"),
                    months_since(F.col("day"), F.col("registration_date")).alias(
                        "months_since_registration")))


def cohort_spending(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Unrounded mean order total after discount and order count per cohort
    month and whole months since registration."""
    return (_with_cohort(_buyer_days(purchases), users)
            .groupBy("cohort_month", "months_since_registration")
            .agg(F.sum("spent").alias("_sum"), F.sum("orders").cast("long").alias("transaction_count"))
            .select("cohort_month", "months_since_registration",
                    exact_mean_double(F.col("_sum"), F.col("transaction_count")).alias("avg_spending"),
                    "transaction_count"))


def cohort_retention(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Share of each cohort that ordered in each month since registration."""
    active = (_with_cohort(_buyer_days(purchases), users)
              .select("cohort_month", "months_since_registration", "user_id").distinct()
              .groupBy("cohort_month", "months_since_registration")
              .agg(F.count("*").alias("active_buyers")))
    sizes = cohort_sizes(users).withColumnRenamed("count", "cohort_size")
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since_registration", "active_buyers", "cohort_size",
                    (F.col("active_buyers") / F.col("cohort_size")).alias("retention")))


def customer_value(purchases: DataFrame) -> DataFrame:
    """Per buyer: orders, first and last order, total and mean spend after
    discount, and sessions that led to orders."""
    orders = distinct_orders(purchases, "user_id", "session_id", "timestamp", "total")
    per_user = orders.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.min("timestamp").alias("first_order"),
        F.max("timestamp").alias("last_order"),
        money_sum(cents("total")).alias("total_spent"),
        F.count_distinct("session_id").alias("sessions_with_orders"))
    return per_user.select(
        "user_id", "orders", "first_order", "last_order", "total_spent",
        mean_half_up(F.col("total_spent"), F.col("orders")).alias("avg_order_value"),
        "sessions_with_orders")


def repeat_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """For each order, the same buyer's previous order (by time, then id) and
    the whole seconds between them."""
    orders = purchases.select("transaction_id", "user_id", "timestamp")
    with_prev = previous_in_key(orders, "user_id", ["timestamp", "transaction_id"],
                                ["transaction_id", "timestamp"], ts="timestamp", distinct=True)
    return with_prev.select(
        "transaction_id", "user_id", "previous_transaction_id",
        whole_seconds_between(F.col("previous_timestamp"), F.col("timestamp")).alias("gap_seconds"))


def cart_reminders(sessions: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Per shopper whose last cart was abandoned: its products that they have not ordered since and
    could still buy.  ``sessions`` holds each session once."""
    cart = F.filter(F.map_entries("cart_contents"), lambda e: e["value"]["quantity"] > 0)
    carts = (sessions.where(F.col("user_id").isNotNull())
             .select("user_id", "session_id", "start_time", "end_time", "conversion_status", cart.alias("cart"))
             .where(F.size("cart") > 0))
    last = carts.groupBy("user_id").agg(F.max_by(
        F.struct("session_id", "start_time", "end_time", "conversion_status", "cart"),
        F.struct("start_time", "session_id")).alias("s")).where(F.col("s.conversion_status") == "abandoned")
    items = last.select("user_id", "s.session_id", "s.start_time", F.col("s.end_time").alias("abandoned_at"),
                        F.explode("s.cart").alias("e")).select("*", F.col("e.key").alias("product_id"))
    ordered = (purchases.select("user_id", "timestamp", F.explode("items.product_id").alias("product_id"))
               .groupBy("user_id", "product_id").agg(F.max("timestamp").alias("ordered_at")))
    on_sale = current_price(products.where(F.col("is_active") & (F.col("current_stock") > 0)))
    quantity = F.col("e.value.quantity")
    return (items.join(ordered, ["user_id", "product_id"], "left")
            .where(F.col("ordered_at").isNull() | (F.col("ordered_at") < F.col("start_time")))
            .join(on_sale, "product_id")
            .select("user_id", "product_id", "session_id", "abandoned_at", quantity.alias("quantity"),
                    cents(F.col("e.value.price")).alias("cart_price"), "current_price",
                    (F.col("current_price") * quantity).cast(MONEY).alias("value")))
