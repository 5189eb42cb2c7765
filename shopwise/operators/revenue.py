"""Revenue reports.

Two meanings of revenue coexist and are kept apart: *before discount* is the
sum of line subtotals (product, category and daily product figures), *after
discount* is the sum of order totals (payment, country and cohort figures).
Every amount is rounded half-up to cents before it is summed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwise.functions.money import MONEY, cents, exact_mean_double, mean_half_up, money_sum
from shopwise.operators.dimensions import (category_names,
                                           product_categories, user_countries)
from shopwise.operators.orders import distinct_orders, order_lines


def product_revenue(purchases: DataFrame) -> DataFrame:
    """Revenue before discount and units per product over every order line."""
    return (order_lines(purchases)
            .groupBy("product_id")
            .agg(money_sum("line_subtotal").alias("total_revenue"),
                 F.sum("quantity").cast("long").alias("total_units_sold")))


def top_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue before discount, ranked
    (ties broken by product id)."""
    order = [F.desc("total_revenue"), F.asc("product_id")]
    top = product_revenue(purchases).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_id", "total_revenue", "total_units_sold")


def category_revenue(purchases: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Revenue before discount and line count per category, for lines whose
    product and category are both known.

    Lines are first rolled up per product (hot products collapse to one row in
    the map-side step), so the joins run at product grain, not line grain.
    """
    per_product = (order_lines(purchases).groupBy("product_id")
                   .agg(F.sum("line_subtotal").alias("revenue"), F.count("*").alias("lines")))
    return (per_product
            .join(product_categories(products), "product_id")
            .join(category_names(categories), "category_id")
            .groupBy("category_id", "category_name")
            .agg(money_sum("revenue").alias("total_revenue"),
                 F.sum("lines").cast("long").alias("total_orders")))


def normalised_payment_method(c):
    """Lower case, without white space of any kind around it."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def payment_summary(purchases: DataFrame) -> DataFrame:
    """Order count and unrounded mean order total per payment method (trimmed
    and lower-cased)."""
    orders = distinct_orders(purchases, "payment_method", "total")
    return (orders.groupBy(normalised_payment_method(F.col("payment_method")).alias("payment_method"))
            .agg(F.count("*").alias("count"), F.sum(cents("total")).alias("_sum"))
            .select("payment_method", "count",
                    exact_mean_double(F.col("_sum"), F.col("count")).alias("avg_total")))


def buyer_totals(purchases: DataFrame) -> DataFrame:
    """Per buyer: orders and exact total after discount.  The roll-up per user
    runs before any join, so a user owning a large share of the orders turns
    into a single row early."""
    return (distinct_orders(purchases, "user_id", "total").groupBy("user_id")
            .agg(F.count("*").alias("orders"), F.sum(cents("total")).alias("spent")))


def country_revenue(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers, orders, mean and total order value after discount per buyer
    country; orders of unknown users are dropped."""
    per_country = (buyer_totals(purchases)
                   .join(user_countries(users), "user_id")
                   .groupBy("country")
                   .agg(F.count("*").alias("user_count"),
                        F.sum("orders").cast("long").alias("transaction_count"),
                        money_sum("spent").alias("total_revenue")))
    return per_country.select(
        "country", "user_count", "transaction_count",
        mean_half_up(F.col("total_revenue"), F.col("transaction_count")).alias("avg_transaction_value"),
        "total_revenue")


def daily_revenue(purchases: DataFrame) -> DataFrame:
    """Daily orders, buyers, revenue before and after discount and discounts."""
    orders = distinct_orders(purchases, "user_id", "timestamp", "subtotal", "discount", "total")
    return (orders.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count("*").alias("orders"),
                 F.count_distinct("user_id").alias("buyers"),
                 money_sum(cents("subtotal")).alias("gross"),
                 money_sum(cents("discount")).alias("discounts"),
                 money_sum(cents("total")).alias("net")))


def basket_size_distribution(purchases: DataFrame) -> DataFrame:
    """Orders, units and unrounded mean total per number of lines."""
    orders = distinct_orders(purchases, "lines", "units", "total")
    return (orders.groupBy("lines")
            .agg(F.count("*").alias("orders"), F.sum("units").cast("long").alias("units"),
                 F.sum(cents("total")).alias("_sum"))
            .select("lines", "orders", "units",
                    exact_mean_double(F.col("_sum"), F.col("orders")).alias("avg_total")))


def discount_summary(purchases: DataFrame) -> DataFrame:
    """Orders, gross, discount and net value per discount rate, the rate being
    100 x discount / subtotal rounded to the nearest multiple of 5."""
    orders = distinct_orders(purchases, "subtotal", "discount", "total")
    pct = F.try_divide(F.col("discount") * 100, F.col("subtotal"))
    rate = (F.when(F.col("discount") == 0, F.lit(0))
            .when(F.col("subtotal") == 0, F.lit(None))
            .otherwise(F.round(pct / 5) * 5)).cast("int")
    return (orders.groupBy(rate.alias("rate_pct"))
            .agg(F.count("*").alias("orders"),
                 money_sum(cents("subtotal")).alias("gross"),
                 money_sum(cents("discount")).alias("discount"),
                 money_sum(cents("total")).alias("net")))


def sales_by_price_level(purchases: DataFrame) -> DataFrame:
    """Lines, units, revenue and first/last sale per product and unit price."""
    return (order_lines(purchases).groupBy("product_id", "unit_price")
            .agg(F.count("*").alias("lines"), F.sum("quantity").cast("long").alias("units"),
                 money_sum("line_subtotal").alias("revenue"),
                 F.min("order_time").alias("first_sold"), F.max("order_time").alias("last_sold")))


def enriched_order_lines(purchases: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Order lines with the product's category id and name; lines of unknown
    products or categories are kept with nulls."""
    return (order_lines(purchases)
            .join(product_categories(products), "product_id", "left")
            .join(category_names(categories), "category_id", "left")
            .select("transaction_id", "line_no", "user_id", "order_time", "product_id",
                    "quantity", "unit_price", "line_subtotal", "category_id", "category_name"))


def products_with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product with the list of category records whose id equals its
    category id (a nesting left join); the list is empty when none match."""
    nested = (categories.groupBy("category_id")
              .agg(F.collect_list(F.struct("name", "subcategories")).alias("matched")))
    joined = (products.select("product_id", "category_id").distinct()
              .join(nested, "category_id", "left")
              .withColumn("matched", F.coalesce("matched", F.array())))
    first = F.try_element_at("matched", F.lit(1))
    return joined.select(
        "product_id", "category_id",
        F.size("matched").cast("int").alias("matches"),
        first["name"].alias("category_name"),
        F.when(first.isNotNull(), F.size(first["subcategories"])).cast("int").alias("subcategory_count"))


def margin_report(purchases: DataFrame, product_subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Units, revenue before discount and profit per product subcategory.  Lines whose product has
    no listed subcategory form the row ``none``, so units and revenue add up to those of all lines.
    Sales are rolled up per product before any join."""
    sold = order_lines(purchases).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum("line_subtotal").alias("revenue"))
    entry = F.struct("category_id", "pos", F.col("s.name").alias("subcategory_name"),
                     F.col("name").alias("category_name"), F.col("s.profit_margin").cast("decimal(9,4)").alias("margin"))
    listed = (categories.select("category_id", "name", F.posexplode("subcategories").alias("pos", "s"))
              .groupBy(F.col("s.subcategory_id").alias("subcategory_id")).agg(F.min(entry).alias("e"))
              .select("subcategory_id", "e.*"))
    filed = product_subcategories.distinct().join(listed, "subcategory_id")
    keys = ["subcategory_id", "subcategory_name", "category_id", "category_name"]
    totals = (sold.join(filed, "product_id", "left")
              .groupBy(*keys, "margin").agg(F.sum("units").cast("long").alias("units"), money_sum("revenue").alias("revenue")))
    return totals.withColumn("subcategory_id", F.coalesce("subcategory_id", F.lit("none"))).select(
        *keys, "units", "revenue", F.round(F.col("revenue") * F.col("margin"), 2).cast(MONEY).alias("profit"))


def order_totals(purchases: DataFrame, rate_pct=None) -> DataFrame:
    """Order totals recomputed from the lines, in exact cents: subtotal = sum
    of line subtotals, discount = subtotal x rate rounded half-up to cents,
    total = subtotal - discount.  ``rate_pct`` is a column or number; by
    default each order's recorded rate (discount / subtotal, to the nearest
    5%).  Recorded totals are kept next to the recomputed ones."""
    items = F.coalesce(F.col("items"), F.array())
    line_sum = F.aggregate(items, F.lit(0).cast("decimal(18,2)"),
                           lambda a, x: (a + F.coalesce(cents(x["subtotal"]), F.lit(0))).cast("decimal(18,2)"))
    orders = purchases.select("transaction_id", "subtotal", "discount", "total",
                              line_sum.alias("line_subtotal")).distinct()
    if rate_pct is None:
        rate = (F.when(F.col("discount") == 0, F.lit(0))
                .otherwise(F.round(F.try_divide(F.col("discount") * 100, F.col("subtotal")) / 5) * 5))
    else:
        rate = rate_pct if not isinstance(rate_pct, (int, float)) else F.lit(rate_pct)
    rate = rate.cast("decimal(5,2)")
    discount = F.round(F.col("line_subtotal") * rate / 100, 2).cast(MONEY)
    out = orders.select("transaction_id", F.col("line_subtotal").alias("subtotal"),
                        rate.alias("rate_pct"), discount.alias("discount"),
                        cents("total").alias("recorded_total"))
    return out.withColumn("total", (F.col("subtotal") - F.col("discount")).cast(MONEY)).withColumn(
        "agrees", F.col("total") == F.col("recorded_total"))
