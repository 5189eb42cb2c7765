"""Bought-together and viewed-together affinity.

Pairs are generated inside each basket (``shopwise.functions.pairs``) rather
than by joining a basket table to itself, which leaves one shuffle: the count
per pair, with map-side partial counts.  Output is still quadratic in basket
size, as the definition requires; nothing is capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopwise.functions.pairs import explode_pairs, explode_weighted_pairs
from shopwise.operators.dimensions import product_categories
from shopwise.operators.orders import order_lines, order_products

PAIR_KEYS = ["product_1", "product_2"]

VIEW_VS_BUY_SCHEMA = StructType([
    StructField("product_1", StringType(), True),
    StructField("product_2", StringType(), True),
    StructField("times_viewed_together", LongType(), True),
    StructField("times_bought_together", LongType(), True),
])


def _count_pairs(baskets: DataFrame, values: str, out: str) -> DataFrame:
    return explode_pairs(baskets, values).groupBy(*PAIR_KEYS).agg(F.count("*").alias(out))


def co_purchase(purchases: DataFrame) -> DataFrame:
    """Times each pair of different products appears on two lines of one
    distinct order (a product on two lines pairs twice)."""
    return _count_pairs(order_products(purchases), "products", "times_bought_together")


def session_views(sessions: DataFrame) -> DataFrame:
    """Distinct sessions with their viewed products."""
    return sessions.select("session_id", "viewed_products").distinct()


def co_view(sessions: DataFrame) -> DataFrame:
    """Sessions in which each pair of products was viewed together."""
    return _count_pairs(session_views(sessions), "viewed_products", "times_viewed_together")


def view_vs_buy(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Every co-viewed pair with how often it was also bought together (0 if
    never).  The match is global, by product pair only: an association, not a
    funnel."""
    return (co_view(sessions)
            .join(co_purchase(purchases), PAIR_KEYS, "left")
            .select(*PAIR_KEYS, "times_viewed_together",
                    F.coalesce("times_bought_together", F.lit(0)).cast("long").alias(
                        "times_bought_together")))


def conversion_curve(pairs: DataFrame) -> DataFrame:
    """Per co-view count: pairs, mean purchases together and percent of pairs
    bought together at least once."""
    return (pairs.groupBy("times_viewed_together")
            .agg(F.count("*").alias("pair_count"),
                 F.avg(F.col("times_bought_together").cast("double")).alias("avg_bought_together"),
                 (F.avg((F.col("times_bought_together") > 0).cast("double")) * 100).alias(
                     "pct_ever_bought")))


def top_pairs(co_purchased: DataFrame, co_viewed: DataFrame,
              k_bought: int = 10, k_viewed: int = 10, k_vs: int = 20) -> DataFrame:
    """Three ranked lists: most bought together, most viewed together, and most
    viewed together with their purchase counts, which are looked up for those pairs alone."""
    def ranked(df, name, by, k):
        order = [F.desc(by), F.asc("product_1"), F.asc("product_2")]
        return df.orderBy(*order).limit(k).select(
            F.lit(name).alias("list"), F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            *PAIR_KEYS, F.col(by).alias("n"))

    none = F.lit(None).cast("long")
    bought = ranked(co_purchased, "bought", "times_bought_together", k_bought)
    viewed = ranked(co_viewed, "viewed", "times_viewed_together", k_viewed)
    compared = ranked(co_viewed, "viewed_vs_bought", "times_viewed_together", k_vs)
    # at most k_vs pairs are sent to the purchase counts
    purchases = co_purchased.join(F.broadcast(compared.select(*PAIR_KEYS)), PAIR_KEYS, "left_semi")
    compared = compared.join(purchases, PAIR_KEYS, "left").select(
        "list", "rank", *PAIR_KEYS, F.col("n").alias("viewed_count"),
        F.coalesce("times_bought_together", F.lit(0)).cast("long").alias("bought_count"))
    return (bought.select("list", "rank", *PAIR_KEYS, none.alias("viewed_count"), F.col("n").alias("bought_count"))
            .unionByName(viewed.select("list", "rank", *PAIR_KEYS, F.col("n").alias("viewed_count"),
                                       none.alias("bought_count")))
            .unionByName(compared))


def category_co_purchase(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Orders holding both categories and line pairs across two categories.

    Lines are counted per (order, product) first, joined to the product's
    category, then counted per (order, category); each order then pairs its
    categories in place with weight n1 x n2 (the number of line pairs).
    """
    # every per-order step below keeps the order-id partitioning of this one shuffle
    lines = (order_lines(purchases, distinct=False).select("transaction_id", "line_no", "product_id")
             .repartition("transaction_id").distinct())
    per_product = lines.groupBy("transaction_id", "product_id").agg(F.count("*").alias("n"))
    per_category = (per_product.join(product_categories(products), "product_id")
                    .groupBy("transaction_id", "category_id")
                    .agg(F.sum("n").cast("long").alias("n")))
    baskets = (per_category.groupBy("transaction_id")
               .agg(F.collect_list(F.struct(F.col("category_id").alias("key"), "n")).alias("cats")))
    pairs = explode_weighted_pairs(baskets, "cats", "category_1", "category_2", "w")
    return (pairs.groupBy("category_1", "category_2")
            .agg(F.count("*").alias("orders_together"), F.sum("w").cast("long").alias("line_pairs")))


def product_view_conversion(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per product: sessions that viewed it, sessions that carted it, orders
    that bought it, and orders per viewing session."""
    known = F.col("product_id").isNotNull()
    views = (session_views(sessions)
             .select("session_id", F.explode("viewed_products").alias("product_id")).distinct()
             .where(known).groupBy("product_id").agg(F.count("*").alias("view_sessions")))
    carts = (sessions.select("session_id", F.explode(F.map_keys("cart_contents")).alias("product_id"))
             .distinct().where(known).groupBy("product_id").agg(F.count("*").alias("cart_sessions")))
    bought = (order_lines(purchases).select("transaction_id", "product_id").distinct()
              .where(known).groupBy("product_id").agg(F.count("*").alias("orders")))
    joined = views.join(carts, "product_id", "full").join(bought, "product_id", "full")
    vs = F.coalesce("view_sessions", F.lit(0)).cast("long")
    od = F.coalesce("orders", F.lit(0)).cast("long")
    return joined.select(
        "product_id", vs.alias("view_sessions"),
        F.coalesce("cart_sessions", F.lit(0)).cast("long").alias("cart_sessions"),
        od.alias("orders"),
        F.when(vs > 0, od.cast("double") / vs).alias("view_to_order"))


def abandoned_cart_value(sessions: DataFrame) -> DataFrame:
    """Per product: abandoned sessions holding it, units and value left."""
    from shopwise.functions.money import cents, money_sum
    entries = (sessions.where(F.col("conversion_status") == "abandoned")
               .select("session_id", F.explode("cart_contents").alias("product_id", "line"))
               .select("session_id", "product_id", F.col("line.quantity").alias("quantity"),
                       cents("line.price").alias("price"))
               .distinct())
    return (entries.groupBy("product_id")
            .agg(F.count("*").alias("abandoned_sessions"),
                 F.sum("quantity").cast("long").alias("units"),
                 money_sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).alias("value")))


# Values are written and read as they are: white space stays, quotes are doubled.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def read_pair_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported pair table back with its declared schema."""
    return (spark.read.schema(VIEW_VS_BUY_SCHEMA).options(**CSV_OPTIONS)
            .option("multiLine", True).option("mode", "FAILFAST").csv(path))


def write_pair_csv(pairs: DataFrame, path: str) -> None:
    """Export the whole pair table as CSV files with a header row, written in
    parallel by the tasks (nothing is collected)."""
    pairs.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
