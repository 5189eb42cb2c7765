"""Catalogue: prices, availability and stock.

Price histories are small arrays inside each product row, so ordering them
needs no shuffle.  Entries are sorted by date with the stored position as the
tie-break, because entries sharing a date are only ordered by storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwise.functions.money import MONEY, cents
from shopwise.operators.dimensions import category_names
from shopwise.operators.orders import order_lines
from shopwise.operators.ordered import running_total


def distinct_products(products: DataFrame) -> DataFrame:
    return products.distinct()


def sorted_history(history) -> F.Column:
    """Price history sorted by date, equal dates kept in stored order; each
    entry carries ``date``, ``pos`` (stored position) and ``price``."""
    tagged = F.transform(F.coalesce(history, F.array()),
                         lambda x, i: F.struct(x["date"].alias("date"), i.alias("pos"),
                                               x["price"].alias("price")))
    return F.array_sort(tagged)


def current_price(products: DataFrame) -> DataFrame:
    """Current price (last entry), creation date (first entry) and number of
    changes per product, and whether the current price equals the base price."""
    h = sorted_history(F.col("price_history"))
    df = products.select("product_id", "base_price", h.alias("h")).distinct()
    last = F.try_element_at("h", F.lit(-1))
    first = F.try_element_at("h", F.lit(1))
    price = cents(last["price"])
    return df.select(
        "product_id", price.alias("current_price"), first["date"].alias("created"),
        F.greatest(F.size("h") - 1, F.lit(0)).cast("int").alias("changes"),
        (price == cents("base_price")).alias("matches_base"))


def price_changes(products: DataFrame) -> DataFrame:
    """One row per price-history entry in date order with the change from the
    previous price."""
    h = sorted_history(F.col("price_history"))
    df = products.select("product_id", h.alias("h")).distinct()
    ex = df.select("product_id", "h", F.posexplode("h").alias("i", "e"))
    prev = F.when(F.col("i") > 0, F.element_at("h", F.col("i"))["price"])
    price = cents(F.col("e.price"))
    previous = cents(prev)
    return ex.select(
        "product_id", (F.col("i") + 1).cast("int").alias("seq"),
        F.col("e.date").alias("changed_at"), price.alias("price"),
        previous.alias("previous_price"),
        F.try_divide((price.cast("double") - previous.cast("double")) * 100,
                     previous.cast("double")).alias("change_pct"))


def available_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products with stock, with their category name when it exists."""
    avail = (products.where(F.col("is_active") & (F.col("current_stock") > 0))
             .select("product_id", "name", "current_stock", "category_id").distinct())
    return (avail.join(category_names(categories), "category_id", "left")
            .select("product_id", "name", "current_stock", "category_id", "category_name"))


def remaining_stock(products: DataFrame) -> DataFrame:
    """Units left over the whole catalogue, products and out-of-stock products."""
    p = products.select("product_id", "current_stock").distinct()
    return p.agg(F.sum("current_stock").cast("long").alias("total_units"),
                 F.count("*").alias("products"),
                 F.count_if(F.col("current_stock") == 0).cast("long").alias("out_of_stock"))


def stock_ledger(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Running units sold per product, in order of order time, order id and
    line position, against the product's stock; ``short`` once demand exceeds
    it.  Lines of unknown products are dropped.

    The running sum is computed per (product, day) and offset by the earlier
    days' totals, so a best-selling product spreads over many tasks.
    """
    lines = order_lines(purchases, distinct=False).select("product_id", "transaction_id", "line_no",
                                                          "order_time", "quantity")
    stock = products.select("product_id", F.col("current_stock").alias("opening_stock")).distinct()
    ledger = running_total(lines, "product_id", ["order_time", "transaction_id", "line_no"],
                           "quantity", ts="order_time", out="units_so_far", key_attrs=stock,
                           distinct=True)
    return ledger.select("product_id", "transaction_id", "line_no", "order_time", "quantity",
                         "units_so_far", "opening_stock",
                         (F.col("units_so_far") > F.col("opening_stock")).alias("short"))


def stockout_report(ledger: DataFrame) -> DataFrame:
    """Products whose recorded demand exceeds stock, with the first short time."""
    return (ledger.groupBy("product_id")
            .agg(F.first("opening_stock").alias("opening_stock"),
                 F.sum("quantity").cast("long").alias("units_sold"),
                 F.min(F.when(F.col("short"), F.col("order_time"))).alias("first_short_at"),
                 F.count_if("short").cast("long").alias("short_lines"))
            .where(F.col("short_lines") > 0))


def price_change_effect(products: DataFrame, purchases: DataFrame, days: int = 14) -> DataFrame:
    """For every price change (history entries after the first), units and
    order lines of that product in the ``days`` calendar days before the day
    of the change and in the ``days`` days starting on it, next to the size of
    the change.  Sales are rolled up per product and day first, so the join
    runs at product-day grain."""
    changes = (price_changes(products).where(F.col("seq") > 1)
               .withColumn("change_day", F.to_date("changed_at")))
    daily = (order_lines(purchases)
             .groupBy("product_id", F.to_date("order_time").alias("day"))
             .agg(F.sum("quantity").cast("long").alias("units"), F.count("*").alias("lines")))
    offset = F.datediff(F.col("day"), F.col("change_day"))
    before = (offset >= -days) & (offset < 0)
    after = (offset >= 0) & (offset < days)
    j = changes.join(daily, "product_id", "left")
    zero = F.lit(0).cast("long")
    return (j.groupBy("product_id", "seq", "changed_at", "previous_price", "price", "change_pct")
            .agg(F.coalesce(F.sum(F.when(before, F.col("units"))), zero).alias("units_before"),
                 F.coalesce(F.sum(F.when(after, F.col("units"))), zero).alias("units_after"),
                 F.coalesce(F.sum(F.when(before, F.col("lines"))), zero).alias("lines_before"),
                 F.coalesce(F.sum(F.when(after, F.col("lines"))), zero).alias("lines_after")))


def price_audit(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines charged at another price than the catalogue listed when the order was placed:
    that of the product's last price-history entry until then."""
    dated = F.filter("price_history", lambda e: e["date"].isNotNull() & e["price"].isNotNull())
    listed = products.select("product_id", sorted_history(dated).alias("h")).distinct()
    until_order = F.filter("h", lambda e: e["date"] <= F.col("order_time"))
    lines = (order_lines(purchases).join(listed, "product_id")
             .withColumn("listed_price", cents(F.try_element_at(until_order, F.lit(-1))["price"]))
             .where(F.col("unit_price") != F.col("listed_price")))
    return lines.select("transaction_id", "line_no", "order_time", "product_id", "quantity", "unit_price", "listed_price",
                        ((F.col("unit_price") - F.col("listed_price")) * F.col("quantity")).cast(MONEY).alias("difference"))
