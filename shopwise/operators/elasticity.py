"""How a product's daily sales follow its price."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwise.functions.money import cents
from shopwise.operators.catalog import sorted_history
from shopwise.operators.orders import order_lines


def price_levels(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """(product_id, price, days, units): each price that a product had between the first and the last day
    with orders, on how many days, and the units ordered on these.

    A price holds from the day of its entry to the day before the next one.  Days without sales
    are counted from these dates, not generated.  Entries without a date or a price of at least
    0.01 are ignored, as are lines without a positive quantity."""
    first, last = purchases.agg(F.min(F.to_date("timestamp")), F.max(F.to_date("timestamp"))).first()
    usable = F.filter("price_history", lambda e: e["date"].isNotNull() & (e["price"] >= 0.01))
    prices = (products.select("product_id", usable.alias("price_history")).distinct()
              .select("product_id", sorted_history(F.col("price_history")).alias("h"))
              .withColumns({"first": F.lit(first), "last": F.lit(last)}))
    spans = F.expr("transform(h, (e, i) -> struct(e.price as price, greatest(to_date(e.date), first) as start,"
                   " least(date_sub(to_date(get(h, i + 1).date), 1), last) as end))")
    # the days with sales are a short list for each product, however often it sells
    sold = (order_lines(purchases).where(F.col("quantity") > 0).groupBy("product_id", F.to_date("order_time").alias("day"))
            .agg(F.sum("quantity").alias("units")).groupBy("product_id").agg(F.collect_list(F.struct("day", "units")).alias("sold")))
    units = F.expr("aggregate(filter(coalesce(sold, array()), d -> d.day between start and end), 0L, (n, d) -> n + d.units)")
    return (prices.where("first is not null").select("product_id", spans.alias("spans")).join(sold, "product_id", "left")
            .select("product_id", "sold", F.inline("spans")).where("start <= end")
            .select("product_id", cents("price").alias("price"), (F.datediff("end", "start") + 1).alias("days"), units.alias("units"))
            .groupBy("product_id", "price").agg(F.sum("days").alias("days"), F.sum("units").alias("units")))


def poisson_slopes(x: np.ndarray, days: np.ndarray, units: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each group of levels the b that maximises the Poisson likelihood of ``units`` with mean
    days * exp(a + b * x); groups begin at ``starts``, with different ``x`` in each.

    At the best b, the mean of x over the expected units equals that over the units sold.  The
    former grows with b, so each Newton step also narrows the range that holds the answer; a step
    that leaves it is replaced by its middle.  All groups take their steps together.  NaN where
    nothing was sold, or only at one end of x: there the likelihood grows without bound."""
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(x)))
    total = lambda values: np.add.reduceat(values, starts) if len(starts) else np.zeros(0)
    lowest, highest = (f.reduceat(x, starts) if len(starts) else np.zeros(0) for f in (np.minimum, np.maximum))
    place = (x - lowest[group]) / (highest - lowest)[group]
    sold = total(units)
    bounded = (total(units * (place > 0)) > 0) & (total(units * (place < 1)) > 0)
    target = np.where(bounded, total(units * place) / np.maximum(sold, 1), 0.5)
    b, low, high = np.zeros(len(starts)), np.full(len(starts), -np.inf), np.full(len(starts), np.inf)
    for _ in range(200):
        weight = days * np.exp(b[group] * place - np.maximum(b, 0)[group])
        mean = total(weight * place) / total(weight)
        spread = total(weight * (place - mean[group]) ** 2) / total(weight)
        low, high = np.where(mean <= target, b, low), np.where(mean >= target, b, high)
        reach = 4 * np.abs(b) + 4
        step = b + np.clip((target - mean) / np.maximum(spread, 1e-300), -reach, reach)
        with np.errstate(invalid="ignore"):
            middle = np.where(np.isfinite(high - low), (low + high) / 2, step)
        step = np.where((low <= step) & (step <= high), step, middle)
        done = np.abs(step - b) <= 1e-14 * np.maximum(np.abs(b), 1)
        b = step
        if done.all():
            break
    return np.where(bounded, b / (highest - lowest), np.nan)


def price_elasticity(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """(product_id, days, prices, units, elasticity) for every product that had different prices on its days.

    ``elasticity`` is the slope of the logarithm of expected daily units over the logarithm of the
    price, rounded to 4 decimals; null if nothing was sold, or only at the lowest or only at the
    highest price.  Only one row for each price of a product reaches the fit."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("levels")
            level = lists.flatten()
            price, days, units = (np.array(level.field(i), np.float64) for i in range(3))
            starts = np.cumsum(lists.value_lengths().to_numpy()) - lists.value_lengths().to_numpy()
            slopes = poisson_slopes(np.log(price), days, units, starts)
            yield pa.record_batch([*batch.columns[:-1], pa.array(slopes, from_pandas=True)],
                                  [*batch.schema.names[:-1], "slope"])

    level = F.struct(F.col("price").cast("double"), "days", "units")
    products_with_levels = (price_levels(products, purchases).groupBy("product_id")
                            .agg(F.sum("days").cast("int").alias("days"), F.count("*").cast("int").alias("prices"),
                                 F.sum("units").cast("long").alias("units"), F.collect_list(level).alias("levels"))
                            .where(F.col("prices") > 1))
    return (products_with_levels.mapInArrow(fit, "product_id string, days int, prices int, units long, slope double")
            .select("product_id", "days", "prices", "units", F.round("slope", 4).alias("elasticity")))
