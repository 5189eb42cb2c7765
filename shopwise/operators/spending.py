"""What buyers will spend next, from how often, how lately and for how much they bought.

Buyers are taken to order at a steady rate of their own until they leave for good.  Neither is
seen, so a mixture of many kinds of buyers (rates, and chances to leave) is fitted to the number of
buyers with each purchase history; a buyer's own history then says which kinds they may be.  A
mixture can hold a few buyers with thousands of orders beside very many with one or two.
"""

from __future__ import annotations

import datetime as dt
from math import lgamma
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwise.functions.dates import micros_between
from shopwise.functions.money import MONEY, cents, money_sum
from shopwise.operators.orders import distinct_orders

#: The observed time is cut into so many parts; a buyer may leave at the end of each.
PARTS = 24
#: Order counts from here on are grouped by twentieths of their size for fitting.
EXACT_COUNTS = 40
#: How closely buyers of one kind share its rate, and how many of them leave in each part.
SHAPES, LEAVING = (3.0, 60.0), (0.0, 0.02, 0.1)


class BuyerKinds(NamedTuple):
    """One row of each array for each kind of buyer; time is measured in observed periods."""
    shape: np.ndarray
    rate: np.ndarray     # mean orders in the whole observed time
    leaving: np.ndarray
    share: np.ndarray    # of the buyers with at least one order


def _weights(kinds: BuyerKinds, orders: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logarithms of how likely each kind has a history (orders, part of the last one), and has it and
    still buys: (histories, kinds) each, up to a factor that only depends on the history."""
    scale = kinds.shape / kinds.rate
    log_gamma = np.vectorize(lgamma, otypes=[float])
    base = log_gamma(kinds.shape + orders[:, None]) - log_gamma(kinds.shape) + kinds.shape * np.log(scale)

    def seen(until: float) -> np.ndarray:
        return base - (kinds.shape + orders[:, None]) * np.log(scale + until)

    with np.errstate(divide="ignore"):
        stays, leaves = np.log1p(-kinds.leaving), np.log(kinds.leaving)
    active = seen(1.0) + PARTS * stays
    likely = active
    for i in range(PARTS):
        left = np.where(i >= part[:, None], seen((i + 1) / PARTS) + i * stays + leaves, -np.inf)
        likely = np.logaddexp(likely, left)
    return likely, active


def fit_buyers(orders: np.ndarray, part: np.ndarray, buyers: np.ndarray, rounds: int = 300) -> BuyerKinds:
    """Fit the shares of all kinds to the number of ``buyers`` with each history (orders, part of the last one)."""
    rates = np.geomspace(0.1, max(orders.max(initial=1), 1) * 1.3, 2 + int(np.log(13 * max(orders.max(initial=1), 1)) / 0.25))
    shape, rate, leaving = (x.ravel() for x in np.meshgrid(SHAPES, rates, LEAVING))
    kinds = BuyerKinds(shape, rate, leaving, np.full(len(rate), 1 / len(rate)))
    likely, _ = _weights(kinds, orders, part)
    # buyers without any order are not in the data, so each kind counts by its buyers that have some
    none, _ = _weights(kinds, np.zeros(1), np.zeros(1))
    likely -= np.log(-np.expm1(np.minimum(none, -1e-12)))
    likely = np.exp(likely - likely.max(axis=1, keepdims=True))
    share = kinds.share
    for _ in range(rounds):
        joint = likely * share
        share = buyers @ (joint / joint.sum(axis=1, keepdims=True)) / buyers.sum()
    return kinds._replace(share=share)


def expected_orders(kinds: BuyerKinds, orders: np.ndarray, part: np.ndarray, ahead: float) -> np.ndarray:
    """Orders to expect from buyers with these histories within ``ahead`` observed periods."""
    likely, active = _weights(kinds, orders, part)
    none, _ = _weights(kinds, np.zeros(1), np.zeros(1))
    with np.errstate(divide="ignore"):
        prior = np.log(kinds.share) - np.log(-np.expm1(np.minimum(none, -1e-12)))
    top = (likely + prior).max(axis=1, keepdims=True)
    chance = np.exp(active + prior - top) / np.exp(likely + prior - top).sum(axis=1, keepdims=True)
    rate = (kinds.shape + orders[:, None]) / (kinds.shape / kinds.rate + 1)
    parts = ahead * PARTS
    staying = np.where(kinds.leaving > 0, (1 - (1 - kinds.leaving) ** parts) / np.where(kinds.leaving > 0, kinds.leaving, 1) / PARTS, ahead)
    return (chance * rate * staying).sum(axis=1)


def _exact_sum(values: Column) -> Column:
    """A sum that does not depend on the order of rows, so equal orders give equal forecasts."""
    return F.sum(values.cast("decimal(38,2)"))


def order_span(purchases: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """The times of the first and the latest order; None without orders."""
    span = purchases.agg(F.min("timestamp"), F.max("timestamp")).first()
    return None if span[0] is None else tuple(span)


def purchase_histories(purchases: DataFrame, span: tuple[dt.datetime, dt.datetime], days: int = 30) -> DataFrame:
    """One row per buyer: what they had bought ``days`` before the latest order (``past_`` columns), what
    they bought since (``actual_spent``), and what they bought in all (``all_`` columns).

    Each history has the number of orders, the part of its time that the last one fell in (0 to
    ``PARTS`` - 1), the exact total after discount and the sum of squared totals."""
    first, latest = span
    orders = distinct_orders(purchases, "user_id", "timestamp", "total").withColumn("total", cents("total"))

    def history(prefix: str, until: dt.datetime) -> list[Column]:
        inside = F.col("timestamp") <= F.lit(until)
        at = micros_between(F.lit(first), F.max(F.when(inside, F.col("timestamp"))))
        part = F.floor(at * PARTS / max((until - first) / dt.timedelta(microseconds=1), 1))
        money = F.when(inside, F.col("total"))
        return [F.count_if(inside).alias(f"{prefix}_orders"), F.least(part, F.lit(PARTS - 1)).cast("int").alias(f"{prefix}_part"),
                F.coalesce(money_sum(money), F.lit(0).cast(MONEY)).alias(f"{prefix}_spent"),
                F.coalesce(_exact_sum(money.cast("double") ** 2), F.lit(0)).alias(f"{prefix}_squares")]

    cut = latest - dt.timedelta(days=days)
    return (orders.groupBy("user_id").agg(*history("past", cut), *history("all", latest))
            .withColumn("actual_spent", (F.col("all_spent") - F.col("past_spent")).cast(MONEY)))


def _next_spending(histories: DataFrame, prefix: str, ahead: float) -> Column:
    """Spending to expect within ``ahead`` observed periods, learned from the histories with this prefix
    alone; null for buyers who have none."""
    orders, part, spent, squares = (F.col(f"{prefix}_{c}") for c in ("orders", "part", "spent", "squares"))
    seen, spent = histories.where(orders > 0), spent.cast("double")
    # a row for each group of like histories: some hundreds, whatever the number of buyers
    group = F.when(orders < EXACT_COUNTS, orders).otherwise(EXACT_COUNTS + F.floor(F.log(orders / EXACT_COUNTS) * 20))
    counts = sorted(map(tuple, seen.groupBy(group.alias("group"), part.alias("part"))
                        .agg(F.avg(orders).alias("orders"), F.count("*").alias("buyers")).select("orders", "part", "buyers").collect()))
    if not counts:
        return F.lit(None).cast("double")
    kinds = fit_buyers(*np.array(counts, float).T)
    # a buyer's mean order is drawn to that of all, the more the less buyers differ from each other
    n, buyers, money, square, own, weight = map(float, seen.agg(
        F.sum(orders), F.count("*"), *map(_exact_sum, (spent, squares, spent ** 2 / orders, orders.cast("double") ** 2))).first())
    within = max(square - own, 0) / max(n - buyers, 1)
    between = (own - money ** 2 / n - (buyers - 1) * within) / max(n - weight / n, 1)
    pull = within / between if between > within / 1e6 else 1e6

    @F.pandas_udf("double")
    def number(orders: pd.Series, part: pd.Series) -> pd.Series:
        pairs, place = np.unique(np.stack([orders, part.fillna(0)]), axis=1, return_inverse=True)
        return pd.Series(expected_orders(kinds, *pairs, ahead)[place.ravel()])

    value = (spent + pull * money / n) / (orders + pull)
    return F.when(orders > 0, F.greatest(number(orders.cast("double"), part.cast("double")) * value, F.lit(0.0)))


def spend_forecast(histories: DataFrame, span: tuple[dt.datetime, dt.datetime], days: int = 30) -> DataFrame:
    """(user_id, past_spent, actual_spent, backtest_spent, next_spent) for every row of ``purchase_histories``.

    ``backtest_spent`` forecasts ``actual_spent`` from the earlier orders of all buyers alone, and is
    null for buyers who had none; ``next_spent`` forecasts the ``days`` after the latest order from
    all orders.  The histories are read several times, so they should be stored."""
    observed = (span[1] - span[0]) / dt.timedelta(days=1)
    ahead = lambda period: days / max(period, 1e-3)
    return histories.select("user_id", "past_spent", "actual_spent",
                            _next_spending(histories, "past", ahead(observed - days)).alias("backtest_spent"),
                            _next_spending(histories, "all", ahead(observed)).alias("next_spent"))
