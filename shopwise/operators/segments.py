"""Purchase-frequency segments whose bounds fit the shop's own buyers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwise.operators.customers import SEGMENTS, purchase_frequency


def best_bounds(counts: np.ndarray, buyers: np.ndarray) -> tuple[int, int]:
    """Where to cut the ascending order ``counts`` of so many ``buyers`` into three segments.

    The cuts minimise the squared differences between the logarithm of a buyer's count and its
    mean in the segment.  Sums that agree to 1e-9 of their size are equal; then the smaller low
    segment wins, then the smaller medium one.  Needs three different counts or more.

    The last two segments are cut best for each place of the first cut, so every split is weighed.
    Different counts are few: with n orders in all there are less than the root of 2 * n."""
    logs = np.log(counts.astype(np.longdouble))
    logs -= np.average(logs, weights=buyers)
    n, total, squares = (np.concatenate([[0], np.cumsum(buyers * logs ** i)]) for i in range(3))

    def spread(start, end):
        return squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (n[end] - n[start])

    last = len(counts)

    def sums(first: int) -> np.ndarray:
        second = np.arange(first + 1, last)
        return spread(0, first) + spread(first, second) + spread(second, last)

    least = np.array([sums(first).min() for first in range(1, last - 1)])
    limit = max(least.min(), 0) * (1 + 1e-9)
    first = 1 + int(np.argmax(least <= max(limit, least.min())))
    return first, first + 1 + int(np.argmax(sums(first) <= max(limit, least.min())))


def fitted_segments(spark: SparkSession, purchases: DataFrame) -> DataFrame:
    """(ordinal, segment, min_orders, max_orders, user_count, avg_transactions): buyers grouped by order count.

    With fewer than three different counts each is a segment of its own, low first.  Only the number
    of buyers with each order count leaves the cluster."""
    frequency = purchase_frequency(purchases)
    rows = sorted(map(tuple, frequency.groupBy("transaction_count").agg(F.count("*")).collect()))
    counts, buyers = np.array(rows, np.int64).reshape(-1, 2).T
    cuts = best_bounds(counts, buyers) if len(rows) > 2 else range(1, len(rows))
    edges = [0, *cuts, len(rows)] if rows else []
    found = [(i + 1, SEGMENTS[i], int(counts[a]), int(counts[b - 1]), int(buyers[a:b].sum()),
              float((counts[a:b] * buyers[a:b]).sum() / buyers[a:b].sum())) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    return spark.createDataFrame(found, "ordinal int, segment string, min_orders long, max_orders long, user_count long,"
                                        " avg_transactions double")
