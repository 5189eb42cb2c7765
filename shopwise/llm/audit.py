"""What each filter of a chain removes, for every order in which the chain could run."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwise.llm.quality import SPACES

#: The filters of ``text_failures`` in the order of their bits; the last one needs the whole table.
FORM_FILTERS = "ABCDE"
REPEATED = 1 << FORM_FILTERS.index("E")


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(state, filter, orders) for every set of filters already applied, as bits, and every next one.

    ``orders`` tells how many orders of all filters take that step: those that reach the state,
    summed forwards over the lattice of subsets, times those that lead from the next state to the
    full set, summed backwards."""
    full = (1 << filters) - 1
    free = [[1 << i for i in range(filters) if not state >> i & 1] for state in range(full + 1)]
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for bit in free[state]:
            reaching[state | bit] += reaching[state]
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | bit] for bit in free[state])
    return [(state, bit, reaching[state] * leaving[state | bit]) for state in range(full) for bit in free[state]]


def text_failures(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(key, part, content, failed) for every row: a digest of its text, and the filters it fails as bits.

    A: under 100 words.  B: fewer than 80 different words in 100.  C: over 10 characters A-Z in 100.
    D: any of #$%&*|.  A null text is empty, a null part the empty string."""
    body = F.coalesce(F.col(text), F.lit(""))
    # the words are a column of their own, so each text is split once
    split = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), body.alias("body"),
                        F.array_remove(F.split(body, SPACES), "").alias("words"))
    tests = [F.size("words") < 100,
             100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
             100 * F.regexp_count("body", F.lit("[A-Z]")) > 10 * F.length("body"),
             F.col("body").rlike(r"[#$%&*|]")]
    failed = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))
    return split.select("key", "part", F.unhex(F.sha2("body", 256)).alias("content"), failed.alias("failed"))


def count_failures(rows: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """(part, failed, documents, good, toxic): ``rows`` of ``text_failures`` counted by the filters they fail.

    ``REPEATED`` is failed as well by every row whose text a row with a smaller key has too; rows
    without key come last.  ``labels`` (key, quality, toxic) marks good and toxic documents; a
    document that has several labels is either if one of them says so.  Rows are merged before the
    texts are compared, so a text with very many copies is a few rows by then."""
    marks = (labels.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"))
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                  F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")))
    kind = ["content", "failed", "part", "good", "toxic"]
    place = F.struct(F.col("key").isNull().alias("late"), "key")
    merged = (rows.groupBy("key", "part", "content", "failed").agg(F.count("*").alias("n"))
              .join(marks, "key", "left").fillna(False, ["good", "toxic"])
              .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("lowest")))
    first = F.min("lowest.place").over(Window.partitionBy("content"))
    ahead = F.when(F.col("lowest.place") == F.col("first"), F.col("lowest.n")).otherwise(0)
    both = F.array(F.struct(F.col("failed").alias("mask"), ahead.alias("documents")),
                   F.struct(F.col("failed").bitwiseOR(REPEATED).alias("mask"), (F.col("n") - ahead).alias("documents")))
    return (merged.withColumn("first", first).select("part", "good", "toxic", F.inline(both))
            .groupBy("part", F.col("mask").alias("failed"))
            .agg(F.sum("documents").alias("documents"),
                 *(F.sum(F.when(F.col(c), F.col("documents")).otherwise(0)).alias(c) for c in ("good", "toxic"))))


def audit_orders(spark: SparkSession, counts: DataFrame, filters: Sequence[str] = FORM_FILTERS) -> DataFrame:
    """What every step of every order of ``filters`` does, for each part of ``counts`` (``count_failures``).

    One row for each part, filter_order and step (from 1), zeros included:

    - kept, removed: documents left after the step, and those that it removes
    - redundant: documents that fail the filter but went earlier; unique_fails: those that fail no other
    - good_lost, toxic_lost: labelled documents among the removed
    - shapley: what the filter removes, summed over all orders

    Removals depend on the filters already applied, not on their order.  They are counted once for
    each edge of the lattice of subsets; an edge's number of orders weighs it for ``shapley``, and
    every order reads its steps from the edges.  The result has n! * n rows for each part, so n
    filters should be few.  A table without rows gives none."""
    edges = F.array(*(F.struct(*(F.lit(x).cast("long").alias(name) for x, name in zip(edge, ("state", "bit", "orders"))))
                      for edge in lattice_edges(len(filters))))
    failed = F.col("failed").cast("long")
    fails, earlier = failed.bitwiseAND(F.col("bit")) != 0, failed.bitwiseAND(F.col("state")) != 0

    def total(condition: Column, name: str, column: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long").alias(name)

    steps = (counts.select("*", F.inline(edges)).groupBy("part", "state", "bit", "orders")
             .agg(total(~fails & ~earlier, "kept"), total(fails & ~earlier, "removed"), total(fails & earlier, "redundant"),
                  total(failed == F.col("bit"), "unique_fails"), total(fails & ~earlier, "good_lost", "good"),
                  total(fails & ~earlier, "toxic_lost", "toxic"))
             .withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "bit"))))
    bits = {name: 1 << i for i, name in enumerate(filters)}
    orders = [("".join(order), step + 1, sum(bits[x] for x in order[:step]), bits[order[step]])
              for order in permutations(filters) for step in range(len(filters))]
    order_steps = spark.createDataFrame(orders, "filter_order string, step int, state long, bit long")
    return (steps.join(F.broadcast(order_steps), ["state", "bit"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))
