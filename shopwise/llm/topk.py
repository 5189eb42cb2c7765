"""Exact nearest vectors by inner product, found by narrowing histograms of all scores."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwise.llm.tables import stored

#: Queries compared in one pass; with their vectors they are the only rows sent to every task.
QUERY_BLOCK = 4096
BINS = 1024
ROWS_AT_ONCE = 4096
#: Scores further from zero than this count as this.
LIMIT = 2**61
#: Whole numbers up to here are exact as doubles.
EXACT = 2**53


def whole_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding",
                  steps: int = 256) -> DataFrame:
    """(key, vector) with every component x as floor(steps * x), a whole number held as a double,
    for exact integer scores.

    Leaves out rows without id and vectors that are null, empty, or hold a component that is null
    or, once multiplied, not finite.  Doubles from ``EXACT`` up are whole as they are."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * steps) < float("inf")))
    whole = lambda y: F.when(F.abs(y) < EXACT, F.floor(y).cast("double")).otherwise(y)
    return (table.where(F.col(key).isNotNull() & (F.size(vector) > 0) & usable)
            .select(F.col(key).cast("long").alias("key"),
                    F.transform(vector, lambda x: whole(x.cast("double") * steps)).alias("vector")))


def products(asked: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Inner product of each row of ``asked`` with each of ``table``, exact and then held within ``LIMIT``.

    Doubles do where no sum can pass ``EXACT``; Python's integers take the rest."""
    small = np.abs(asked).sum(axis=1) * np.abs(table).max(initial=1) < EXACT / 2
    scores = np.empty((len(asked), len(table)), np.int64)
    scores[small] = asked[small] @ table.T
    if not small.all():
        integers = np.vectorize(int, otypes=[object])
        scores[~small] = np.clip(integers(asked[~small]) @ integers(table).T, -LIMIT, LIMIT)
    return scores


def top_k(spark: SparkSession, vectors: DataFrame, asked: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products over all vectors for each
    row of ``vectors`` that ``asked`` picks.

    ``vectors`` has the columns of ``whole_vectors``.  Ids name vectors: a query is never compared
    with rows of its own id, and a repeated row (equal id and vector) counts once.  Ties
    go to the smaller id, a query with fewer partners gets them all, and only vectors of equal
    length are compared.  A score beyond ``LIMIT`` either way is given as that limit.

    Queries are taken in blocks of ``QUERY_BLOCK``.  For a block every vector is scored, and each
    task counts its scores per query in bins; the summed bins say which one holds the k-th best
    score, and the next pass splits that one, until it holds a single value.  The last pass
    returns the scores from that value up.  A task leaves out what k better rows of its own
    already beat, so it sends at most k bins or rows per query, however many ties there are."""
    vectors = stored(spark, vectors.distinct(), "vectors")
    queries = vectors.where(asked).groupBy("key").agg(F.min("vector").alias("vector"))
    limits = queries.agg(F.count("*"), F.min("key"), F.max("key")).first()
    if not limits[0]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    largest = vectors.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    blocks = -(-limits[0] // QUERY_BLOCK)
    found = []
    if blocks == 1:
        found.append(_search_block(vectors, queries, largest, k))
    else:
        cuts = sorted(set(queries.approxQuantile("key", [i / (2 * blocks) for i in range(1, 2 * blocks)], 0.1 / blocks)))
        edges = [limits[1], *(int(c) + 1 for c in cuts), limits[2] + 1]
        for low, high in zip(edges, edges[1:]):
            if low < high:
                found.append(_search_block(vectors, queries.where(F.col("key").between(low, high - 1)), largest, k))
    return reduce(DataFrame.unionAll, found)


def _search_block(vectors: DataFrame, queries: DataFrame, largest: float, k: int) -> DataFrame:
    rows = queries.collect()
    ids = np.array([r["key"] for r in rows], np.int64)
    by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for length in {len(r["vector"]) for r in rows}:
        places = np.array([i for i, r in enumerate(rows) if len(r["vector"]) == length])
        by_length[length] = places, np.array([rows[i]["vector"] for i in places], np.float64)
    reach = np.array([min(LIMIT, sum(abs(int(x)) for x in r["vector"]) * int(largest)) for r in rows], np.int64) + 1

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(places of queries, ids, scores of each query and id) in blocks; the own id gets none."""
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                keys, values = batch.slice(start, ROWS_AT_ONCE).columns
                keys, lengths = keys.to_numpy(), values.value_lengths().to_numpy()
                flat, ends = values.flatten().to_numpy(), np.cumsum(lengths)
                for length in np.unique(lengths):
                    if length not in by_length:
                        continue
                    places, asked = by_length[length]
                    here = np.flatnonzero(lengths == length)
                    table = flat[(ends[here] - length)[:, None] + np.arange(length)]
                    scores = products(asked, table)
                    scores[ids[places][:, None] == keys[here]] = np.iinfo(np.int64).min
                    yield places, keys[here], scores

    def best(low: np.ndarray):
        """Rows of a task that can be among a query's best k, scores from ``low`` up."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kept = [np.empty((0, 2), np.int64) for _ in ids]
            for places, keys, scores in scored(batches):
                floor = np.array([max(low[p], kept[p][-1, 0] if len(kept[p]) >= k else low[p]) for p in places])
                if scores.shape[1] > k:
                    floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
                at, row = np.nonzero((scores >= floor[:, None]) & (scores > np.iinfo(np.int64).min))
                cuts = np.searchsorted(at, np.arange(len(places) + 1))
                for i in np.unique(at):
                    own = row[cuts[i]:cuts[i + 1]]
                    both = np.vstack([kept[places[i]], np.column_stack([scores[i, own], keys[own]])])
                    both = np.unique(both * [-1, 1], axis=0)[:k] * [-1, 1]  # best score first, then smallest id
                    kept[places[i]] = both
            for p, rows_ in enumerate(kept):
                if len(rows_):
                    yield pa.record_batch([pa.array(np.full(len(rows_), ids[p])), pa.array(rows_[:, 1]),
                                           pa.array(rows_[:, 0])], ["query_id", "vec_id", "score"])
        return run

    def counted(low: np.ndarray, width: np.ndarray):
        """(place, bin, count) of a task's scores in BINS bins from ``low`` on; the last takes all above."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bins = np.zeros((len(ids), BINS + 1), np.int64)
            for places, _, scores in scored(batches):
                inside = scores >= low[places][:, None]
                at = np.minimum((np.where(inside, scores, 0) - low[places][:, None]) // width[places][:, None], BINS)
                cells = (places[:, None] * (BINS + 1) + at)[inside]
                bins += np.bincount(cells, minlength=bins.size).reshape(bins.shape)
            above = np.cumsum(bins[:, ::-1], axis=1)[:, ::-1] - bins
            place, at = np.nonzero((bins > 0) & (above < k))
            yield pa.record_batch([pa.array(place), pa.array(at), pa.array(bins[place, at])], ["place", "bin", "n"])
        return run

    low, high = -reach, reach + 1  # the k-th best score of a query lies in [low, high)
    while (high - low > 1).any():
        width = -(-(high - low) // BINS)
        from_top = F.sum("n").over(Window.partitionBy("place").orderBy(F.desc("bin")))
        holds = np.full(len(ids), -1)  # the highest bin with k scores from it up; -1: fewer than k in all
        for r in (vectors.mapInArrow(counted(low, width), "place long, bin long, n long")
                  .groupBy("place", "bin").agg(F.sum("n").alias("n")).withColumn("n", from_top)
                  .where(F.col("n") >= k).groupBy("place").agg(F.max("bin").alias("bin")).collect()):
            holds[r["place"]] = r["bin"]
        low = np.where(holds < 0, low, low + np.maximum(holds, 0) * width)
        high = np.where(holds < 0, low + 1, np.minimum(high, low + width))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(best(low), "query_id long, vec_id long, score long").distinct()
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
