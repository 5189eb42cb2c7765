"""Vectors as short codes: every part of a vector names the nearest entry of a small codebook."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructField, StructType

from shopwise.session import new_output_dir

#: Components from here on count as infinite: sums of their steps would outgrow Spark's decimals.
LARGEST = 2.0 ** 70
ROWS_AT_ONCE = 4096
STATE = ["row", "vector", "codes", "nearest", "error"]


def _limit(length: int) -> int:
    """Squared distances between vectors of smaller components fit 63 bits."""
    return math.isqrt(2**61 // max(length, 1))


def whole_steps(vectors: np.ndarray, steps: int) -> np.ndarray:
    """floor(steps * x) for every component, as 64-bit integers if squared distances fit them, else as Python's."""
    scaled = np.floor(vectors * float(steps))
    if np.abs(scaled).max(initial=0) < _limit(vectors.shape[1]):
        return scaled.astype(np.int64)
    return np.array([math.floor(Fraction(x) * steps) for x in vectors.ravel().tolist()], object).reshape(vectors.shape)


def in_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """(rows, parts, width); zeros, which add nothing to a distance, fill up the last parts."""
    width = -(-vectors.shape[1] // parts)
    return np.pad(vectors, ((0, 0), (0, parts * width - vectors.shape[1]))).reshape(len(vectors), parts, width)


def _distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((rows[:, None] - entries[None]) ** 2).sum(axis=2)


def assign(vectors: np.ndarray, books: np.ndarray, moved: np.ndarray, codes: np.ndarray, nearest: np.ndarray) -> None:
    """Bring ``codes`` and ``nearest`` (rows, parts) up to date with ``books`` (parts, entries, width).

    ``nearest`` holds the squared distance to the entry in ``codes``, -1 if it is not known.  Where
    that entry stayed, the others that stayed are still no nearer, so only ``moved`` ones are
    compared; where it moved, all are.  Equal distances go to the lower index."""
    for part, entries in enumerate(books):
        own, best, rows = codes[:, part], nearest[:, part], vectors[:, part]
        lost = moved[part][own] | (best < 0).astype(bool)
        held, active = np.flatnonzero(~lost), np.flatnonzero(moved[part])
        if lost.any():
            found = _distances(rows[lost], entries)
            own[lost], best[lost] = found.argmin(axis=1), found.min(axis=1)
        if len(held) and len(active):
            found = _distances(rows[held], entries[active])
            place, least = active[found.argmin(axis=1)], found.min(axis=1)
            nearer = ((least < best[held]) | ((least == best[held]) & (place < own[held]))).astype(bool)
            own[held[nearer]], best[held[nearer]] = place[nearer], least[nearer]


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray, steps: int) -> DataFrame:
    """``state`` with new codes.  Each task ends with one more row: ``tally`` has the number and the
    component sums of the vectors at every entry, so the next codebook needs no further pass."""
    parts, entries, _ = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = None
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            n = len(batch)
            vectors = np.array(batch.column("vector").flatten(), np.float64).reshape(n, -1)
            rows = in_parts(whole_steps(vectors, steps), parts)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(n, parts).copy()
            nearest = np.frombuffer(b"".join(batch.column("nearest").to_pylist()), "<i8").reshape(n, parts)
            nearest = nearest.astype(np.result_type(rows, books))
            assign(rows, books, moved, codes, nearest)
            members = (codes.T[:, None] == np.arange(entries)[:, None]).astype(rows.dtype)  # part, entry, row
            sums = (members @ np.insert(rows, 0, 1, axis=2).swapaxes(0, 1)).astype(object)
            tally = sums if tally is None else tally + sums
            error = [x if x < 2**63 else None for x in nearest.sum(axis=1).tolist()]
            # a distance that no long holds is worked out anew in the next round
            nearest = np.where((nearest < 2**63).astype(bool), nearest, -1).astype("<i8")
            columns = [batch.column("row"), batch.column("vector"), pa.array([x.tobytes() for x in codes], pa.binary()),
                       pa.array([x.tobytes() for x in nearest], pa.binary()), pa.array(error, pa.int64())]
            yield pa.record_batch([*columns, pa.nulls(n, tallies)], [*STATE, "tally"])
        if tally is not None:
            last = pa.array([[Decimal(x) for x in tally.ravel().tolist()]], tallies)
            yield pa.record_batch([*(pa.nulls(1, c.type) for c in columns), last], [*STATE, "tally"])

    tallies = pa.list_(pa.decimal128(38, 0))
    state = state.select(STATE)
    result = StructType([StructField(c.name, c.dataType) for c in state.schema]).add("tally", ArrayType(DecimalType(38, 0)))
    return state.mapInArrow(run, result)


def compress(spark: SparkSession, table: DataFrame, returned: Sequence[str] = ("vec_id",), key: str = "vec_id",
             vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6,
             steps: int = 4096) -> tuple[DataFrame, list[list[list[int]]]]:
    """(``returned`` columns, code, error) for every vector, and the codebooks: by part, their entries.

    Components count as floor(steps * x), and vectors are cut into ``parts`` equal parts.  A part's
    codebook starts as that part of the ``entries`` vectors with the smallest keys.  Each round
    assigns all parts to their nearest entry, then moves every entry to the mean of its parts,
    rounded down; an entry without parts stays.  ``code`` has two hex digits for each part, and
    ``error`` is the squared distance to the entries.

    Vectors that are null or hold a null or non-finite component are left out.  All others are
    expected to be as long as the one with the smallest key; one of another length has no code and
    no error, and an error too large for a long is null.  Repeated rows count each, rows without
    key come last.  Codes and distances are stored after every round in one of two folders that
    take turns, so a lost executor costs no more than its tasks of the current round."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    whole = table.where(F.col(vector).isNotNull() & usable)
    by_key = [F.col(key).asc_nulls_last(), F.col(vector)]
    first = whole.orderBy(*by_key).select(F.size(vector).alias("length")).first()
    length = first["length"] if first else 0
    same = whole.where(F.size(vector) == length)
    seeds = [r[0] for r in same.orderBy(*by_key).select(vector).limit(entries).collect()]
    row = F.struct(*(F.col(c) for c in returned))
    if not seeds:
        return same.select(row.alias("row"), F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).select("row.*", "code", "error"), []
    books = in_parts(whole_steps(np.array(seeds, np.float64).reshape(len(seeds), -1), steps), parts).swapaxes(0, 1)
    moved = np.ones(books.shape[:2], bool)
    state = same.select(row.alias("row"), F.col(vector).alias("vector"), F.lit(bytes(parts)).alias("codes"),
                        F.lit(b"\xff" * 8 * parts).alias("nearest"), F.lit(None).cast("long").alias("error"))
    folder = new_output_dir(spark, "llm/vector-codes")
    for number in range(rounds + 1):
        path = f"{folder}/{number % 2}"
        _assigned(state, books, moved, steps).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        state = written.where("tally is null")
        if number == rounds:
            break
        slots = (written.where("tally is not null").select(F.posexplode("tally").alias("slot", "n"))
                 .groupBy("slot").agg(F.sum("n").alias("n")).orderBy("slot").collect())
        tally = np.array([int(r["n"]) for r in slots], object).reshape(*books.shape[:2], -1)
        count, sums = tally[:, :, :1], tally[:, :, 1:]
        means = np.where((count > 0).astype(bool), sums // np.maximum(count, 1), books)
        moved = (means != books).any(axis=2)
        if not moved.any():
            break
        books = means.astype(np.int64) if np.abs(means).max(initial=0) < _limit(length) else means
    coded = state.select("row.*", F.lower(F.hex("codes")).alias("code"), "error")
    other = whole.where(F.size(vector) != length).select(row.alias("row"), F.lit(None).cast("string").alias("code"),
                                                         F.lit(None).cast("long").alias("error"))
    width = books.shape[2]
    return coded.unionAll(other.select("row.*", "code", "error")), [
        [entry[:max(0, length - part * width)] for entry in book] for part, book in enumerate(books.tolist())]


def code_digests(vectors: DataFrame, codebooks: list[list[list[int]]], label: str = "label") -> DataFrame:
    """``vectors`` (of ``compress``) with ``label_error``, the errors of all vectors with that label, and
    ``codebooks_sha256``, a digest of all components of all entries.

    Null labels are one label; a sum that no long holds, or that misses an error, is null."""
    total = F.when(F.count("*") == F.count("error"), F.sum(F.col("error").cast("decimal(38,0)")))
    sums = vectors.groupBy(F.col(label).alias("_label")).agg(total.try_cast("long").alias("label_error"))
    joined = vectors.join(sums, F.col(label).eqNullSafe(F.col("_label")))
    components = ",".join(str(x) for book in codebooks for entry in book for x in entry)
    return joined.drop("_label").withColumn("codebooks_sha256", F.sha2(F.lit(components).cast("binary"), 256))
