"""Groups of near-identical documents, found by compressed minimum hashes and confirmed on full sets."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwise.llm.graph import connected_components
from shopwise.llm.shingles import mix, shingle_sets
from shopwise.llm.tables import stored, text_slices

#: Registers of a sketch, one for each 256th of the hash range.  A register holds how many zeros
#: lead its smallest hash (6 bits) and the MANTISSA bits after the first one.
REGISTERS, MANTISSA, EMPTY = 256, 10, 0xFFFF
#: A band is BAND registers.  At a similarity of 0.85, two sketches share none of 32 bands once in 10**10.
BANDS, BAND = 32, 4
#: Members of one comparison; larger groups are compared block against block.
BLOCK = 1024


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash in each register's range from a sorted set, or 2**64 - 1."""
    lows = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)
    at = np.searchsorted(hashes, lows)
    smallest = np.append(hashes, np.uint64(2**64 - 1))[at]
    return np.where(smallest >> np.uint64(56) == lows >> np.uint64(56), smallest, np.uint64(2**64 - 1))


def compress(smallest: np.ndarray) -> np.ndarray:
    """Registers of 16 bits: leading zeros and mantissa of the 56 bits below the register's number."""
    rest = (smallest & np.uint64(2**56 - 1)).astype(np.float64)
    fraction, exponent = np.frexp(np.maximum(rest, 1))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.uint16)
    return np.where(smallest == np.uint64(2**64 - 1), EMPTY, (57 - exponent).astype(np.uint16) << MANTISSA | mantissa).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """(sketches, BANDS) hashes.  Each empty register first copies another one, chosen by fixed
    random numbers, so short texts fill their bands as long ones do."""
    random = np.random.default_rng(5)
    filled = registers[:, :BANDS * BAND].copy()
    row, column = np.nonzero(filled == EMPTY)
    while len(row):
        copied = registers[row, random.integers(0, REGISTERS, BANDS * BAND)[column]]
        filled[row, column] = copied
        row, column = row[copied == EMPTY], column[copied == EMPTY]
    return mix(filled.view(np.uint64).reshape(len(filled), BANDS) + mix(np.arange(1, BANDS + 1, dtype=np.uint64)))


def estimated_similarity(one: np.ndarray, others: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of sketch ``one`` to each of ``others``, and the number of registers it rests on.

    Registers can agree though their hashes differ; for sets of ``size`` shingles the chance of
    that is known and taken off."""
    used = (others != EMPTY) | (one != EMPTY)
    registers = np.maximum(used.sum(axis=1), 1)
    equal = ((others == one) & used).sum(axis=1) / registers
    load = size / REGISTERS
    low = 0.5 ** np.arange(1, 57)
    chance = (low / (1 << MANTISSA) * load / 2 * (np.exp(-2 * load * low) - np.exp(-4 * load * low))).sum() / (1 - np.exp(-load)) ** 2
    return (equal - chance) / (1 - chance), registers


def spanning_links(blocks: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Enough links to connect all members that links connect.  Only members of different blocks
    are compared where there are two; ``linked(x, others)`` says which of ``others`` x is linked with."""
    waiting, links = np.arange(len(blocks)), []
    mixed = blocks.min() != blocks.max()
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue:
            x = queue.pop()
            others = waiting[blocks[waiting] != blocks[x]] if mixed else waiting
            if len(others):
                reached = others[linked(x, others)]
                links += [(x, y) for y in reached]
                queue += reached.tolist()
                waiting = np.setdiff1d(waiting, reached, assume_unique=True)
    return links


def _near(sizes: np.ndarray, registers: np.ndarray, percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which sketches may belong to sets of the wanted similarity.

    Seven standard errors are allowed for, so one link in 10**11 at most is missed."""
    def linked(x: int, others: np.ndarray) -> np.ndarray:
        small, large = np.minimum(sizes[x], sizes[others]), np.maximum(sizes[x], sizes[others])
        near = 100 * small >= percent * large
        similarity, used = estimated_similarity(registers[x], registers[others[near]], sizes[x])
        near[near] = similarity >= percent / 100 - 7 * np.sqrt(percent / 100 * (1 - percent / 100) / used)
        return near
    return linked


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of a sorted partition that share group, low and high."""
    rows = (row for batch in batches for start in range(0, len(batch), 1000) for row in batch.slice(start, 1000).to_pylist())
    for _, own in groupby(rows, key=lambda r: (r["group"], r["low"], r["high"])):
        yield list(own)


def _links_in_groups(members: DataFrame, percent: int, confirm: bool) -> DataFrame:
    """(a, b): links that connect the members of each group (columns group, set_key, n_shingles,
    registers and, to ``confirm`` on full sets, hashes).

    Groups of over BLOCK members are dealt out as pairs of blocks, each a comparison of its own."""
    blocks = members.withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("group")) / BLOCK))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    dealt = (blocks.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches):
            keys = [r["set_key"] for r in rows]
            sizes = np.array([r["n_shingles"] for r in rows])
            near = _near(sizes, np.frombuffer(b"".join(r["registers"] for r in rows), np.uint16).reshape(len(rows), -1), percent)
            if confirm:
                sets = [np.frombuffer(r["hashes"], np.uint64) for r in rows]

                def linked(x: int, others: np.ndarray) -> np.ndarray:
                    near_ = near(x, others)
                    for i in np.flatnonzero(near_):
                        common = np.isin(sets[others[i]], sets[x], assume_unique=True, kind="sort").sum()
                        near_[i] = 100 * common >= percent * (sizes[x] + sizes[others[i]] - common)
                    return near_
            links = spanning_links(np.array([r["own"] for r in rows]), linked if confirm else near)
            if links:
                yield pa.record_batch([pa.array([keys[x] for x, _ in links]), pa.array([keys[y] for _, y in links])], ["a", "b"])

    return (dealt.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
            .mapInArrow(compare, "a binary, b binary"))


def document_sketches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_key, content, n_shingles, set_key, registers) for every row; ``set_key`` is a digest
    of the whole shingle set, null where there is none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, "body"):
            sets = shingle_sets(data, bounds)
            registers = compress(np.array([sketch(s) for s in sets]))
            yield pa.record_batch([
                rows.column(0), rows.column(1), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([r.tobytes() for r in registers], pa.binary())],
                ["doc_key", "content", "n_shingles", "set_key", "registers"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc_key"), F.xxhash64(text).alias("content"), F.col(text).alias("body")).mapInArrow(
        run, f"doc_key {kind}, content long, n_shingles long, set_key binary, registers binary")


def near_duplicates(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                    percent: int = 85) -> DataFrame:
    """(key, n_shingles, component_id, kept, content, stays) for every row of ``docs``.

    Documents are linked if their sets of five-word shingles have at least ``percent`` hundredths
    of their union in common.  ``component_id`` is the smallest key that links lead to, and
    ``kept`` marks the document with that key.  ``content`` is the text's ``xxhash64``; with it, ``stays`` marks
    one text of each group also where keys are null or shared by different texts.

    Documents with equal sets are one from the start.  Sets that share a band of their sketches
    are compared by estimated similarity, which joins likely neighbours into families; in each
    family links are confirmed on the full sets, which move there once.

    A null, empty or blank text has no shingles and is linked with nothing.  Repeated rows get
    equal answers (each is kept if one is).  A null key counts as none when the smallest is taken.
    An empty table gives no rows."""
    sketches = stored(spark, document_sketches(docs, key, text), "sketches")
    classes = stored(spark, sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("doc_key", "content")).alias("example"), F.min("doc_key").alias("first_key"),
        F.min("n_shingles").alias("n_shingles"), F.min("registers").alias("registers")), "classes")

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(len(batch), -1)
                yield pa.record_batch([pa.array(band_keys(registers).view(np.int64).ravel()),
                                       batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))], ["group", "set_key"])

    # below this size one different shingle already unlinks two sets
    least = next(n for n in range(1, 101) if 100 * n >= percent * (n + 1))
    bands = (classes.where(F.col("n_shingles") >= least).select("set_key", "registers")
             .mapInArrow(banded, "group long, set_key binary"))
    shared = (bands.withColumn("n", F.count("*").over(Window.partitionBy("group"))).where("n > 1").drop("n"))
    sketched = classes.select("set_key", "n_shingles", "registers")
    likely = connected_components(spark, _links_in_groups(shared.join(sketched, "set_key"), percent, confirm=False))

    families = stored(spark, likely.select(F.col("node").alias("set_key"), F.col("component").alias("group"))
                      .join(classes, "set_key"), "families")
    wanted = families.select("example.*", "set_key")
    bodies = docs.select(F.col(key).alias("k"), F.xxhash64(text).alias("c"), F.col(text).alias("body"))
    bodies = (bodies.join(wanted, (F.col("c") == F.col("content")) & F.col("k").eqNullSafe(F.col("doc_key")))
              .select("set_key", "body"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, "body"):
            yield pa.record_batch([rows.column(0), pa.array([s.tobytes() for s in shingle_sets(data, bounds)], pa.binary())],
                                  ["set_key", "hashes"])

    sets = bodies.mapInArrow(full_sets, "set_key binary, hashes binary").dropDuplicates(["set_key"])
    members = families.select("group", "set_key", "n_shingles", "registers").join(sets, "set_key")
    linked = connected_components(spark, _links_in_groups(members, percent, confirm=True))

    found = classes.select("set_key", "first_key", "example").join(linked, F.col("set_key") == F.col("node"), "left")
    found = found.withColumn("component", F.coalesce("component", "set_key"))
    smallest = found.groupBy("component").agg(F.min("first_key").alias("component_id"), F.min("example").alias("chosen"))
    answers = found.join(smallest, "component").select("set_key", "component_id", "chosen")
    blank = F.col("n_shingles") == 0
    return (sketches.join(answers, "set_key", "left")
            .select(F.col("doc_key").alias(key), "n_shingles",
                    F.when(blank, F.col("doc_key")).otherwise(F.col("component_id")).alias("component_id"), "content",
                    (blank | F.struct("doc_key", "content").eqNullSafe(F.col("chosen"))).alias("stays"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
            .select(key, "n_shingles", "component_id", "kept", "content", "stays"))
