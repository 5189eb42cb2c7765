"""Removal of passages that stand earlier in the corpus, found in suffix order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwise.llm.shingles import mix, powers, prefix_hashes
from shopwise.llm.tables import stored, text_slices

#: Bytes of an anchor: strings are brought together by the smallest hash of so many bytes in them.
ANCHOR = 36
#: Contexts compared in one go, in bytes (few enough for the processor's cache), and the number from
#: which an anchor's are dealt out by string.
BLOCK_BYTES = 256 << 10
CROWD = 10_000
_BYTES = np.random.default_rng(100).integers(0, 2**64, 256, np.uint64)
SEPARATOR = 256


def _sliding(pick: np.ufunc, values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest or largest of each ``reach`` neighbouring values."""
    width = 1
    while width < reach:
        step = min(width, reach - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring ``length``-byte strings of one text that have the same anchor.

    Returns, for each run, its text, first start, number of starts, anchor hash, the hash of all
    bytes that its strings cover, and whether the anchor occurs in them more than once, so that
    the strings themselves may repeat.  Equal strings always have equal anchors."""
    if len(data) < length:
        return (*(np.zeros(0, np.int64) for _ in range(5)), np.zeros(0, bool))
    sums, inverse = prefix_hashes(_BYTES[data]), powers(len(data))[1]
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(sums) - ANCHOR])
    reach = length - ANCHOR + 1
    smallest = _sliding(np.minimum, hashes, reach)
    edge = np.zeros(reach - 1, np.uint64)
    places = np.flatnonzero(hashes == _sliding(np.maximum, np.concatenate([edge, smallest, edge]), reach))
    texts = np.repeat(np.arange(len(bounds) - 1), np.maximum(np.diff(bounds) - length + 1, 0))
    counts = np.bincount(texts, minlength=len(bounds) - 1)
    starts = np.arange(len(texts)) + np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    anchors = smallest[starts]
    first = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1])][:len(texts)])
    n = np.diff(np.r_[first, len(texts)])
    at = starts[first]
    covered = mix((sums[at + n + length - 1] - sums[at]) * inverse[at])
    low, high = np.searchsorted(places, at), np.searchsorted(places, at + n + reach - 1)
    run = np.repeat(np.arange(len(at)), high - low)
    place = places[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - high, high - low)]
    again = np.bincount(run[hashes[place] == anchors[first][run]], minlength=len(at)) > 1
    return texts[first], at - bounds[texts[first]], n, anchors[first].view(np.int64), covered.view(np.int64), again


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``text`` (symbols below 512, the last one a separator) by the ``length`` symbols from each on."""
    padded = np.concatenate([text.astype(np.int64), np.zeros(7, np.int64)])
    rank = np.zeros(len(text), np.int64)
    for i in range(7):
        rank = rank << 9 | padded[i:i + len(text)]
    known = 7
    while True:
        order = np.argsort(rank)
        if known >= length:
            return order
        ordered = rank[order]
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]]) + 1
        following = np.zeros(len(text), np.int64)
        following[:-known] = rank[known:]
        rank = rank * (len(text) + 2) + following
        known *= 2


def common_prefix_breaks(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where the suffix at a rank shares fewer than ``length`` symbols with the one before it.

    Works on the Burrows-Wheeler transform by increasing prefix length: all intervals of suffixes
    that share l symbols are extended backwards by one symbol at a time, which tells where those
    that share l + 1 end.  It stops at ``length``, so long repeats cost no more than short ones."""
    transform = text[order - 1]
    forward = np.argsort(transform, kind="stable")  # rank of what follows a suffix's first symbol
    symbols = transform[forward]
    breaks = np.r_[True, symbols[1:] != symbols[:-1]]
    open_ = np.flatnonzero(~breaks)
    low, high = np.minimum(forward[open_ - 1], forward[open_]), np.maximum(forward[open_ - 1], forward[open_])
    near = high == low + 1  # most extensions are neighbours again: one break can part them
    parted_by = np.zeros(len(text), np.int64)
    parted_by[high[near]] = open_[near]
    open_, low, high = open_[~near], low[~near], high[~near]
    new = np.flatnonzero(breaks)
    for _ in range(1, length):
        passed = np.cumsum(breaks, dtype=np.int32)
        found = passed[high] > passed[low]
        new = np.concatenate([parted_by[new], open_[found]])
        new = new[~breaks[new]]
        if not len(new):
            break
        breaks[new] = True
        open_, low, high = open_[~found], low[~found], high[~found]
    return breaks


def later_starts(contexts: list[bytes], length: int) -> list[np.ndarray]:
    """For each context, the starts whose ``length``-byte string stands earlier in the list."""
    sizes = np.array([len(c) for c in contexts])
    ends = np.cumsum(sizes + 1)
    text = np.full(ends[-1], SEPARATOR, np.uint16)
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = np.frombuffer(b"".join(contexts), np.uint8)
    order = suffix_order(text, length)
    breaks = np.flatnonzero(common_prefix_breaks(text, order, length))
    earliest = np.repeat(np.minimum.reduceat(order, breaks), np.diff(np.r_[breaks, len(order)]))
    owner = np.repeat(np.arange(len(contexts)), sizes + 1)
    whole = order + length < ends[owner[order]]
    later = np.sort(order[(earliest < order) & whole])
    first = ends - sizes - 1
    cuts = np.searchsorted(later, np.r_[first, ends[-1]])
    return [later[a:b] - at for a, b, at in zip(cuts, cuts[1:], first)]


def _removed(size: int, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Which bytes the strings at ``starts`` (runs of ``counts``) cover, and in how many stretches."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    return gone, int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (gone[:1].sum()))


def remove_repeats(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = 100, digest: bool = False) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept, checksum) for every row: its UTF-8 bytes without those that
    belong to a string of ``length`` bytes which also starts earlier.

    Earlier means in a document of smaller key, or further ahead in the same one; strings are
    judged on the input as it is and never reach over the end of a document.  ``kept`` has the
    remaining bytes, or with ``digest`` their SHA-256 in lowercase hex; ``checksum`` is the input text's CRC-32.

    Strings meet by their anchor, the smallest hash of ANCHOR bytes in them.  Where all bytes
    around an anchor recur as they are, all but the first place go.  The places that differ, at the
    edges of passages, are compared in suffix order.  If very many places share an anchor, their
    strings are dealt out one by one.

    A null text is empty.  Rows of one key with different texts are documents in the order of
    their checksums; repeated rows are one document and get equal answers; null keys come last.
    An empty table gives no rows."""
    kind = docs.schema[key].dataType.simpleString()
    named = docs.select(F.col(key).alias("id"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("tag"),
                        F.col(text).alias("body"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, "body"):
            texts, starts, counts, anchors, covered, again = anchored_runs(data, bounds, length)
            texts = pa.array(texts)
            yield pa.record_batch([rows.column(0).take(texts), rows.column(1).take(texts), pa.array(starts.astype(np.int32)),
                                   pa.array(counts.astype(np.int32)), pa.array(anchors), pa.array(covered), pa.array(again)],
                                  ["id", "tag", "start", "n", "anchor", "covered", "again"])

    same_anchor = Window.partitionBy("anchor")
    same_bytes = Window.partitionBy("anchor", "covered").orderBy(F.col("id").asc_nulls_last(), "tag", "start")
    # the rank is that of the place, which repeated rows hold together
    met = (named.mapInArrow(runs, f"id {kind}, tag long, start int, n int, anchor long, covered long, again boolean")
           .repartition("anchor")
           .withColumn("places", F.count("*").over(same_anchor))
           .withColumn("differ", (F.min("covered").over(same_anchor) != F.max("covered").over(same_anchor)) | F.col("again"))
           .where("places > 1 or again").withColumn("nr", F.dense_rank().over(same_bytes))
           .where("nr > 1 or differ").drop("covered", "again").distinct())
    marks = stored(spark, met.groupBy("id", "tag").agg(F.collect_list(F.struct(
        "start", "n", (F.col("nr") == 1).alias("open"), "anchor", (F.col("places") > CROWD).alias("crowded"))).alias("marks")), "marks")

    settled = f"id {kind}, tag long, n_bytes long, n_removed long, n_spans long, kept {'string' if digest else 'binary'}"

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish the documents whose marks are all sure; hand on the text of the others."""
        for rows, data, bounds in text_slices(batches, "body"):
            out, open_text = [], []
            for i, marked in enumerate(rows.column(3).to_pylist()):
                body = data[bounds[i]:bounds[i + 1]]
                marked = marked or []
                sure = [m for m in marked if not m["open"]]
                waits = len(sure) < len(marked)
                gone, spans = _removed(len(body), np.array([m["start"] for m in sure], np.int64),
                                       np.array([m["n"] for m in sure], np.int64), length)
                left = b"" if waits else body[~gone].tobytes()
                out.append((len(body), int(gone.sum()), spans, hashlib.sha256(left).hexdigest() if digest else left))
                open_text.append(body.tobytes() if waits else None)
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string() if digest else pa.binary()))]
            yield pa.record_batch([rows.column(0), rows.column(1), *columns, pa.array(open_text, pa.binary()), rows.column(3)],
                                  ["id", "tag", "n_bytes", "n_removed", "n_spans", "kept", "body", "marks"])

    mark = "array<struct<start: int, n: int, open: boolean, anchor: bigint, crowded: boolean>>"
    places = marks.withColumnsRenamed({"id": "i", "tag": "t"})
    first = stored(spark, named.join(places, F.col("id").eqNullSafe(F.col("i")) & (F.col("tag") == F.col("t")), "left")
                   .select("id", "tag", "body", "marks").mapInArrow(settle, f"{settled}, body binary, marks {mark}"), "passages")

    waiting = first.where("body is not null")
    contexts = waiting.select("id", "tag", "body", F.explode(F.filter("marks", lambda m: m["open"])).alias("m")).select(
        "id", "tag", "body", "m.*")
    cut = lambda n: F.expr(f"substring(body, start + 1, {n} + {length - 1})")
    single = (contexts.where("crowded").withColumn("start", F.explode(F.expr("sequence(start, start + n - 1)")))
              .select("id", "tag", "start", cut("1").alias("bytes")).withColumn("anchor", F.xxhash64("bytes")))
    together = contexts.where("not crowded").select("id", "tag", "start", cut("n").alias("bytes"), "anchor").unionByName(single)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            rows = sorted({(r["id"] is None, r["id"], r["tag"], r["start"], r["bytes"]) for r in rows},
                          key=lambda r: (r[0], r[1] if r[1] is not None else 0, *r[2:]))
            found = []
            for (_, id_, tag, start, _), later in zip(rows, later_starts([r[4] for r in rows], length)):
                if len(later):
                    cuts = np.flatnonzero(np.r_[True, np.diff(later) > 1])
                    found += [(id_, tag, start + int(later[a]), int(n)) for a, n in zip(cuts, np.diff(np.r_[cuts, len(later)]))]
            if found:
                ids, *rest = zip(*found)
                yield pa.record_batch([pa.array(ids, batch_type), *map(pa.array, rest)], ["id", "tag", "start", "n"])

    batch_type = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    later = (together.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare, f"id {kind}, tag long, start long, n long")
             .groupBy(F.col("id").alias("i"), F.col("tag").alias("t")).agg(F.collect_list(F.struct("start", "n")).alias("more")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = batch.slice(start, 64)
                out = []
                for r in rows.select(["body", "marks", "more"]).to_pylist():
                    body = np.frombuffer(r["body"], np.uint8)
                    spans = [m for m in r["marks"] if not m["open"]] + (r["more"] or [])
                    gone, n = _removed(len(body), np.array([m["start"] for m in spans], np.int64),
                                       np.array([m["n"] for m in spans], np.int64), length)
                    left = body[~gone].tobytes()
                    out.append((len(body), int(gone.sum()), n, hashlib.sha256(left).hexdigest() if digest else left))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string() if digest else pa.binary()))]
                yield pa.record_batch([rows.column(0), rows.column(1), *columns], ["id", "tag", "n_bytes", "n_removed", "n_spans", "kept"])

    last = (waiting.join(later, F.col("id").eqNullSafe(F.col("i")) & (F.col("tag") == F.col("t")), "left")
            .select("id", "tag", "body", "marks", "more").mapInArrow(finish, settled))
    return (first.where("body is null").select(last.columns).unionAll(last)
            .select(F.col("id").alias(key), "n_bytes", "n_removed", "n_spans", "kept", F.col("tag").alias("checksum")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of a partition sorted by anchor, in blocks of about BLOCK_BYTES that keep anchors whole."""
    rows, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 1000):
            for r in batch.slice(start, 1000).to_pylist():
                if size >= BLOCK_BYTES and r["anchor"] != rows[-1]["anchor"]:
                    yield rows
                    rows, size = [], 0
                rows.append(r)
                size += len(r["bytes"])
    if rows:
        yield rows
