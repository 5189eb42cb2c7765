"""Token sequences of fixed length, filled with whole documents as tightly as possible."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shopwise.llm.bpe import SPLIT
from shopwise.llm.tables import stored

BATCH = 256
#: A task remembers the ids of up to twice so many words, about 200 bytes each.
MEMO_ENTRIES = 150_000
#: White space around a space: only there may ids depend on what stands beyond a single space.
WIDE_GAP = re.compile(r"\s (?:\s|\Z)")
#: Left to the slower encoder: letters whose class may differ between Unicode versions, and very
#: long runs, for which the time of the faster one is not linear.
UNUSUAL = re.compile(r"[^\x00-\u024f]|\S{500}|\s{500}")

#: Level at which ids are compressed for the way: most of what packing stores and shuffles is ids.
LEVEL = 3

PIECE = "`{}` {}, piece int, start long, length long, ids binary"


class WordEncoder(dict):
    """The ids of words with a space before them, as little-endian unsigned 32-bit integers.

    Ids are those of the tokenizer file.  Ordinary texts go to an encoder over the same vocabulary
    that is several times faster.  It needs the bytes of each token: the file writes printable ones as
    themselves and the others as the letters from 256 on.  Ids are in the order of merges."""

    def __init__(self, path: str):
        super().__init__()
        self.earlier: dict[str, bytes] = {}
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and more threads hold more memory
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.tokenizer.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def plain(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids if UNUSUAL.search(text) else self.fast.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word) or self.plain(" " + word)
        if len(word) < 100:
            if len(self) >= MEMO_ENTRIES:  # from now on, only words that come up again are kept
                self.earlier = self.copy()
                self.clear()
            self[word] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.earlier = {}

    def encode(self, text: str) -> bytes:
        """The ids of a whole text.

        A byte-level vocabulary never joins a space to what stands before it, so each word is looked
        up with its space.  Texts with wider gaps are encoded as they are."""
        if WIDE_GAP.search(text):
            return self.plain(text)
        first, *words = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, words))


@cache
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0,
                  key: str = "doc_id", text: str = "text", compressed: bool = False) -> DataFrame:
    """(key, piece, start, length, ids): every document as token ids with ``end`` after them.

    ``tokenizer`` is the path of a byte-level tokenizer file that every executor can open; ids are
    little-endian unsigned 32-bit integers.  Only documents longer than ``capacity`` are cut: into
    pieces of that length, but for the first, which takes what is left over.  A null text is
    empty, hence one piece that holds only ``end``; repeated rows each give their own pieces.
    ``compressed`` ids are Zstandard frames, which ``pack`` can open again."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, codec = _encoder(tokenizer), pa.Codec("zstd", LEVEL)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                keys, texts = batch.slice(at, BATCH).columns
                rows: list[tuple[int, int, int, int, bytes]] = []
                for i, ids in enumerate(encoder.encode(t or "") for t in texts.to_pylist()):
                    ids += end.to_bytes(4, "little")
                    n = len(ids) // 4
                    bounds = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                    rows += [(i, p, a, b - a, ids[4 * a:4 * b]) for p, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                i, piece, start, length, ids = zip(*rows)
                if compressed:
                    ids = [codec.compress(x, asbytes=True) for x in ids]
                yield pa.record_batch([keys.take(pa.array(i)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                       pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                                      [key, "piece", "start", "length", "ids"])
        encoder.forget()  # the worker outlives the task

    return docs.select(key, text).mapInArrow(cut, PIECE.format(key, docs.schema[key].dataType.simpleString()))


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length; work and result grow with the number of
    different lengths, not of pieces.

    Pieces of over a third of the capacity come first, longest first: at most two share a
    sequence, so each joins the longest single that leaves it room, or opens a sequence.  Then the
    smaller ones, longest first, go where they leave the smallest gap.  Returns runs
    (length, first, n, per, sequence, offset): of the pieces of that length, numbers ``first`` to
    ``first + n - 1`` go ``per`` to a sequence, from ``sequence`` on, one after another from
    ``offset`` on."""
    runs: list[tuple[int, int, int, int, int, int]] = []
    opened = 0
    # by the room left: runs (first sequence, count) with one large piece, and with any content
    single: dict[int, list[tuple[int, int]]] = {}
    closed: dict[int, list[tuple[int, int]]] = {}

    def join(source: dict, target: dict, length: int, first: int, left: int, most: int) -> int:
        """Fill the tightest run of sequences in ``source``; how many pieces went in."""
        room = min((r for r in source if r >= length), default=0)
        if not room:
            return 0
        sequence, count = source[room].pop()
        if not source[room]:
            del source[room]
        per = min(room // length, most, left)
        used = min(count, left // per)
        if used < count:
            source.setdefault(room, []).append((sequence + used, count - used))
        target.setdefault(room - per * length, []).append((sequence, used))
        runs.append((length, first, used * per, per, sequence, capacity - room))
        return used * per

    for length in sorted((x for x in counts if x > capacity // 3), reverse=True):
        done = 0
        while left := counts[length] - done:
            if joined := join(single, closed, length, done, left, 1):
                done += joined
                continue
            new = -(-left // 2) if 2 * length <= capacity else left
            runs.append((length, done, new, 1, opened, 0))
            single.setdefault(capacity - length, []).append((opened, new))
            opened, done = opened + new, done + new
    for room, more in single.items():
        closed.setdefault(room, []).extend(more)
    for length in sorted((x for x in counts if x <= capacity // 3), reverse=True):
        done = 0
        while left := counts[length] - done:
            if joined := join(closed, closed, length, done, left, left):
                done += joined
                continue
            new = -(-left // (capacity // length))
            closed.setdefault(capacity, []).append((opened, new))
            opened += new
    return runs


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 2048, key: str = "doc_id",
         pieces_per_group: int = 100_000, compressed: bool = False) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for each in sequences of ``capacity``.

    Needs the columns of ``cut_documents`` but ``ids``; further ones are carried along.  Pieces of
    one length are interchangeable, so only the number of pieces of each length (at most
    ``capacity`` numbers) is planned centrally; each piece then finds its place by its number among
    those of its length.  They are numbered in groups spread by a hash, so a length that very
    many pieces have is no single task's work.  Sequences are gapless from 0.  An empty table
    stays empty.  ``compressed`` says that ``ids`` are so; they are returned as they were before."""
    pieces = stored(spark, pieces, "pieces")
    groups = 1 + pieces.count() // pieces_per_group
    pieces = pieces.withColumn("pack_group", F.pmod(F.xxhash64(key, "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "pack_group").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("pack_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "pack_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "pack_group").orderBy(key, "piece", *(
        c for c in pieces.columns if c not in (key, "piece", "length", "pack_group")))
    numbered = (pieces.withColumn("pack_number", F.row_number().over(own) - 1)
                .join(firsts, ["length", "pack_group"])
                .withColumn("pack_number", F.col("pack_number") + F.col("before")))
    length, first, _, per, sequence, offset = np.array(
        sorted(plan_sequences(counts, capacity)) or np.empty((0, 6)), np.int64).T
    carried = [c for c in pieces.columns if c != "pack_group"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, codec = 1 + max(counts.values(), default=0), pa.Codec("zstd")
        for batch in (whole.slice(at, BATCH) for whole in batches for at in range(0, len(whole), BATCH)):
            own, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "pack_number"))
            run = np.searchsorted(length * most + first, own * most + number, "right") - 1
            inside = number - first[run]
            columns = {c: batch.column(batch.schema.get_field_index(c)) for c in carried}
            if compressed:
                columns["ids"] = pa.array([codec.decompress(x, 4 * n, asbytes=True) for x, n in zip(
                    columns["ids"].to_pylist(), own.tolist())], pa.binary())
            yield pa.record_batch([*columns.values(),
                                   pa.array(sequence[run] + inside // per[run]),
                                   pa.array(offset[run] + inside % per[run] * own)],
                                  [*carried, "sequence_id", "offset"])

    placed = StructType([pieces.schema[c] for c in carried]).add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, placed)
