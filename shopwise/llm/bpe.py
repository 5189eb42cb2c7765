"""Byte-pair encoding and decoding of whole texts by a table of token ranks."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Where the public vocabulary's texts are split before pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space and the word after it: no piece of SPLIT reaches over the end of such a unit.
#: The four separators that Python's \s adds to Unicode's white space count as parts of words.
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

MEMO_ENTRIES = 1_000_000


class BytePairCoder(dict):
    """Encoder for one rank table; as a dict, it remembers the ids of units as little-endian bytes.

    The automaton sees bytes as Latin-1 characters and gives, for each place in a piece, the
    tokens that end there, longest first.  The encoder walks from the piece's end to its start,
    takes the longest token that stands beside the one to its right in some exact merge, and
    steps back where none does.  A place once left that way is never entered again, so time is
    linear in the piece."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.compatible: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()

    @classmethod
    def load(cls, path: str) -> BytePairCoder:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        ids = np.array([i for piece in self.split(unit) for i in self.encode_piece(piece.encode())], "<u4")
        if len(unit) > 200:
            return ids.tobytes()
        self[unit] = out = ids.tobytes()
        return out

    def merge(self, piece: bytes) -> list[int]:
        """The definition: join the neighbours of lowest rank, leftmost first, until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= MEMO_ENTRIES:
                self.compatible.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.compatible[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        ending: list[list[tuple[int, int]]] = [[] for _ in range(len(piece) + 1)]
        for last, match in self.automaton.iter(piece.decode("latin-1")):
            ending[last + 1].append(match)
        open_at = bytearray(b"\1") * (len(piece) + 1)
        tokens: list[int] = []
        places, tried = [len(piece)], [0]
        while places[-1]:
            place, options = places[-1], ending[places[-1]]
            for i in range(tried[-1], len(options)):
                length, token = options[i]
                if open_at[place - length] and (not tokens or self.fits(token, tokens[-1])):
                    tried[-1] = i + 1
                    tokens.append(token)
                    places.append(place - length)
                    tried.append(0)
                    break
            else:
                open_at[place] = 0
                places.pop(), tried.pop(), tokens.pop()
        return tokens[::-1]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, UNIT.findall(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@cache
def coder(path: str) -> BytePairCoder:
    """The encoder for a rank file, built once in each worker process."""
    return BytePairCoder.load(path)


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids): the token ids of every whole text; a null text has none.

    ``ranks`` is the path of a rank file that every executor can open.  Rows keep their number:
    repeated keys stay repeated, null keys stay null, an empty table stays empty."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = coder(ranks)
        for batch in batches:
            for start in range(0, len(batch), 256):
                keys, texts = batch.slice(start, 256).columns
                ids = [encoder.encode(t or "") for t in texts.to_pylist()]
                yield pa.record_batch([keys, pa.array(ids, pa.list_(pa.int32()))], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>")


def digest_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256): every whole text encoded, then decoded from its ids.

    The digests, in lowercase hex, are of the ids as little-endian unsigned 32-bit integers and of
    the decoded bytes, so a copy of the corpus can be compared without moving its ids.  Odd rows
    are treated as in ``encode_texts``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = coder(ranks)
        for batch in batches:
            keys, texts = batch.columns
            counts, encoded, decoded = [], [], []
            for value in texts:
                ids = encoder.encode(value.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.record_batch([keys, pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                   pa.array(decoded, pa.string())],
                                  [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        digest, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
