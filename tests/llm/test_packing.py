import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopwise.llm import queries
from shopwise.llm.packing import cut_documents, pack, plan_sequences
from tests.llm.helpers import ODD_TEXTS, TOKENIZERS, documents, table_rows, test_dirs

MODEL = f"{TOKENIZERS}/byte_bpe_50k.json"


def check_places(rows, capacity):
    """Sequences are gapless from 0 and not over-full; how many there are."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def encoded(rows):
    tokenizer = Tokenizer.from_file(MODEL)
    tokenizer.encode_special_tokens = True
    return [(i, [*e.ids, 0]) for (i, _), e in zip(rows, tokenizer.encode_batch([t or "" for _, t in rows], add_special_tokens=False))]


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_pieces_hold_all_tokens(spark, data_dir):
    rows = queries.packed_documents(spark, data_dir).collect()
    want = Counter()
    docs = encoded(table_rows(data_dir, "documents", ["doc_id", "text"]))
    for i, ids in docs:
        first = len(ids) % 2048 or 2048
        bounds = [0, *range(first, len(ids) + 1, 2048)] if len(ids) > 2048 else [0, len(ids)]
        want.update((i, p, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for p, (a, b) in enumerate(zip(bounds, bounds[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    assert check_places(rows, 2048) <= 1.02 * sum(len(ids) for _, ids in docs) / 2048 + 1


def test_odd_documents(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = pack(spark, cut_documents(docs, MODEL, capacity=64), capacity=64, pieces_per_group=3).collect()
    check_places(rows, 64)
    pieces = Counter((r.doc_id, r.piece, bytes(r.ids)) for r in rows)
    want = Counter()
    for i, ids in encoded(ODD_TEXTS):
        bounds = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)] if len(ids) > 64 else [0, len(ids)]
        want.update((i, p, np.array(ids[a:b], "<u4").tobytes()) for p, (a, b) in enumerate(zip(bounds, bounds[1:])))
    assert pieces == want
    assert pack(spark, cut_documents(docs.limit(0), MODEL)).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_plans_place_every_piece_once(seed):
    draw = random.Random(seed)
    capacity = draw.choice([7, 10, 100, 2048])
    counts = Counter(min(capacity, max(1, int(draw.lognormvariate(3, 1.5)))) for _ in range(draw.choice([1, 40, 5000])))
    places, numbered = defaultdict(list), Counter()
    for length, first, n, per, sequence, offset in plan_sequences(counts, capacity):
        assert first == numbered[length]
        numbered[length] += n
        for i in range(n):
            places[sequence + i // per].append((offset + i % per * length, length))
    assert numbered == counts and sorted(places) == list(range(len(places)))
    for own in places.values():
        assert sum(x > capacity // 3 for _, x in own) <= 2
        assert all(a + x == b for (a, x), (b, _) in zip(sorted(own), sorted(own)[1:]))
        assert sum(x for _, x in own) <= capacity


def test_compressed_ids_come_back_whole(spark):
    docs = documents(spark, ODD_TEXTS)
    plain, small = (cut_documents(docs, MODEL, capacity=64, compressed=c) for c in (False, True))
    size = lambda pieces: pieces.selectExpr("sum(length(ids))").first()[0]
    assert 2 * size(small) < size(plain)
    rows = [pack(spark, pieces, capacity=64, compressed=c).collect() for c, pieces in enumerate((plain, small))]
    assert all(check_places(r, 64) for r in rows)
    places = [Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in found) for found in rows]
    assert places[0] == places[1]
