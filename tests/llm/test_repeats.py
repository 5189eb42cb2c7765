import hashlib
import random
import zlib

import numpy as np
import pytest

from shopwise.llm import queries, repeats
from shopwise.llm.repeats import common_prefix_breaks, later_starts, remove_repeats, suffix_order
from tests.llm.helpers import ODD_TEXTS, documents, table_rows, test_dirs


def brute_force(rows, length=100):
    """Every string of ``length`` bytes in order, against all those before it."""
    seen, answers = {}, {}
    order = sorted({(i is None, i or 0, zlib.crc32((t or "").encode()), (t or "").encode()) for i, t in rows})
    for none, i, tag, data in order:
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - length + 1):
            if seen.setdefault(hash(data[s:s + length]), (none, i, tag, s)) != (none, i, tag, s):
                gone[s:s + length] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        answers[none, i, data] = (len(data), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), kept)
    return sorted(((str(i), *answers[i is None, i or 0, (t or "").encode()]) for i, t in rows))


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_equals_brute_force(spark, data_dir):
    want = brute_force(table_rows(data_dir, "documents", ["doc_id", "text"]))
    got = queries.unrepeated_documents(spark, data_dir).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(
        (*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in want)


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_odd_and_overlapping_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    draw = random.Random(9)
    # made-up texts of shared passages just under, at and over the limit
    noise = lambda n: "".join(draw.choices("abcdé ", k=n))
    passages = [noise(n) for n in (80, 90, 99, 100, 101, 150, 400)]
    rows = [(i * 37 % 101, noise(draw.randrange(60)) + "".join(
        draw.choice(passages)[draw.randrange(20):] + noise(draw.randrange(5)) for _ in range(draw.randrange(5)))) for i in range(100)]
    rows += ODD_TEXTS + [(500, "xy" * 300), (501, "y" + "xy" * 200), (502, rows[3][1])]
    got = remove_repeats(spark, documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == brute_force(rows)
    assert remove_repeats(spark, documents(spark, rows).limit(0)).count() == 0


def test_suffix_order_and_breaks():
    draw = random.Random(8)
    for length in (5, 20, 100):
        text = np.array([draw.choice([97, 98]) for _ in range(400)] * 2 + [256], np.uint16)
        strings = [tuple(text[i:i + length]) for i in range(len(text))]
        order = suffix_order(text, length)
        assert [strings[i] for i in order] == sorted(strings)
        want = [True] + [strings[a] != strings[b] or len(strings[b]) < length for a, b in zip(order, order[1:])]
        assert common_prefix_breaks(text, order, length).tolist() == want
    assert [x.tolist() for x in later_starts([b"abcabc", b"xbcab"], 3)] == [[3], [1, 2]]
