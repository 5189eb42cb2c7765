import hashlib
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from shopwise.llm import queries, vectorcodes
from tests.llm.helpers import table_rows, test_dirs


def brute_force(rows, parts=8, entries=16, rounds=6, steps=4096):
    """Plain rounds over Python integers; every part is compared with every entry each time."""
    rows = [(i, [math.floor(Fraction(x) * steps) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(rows[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    near = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), j) for j, e in enumerate(book))
    for _ in range(rounds):
        members = [defaultdict(list) for _ in books]
        for v in cut:
            for p, part in enumerate(v):
                members[p][near(part, books[p])[1]].append(part)
        books = [[[sum(x) // len(members[p][j]) for x in zip(*members[p][j])] if members[p][j] else e
                  for j, e in enumerate(book)] for p, book in enumerate(books)]
    found = [[near(part, books[p]) for p, part in enumerate(v)] for v in cut]
    total = defaultdict(int)
    for (_, _, label), own in zip(rows, found):
        total[label] += sum(d for d, _ in own)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    fits = lambda x: x if x < 2**63 else None
    return sorted(((i, "".join(f"{j:02x}" for _, j in own), fits(sum(d for d, _ in own)), fits(total[label]), digest)
                   for (i, _, label), own in zip(rows, found)), key=str)


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_codes_equal_plain_rounds(spark, data_dir):
    got = queries.compressed_vectors(spark, data_dir)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(table_rows(data_dir, "embeddings", ["vec_id", "embedding", "label"]))


def compress(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as row", "2 as error", "3 as codes")
    coded, books = vectorcodes.compress(spark, frame, ["vec_id", "label"], **options)
    got = vectorcodes.code_digests(coded, books).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
    return sorted(map(tuple, got.collect()), key=str)


def test_ties_repeats_and_odd_vectors(spark):
    draw = np.random.default_rng(5)
    # few different values, so that many distances are equal and entries stay empty
    rows = [(int(i), [float(x) / 4096 for x in draw.integers(-2, 3, 8)], int(i) % 3) for i in range(300)]
    rows += [rows[7], rows[7], (5, rows[9][1], None), (None, rows[3][1], None), (-1, None, 1), (-2, [None] * 8, 1),
             (-3, [float("nan")] + [0.0] * 7, 1), (-4, [float("inf")] + [0.0] * 7, 2)]
    assert compress(spark, rows, parts=4, entries=5) == brute_force(rows, parts=4, entries=5)
    assert compress(spark, rows[:3]) == brute_force(rows[:3])
    assert compress(spark, []) == []


def test_very_large_components_stay_exact(spark):
    rows = [(i, [1e18 * i * (i > 5), -3.0, i / 7, 0.5 * i], 0 if i < 5 else 1) for i in range(12)] + [(20, [0.25] * 4, 2), (21, [0.5] * 4, 2)]
    got = compress(spark, rows, parts=2, entries=3)
    assert got == brute_force(rows, parts=2, entries=3)
    assert None in {r[2] for r in got} and any(r[2] for r in got)


def test_vectors_of_another_length_have_no_code(spark):
    rows = [(i, [0.1 * i] * 4, 0) for i in range(5)] + [(9, [1.0], 1), (10, [], 1)]
    got = compress(spark, rows, parts=2, entries=3)
    assert [r[:4] for r in got if r[0] > 5] == [(10, None, None, None), (9, None, None, None)]
    assert [r for r in got if r[0] < 5] == brute_force(rows[:5], parts=2, entries=3)


def test_only_moved_entries_are_compared():
    draw = np.random.default_rng(6)
    vectors, books = draw.integers(0, 9, (500, 3, 2)), draw.integers(0, 9, (3, 6, 2))
    codes, nearest = np.zeros((500, 3), np.uint8), np.full((500, 3), -1)
    vectorcodes.assign(vectors, books, np.ones((3, 6), bool), codes, nearest)
    for _ in range(5):
        moved = draw.random((3, 6)) < 0.3
        books = np.where(moved[..., None], draw.integers(0, 9, books.shape), books)
        vectorcodes.assign(vectors, books, moved, codes, nearest)
        all_distances = ((vectors[:, :, None] - books) ** 2).sum(axis=3)
        assert (codes == all_distances.argmin(axis=2)).all() and (nearest == all_distances.min(axis=2)).all()
