import random
import re
from collections import defaultdict

import pytest

from shopwise.llm import neardup, queries
from tests.llm.helpers import ODD_TEXTS, documents, table_rows, test_dirs


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows):
    """(id, shingles, smallest id that links lead to) by comparing all sets that have a shingle in common."""
    sets = {i: shingles(t) for i, (_, t) in enumerate(rows)}
    holders, parent = defaultdict(list), list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    first = {}
    for i, s in sets.items():
        if s in first and s:
            parent[i] = root(first[s])
            continue
        first[s] = i
        common = defaultdict(int)
        for x in s:
            for j in holders[x]:
                common[j] += 1
            holders[x].append(i)
        for j, n in common.items():
            if 100 * n >= 85 * (len(s) + len(sets[j]) - n):
                parent[root(i)] = root(j)
    smallest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            smallest[root(i)] = min(smallest.get(root(i), key), key)
    return sorted(((key, len(sets[i]), smallest.get(root(i)) if sets[i] else key) for i, (key, _) in enumerate(rows)), key=str)


def compare(frame, rows):
    got = frame.collect()
    assert sorted(((r[0], r.n_shingles, r.component_id) for r in got), key=str) == brute_force(rows)
    assert all(r.kept == (r[0] == r.component_id) for r in got)


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_groups_equal_brute_force(spark, data_dir):
    compare(queries.duplicate_documents(spark, data_dir), table_rows(data_dir, "documents", ["doc_id", "text"]))


def families(seed, members, sizes):
    """Made-up texts that each differ from a common one in a few words, over and below the limit."""
    draw = random.Random(seed)
    rows = []
    for size in sizes:
        words = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        for _ in range(members):
            own = list(words)
            for _ in range(draw.randrange(1 + size // 25)):
                own[draw.randrange(size)] = f"x{draw.randrange(10**6)}"
            rows.append((len(rows) * 7 % 1009 + 1000, " ".join(own).upper() if draw.random() < 0.3 else "\n".join(own)))
    return rows


def test_odd_and_similar_texts(spark):
    rows = families(1, 12, [4, 5, 9, 10, 11, 12, 20, 40, 90, 300, 1000]) + ODD_TEXTS
    compare(neardup.near_duplicates(spark, documents(spark, rows)), rows)
    assert neardup.near_duplicates(spark, documents(spark, rows).limit(0)).count() == 0


def test_large_groups_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 20)
    rows = families(2, 100, [60, 200])
    compare(neardup.near_duplicates(spark, documents(spark, rows)), rows)
