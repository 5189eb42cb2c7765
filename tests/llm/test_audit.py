import math
import re
from collections import Counter
from itertools import permutations

import pytest

from shopwise.llm import audit, queries
from tests.llm.helpers import ODD_TEXTS, documents, table_rows, test_dirs


def failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in [
        ("A", len(words) < 100), ("B", 100 * len(set(words)) < 80 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 10 * len(text)), ("D", re.search(r"[#$%&*|]", text))] if fails}


def brute_force(docs, labels):
    """Run every order over every document."""
    late = lambda i: (i is None, i or 0)
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(first.get(text or "", (2,)), late(i))
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    kinds = Counter((lang or "", frozenset(failures(text or "") | ({"E"} if late(i) > first[text or ""] else set())),
                     i is not None and i in good, i is not None and i in toxic) for i, text, lang in docs)
    rows, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        for (part, failed, *_), n in kinds.items():
            if hit := next((x for x in order if x in failed), None):
                shapley[part, hit] += n
        for step, name in enumerate(order):
            for (part, failed, is_good, is_toxic), n in kinds.items():
                row = rows.setdefault((part, "".join(order), step + 1), [0] * 6)
                earlier = bool(failed & set(order[:step]))
                removed = n * (name in failed and not earlier)
                for i, x in enumerate([n * (not earlier and name not in failed), removed, n * (name in failed and earlier),
                                       n * (failed == {name}), removed * is_good, removed * is_toxic]):
                    row[i] += x
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_audit_equals_running_every_order(spark, data_dir):
    got = queries.filter_orders(spark, data_dir)
    assert got.schema["shapley"].dataType.typeName() == "long" and got.schema["step"].dataType.typeName() == "integer"
    want = brute_force(table_rows(data_dir, "documents", ["doc_id", "text", "lang"]),
                       table_rows(data_dir, "labels", ["doc_id", "quality", "toxic"]))
    assert {tuple(r) for r in got.collect()} == want and len(want) % 600 == 0


def test_odd_rows_and_copies(spark):
    # made-up rows: copies across languages, repeated ids, rows without id, several labels for one id
    rows = ODD_TEXTS + [(i, "SAME | text", ) for i in (30, 20, 40, None, None, 20)] + [(50, "a b " * 60), (51, "a b " * 60)]
    marks = [(30, 1, 0), (30, 0, 1), (20, 1, None), (None, 1, 1), (51, None, 1), (999, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    docs = documents(spark, rows).selectExpr("*", "if(doc_id = 40, null, 'en') as part")
    got = audit.audit_orders(spark, audit.count_failures(audit.text_failures(docs, part="part"), labels))
    assert {tuple(r) for r in got.collect()} == brute_force([(i, t, None if i == 40 else "en") for i, t in rows], marks)
    empty = audit.count_failures(audit.text_failures(docs.limit(0)), labels)
    assert audit.audit_orders(spark, empty).count() == 0


def test_every_order_takes_each_of_its_steps_once():
    edges = audit.lattice_edges(4)
    assert len(edges) == 32 and sum(orders for *_, orders in edges) == 4 * math.factorial(4)
    for state, bit, orders in edges:
        done = state.bit_count()
        assert orders == math.factorial(done) * math.factorial(3 - done) and not state & bit
