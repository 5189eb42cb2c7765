import re

import pytest

from shopwise.llm import licenses, queries
from tests.llm.helpers import ODD_TEXTS, documents, table_rows, test_dirs


def words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(text, notices=licenses.NOTICES, threshold=0.8):
    """Every phrase at every place, and every notice against every block."""
    own = words(text)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(own))
              if own[i:i + len(phrase.split())] == phrase.split()]
    step = max(len(notice.split()) for _, notice in notices)
    shares = {}
    for i in range(0, len(own), step):
        block = set(own[i:i + 2 * step])
        for label, notice in notices:
            needed = set(notice.split())
            share = len(block & needed) / len(needed)
            if share >= threshold:
                shares[label] = max(share, shares.get(label, 0))
    base = {label for _, label in places}
    at = [i for i, _ in places]
    return (len(own), len(places), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | set(shares))), 1.0 if places else max(shares.values(), default=0.0))


def compare(frame, rows):
    want = sorted(((i, *brute_force(t)) for i, t in rows), key=str)
    assert sorted(map(tuple, frame.collect()), key=str) == want
    return want


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_scan_equals_brute_force(spark, data_dir):
    want = compare(queries.license_scans(spark, data_dir), table_rows(data_dir, "documents", ["doc_id", "text"]))
    assert {"mit", "apache-2", "cc-by-nc", "gpl"} <= {r[6] for r in want}


def test_notices_in_long_and_odd_texts(spark):
    # made-up documents around the wording of real notices
    notice = dict(reversed(licenses.NOTICES))
    filler = " ".join(f"w{i}" for i in range(500))
    rows = ODD_TEXTS + [
        (20, "Released Under the\nMIT-license. under the mit license; CC BY-NC 4.0"), (21, "under the mİt license"),
        (22, "worK under the mit license"), (23, "under the mit licenses"), (24, f"{filler} {notice['mit'].upper()} {filler}"),
        (25, f"{filler} {notice['bsd'].replace(' ', chr(10))}"), (26, "this program may be copied under the gnu general public license"),
        (27, " ".join(reversed(notice["mpl-2"].split()))), (28, notice["mpl-2"].replace("mozilla public license", "x")),
        (29, notice["cc-by"] + " " + notice["gpl"]), (29, notice["cc-by"]), (None, notice["gpl"])]
    want = compare(licenses.scan_licenses(documents(spark, rows)), rows)
    labels = {r[0]: r[6] for r in want if r[0] in range(20, 29)}
    assert labels == {20: "cc-by-nc,mit", 21: "", 22: "mit", 23: "", 24: "mit", 25: "bsd", 26: "", 27: "mpl-2", 28: "mpl-2"}
    assert licenses.scan_licenses(documents(spark, rows).limit(0)).count() == 0


def test_lower_threshold_finds_more_pairs_exactly(spark):
    notices = [("one", "a b c d e"), ("two", "c d e f"), ("three", "x y")]
    rows = [(i, " ".join(w for j, w in enumerate("abcdefxy") if i >> j & 1)) for i in range(256)]
    got = licenses.similar_notices(documents(spark, rows), notices, 0.5)
    want = {(i, label, len(own & set(t.split())) / len(own)) for i, t in rows for label, n in notices
            if (own := set(n.split())) and len(own & set(t.split())) >= 0.5 * len(own)}
    assert {(r.doc_id, r.label, r.containment) for r in got.collect()} == want
