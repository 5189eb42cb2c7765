import random
import re

import pytest

from shopwise.llm import queries
from shopwise.llm.quality import depleted_documents, judge_documents
from tests.llm.helpers import ODD_TEXTS, documents, table_rows, test_dirs


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {i + j for own in places.values() if len(own) > 1 for i in own for j in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def compare(frame, rows):
    got = sorted(frame.collect(), key=str)
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted([tuple(r)[:7] for r in got], key=key) == sorted([(i, *counts(t)) for i, t in rows], key=key)
    assert not any(r.kept and r.base_failed for r in got)
    return got


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_counts(spark, data_dir):
    got = compare(queries.document_quality(spark, data_dir), table_rows(data_dir, "documents", ["doc_id", "text"]))
    sound = [r.kept for r in got if not r.base_failed]
    assert sum(sound) > 0.97 * len(sound)


def test_odd_texts(spark):
    draw = random.Random(2)
    rows = ODD_TEXTS + [(100 + i, " ".join(draw.choices("abc", k=60))) for i in range(30)] + [(200, "a\nb #\na\n\n \na")]
    compare(judge_documents(documents(spark, rows)), rows)
    assert judge_documents(documents(spark, rows).limit(0)).count() == 0


def test_documents_made_of_a_hosts_frequent_lines_go(spark):
    # made-up pages: thirty share two lines; one has nothing else, and thirty copies of one text count once
    words = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = [(i, f"Home Products Contact us {i % 10} times a day\nAll rights reserved by the shop since 2001\n{words(i)}") for i in range(30)]
    rows += [(100, "home products contact us 7 times a day\nAll rights  reserved by the shop since 1999")]
    rows += [(200 + i, words(999)) for i in range(30)]
    kept = {r.doc_id for r in judge_documents(documents(spark, rows)).where("kept").collect()}
    assert kept == {i for i, _ in rows} - {100}
    removed = {r.doc_id: r.removed_lines for r in depleted_documents(documents(spark, rows)).collect()}
    assert removed == {i: [0, 1] for i in [*range(30), 100]}
