import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from shopwise.llm import queries
from shopwise.llm.personal import find_personal_data, redacted
from tests.llm.helpers import ODD_TEXTS, documents, table_rows, test_dirs

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, words):
    digits = [int(c) for c in words if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in words.split("."))
    if kind == "card":
        double = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(double) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def base_spans(text):
    found = [(m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


@pytest.mark.parametrize("data_dir", test_dirs())
def test_corpus_spans(spark, data_dir):
    want = sorted((str(i), hashlib.sha256(base_spans(t).encode()).hexdigest(), *(base_spans(t).count(k) for k in PATTERNS))
                  for i, t in table_rows(data_dir, "documents", ["doc_id", "text"]))
    got = queries.personal_data(spark, data_dir).collect()
    assert sorted((str(r.doc_id), r.base_sha256, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got) == want


def test_random_and_odd_texts(spark):
    draw = random.Random(4)
    # made-up strings of the characters that addresses and numbers are made of
    rows = ODD_TEXTS + [(100 + i, "".join(draw.choices("a1@.+- 5(\U0001f600_", k=60))) for i in range(400)]
    rows += [(900, "1" * 20_000), (901, "1 " * 5_000), (902, "a@b.c_x@d.e 1.2.3.4.5.6.7.8 4111-1111 1111 1111 +1 (415) 555-0100")]
    got = find_personal_data(spark, documents(spark, rows)).collect()
    text = lambda spans: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)
    assert sorted((str(r.row.doc_id), text(r.base)) for r in got) == sorted((str(i), base_spans(t)) for i, t in rows)
    assert find_personal_data(spark, documents(spark, rows).limit(0)).count() == 0


def test_contexts_of_known_identifiers_reveal_others(spark):
    # made-up sentences: "reach me at" stands before addresses, "chapter number" before plain numbers
    rows = [(i, f"Please reach me at user{i}@mail.example or read chapter number {i}.") for i in range(40)]
    rows += [(100, "Now reach me at @user77, please, and see chapter number 12."), (101, "Turn 7 pages.")]
    found = {r.row.doc_id: r for r in find_personal_data(spark, documents(spark, rows)).collect()}
    assert {i: [s.words for s in r.found] for i, r in found.items() if r.found} == {100: ["@user77"]}
    frame = find_personal_data(spark, documents(spark, rows)).where("row.doc_id = 100")
    assert frame.select(redacted(F.col("row.text"), F.col("found"))).first()[0] == (
        "Now reach me at [FOUND], please, and see chapter number 12.")


def test_identifiers_without_digits_teach_and_are_found(spark):
    # made-up addresses and user names, all without digits
    names = [a + b for a in ("an", "be", "cy", "do") for b in ("na", "ra", "la", "ta", "sa")]
    rows = [(i, f"You can write to {n}@example.org, or see the {n} page.") for i, n in enumerate(names)]
    rows += [(100, " Please\twrite  to anna[at]example.org. Then see the other page."), (101, "No one else is here")]
    found = {r.row.doc_id: r for r in find_personal_data(spark, documents(spark, rows)).collect()}
    assert {i: [s.words for s in r.found] for i, r in found.items() if r.found} == {100: ["anna[at]example.org"]}
    span = found[100].found[0]
    assert found[100].row.text[span.start:span.end] == "anna[at]example.org"


def test_contexts_of_any_length_count(spark):
    # made-up addresses after a long made-up link
    link = "https://example.org/" + "a/" * 60
    rows = [(i, f"see {link} or{' ' * 80}user{i}@mail.example") for i in range(40)] + [(100, f"see {link} or @user77")]
    found = {r.row.doc_id: [s.words for s in r.found] for r in find_personal_data(spark, documents(spark, rows)).collect()}
    assert {i: words for i, words in found.items() if words} == {100: ["@user77"]}


def test_common_word_pairs_are_not_followed(spark):
    # made-up sentences: addresses follow "of the" too, but far more ordinary words do
    rows = [(i, f"Please reach me at user{i}@mail.example or owner of the user{i}@mail.example") for i in range(40)]
    rows += [(100 + i, f"The end of the chapter{i} was long.") for i in range(400)]
    rows += [(900, "Now reach me at @user77 because of the @user78 page.")]
    found = {r.row.doc_id: [s.words for s in r.found] for r in find_personal_data(spark, documents(spark, rows)).collect()}
    assert {i: words for i, words in found.items() if words} == {900: ["@user77"]}
