import zlib

import numpy as np

from shopwise.llm import language, queries
from tests.llm.helpers import ODD_TEXTS, documents, table_rows


def test_held_out_accuracy(spark, sf001):
    truth = dict(table_rows(sf001, "documents", ["doc_id", "lang"]))
    got = queries.document_languages(spark, sf001).collect()
    assert len(got) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    unseen = [r for r in got if r.held_out and r.lang_pred != "und"]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS + [(50, "12 34, 56!")])
    none = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, none).collect()} == {"und"}
    model = language.fit(docs, per_language=5, passes=2)
    got = language.predict(docs, model).collect()
    assert len(got) == len(ODD_TEXTS) + 1
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3, 50}
    assert language.predict(docs.limit(0), model).count() == 0


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    spread = lambda *shape: draw.normal(0, 0.5, shape)
    n = language.HIDDEN
    model = language.Model(["a", "b"], spread(2, 3, 256, n), spread(2, 3, n, n), spread(2 * n, 2), spread(2))
    windows, target = draw.integers(97, 100, (6, 5)), np.array([0, 1, 0, 1, 1])

    def loss():
        chances = language._label(model, windows)[1]
        return -np.log(chances[:, np.arange(5), target]).mean()
    for weight, slope in zip(model[1:], language._gradients(model, windows, target)):
        for at in zip(*(draw.integers(0, s, 6) for s in weight.shape)):
            at = (*at[:2], 98, at[3]) if weight.shape[-2:] == (256, n) else at
            before = weight[at]
            weight[at] = before + 1e-3
            up = loss()
            weight[at] = before - 1e-3
            difference = (up - loss()) / 2e-3
            weight[at] = before
            assert abs(difference - slope[at]) < 2e-3 + 0.02 * abs(difference)


def test_every_language_is_learned(spark):
    # made-up labels: 300 rare languages beside a common one
    rows = [(i, f"text {i}", "common" if i >= 600 else f"l{i % 300}") for i in range(5000)]
    sample = language.training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), per_language=100)
    counts = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert len(counts) == 301 and counts.pop("common") < 160 and set(counts.values()) == {2}
