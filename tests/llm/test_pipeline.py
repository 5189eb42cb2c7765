import os
import tempfile

import corpus_pipeline
from tests.conftest import data_root
from tests.llm.helpers import ODD_TEXTS, documents


def test_stages_after_the_first_take_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "1 as id", "'x' as checksum", "'y' as row")
    columns = docs.columns
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    for stage in stages[1:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert docs.columns == columns
        assert docs.count() == len(set(ODD_TEXTS))
    assert stages[-1](spark, docs, "").count() >= len(set(ODD_TEXTS))


def test_copies_that_share_four_fifths_are_one_group(spark):
    # made-up texts: 82 of the 100 different shingles are in both
    words = [f"w{i}" for i in range(95)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:86] + [f"v{i}" for i in range(9)]))]
    docs = documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()] == [1]


def test_run_packs_what_all_stages_keep(spark):
    folder = tempfile.mkdtemp(prefix="shopwise-corpus-")
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.001", "documents.parquet"))
    # made-up additions: a copy under a later id, texts in no language, an unlabelled document
    longest = docs.orderBy("n_chars", ascending=False).first()
    more = [(10**6, longest.text), (10**6 + 1, None), (10**6 + 2, "12345 67"), (10**6 + 3, longest.text.replace(" ", " zu ", 400))]
    extra = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in more], docs.schema)
    docs.unionAll(extra).selectExpr("*", "1 as score", "2 as content", "3 as id", "'z' as lang_pred").write.parquet(f"{folder}/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert not packed & {10**6, 10**6 + 1, 10**6 + 2} and longest.doc_id in packed
    assert len(packed) > 0.7 * docs.count()
