"""Small document tables for the tests; every text in them is made up here."""

import os

from tests.conftest import data_root

TOKENIZERS = os.environ["TOKENIZER_DIR"]

#: Odd texts: null, empty, only spaces, repeated rows and ids, unusual characters, a very long word.
ODD_TEXTS = [
    (1, None), (2, ""), (3, "  \n\t "), (4, "plain words"), (4, "plain words"), (4, "other words under the same id"),
    (None, "no id here"), (5, "don't  stop   'll we\r\n\n  go on now \x1c x"), (6, "x" * 30_000),
    (7, "<|endoftext|> \U0001f600́ 你好, café 1²½ ிக"), (8, "ab " * 9_000), (9, "a" * 40 + " " * 500 + "b"),
]


def documents(spark, rows, more=""):
    """(doc_id, text) rows with columns whose names clash with those of results."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.selectExpr("*", "'en' as lang", "'host' as source", "length(text) as n_chars", "7 as length",
                            "8 as component_id", "9 as score", "'x' as key", "'y' as content", "1 as words")


def table_rows(data_dir, name, columns):
    import pyarrow.dataset as ds
    return list(zip(*ds.dataset(f"{data_dir}/{name}.parquet").to_table(columns).to_pydict().values()))


def test_dirs():
    return [os.path.join(data_root(), d) for d in ("sf0.01", "odd")]


test_dirs.__test__ = False
