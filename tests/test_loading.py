"""Loading drops exact copies, and moves only rows that may be some."""

import pytest

from shopwise.plans import quality

ROWS = [("a", 1.0, {"x": 1, "y": 2}), ("a", 1.0, {"y": 2, "x": 1}), ("a", 2.0, {}), (None, -0.0, None), (None, 0.0, None),
        ("b", float("nan"), None), ("b", float("nan"), None), (None, None, None), ("c", None, {"x": 1})]


@pytest.mark.parametrize("most", [0, 10])
def test_only_rows_with_a_repeated_hash_are_shuffled(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(quality, "MOST_HASHES", most)
    df = spark.createDataFrame(ROWS, "k string, v double, m map<string, int>")
    compared, drop = [], quality.ops.drop_exact_copies
    monkeypatch.setattr(quality.ops, "drop_exact_copies", lambda rows: compared.append(rows.count()) or drop(rows))
    found = quality.without_copies(df, f"{tmp_path}/hashes")
    assert sorted(map(repr, found.selectExpr("k", "v + 0.0", "array_sort(map_entries(m))").collect())) == sorted(
        map(repr, drop(df).selectExpr("k", "v + 0.0", "array_sort(map_entries(m))").collect()))
    assert found.count() == 6 and compared == [6 if most else len(ROWS)]
