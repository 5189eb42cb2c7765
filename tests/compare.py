"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
    "DECIMAL(18,2)": "decimal(18,2)",
}


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, Decimal):
        return ("d", str(v.quantize(Decimal("0.01"))) if v == v else "nan")
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("v", v)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    return a == b


def assert_same(spark_df, duck_rel, check_types: bool = True):
    cols = spark_df.columns
    duck_cols = list(duck_rel.columns)
    assert cols == duck_cols, f"columns differ: {cols} vs {duck_cols}"
    if check_types:
        spark_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
        duck_types = [DUCK_TO_SPARK.get(str(t), str(t).lower()) for t in duck_rel.types]
        assert spark_types == duck_types, f"types differ: {spark_types} vs {duck_types}"
    left = [tuple(r) for r in spark_df.collect()]
    right = duck_rel.fetchall()
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"

    def key(row):
        return tuple((x is None, repr(_norm(x))) for x in row)

    left.sort(key=key)
    right.sort(key=key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y, c in zip(a, b, cols):
            assert _close(x, y), f"column {c}: {x!r} != {y!r}\nspark row {a}\nduck  row {b}"
