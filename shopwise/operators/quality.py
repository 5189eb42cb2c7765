"""Loading checks: exact-copy removal, null counts, duplicate keys and
record validation with quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from shopwise.functions.dates import whole_seconds_between

TOLERANCE = 0.005


def _comparable(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace map columns by their entries sorted by key, so rows can be
    compared (maps have no equality); returns the map column names."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, MapType)]
    for c in maps:
        df = df.withColumn(c, F.array_sort(F.map_entries(c)))
    return df, maps


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """Rows equal in every column, nested values included, count once; rows
    differing anywhere all stay."""
    cmp, maps = _comparable(df)
    out = cmp.distinct()
    for c in maps:
        out = out.withColumn(c, F.map_from_entries(c))
    return out.select(*df.columns)


def row_hash(df: DataFrame) -> Column:
    """Equal for rows equal in every column, and rarely so for others."""
    return F.xxhash64(*(F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, MapType) else F.col(f.name)
                        for f in df.schema.fields))


def _one_leaf(field: StructField) -> Column:
    """A column that is null where ``field`` is.  Of a list of records it is one of their fields, so
    that a scan need not read the others."""
    if isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
        return F.col(field.name)[field.dataType.elementType.names[0]]
    return F.col(field.name)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls in each top-level column and the row count, in one pass.  Empty
    lists, maps and strings, all-null structs and NaN are not null."""
    aggs = [F.count("*").alias("_rows")] + [
        F.count_if(_one_leaf(f).isNull()).cast("long").alias(f"_n{i}") for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(df.columns)])
    return one.select(F.lit(table_name).alias("table_name"), F.inline(cells),
                      F.col("_rows").alias("row_count"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """(key_value, n): key values held by two or more rows, and by how many."""
    return (df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count("*").alias("n"))
            .where(F.col("n") > 1))


def duplicate_keys(df: DataFrame, table_name: str, key: str, repeated: DataFrame | None = None) -> DataFrame:
    """Key values held by two or more rows, with how many rows and how many
    different rows carry each.  Only repeated keys are compared row by row.  ``repeated`` may be
    their stored list (``repeated_keys``): if short, it is sent to the rows, which then need not move."""
    repeated = repeated_keys(df, key) if repeated is None else repeated
    cmp, _ = _comparable(df.withColumn("key_value", F.col(key).cast("string")))
    distinct_rows = (cmp.join(repeated.select("key_value"), "key_value", "left_semi")
                     .distinct().groupBy("key_value").agg(F.count("*").alias("distinct_rows")))
    return repeated.join(distinct_rows, "key_value").select(
        F.lit(table_name).alias("table_name"), "key_value", "n", "distinct_rows")


def leaf_fields(schema: StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Every leaf of a nested schema as (path, type name): struct fields joined
    by dots, list elements as ``[]``, map keys and values as ``{key}`` and
    ``{value}``."""
    out: list[tuple[str, str]] = []

    def walk(dt, path):
        if isinstance(dt, StructType):
            for f in dt.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name)
        elif isinstance(dt, ArrayType):
            walk(dt.elementType, path + "[]")
        elif isinstance(dt, MapType):
            walk(dt.keyType, path + "{key}")
            walk(dt.valueType, path + "{value}")
        else:
            out.append((path, dt.simpleString()))

    walk(schema, prefix)
    return out


def known_ids(products: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every id that an order may name, as (problem, id): the problem is what a missing one is called."""
    parts = [ids.select(F.lit(problem).alias("problem"), F.col(key).alias("id")) for ids, key, problem in (
        (products, "product_id", "unknown_product"), (users, "user_id", "unknown_user"),
        (sessions, "session_id", "unknown_session"))]
    return reduce(DataFrame.unionByName, parts).where(F.col("id").isNotNull())


def _with_unknown(records: DataFrame, key: str, named: Column, known: DataFrame) -> DataFrame:
    """Add to ``problems`` those of the ids in ``named``, a list of (problem, id), that are not
    ``known``.  Distinct ids are looked up, so a hot one is a single row there."""
    refs = records.select(key, F.inline(named)).where(F.col("id").isNotNull())
    unknown = refs.select("problem", "id").distinct().join(known, ["problem", "id"], "left_anti")
    found = refs.join(unknown, ["problem", "id"]).groupBy(key).agg(F.collect_set("problem").alias("_unknown"))
    return (records.join(found, key, "left")
            .withColumn("problems", F.array_sort(F.concat("problems", F.coalesce("_unknown", F.array()))))
            .drop("_unknown"))


def _named(problem: str, key: Column) -> Column:
    return F.struct(F.lit(problem).alias("problem"), key.alias("id"))


def check_purchases(orders: DataFrame, known: DataFrame) -> DataFrame:
    """``orders`` with their ``problems``, a sorted list of: empty_items, line_mismatch,
    subtotal_mismatch, total_mismatch, unknown_product, unknown_user, unknown_session
    (``known``: see ``known_ids``)."""
    items = F.coalesce(F.col("items"), F.array())
    line_sum = F.aggregate(items, F.lit(0.0), lambda a, x: a + F.coalesce(x["subtotal"], F.lit(0.0)))
    checked = orders.withColumn("problems", F.array_compact(F.array(
        F.when(F.size(items) == 0, F.lit("empty_items")),
        F.when(F.coalesce(F.exists(items, lambda x: F.abs(
            x["subtotal"] - x["quantity"] * x["unit_price"]) > TOLERANCE), F.lit(False)),
            F.lit("line_mismatch")),
        F.when(F.abs(F.col("subtotal") - line_sum) > TOLERANCE, F.lit("subtotal_mismatch")),
        F.when(F.abs(F.col("total") - (F.col("subtotal") - F.col("discount"))) > TOLERANCE,
               F.lit("total_mismatch")))))
    named = F.concat(F.transform(items, lambda x: _named("unknown_product", x["product_id"])),
                     F.array(_named("unknown_user", F.col("user_id")), _named("unknown_session", F.col("session_id"))))
    return _with_unknown(checked, "transaction_id", named, known)


def check_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """``sessions`` with their ``problems``, a sorted list of: duration_mismatch,
    pages_mismatch, viewed_mismatch, status_mismatch, unknown_user."""
    pv = F.coalesce(F.col("page_views"), F.array())
    types = F.transform(pv, lambda p: p["page_type"])
    detail_products = F.transform(
        F.filter(pv, lambda p: (p["page_type"] == "product_detail") & p["product_id"].isNotNull()),
        lambda p: p["product_id"])

    def as_set(a):
        return F.array_sort(F.array_distinct(F.coalesce(a, F.array().cast("array<string>"))))

    cart_n = F.coalesce(F.size("cart_contents"), F.lit(0))
    status = F.col("conversion_status")
    checkout = F.exists(types, lambda t: t.isin("checkout", "confirmation"))
    status_bad = (((status.isin("converted", "abandoned")) & (cart_n == 0))
                  | ((status == "browsed") & (cart_n > 0))
                  | ((status == "converted") & ~checkout))
    page_secs = F.aggregate(pv, F.lit(0).cast("long"),
                            lambda a, p: a + F.coalesce(p["view_duration"].cast("long"), F.lit(0)))
    checked = sessions.withColumn("problems", F.array_compact(F.array(
        F.when(F.col("duration_seconds") != whole_seconds_between(F.col("start_time"), F.col("end_time")),
               F.lit("duration_mismatch")),
        F.when(page_secs != F.col("duration_seconds"), F.lit("pages_mismatch")),
        F.when(as_set(F.col("viewed_products")) != as_set(detail_products), F.lit("viewed_mismatch")),
        F.when(F.coalesce(status_bad, F.lit(False)), F.lit("status_mismatch")))))
    known = users.select(F.lit("unknown_user").alias("problem"), F.col("user_id").alias("id"))
    return _with_unknown(checked, "session_id", F.array(_named("unknown_user", F.col("user_id"))), known)


def problem_rows(checked: DataFrame, key: str) -> DataFrame:
    """One row per record key and problem."""
    return checked.select(key, F.explode("problems").alias("problem")).distinct()
