"""File exports and imports: bounded JSON files and header CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopwise.schemas import SHOP_TABLES

# Zone-less timestamps keep all six fractional digits in text files.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_records(df: DataFrame, path: str, max_records: int = 100_000) -> None:
    """One JSON record per row (nested structs, lists and maps intact), in
    files of at most ``max_records`` records, written in parallel."""
    (df.write.mode("errorifexists")
     .option("maxRecordsPerFile", max_records)
     .option("timestampNTZFormat", TIMESTAMP_TEXT)
     .json(path))


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON records (JSON Lines, or whole files holding one array when
    ``multiLine`` data is passed) with a declared schema; a value of the wrong
    type fails the read."""
    return (spark.read.schema(schema)
            .option("timestampNTZFormat", TIMESTAMP_TEXT)
            .option("mode", "FAILFAST")
            .json(path))


def read_json_array_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Files each holding one top-level JSON array: one row per element."""
    return (spark.read.schema(schema).option("multiLine", True)
            .option("mode", "FAILFAST").json(path))


def read_json_table(spark: SparkSession, folder: str, name: str, shards: list[int] | None = None) -> DataFrame:
    """A raw table from its JSON array files: ``name.json`` and all shards ``name_*.json``, or only
    the ``shards`` of the given numbers."""
    chosen = ",_*" if shards is None else ",".join(f"_{i}" for i in shards)
    path = f"{folder.rstrip('/')}/{name}{{{chosen}}}.json"
    return read_json_array_files(spark, path, SHOP_TABLES[name])
