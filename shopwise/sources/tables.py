"""Read the raw shop tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwise.schemas import SHOP_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table as stored under ``data_dir``, read with its declared
    schema.  A value whose stored type does not fit fails the read."""
    return spark.read.schema(SHOP_TABLES[name]).parquet(table_path(data_dir, name))


def read_complete_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """As ``read_table``, but a declared column that the files lack is an error, not nulls."""
    missing = set(SHOP_TABLES[name].names) - set(spark.read.parquet(table_path(data_dir, name)).columns)
    if missing:
        raise ValueError(f"{name} lacks the columns {sorted(missing)}")
    return read_table(spark, data_dir, name)


def list_tables(spark: SparkSession) -> DataFrame:
    """Tables and views visible to SQL in the current session."""
    rows = [(t.name, t.tableType, bool(t.isTemporary)) for t in spark.catalog.listTables()]
    return spark.createDataFrame(rows, "name string, table_type string, is_temporary boolean")
