"""Stored tables that grow by committed units (shards, batches, steps).

Each unit is written to its own new folder and then recorded in a commit log,
itself a Parquet table with one small file per commit.  A unit that was being
written when a job stopped is simply not in the log: it is never read and
nothing has to be deleted or overwritten, so a restart redoes only the
uncommitted units.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

LOG_SCHEMA = StructType([
    StructField("unit", StringType(), False),
    StructField("seq", LongType(), False),
    StructField("path", StringType(), True),
    StructField("rows", LongType(), True),
    StructField("committed_at", TimestampNTZType(), True),
])


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) \
                or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class CommitLog:
    """Log of committed units under ``root/_commits``; unit data goes to fresh
    folders under ``root/units``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def new_unit_path(self, unit: str) -> str:
        return f"{self.root}/units/{unit}/attempt-{uuid.uuid4().hex[:12]}"

    def entries(self) -> list[dict]:
        """Committed units in commit order (the log is a handful of rows per
        unit, one per commit, so it is read on the driver)."""
        df = read_if_exists(self.spark, self.log_path, LOG_SCHEMA)
        if df is None:
            return []
        rows = [r.asDict() for r in df.collect()]
        rows.sort(key=lambda r: (r["seq"], r["committed_at"] or dt.datetime.min))
        latest: dict[str, dict] = {}
        for r in rows:
            latest[r["unit"]] = r
        return sorted(latest.values(), key=lambda r: r["seq"])

    def committed(self) -> set[str]:
        return {r["unit"] for r in self.entries()}

    def holds(self, unit: str) -> bool:
        """Whether ``unit`` is committed."""
        log = read_if_exists(self.spark, self.log_path, LOG_SCHEMA)
        return log is not None and not log.where(log["unit"] == unit).isEmpty()

    def commit(self, unit: str, seq: int, path: str | None, rows: int | None) -> None:
        row = [(unit, int(seq), path, None if rows is None else int(rows),
                dt.datetime.now().replace(microsecond=0))]
        (self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.log_path))

    def paths(self) -> list[str]:
        return [r["path"] for r in self.entries() if r["path"]]
