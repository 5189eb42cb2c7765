"""Stored tables fed by micro-batches, exactly once, and folded while their streams go on."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopwise.sources.storage import CommitLog

BATCH = "_batch"
#: Size that files of a new base aim at.  One task merges and writes each, so they are not larger.
FILE_BYTES = 32 << 20


class StreamTable:
    """Committed micro-batches, and bases that each stand for all batches up to a number.

    A batch is written to a new folder and then committed; a number already committed is ignored,
    so a restarted stream repeats nothing.  Readers take the newest base and the batches after it.

    ``compact`` may run at any time, also while a stream writes: it folds the batches it finds into
    a new base, and its single commit makes readers switch.  Stopped before that, it leaves only a
    folder that nobody reads.  Folders it replaces stay, since readers may be using them."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int | None = None):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.compact_every = compact_every

    def _tagged(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df

    def _merged(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those that later ones replace, or added up."""
        return rows

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id:012d}"
        if self.log.holds(unit):
            return
        path = self.log.new_unit_path(unit)
        self._tagged(df, batch_id).write.mode("errorifexists").parquet(path)
        self.log.commit(unit, batch_id, path, None)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def start_with(self, df: DataFrame) -> None:
        """Put ``df`` before all batches, unless the table has rows already."""
        if not self.log.entries():
            self._write_base(self._tagged(df, -1), -1)

    def _write_base(self, rows: DataFrame, last: int) -> None:
        unit = f"base-{last:012d}"
        path = self.log.new_unit_path(unit)
        rows.write.mode("errorifexists").parquet(path)
        self.log.commit(unit, last, path, None)

    def _live(self) -> list[dict]:
        entries = self.log.entries()
        bases = [e for e in entries if e["unit"].startswith("base-")]
        return bases[-1:] + [e for e in entries if e["unit"].startswith("batch-") and (not bases or e["seq"] > bases[-1]["seq"])]

    def _rows(self, units: list[dict]) -> DataFrame:
        return self.spark.read.parquet(*(e["path"] for e in units))

    def read(self) -> DataFrame | None:
        """The table's rows; None before the first commit."""
        units = self._live()
        if not units:
            return None
        # a folded base alone was merged when it was written; what a table started with was not
        folded = len(units) == 1 and units[0]["unit"].startswith("base-") and units[0]["seq"] >= 0
        rows = self._rows(units)
        return (rows if folded else self._merged(rows)).drop(BATCH)

    def data_files(self) -> int:
        """How many files a reader has to open."""
        units = self._live()
        return len(self._rows(units).inputFiles()) if units else 0

    def compact(self) -> None:
        """Fold all committed batches into a new base, in no more files than before."""
        units = self._live()  # one look at the log: batches committed from now on come after the base
        if not units or units[-1]["unit"].startswith("base-"):
            return
        rows = self._rows(units)
        size = rows.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0] or 0
        self._write_base(self._merged(rows).coalesce(min(len(rows.inputFiles()), 1 + size // FILE_BYTES)), units[-1]["seq"])


class KeyedDeltaTable(StreamTable):
    """A table upserted by key: a batch holds its changed keys, each with all its rows, and replaces
    what earlier batches say of them."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], compact_every: int | None = None):
        super().__init__(spark, root, compact_every)
        self.keys = list(keys)

    def _tagged(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))

    def _merged(self, rows: DataFrame) -> DataFrame:
        newest = F.max(BATCH).over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where(F.col(BATCH) == F.col("_newest")).drop("_newest")

    def current(self) -> DataFrame | None:
        return self.read()


class AppendOnlyTable(StreamTable):
    """A table that only grows; ``merge`` may leave out rows that others replace, or add rows up,
    whatever their batches.  Merging its own result with further rows must give the same as all at once."""

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame] | None = None,
                 compact_every: int | None = None):
        super().__init__(spark, root, compact_every)
        self.merge = merge

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows) if self.merge else rows
