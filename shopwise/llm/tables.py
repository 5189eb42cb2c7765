"""Shared intermediate tables and size-bounded reading of text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopwise.session import new_output_dir

SLICE_BYTES = 1 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh folder on shared storage and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation.  Shuffle files
    of the write have no further use and are deleted with its end."""
    path, before = new_output_dir(spark, f"llm/{name}"), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(frame.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``.

    Yields (rows, bytes, offsets): the UTF-8 bytes of the slice's texts laid end to end and
    each text's bounds in them.  A null text counts as empty; a longer text is a slice alone."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            yield (batch.slice(start, stop - start), data[bounds[start]:bounds[stop]],
                   bounds[start:stop + 1] - bounds[start])
            start = stop
    pa.default_memory_pool().release_unused()  # the worker waits for its next task without it
