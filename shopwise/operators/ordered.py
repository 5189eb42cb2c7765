"""Ordered per-key logic that stays balanced when one key is huge.

A plain window ``partitionBy(key).orderBy(t)`` sends all rows of a key to one
task.  When one user or product owns a large share of the rows, that task
dominates the job.  These helpers split each key's timeline into time buckets,
do the ordered work inside ``(key, bucket)`` partitions, and carry the state
across buckets through a small per-bucket summary (one row per key and
bucket).  Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(ts: Column, unit: str = "hour") -> Column:
    """The bucket a timestamp falls in, as a sortable timestamp."""
    return F.date_trunc(unit, ts)


def _bucketed(df: DataFrame, key: str, ts: str, unit: str, distinct: bool) -> DataFrame:
    """Rows that have a key and a time, with their time bucket.  With ``distinct``, exact
    repeated rows are dropped after a shuffle on (key, bucket), which the windows and the
    per-bucket summary that follow reuse, so the rows move once."""
    rows = (df.withColumn(BUCKET, time_bucket(F.col(ts), unit))
            .where(F.col(key).isNotNull() & F.col(BUCKET).isNotNull()))
    return rows.repartition(key, BUCKET).distinct() if distinct else rows


def previous_in_key(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                    ts: str, unit: str = "hour", prefix: str = "previous_",
                    reverse: bool = False, distinct: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value on the row just
    before this one within ``key`` (rows without a key or time are left out), ordered by ``order`` (whose first column is
    the timestamp ``ts``); null on a key's first row.  With ``reverse`` the
    order is descending, which gives the value on the row just after.
    ``distinct`` drops exact repeated rows first."""
    rows = _bucketed(df, key, ts, unit, distinct)
    sort = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    back = [F.col(c).asc() if reverse else F.col(c).desc() for c in order]
    w = Window.partitionBy(key, BUCKET).orderBy(*sort)
    b = rows
    for c in carry:
        b = b.withColumn(prefix + c, F.lag(c).over(w))
    # first and last row of every (key, bucket); both windows share the
    # (key, bucket) partitioning, so finding the last row needs no shuffle
    b = (b.withColumn("_first", F.row_number().over(w) == 1)
         .withColumn("_last", F.row_number().over(Window.partitionBy(key, BUCKET).orderBy(*back)) == 1))
    last_rows = b.where("_last").select(key, BUCKET, *[F.col(c).alias("_c_" + c) for c in carry])
    # the last row of the bucket before, over a small table of one row per (key, bucket)
    wb = Window.partitionBy(key).orderBy(F.col(BUCKET).desc() if reverse else F.col(BUCKET).asc())
    per_bucket = last_rows.select(key, BUCKET, *[F.lag("_c_" + c).over(wb).alias("_b_" + c) for c in carry])
    joined = b.join(per_bucket, [key, BUCKET])
    for c in carry:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_first"), F.col("_b_" + c)).otherwise(F.col(prefix + c)))
    return joined.drop(BUCKET, "_first", "_last", *["_b_" + c for c in carry])


def running_total(df: DataFrame, key: str, order: Sequence[str], value: str, ts: str,
                  out: str, unit: str = "hour", key_attrs: DataFrame | None = None,
                  distinct: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this and all earlier rows of
    ``key`` in ``order`` (first column the timestamp ``ts``).  Nulls in
    ``value`` add nothing.

    ``key_attrs`` (one row per key) is inner-joined to the small per-bucket
    summary rather than to the rows, which attaches key attributes and drops
    rows of unknown keys without a row-level join on a possibly skewed key.
    ``distinct`` drops exact repeated rows first."""
    rows = _bucketed(df, key, ts, unit, distinct)
    w = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    b = rows.withColumn("_inside", F.sum(F.coalesce(F.col(value).cast("long"), F.lit(0))).over(w))
    per_bucket = rows.groupBy(key, BUCKET).agg(
        F.sum(F.coalesce(F.col(value).cast("long"), F.lit(0))).alias("_bucket_total"))
    wb = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        key, BUCKET, F.coalesce(F.sum("_bucket_total").over(wb), F.lit(0)).alias("_offset"))
    if key_attrs is not None:
        per_bucket = per_bucket.join(key_attrs, key)
    return (b.join(per_bucket, [key, BUCKET])
            .withColumn(out, (F.col("_offset") + F.col("_inside")).cast("long"))
            .drop(BUCKET, "_inside", "_offset"))


def numbered(spark: SparkSession, df: DataFrame, order: Sequence[Column | str],
             name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` across the whole DataFrame without
    pulling them into one task.

    Rows are range-partitioned and sorted, tagged with a per-partition
    position, and written to the checkpoint folder so the tags stay stable.
    Only the per-partition row counts (one small row per partition) reach the
    driver, to turn local positions into global numbers.
    """
    from shopwise.session import checkpoint_root
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint())
    counts = sorted((int(r["_part"]), int(r["count"]))
                    for r in tagged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, n_rows in counts:
        offsets.append((part, running))
        running += n_rows
    # one row per partition: a broadcast whose size is bounded by the partition count
    table = spark.createDataFrame(offsets, "_part long, _offset long")
    return tagged.join(F.broadcast(table), "_part").withColumn(
        name, F.col("_offset") + F.col("_local") + 1).drop(
        "_offset", "_mid", "_part", "_local")
