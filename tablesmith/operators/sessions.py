"""Gap-based runs (sessions) over a timestamp column, without one global sort.

A row starts a new run when it is more than ``gap`` after the row before it.
Ordering the whole table in one window would put every row in one task, so
the work is split by buckets of width ``gap``:

1. distinct timestamps are grouped by bucket; inside a bucket a window gives
   each timestamp its predecessor;
2. a timestamp that is first in its bucket takes the latest timestamp of the
   previous bucket as predecessor (an empty previous bucket means the gap is
   already wider than ``gap``);
3. each bucket's latest run start is carried forward over later buckets with
   a running maximum over the per-bucket summary, one row per non-empty
   bucket, bounded by the time span divided by ``gap``.

Every row then gets ``run_start``: the latest run start at or before it. The
per-bucket joins are left to adaptive execution, which broadcasts the bucket
summaries when their measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def assign_runs(df: DataFrame, ts: str, gap_seconds: int, out: str = "run_start") -> DataFrame:
    """``df`` plus ``out``: the start of the gap-based run each row belongs to.

    Rows with a NULL timestamp get a NULL run start.
    """
    gap = gap_seconds * 1_000_000
    stamps = df.select(F.col(ts).alias("_t")).where(F.col("_t").isNotNull()).distinct() \
        .withColumn("_b", F.floor(F.unix_micros("_t") / F.lit(gap)))
    in_bucket = Window.partitionBy("_b").orderBy("_t")
    stamps = stamps.withColumn("_prev", F.lag("_t").over(in_bucket))
    last_of_bucket = stamps.groupBy("_b").agg(F.max("_t").alias("_prev_bucket_last")) \
        .withColumn("_b", F.col("_b") + 1)
    stamps = stamps.join(last_of_bucket, "_b", "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    starts = stamps.withColumn(
        "_is_start", prev.isNull() | ((F.unix_micros("_t") - F.unix_micros(prev)) > gap))
    starts = starts.withColumn(
        "_start_in_bucket",
        F.max(F.when(F.col("_is_start"), F.col("_t"))).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = starts.groupBy("_b").agg(F.max(F.when(F.col("_is_start"), F.col("_t"))).alias("_last_start"))
    carried = summary.select(
        "_b", F.max("_last_start").over(
            Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    starts = starts.join(carried, "_b", "left")
    runs = starts.select(F.col("_t"), F.coalesce(F.col("_start_in_bucket"), F.col("_carried")).alias(out))
    return df.join(runs, F.col(ts) == F.col("_t"), "left").drop("_t")
