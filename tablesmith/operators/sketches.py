"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters in one pass.

Distinct counts use Spark's HyperLogLog++ and quantiles its Greenwald-Khanna
style ``percentile_approx``, both mergeable aggregates with map-side partial
results. Heavy hitters use Misra-Gries summaries: each task keeps at most
``k`` counters however many keys it sees, and the per-task summaries are added
up in an ordinary grouped aggregate. Every estimate undercounts a key by at
most ``rows / (k + 1)``, so keys above a share threshold are never missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.mapping import col


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """``column_name, approx_distinct`` for each column in one scan (NULL is not a value).

    The columns are unpivoted and sketched per column name, so each task holds
    one sketch per column. One global aggregate with a sketch per column would
    carry every sketch in a single very wide buffer, which Spark handles far
    more slowly.
    """
    values = df.select(*[col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], list(columns), "column_name", "value")
    counts = values.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
    present = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return present.join(counts, "column_name", "left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0).cast("bigint")).alias("approx_distinct"))


def approx_quantiles(values: DataFrame, column: str, probabilities: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """``q, value`` for each probability; the rank error is at most ``1 / accuracy`` of the rows.

    Without values each probability has a NULL value.
    """
    qs = list(probabilities)
    est = values.agg(F.percentile_approx(col(column), qs, accuracy).alias("_v"))
    found = F.coalesce("_v", F.array_repeat(F.lit(None).cast(est.schema["_v"].dataType.elementType), len(qs)))
    return est.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), found.alias(column))))


def _misra_gries(k: int, key: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch[key].dropna().value_counts()
            counters = counters.add(seen, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({key: counters.index.astype(str), "_count": counters.values})
    return summarize


def heavy_hitters(df: DataFrame, key: str, min_share: float, total_rows: int,
                  k: int = 5_000) -> DataFrame:
    """Keys holding at least ``min_share`` of ``total_rows``, with estimated counts.

    Every key at or above the threshold is returned, and no key below
    ``min_share - 1 / (k + 1)`` of the rows is. Estimates are within
    ``total_rows / (k + 1)`` below the true count. Memory per task is ``O(k)``.
    """
    summaries = df.select(col(key).cast("string").alias(key)).mapInPandas(
        _misra_gries(k, key), f"`{key}` string, _count long")
    totals = summaries.groupBy(key).agg(F.sum("_count").alias("approx_rows"))
    margin = total_rows / (k + 1)
    threshold = min_share * total_rows - margin
    return totals.where(F.col("approx_rows") >= F.lit(threshold))
