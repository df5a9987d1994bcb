"""Pick one row per key without a window.

``max(struct(order..., rest))`` grouped by key is an ordinary aggregate, so
Spark combines rows on the map side before the shuffle: a key holding a third
of the table costs one partial row per map task, not one giant sort in a single
task as ``row_number().over(partitionBy(key))`` would. Struct comparison is
field by field with NULL lowest, which gives "greatest, NULL lowest"
tie-breaking for free; ``min`` gives the mirror image.

Order terms given as column names are carried once, as both sort key and
value, so the struct that is shuffled holds each column a single time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.mapping import col

OrderTerm = Column | str


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm], greatest: bool,
          count_as: str | None, extra: Sequence[Column]) -> DataFrame:
    ordered_cols = {term: i for i, term in enumerate(order) if isinstance(term, str)}
    rest = [c for c in df.columns if c not in keys and c not in ordered_cols]
    ranked = F.struct(
        *[(col(t) if isinstance(t, str) else t).alias(f"_o{i}") for i, t in enumerate(order)],
        F.struct(*[col(c) for c in rest]).alias("_row") if rest else F.lit(None).alias("_row"),
    )
    agg = (F.max if greatest else F.min)(ranked).alias("_best")
    aggs = [agg, *extra]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*[col(k) for k in keys]).agg(*aggs)

    def value(c: str) -> Column:
        if c in keys:
            return col(c)
        if c in ordered_cols:
            return F.col(f"_best._o{ordered_cols[c]}").alias(c)
        return F.col(f"_best._row.`{c}`").alias(c)

    passthrough = [c for c in picked.columns if c not in ("_best", *keys)]
    return picked.select(*[value(c) for c in df.columns], *[col(c) for c in passthrough])


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm],
                     count_as: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (NULL lowest).

    ``order`` holds column names or expressions. Callers make it total (end
    it with every column) when ties must be broken deterministically.
    ``count_as`` adds the key's row count.
    """
    return _pick(df, keys, order, True, count_as, extra)


def least_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[OrderTerm],
                  count_as: str | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is least (NULL lowest)."""
    return _pick(df, keys, order, False, count_as, extra)
