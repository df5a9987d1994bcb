"""Integrity rules a relational warehouse would enforce, run as Spark jobs.

Every check returns the offending rows (or keys with counts), so an empty
result means the rule holds. Checks group before they join: a foreign-key
check first reduces the child to one row per distinct key value, so a hot key
costs one row in the join instead of a third of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.mapping import col


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL in any part or appear more than once, with their row counts."""
    counts = df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("rows"))
    any_null = None
    for k in keys:
        cond = col(k).isNull()
        any_null = cond if any_null is None else any_null | cond
    return counts.where(any_null | (F.col("rows") > 1))


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL value combinations held by more than one row; NULL may repeat."""
    present = df.dropna(subset=list(columns))
    counts = present.groupBy(*[col(c) for c in columns]).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") > 1)


def distinct_rows(columns: Sequence[str]) -> Column:
    """Distinct whole rows over ``columns`` (NULL equal to NULL), as an aggregate."""
    return F.count_distinct(F.struct(*[col(c) for c in columns]))


def repeated_keys(df: DataFrame, keys: Sequence[str], nullable: str) -> DataFrame:
    """Keys on more than one row, or whose ``nullable`` part is NULL: keys, ``rows`` and ``versions``.

    ``versions`` is the number of distinct whole rows. Only rows of the keys found are compared as a whole.
    """
    counts = df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_rows"))
    found = counts.where(col(nullable).isNull() | (F.col("_rows") > 1)).select(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
    same = reduce(lambda a, b: a & b, [col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    return df.join(found, same, "left_semi").groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("rows"), distinct_rows(df.columns).alias("versions"))


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values absent from the parent key, with the child rows holding each.

    The child is pre-aggregated to one row per value before the anti join, so
    the join's size is the number of distinct values, whatever the skew.
    """
    values = (child.where(col(column).isNotNull())
              .groupBy(col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(col(parent_column).alias("value")).where(F.col("value").isNotNull())
    return values.join(keys.distinct(), "value", "left_anti")


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` is absent from the parent key (NULL never orphans)."""
    keys = parent.select(col(parent_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return child.where(col(column).isNotNull()).join(
        keys, col(column) == F.col("_k"), "left_anti")


def flag_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                 flag: str) -> DataFrame:
    """``child`` plus boolean ``flag``: true when non-NULL ``column`` has no parent row."""
    keys = (parent.select(col(parent_column).alias(f"_{flag}_k"))
            .where(F.col(f"_{flag}_k").isNotNull()).distinct()
            .withColumn(f"_{flag}_hit", F.lit(True)))
    joined = child.join(keys,
                        col(column) == F.col(f"_{flag}_k"), "left")
    return joined.withColumn(flag, col(column).isNotNull() & F.col(f"_{flag}_hit").isNull()) \
        .drop(f"_{flag}_k", f"_{flag}_hit")


def check_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is outside ``allowed``; NULL passes, as in a CHECK constraint."""
    return df.where(~col(column).isin(list(allowed)))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with NULL in any of ``columns``."""
    cond = None
    for c in columns:
        cond = col(c).isNull() if cond is None else cond | col(c).isNull()
    return df.where(cond)


def too_long(c: Column, max_length: int) -> Column:
    """Text longer than ``max_length`` characters once trailing spaces are removed; NULL is fine."""
    return F.coalesce(F.length(F.rtrim(c)) > max_length, F.lit(False))


def check_length(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Rows with any text column over its limit."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | too_long(col(c), n)
    return df.where(cond)


def fill_defaults(df: DataFrame, columns: Sequence[tuple[str, str]],
                  defaults: Mapping[str, Column]) -> DataFrame:
    """Shape rows to a target table: its columns in order, cast to their types.

    Columns present in ``df`` are matched by name; absent ones take their
    default expression, or NULL when they have none.
    """
    present = set(df.columns)
    out = []
    for name, dtype in columns:
        if name in present:
            out.append(col(name).cast(dtype).alias(name))
        elif name in defaults:
            out.append(defaults[name].cast(dtype).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def assign_serial_ids(df: DataFrame, order: Sequence[str], id_column: str = "id",
                      start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` with no gaps, without a global window.

    Rows are range-partitioned and sorted within each partition; a row's number
    is its position inside its partition plus the row count of all earlier
    partitions. Only one row per partition (its count) is gathered, so the
    numbering scales with the data instead of funnelling it through one task.
    """
    keys = [col(c) for c in order]
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranged = df.repartitionByRange(int(n), *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    from pyspark.sql import Window

    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(start)).cast("int").alias(id_column),
        *[col(c) for c in df.columns])


def cascade_delete(child: DataFrame, column: str, deleted_keys: DataFrame,
                   key_column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``child`` into (surviving rows, removed rows) for a delete of ``deleted_keys``.

    A child row is removed when its ``column`` equals a deleted key; NULL never matches.
    """
    keys = deleted_keys.select(col(key_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    small = keys
    cond = col(column) == F.col("_k")
    return child.join(small, cond, "left_anti"), child.join(small, cond, "left_semi")
