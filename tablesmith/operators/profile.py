"""Data profiling in at most two scans of a table.

Scan one is a single aggregate holding the row count and every selected
missing, date-shape and negative count. It is reshaped into one row per column
with ``inline``, so no per-column job runs. Scan two, only when distinct values
are asked for, unpivots the selected columns and takes their distinct values in
one shuffle. The two meet in a join on the column name, which is a handful of
rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions.predicates import (
    has_day_first_shape,
    has_iso_shape,
    is_missing,
    is_negative,
)
from tablesmith.operators.mapping import col

# Columns of a profile: one row per profiled column.
PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("distinct_values", T.ArrayType(T.StringType())),
    T.StructField("missing_pct", T.DoubleType()),
    T.StructField("valid_date_pct", T.DoubleType()),
    T.StructField("negative_count", T.LongType()),
])


@dataclass(frozen=True)
class Checks:
    """Which check runs on which column; every column always gets its type."""

    distinct: Sequence[str] = ()
    missing: Sequence[str] = ()
    valid_date: Sequence[str] = ()
    negative: Sequence[str] = ()
    date_shape: str = "iso"


def type_name(dtype: T.DataType) -> str:
    """A type spelled the way Python prints it, such as ``StringType()``."""
    return repr(dtype)


def percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` in that order, 0.0 when ``total`` is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(part / total * F.lit(100))


def date_shape_test(shape: str):
    if shape == "iso":
        return has_iso_shape
    if shape == "dmy":
        return has_day_first_shape
    raise ValueError(f"unknown date shape {shape!r}; use 'iso' or 'dmy'")


def column_metrics(df: DataFrame, checks: Checks) -> tuple[list[Column], dict]:
    """Aggregate expressions for the count checks, and where each lands."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for group in (checks.distinct, checks.missing, checks.valid_date, checks.negative):
        unknown = [c for c in group if c not in types]
        if unknown:
            raise ValueError(f"columns not in the table: {unknown}")
    shape = date_shape_test(checks.date_shape)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    where: dict[tuple[str, str], str] = {}
    for kind, names, test in (
        ("missing", checks.missing, lambda c: is_missing(col(c), types[c])),
        ("valid_date", checks.valid_date, lambda c: shape(col(c))),
        ("negative", checks.negative, lambda c: is_negative(col(c), types[c])),
    ):
        for i, name in enumerate(names):
            alias = f"_{kind}_{i}"
            aggs.append(F.count_if(test(name)).alias(alias))
            where[(kind, name)] = alias
    return aggs, where


def distinct_lists(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, distinct_values``: sorted by code point, NULL last if present."""
    text = df.select(*[col(c).cast("string").alias(c) for c in columns])
    values = text.unpivot([], list(columns), "column_name", "value").distinct()
    lists = values.groupBy("column_name").agg(
        F.sort_array(F.collect_list("value")).alias("_sorted"),
        F.max(F.col("value").isNull()).alias("_has_null"),
    )
    null_tail = F.array(F.lit(None).cast("string"))
    return lists.select(
        "column_name",
        F.when(F.col("_has_null"), F.concat("_sorted", null_tail))
        .otherwise(F.col("_sorted")).alias("distinct_values"),
    )


def profile_table(df: DataFrame, table_name: str, checks: Checks) -> DataFrame:
    """One row per column of ``df``: type, and each selected metric (NULL when not selected).

    ``missing_pct`` and ``valid_date_pct`` are percentages of all rows;
    ``negative_count`` is a count; ``distinct_values`` lists every value as text.
    """
    aggs, where = column_metrics(df, checks)
    counts = df.agg(*aggs)
    rows = F.col("_rows")

    def metric(kind: str, name: str, as_pct: bool, dtype: str) -> Column:
        alias = where.get((kind, name))
        if alias is None:
            return F.lit(None).cast(dtype)
        return percent(F.col(alias), rows) if as_pct else F.col(alias).cast(dtype)

    per_column = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("ordinal"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            metric("missing", f.name, True, "double").alias("missing_pct"),
            metric("valid_date", f.name, True, "double").alias("valid_date_pct"),
            metric("negative", f.name, False, "bigint").alias("negative_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    report = counts.select(F.inline(F.array(*per_column)))
    if checks.distinct:
        lists = distinct_lists(df, checks.distinct)
        report = report.join(lists, "column_name", "left")
    else:
        report = report.withColumn("distinct_values", F.lit(None).cast("array<string>"))
    return report.select(*[f.name for f in PROFILE_SCHEMA.fields])


def missing_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``table_name, column_name, rows, missing`` for each column, in one scan."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(is_missing(col(c), types[c])).alias(f"_m{i}")
                      for i, c in enumerate(columns)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("_rows").alias("rows"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(columns)
    ])))


def schema_rows(df: DataFrame, table_name: str) -> list[tuple[str, str, int, str]]:
    """``(table_name, column_name, ordinal, data_type)`` from the schema alone; nothing is read."""
    return [(table_name, f.name, i + 1, type_name(f.dataType))
            for i, f in enumerate(df.schema.fields)]
