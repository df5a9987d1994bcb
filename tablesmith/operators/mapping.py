"""Source-to-target mapping as one projection.

A mapping is data: an ordered list of ``(target_name, Column)`` pairs. Applying
it is a single ``select``, so Catalyst prunes unused source columns at the scan
and the whole mapping runs as one generated projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnMapping = Sequence[tuple[str, Column]]


def col(name: str) -> Column:
    """A column reference that is safe for names with spaces or reserved words."""
    return F.col(f"`{name}`")


def apply_mapping(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Project ``df`` onto the mapping's targets, in mapping order; the row count is kept."""
    return df.select(*[expr.alias(name) for name, expr in mapping])


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the listed columns in order; an unknown name is an analysis error."""
    return df.select(*[col(n) for n in names])


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename from a map in one step, so swapped names cannot collide; unknown sources are ignored."""
    return df.select(*[col(c).alias(renames.get(c, c)) for c in df.columns])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place or append computed ones."""
    return df.withColumns(dict(exprs))


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a repeatable order (ascending, NULLs first).

    Spark plans this as a per-partition top-n followed by one small merge, so it
    never sorts the whole table.
    """
    keys = list(order) + [c for c in df.columns if c not in order]
    return df.orderBy(*[col(c).asc_nulls_first() for c in keys]).limit(n)
