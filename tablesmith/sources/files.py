"""File sources: Parquet tables with declared schemas and header-checked CSV feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def source_path(folder: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet sources."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read Parquet table ``name`` from ``folder``.

    With ``schema`` the columns and types are declared rather than discovered, so
    a source that drifts fails at read time instead of deep inside a load, and
    only the columns a plan uses are read from the files.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source_path(folder, name))


def text_schema(columns: Sequence[str]) -> T.StructType:
    """An all-text schema for ``columns``, in order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str],
                  line_breaks_in_fields: bool = True) -> DataFrame:
    """Read CSV files with a header line, every column as text, without inference.

    The header is checked against ``columns`` by name (case-sensitive), so a file
    that lacks a column fails instead of shifting values. Leading and trailing
    spaces, quotes, commas, line breaks and non-ASCII letters are kept; empty
    fields read as NULL. A missing path is an error.

    A file whose fields may hold line breaks is read by one task. If there are none, pass
    ``line_breaks_in_fields=False``: large files are then split over many tasks.
    """
    found = spark.read.option("header", True).csv(path).columns
    missing = [c for c in columns if c not in found]
    if missing:
        raise ValueError(f"the header of {path} lacks the columns {missing}")
    return (
        spark.read.schema(text_schema(columns))
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", line_breaks_in_fields)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
