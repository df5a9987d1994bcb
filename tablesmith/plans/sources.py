"""Readers for the warehouse's source tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith.plans.bank import SOURCE_SCHEMAS
from tablesmith.sources.files import read_table


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``source_dir`` with its declared schema."""
    return read_table(spark, source_dir, name, SOURCE_SCHEMAS[name])
