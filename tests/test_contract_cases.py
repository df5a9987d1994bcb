"""Small hand-worked cases of rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablesmith.functions.parse import parse_day_first_date
from tablesmith.operators.profile import Checks, profile_table
from tablesmith.operators.sketches import approx_quantiles
from tablesmith.plans.check_jobs import header_differences
from tablesmith.plans import bank
from tablesmith.sources.files import read_csv_text


def test_date_with_a_line_break_is_another_shape(spark):
    rows = spark.createDataFrame([("1/1/94\n",), ("1/1/94",)], "t string").select(parse_day_first_date("t")).collect()
    assert [r[0] for r in rows] == [None, dt.date(1994, 1, 1)]


def test_quantiles_of_no_rows_are_null(spark):
    found = approx_quantiles(spark.createDataFrame([], "x double"), "x", [0.5, 0.9]).collect()
    assert [tuple(r) for r in found] == [(0.5, None), (0.9, None)]


def test_header_names_not_expected_are_extra(spark):
    found = header_differences(spark, ["b", "landed_at"], ["a", "b"]).collect()
    assert {tuple(r) for r in found} == {("a", "missing"), ("landed_at", "extra")}


def test_every_distinct_value_is_listed(spark):
    table = spark.range(100_001).select(F.col("id").cast("string").alias("v"))
    row = profile_table(table, "t", Checks(distinct=["v"])).first()
    assert len(row.distinct_values) == 100_001


def test_csv_header_of_another_case_is_an_error(spark, scratch):
    spark.createDataFrame([("1",)], "id string").write.option("header", True).csv(f"{scratch}/feed")
    assert read_csv_text(spark, f"{scratch}/feed", ["id"]).count() == 1
    with pytest.raises(ValueError):
        read_csv_text(spark, f"{scratch}/feed", ["ID"])


def test_a_lost_table_is_an_error(spark, scratch):
    from pyspark.sql import types as T

    from tablesmith.sinks.warehouse import FileWarehouse

    schema = T.StructType([T.StructField("id", T.LongType())])
    warehouse = FileWarehouse(spark, f"{scratch}/w", {"t": schema}, {})
    assert warehouse.read("t").count() == 0
    warehouse.commit({"t": f"{scratch}/w/t/lost"})
    with pytest.raises(AnalysisException):
        warehouse.read("t").count()


def test_only_an_over_long_location_sets_a_customer_aside(spark):
    from tablesmith.plans.loads import build_customers

    def line(customer, location):
        return (f"T-{customer[:5]}", customer, "1/1/90", "M", location, "5", "1/7/24", "1", "9", None)

    feed = spark.createDataFrame([line("a" * 60, "Pune"), line("b", "x" * 256), line("c", "x" * 255 + "   ")], bank.BANK_FEED_SCHEMA)
    assert {r.customer_id for r in build_customers(feed).loaded.collect()} == {"a" * 60, "c"}
