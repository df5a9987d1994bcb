"""Sources and sinks round trips, and the shape of the physical plans Spark chooses."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tablesmith.operators.profile import Checks, profile_table
from tablesmith.plans import bank, mapping_jobs, profile_jobs
from tablesmith.plans.sources import source
from tablesmith.sinks.reports import read_profile_json, write_profile_json
from tablesmith.sources.files import read_csv_text

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_csv_header_is_checked(spark, scratch):
    path = os.path.join(scratch, "feed")
    # Made-up lines with awkward text: quotes, commas, line breaks and padding.
    rows = [("T1", ' a "quoted", value ', "line\nbreak"), ("T2", None, "")]
    spark.createDataFrame(rows, "TransactionID string, CustomerID string, CustGender string") \
        .write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_csv_text(spark, path, ["TransactionID", "CustomerID", "CustGender"])
    assert sorted(map(tuple, back.collect())) == [("T1", ' a "quoted", value ', "line\nbreak"),
                                                   ("T2", None, None)]
    with pytest.raises(Exception):
        read_csv_text(spark, path, ["TransactionID", "CustomerID", "CustLocation"]).collect()
    with pytest.raises(Exception):
        read_csv_text(spark, os.path.join(scratch, "absent"), ["TransactionID"]).collect()


def test_csv_without_line_breaks_is_split(spark, scratch):
    from tablesmith.sources.files import read_csv_text

    spark.range(20_000).selectExpr("cast(id as string) a", "'x, \"y\" ' b").coalesce(1).write.option("header", True) \
        .option("escape", '"').option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        whole = read_csv_text(spark, f"{scratch}/csv", ["a", "b"])
        split = read_csv_text(spark, f"{scratch}/csv", ["a", "b"], line_breaks_in_fields=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.distinct().count() == 20_000 and whole.exceptAll(split).isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_profile_json_document(spark, odd_dir, scratch):
    feed = source(spark, odd_dir, bank.BANK_FEED)
    profile = profile_table(feed, "bank_feed", profile_jobs.checks_for(bank.FEED_PROFILE))
    path = write_profile_json(profile, scratch, "bank_feed", "2025-04-08")
    write_profile_json(profile, scratch, "bank_feed", "2025-04-08")
    assert os.path.basename(path) == "bank_feed_2025-04-08"
    rows = read_profile_json(spark, path).collect()
    metrics = {(r.column_name, r.metric) for r in rows}
    assert ("CustGender", "unique_value") in metrics
    assert ("landed_at", "percentage_missing_value") not in metrics
    assert ("CustomerDOB", "percentage_valid_date") in metrics
    assert ("CustAccountBalance", "Total Negative Values") in metrics
    genders = [r.value_text for r in rows if r.metric == "unique_value"][0]
    assert genders[-1] is None and genders[:-1] == sorted(genders[:-1])


def test_profile_rejects_unknown_columns(spark, odd_dir):
    with pytest.raises(ValueError):
        profile_table(source(spark, odd_dir, bank.BANK_FEED), "x", Checks(missing=["nope"]))


def test_empty_table_percentages_are_zero(spark):
    empty = spark.createDataFrame([], "a string, b double")
    rows = profile_table(empty, "e", Checks(missing=["a", "b"], valid_date=["a"])).collect()
    assert {r.column_name: r.missing_pct for r in rows} == {"a": 0.0, "b": 0.0}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mapping_is_one_projection(spark, sf_small):
    plan = plan_text(mapping_jobs.map_transactions(spark, sf_small))
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "landed_at" not in plan.split("ReadSchema")[-1].split("]")[0]


def test_profile_reads_the_table_at_most_twice(spark, sf_small):
    feed = source(spark, sf_small, bank.BANK_FEED)
    profile = profile_table(feed, "bank_feed", profile_jobs.checks_for(bank.FEED_PROFILE))
    profile.collect()
    final = plan_text(profile).split("== Initial Plan ==")[0]
    assert 1 <= final.count("FileScan parquet") <= 2


def test_filters_reach_the_scan(spark, sf_small):
    plan = plan_text(profile_jobs.feed_rows_dmy_birth_dates(spark, sf_small))
    read = plan.split("ReadSchema: ")[-1].split("\n")[0]
    assert "CustomerDOB" in read and "CustAccountBalance" not in read
    assert "PushedFilters: [IsNotNull(CustomerDOB)]" in plan


def test_source_schemas_match_file_footers(spark, odd_dir):
    import pyarrow.parquet as pq

    from tablesmith.plans.check_jobs import header_differences

    rows = profile_jobs.source_schemas(spark, odd_dir).collect()
    by_table = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append((r.ordinal, r.column_name, r.data_type))
    for table, cols in by_table.items():
        names = pq.read_schema(os.path.join(odd_dir, f"{table}.parquet")).names
        assert [c for _, c, _ in sorted(cols)] == names
    feed = dict((c, t) for _, c, t in by_table["bank_feed"])
    assert feed["TransactionAmountINR"] == "StringType()" and feed["landed_at"] == "TimestampType()"
    assert dict((c, t) for _, c, t in by_table["campaign_raw"])["loan_data_id"] == "LongType()"
    # A made-up header with one column missing and one unexpected.
    diff = header_differences(spark, ["TransactionID", "CustomerID", "Extra"],
                              ["TransactionID", "CustomerID", "CustomerDOB"])
    assert sorted(map(tuple, diff.collect())) == [("CustomerDOB", "missing"), ("Extra", "extra")]
