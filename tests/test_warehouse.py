"""The versioned file warehouse and the audited refresh: publish, cascade, failure, repeatability."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.plans import bank
from tablesmith.session import RunClock
from tablesmith.sinks.warehouse import Buckets, FileWarehouse

PARENT = T.StructType([T.StructField("id", T.IntegerType())])
CHILD = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("parent_id", T.IntegerType())])


def small_warehouse(spark, root):
    return FileWarehouse(spark, root, {"parent": PARENT, "child": CHILD}, {"parent": ["child"]})


def test_publish_and_cascade(spark, scratch):
    wh = small_warehouse(spark, scratch)
    wh.publish({"parent": spark.createDataFrame([(1,), (2,)], PARENT),
                "child": spark.createDataFrame([(10, 1)], CHILD)})
    assert wh.read("child").count() == 1
    wh.publish({"parent": spark.createDataFrame([(1,)], PARENT)})
    assert wh.read("parent").count() == 1
    assert wh.read("child").count() == 0
    assert wh.version() == 2


def test_failed_refresh_keeps_old_version(spark, scratch):
    wh = small_warehouse(spark, scratch)
    wh.publish({"parent": spark.createDataFrame([(1,), (2,)], PARENT)})
    broken = spark.createDataFrame([(1,)], PARENT).select(
        F.when(F.col("id") == 1, F.raise_error(F.lit("write failed on purpose"))).cast("int").alias("id"))
    with pytest.raises(Exception):
        wh.publish({"parent": broken})
    assert wh.version() == 1
    assert sorted(r.id for r in wh.read("parent").collect()) == [1, 2]


def test_never_loaded_table_reads_empty(spark, scratch):
    assert small_warehouse(spark, scratch).read("child").count() == 0


def test_newest_row_of_a_key_counts_before_and_after_merging_parts(spark, scratch):
    wh = FileWarehouse(spark, scratch, {"child": CHILD}, buckets={"child": Buckets("id", 2, most_parts=2)})
    for rows in ([(i, 0) for i in range(10)], [(1, 5), (2, 5)], [(1, 6), (3, None), (20, 6)]):
        changes = spark.createDataFrame(rows, CHILD)
        wh.commit({"child": wh.write_changes("child", changes, F.col("parent_id").isNull())[1]})
    expected = sorted(({i: 0 for i in range(10) if i != 3} | {1: 6, 2: 5, 20: 6}).items())
    assert sorted(map(tuple, wh.read("child").collect())) == expected
    wanted = spark.createDataFrame([(1,), (3,)], PARENT)
    assert [tuple(r) for r in wh.read("child", keys=wanted).collect()] == [(1, 6)]
    assert max(map(len, wh.current()["child"].values())) == 3
    wh.merge_parts()
    assert max(map(len, wh.current()["child"].values())) <= 2
    assert sorted(map(tuple, wh.read("child").collect())) == expected


FIXED = RunClock(dt.datetime(2025, 4, 8, 16, 0, 0))


def test_quarantine_summary_agrees_with_reconciliation(spark, odd_dir):
    from tablesmith.plans.load_jobs import quarantine_summary, reconcile_load_counts

    summary = {(r.table_name, r.reason): r.rows for r in quarantine_summary(spark, odd_dir).collect()}
    recon = {r.table_name: r.quarantined for r in reconcile_load_counts(spark, odd_dir).collect()}
    for table in (bank.CUSTOMERS, bank.TRANSACTIONS):
        assert sum(n for (t, _), n in summary.items() if t == table) == recon[table]
    campaign = sum(n for (t, _), n in summary.items() if t == bank.CAMPAIGN_DEPOSIT)
    assert campaign >= recon[bank.CAMPAIGN_DEPOSIT]
