"""Streaming feed jobs over small landed files, including restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from tablesmith.plans import bank
from tablesmith.plans.quarantine import quarantined_feed_rows
from tablesmith.streaming import feed as streams

T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def line(tid, cust, amount, landed_minutes, date="1/1/25", time_text="93015", dob="1/1/80"):
    return (tid, cust, dob, "M", "Town", "100.0", date, time_text, amount,
            T0 + dt.timedelta(minutes=landed_minutes))


def land(spark, folder, name, rows):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, bank.BANK_FEED_SCHEMA).coalesce(1).write.parquet(path)
    time.sleep(1.1)


def test_first_arrival_survives_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "t"), os.path.join(scratch, "cp")
    # Made-up feed lines: T1 re-sent later with another amount, T2 twice in one file.
    land(spark, landing, "f1", [line("T1", "C1", "10.0", 0), line("T2", "C2", "7.5", 1),
                                line("T2", "C2", "7.0", 1), line(None, "C3", "1.0", 2)])
    land(spark, landing, "f2", [line("T1", "C1", "99.0", 60), line("T3", "C3", "5.0", 61)])
    first = streams.stream_transactions(spark, f"{landing}/*", table, checkpoint)
    got = {r.transaction_id: r.transaction_amount for r in first.collect()}
    assert got == {"T1": 10.0, "T2": 7.0, "T3": 5.0}
    land(spark, landing, "f3", [line("T3", "C3", "6.0", 120), line("T4", "C4", "8.0", 121)])
    again = streams.stream_transactions(spark, f"{landing}/*", table, checkpoint)
    rows = again.collect()
    assert sorted(r.transaction_id for r in rows) == ["T1", "T2", "T3", "T4"]
    assert {r.transaction_id: r.transaction_amount for r in rows}["T3"] == 5.0


def test_a_batch_looks_only_into_its_own_folders(spark, scratch, monkeypatch):
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "t")
    land(spark, landing, "f1", [line(f"T{i}", "C1", "1.0", i) for i in range(60)])
    streams.stream_transactions(spark, f"{landing}/*", table, f"{scratch}/cp", buckets=20)
    looked_at = []
    found = streams.new_transactions
    monkeypatch.setattr(streams, "new_transactions", lambda lines, held: looked_at.append(
        held.select("id_bucket").distinct().count()) or found(lines, held))
    land(spark, landing, "f2", [line("T7", "C1", "2.0", 100), line("T61", "C1", "2.0", 101)])
    rows = streams.stream_transactions(spark, f"{landing}/*", table, f"{scratch}/cp", buckets=20)
    assert rows.count() == 61 and rows.where("transaction_amount = 2.0").count() == 1
    assert 1 <= looked_at[0] <= 2


def test_quarantine_and_counts_restart_without_repeats(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, "f1", [line("T1", "C1", "abc", 0), line("T2", "C2", "5.0", 1)])
    q1 = streams.stream_quarantine(spark, f"{landing}/*", f"{scratch}/q", f"{scratch}/qcp")
    assert [r.reasons for r in q1.collect()] == [["bad_amount"]]
    m1 = streams.stream_missing_counts(spark, f"{landing}/*", f"{scratch}/m", f"{scratch}/mcp")
    assert {r.column_name: r.rows for r in m1.collect()}["TransactionID"] == 2
    land(spark, landing, "f2", [line(None, "C3", "nan", 30, dob="nan")])
    q2 = streams.stream_quarantine(spark, f"{landing}/*", f"{scratch}/q", f"{scratch}/qcp")
    assert sorted(len(r.reasons) for r in q2.collect()) == [1, 2]
    m2 = {r.column_name: (r.rows, r.missing)
          for r in streams.stream_missing_counts(spark, f"{landing}/*", f"{scratch}/m", f"{scratch}/mcp").collect()}
    assert m2["TransactionID"] == (3, 1)
    assert m2["CustomerDOB"] == (3, 1)
    assert m2["TransactionAmountINR"] == (3, 1)


def test_late_lines(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing, "f1", [line("T1", "C1", "1.0", 60 * 24 * 9, date="1/1/25", time_text="0"),
                                line("T2", "C2", "1.0", 60, date="1/1/25"),
                                line("T3", "C3", "1.0", 60 * 24 * 30, date="bad")])
    late = streams.stream_late_arrivals(spark, f"{landing}/*", f"{scratch}/l", f"{scratch}/lcp")
    rows = late.collect()
    assert [r.TransactionID for r in rows] == ["T1"]
    assert abs(rows[0].delay_days - 9.375) < 1e-9
    assert late.where(F.col("transaction_date").isNull()).count() == 0


@pytest.mark.parametrize("rules", [streams.late_lines, quarantined_feed_rows])
def test_rules_run_as_compiled_code(spark, scratch, capsys, rules):
    """The JVM interprets methods of more than 8000 bytes, which takes many times as long."""
    spark.createDataFrame([line("T1", "C1", "1.0", 0)], bank.BANK_FEED_SCHEMA).write.parquet(f"{scratch}/feed")
    rules(spark.read.schema(bank.BANK_FEED_SCHEMA).parquet(f"{scratch}/feed")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
