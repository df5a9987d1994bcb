"""General operators on small hand-made frames: checks find planted violations, ids and runs match
brute force, merges and picks keep whole results."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablesmith.functions import parse_day_first_date
from tablesmith.operators.integrity import (
    assign_serial_ids,
    check_domain,
    check_length,
    check_primary_key,
    check_unique,
    orphan_counts,
)
from tablesmith.operators.keyed import greatest_per_key, least_per_key
from tablesmith.operators.mapping import apply_mapping, preview_rows, rename_columns
from tablesmith.operators.sessions import assign_runs


def test_checks_find_planted_violations(spark):
    df = spark.createDataFrame(
        [(1, "a", "Male"), (1, "b", "Other"), (None, "c", "X"), (2, "c", None), (3, "dddd  ", "Female")],
        "id int, code string, gender string")
    keys = {(r.id, r.rows) for r in check_primary_key(df, ["id"]).collect()}
    assert keys == {(1, 2), (None, 1)}
    assert [(r.code, r.rows) for r in check_unique(df, ["code"]).collect()] == [("c", 2)]
    assert [r.gender for r in check_domain(df, "gender", ["Male", "Female", "Other"]).collect()] == ["X"]
    assert [r.code for r in check_length(df, {"code": 4}).collect()] == []
    assert [r.code for r in check_length(df, {"code": 3}).collect()] == ["dddd  "]
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "pid int")
    assert [(r.value, r.rows) for r in orphan_counts(child, "pid", parent, "id").collect()] == [(9, 2)]


def test_serial_ids_are_consecutive(spark):
    values = [f"v{random.Random(5).random()}{i}" for i in range(5_000)]
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(11)
    got = assign_serial_ids(df, ["v"], "id", partitions=7).collect()
    assert sorted(r.id for r in got) == list(range(1, len(values) + 1))
    assert [r.v for r in sorted(got, key=lambda r: r.id)] == sorted(values)


def test_runs_match_brute_force(spark):
    rng = random.Random(8)
    base = dt.datetime(2025, 1, 1)
    stamps = sorted(base + dt.timedelta(seconds=rng.choice([1, 60, 600, 1799, 1800, 1801, 7200]) * i)
                    for i in range(400))
    stamps += stamps[:20]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    expected, start, prev = {}, None, None
    for s in sorted(set(stamps)):
        if prev is None or (s - prev).total_seconds() > 1800:
            start = s
        expected[s] = start
        prev = s
    got = assign_runs(df, "t", 1800).collect()
    assert len(got) == len(stamps)
    assert all(r.run_start == expected[r.t] for r in got)


def test_pick_one_row_per_key(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, None), ("k", 3, "b"), ("j", None, "z")],
                               "k string, n int, s string")
    best = {r.k: (r.n, r.s, r.rows) for r in greatest_per_key(
        df, ["k"], [F.col("n"), F.col("s")], count_as="rows").collect()}
    assert best == {"k": (3, "b", 3), "j": (None, "z", 1)}
    least = {r.k: (r.n, r.s) for r in least_per_key(df, ["k"], [F.col("n"), F.col("s")]).collect()}
    assert least == {"k": (1, "a"), "j": (None, "z")}
    assert check_primary_key(greatest_per_key(df, ["k"], [F.col("n")]), ["k"]).count() == 0


def t(hour: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, hour)


def test_mapping_helpers(spark):
    df = spark.createDataFrame([(2, "b"), (1, None), (1, "a")], "a int, b string")
    swapped = rename_columns(df, {"a": "b", "b": "a"})
    assert swapped.columns == ["b", "a"]
    assert [tuple(r) for r in preview_rows(df, ["a"], 2).collect()] == [(1, None), (1, "a")]
    assert apply_mapping(df, [("x", F.col("a") + 1)]).count() == 3


@settings(max_examples=15, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1926, 1, 1), max_value=dt.date(2025, 12, 31)),
                min_size=1, max_size=60))
def test_dates_survive_format_then_parse(spark, dates):
    texts = [f"{d.day}/{d.month}/{d.year % 100:02d}" for d in dates]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_day_first_date("t")).collect()] == dates
