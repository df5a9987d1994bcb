"""Customer reports and tables kept current from changes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sql_check import normalize
from tablesmith.plans import bank, customer_jobs
from tablesmith.plans.loads import build_customers, build_transactions
from tablesmith.plans.sources import source


def test_balance_goes_on_over_days(spark):
    def at(day, hour):
        return dt.datetime(2025, 1, day, hour)

    lines = [("a", at(1, 1), "1", 5.0), ("a", at(1, 2), "2", 7.0), ("a", at(2, 1), "3", 7.0), ("a", at(4, 1), "4", 7.0),
             ("a", at(4, 2), None, 5.0), ("a", at(4, 2), "5", 6.0), ("b", at(1, 1), "6", 1.0)]
    table = spark.createDataFrame(lines, "customer_id string, landed_at timestamp, line_id string, balance double")
    found = sorted(tuple(r) for r in customer_jobs.balance_history(table).collect())
    assert found == [("a", 1, 5.0, None, at(1, 1), at(1, 2), 1), ("a", 2, 7.0, 2.0, at(1, 2), at(4, 2), 3),
                     ("a", 3, 5.0, -2.0, at(4, 2), at(4, 2), 1), ("a", 4, 6.0, 1.0, at(4, 2), None, 1),
                     ("b", 1, 1.0, None, at(1, 1), None, 1)]


def test_segments_are_compact(spark, sf_medium):
    table = customer_jobs.segment_customers(spark, sf_medium).toPandas()
    points = table[["recency_days"]].astype(float)
    points["often"] = np.log1p(table.transactions)
    points["much"] = np.log1p(table.total_amount.clip(lower=0))
    points = (points - points.mean()) / points.std()
    means = points.groupby(table.segment).mean()
    distance = {s: ((points - means.loc[s]) ** 2).sum(axis=1) for s in means.index}
    own = sum(distance[s].where(table.segment == s, 0) for s in means.index)
    nearest = sum((own <= distance[s] + 1e-9).astype(int) for s in means.index) == len(means)
    assert set(means.index) == set(range(5))
    assert nearest.mean() >= 0.97
    assert own.sum() <= 0.36 * (points ** 2).sum().sum()


def test_segments_of_no_customers(spark):
    assert customer_jobs.segments(spark.createDataFrame([], "x double"), ["x"]).columns == ["x", "segment"]


def full_load(feed):
    customers = build_customers(feed).loaded
    return {bank.CUSTOMERS: customers, bank.TRANSACTIONS: build_transactions(feed, customers).loaded}


def held_rows(tables, name):
    return normalize(tables.warehouse.read(name).drop("created_at", "updated_at").collect())
