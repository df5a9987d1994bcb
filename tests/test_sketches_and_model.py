"""Approximate estimates against brute force, and the subscription model's held-out quality."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import functions as F

from tablesmith.operators.model import area_under_roc
from tablesmith.operators.sketches import approx_quantiles, heavy_hitters
from tablesmith.plans import model_jobs, sketch_jobs


def test_distinct_estimates_within_five_percent(spark, odd_dir):
    got = {r.column_name: r.approx_distinct for r in sketch_jobs.approx_distinct_per_column(spark, odd_dir).collect()}
    path = f"{odd_dir}/bank_feed.parquet"
    for column, estimate in got.items():
        exact = duckdb.sql(f"SELECT count(DISTINCT \"{column}\") FROM '{path}'").fetchall()[0][0]
        assert abs(estimate - exact) <= 0.05 * exact


def test_quantiles_within_rank_error(spark):
    values = [float(v) for v in range(1, 20_001)]
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    ordered = sorted(values)
    n = len(ordered)
    for r in approx_quantiles(df, "x", qs).collect():
        lo = ordered[max(0, int((r.q - 0.01) * n))]
        hi = ordered[min(n - 1, int((r.q + 0.01) * n))]
        assert lo <= r.x <= hi


def test_heavy_hitters_with_small_summaries(spark):
    # Made-up keys: one key holds a third of the rows, a few hold 1-3%, the rest are rare.
    rng = random.Random(11)
    keys = ["hot"] * 30_000 + [f"warm{i}" for i in range(5) for _ in range(1_500 + 300 * i)]
    keys += [f"k{rng.randrange(40_000)}" for _ in range(53_500)] + [None] * 500
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "c string").repartition(13)
    total = len(keys)
    k = 1_200
    got = {r.c: r.approx_rows for r in heavy_hitters(df, "c", 0.01, total, k=k).collect()}
    exact = {}
    for key in keys:
        if key is not None:
            exact[key] = exact.get(key, 0) + 1
    must = {key for key, n in exact.items() if n >= 0.01 * total}
    assert must <= set(got)
    assert all(exact[key] >= 0.01 * total - total / (k + 1) for key in got)
    assert all(0 <= exact[key] - got[key] <= total / (k + 1) for key in got)


def test_heavy_customers_on_feed(spark, odd_dir):
    path = f"{odd_dir}/bank_feed.parquet"
    total = duckdb.sql(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
    exact = dict(duckdb.sql(f"SELECT CustomerID, count(*) FROM '{path}' WHERE CustomerID IS NOT NULL "
                            "GROUP BY 1").fetchall())
    got = {r.customer_id: r.approx_rows for r in sketch_jobs.approx_heavy_customers(spark, odd_dir).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[c] >= 0.009 * total and abs(exact[c] - n) <= 0.001 * total for c, n in got.items())


def test_subscription_model_quality(spark, sf_medium):
    scored = model_jobs.train_subscription_model(spark, sf_medium)
    assert scored.columns == ["loan_data_id", "label", "score"]
    assert scored.where((F.col("loan_data_id") % 5) != 0).count() == 0
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert scored.count() >= 500
    assert area_under_roc(scored, "label") >= 0.74


def test_scores_for_each_changed_contact(spark, sf_small):
    scored = model_jobs.score_campaign_updates(spark, sf_small)
    keys = duckdb.sql(f"SELECT count(DISTINCT loan_data_id) FROM '{sf_small}/campaign_updates.parquet'").fetchall()[0][0]
    assert scored.count() == keys
    assert scored.select("loan_data_id").distinct().count() == keys
    assert scored.where(F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
