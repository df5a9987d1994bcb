"""Mixing by targets against a plain computation, and its promises."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tablesmith.llm import source_mix


def plain_targets(sizes: dict) -> dict:
    """Share the total by weight again and again, until no source is above three sizes."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in full}
        open_ -= full
    return target


def test_each_source_meets_its_target(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLOT_ROWS", 50)
    rng = random.Random(8)
    names = ["hot"] * 12 + ["b", "é", "Z", "", None, "tiny"]
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), rng.choice(names), 1) for i in range(1500)]
    rows += [(5000, None, "hot", 1), (5001, "", None, 1), (5002, "alone\tx", "single", 1), (5003, None, "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = {r.doc_id: r for r in source_mix.mix_plan(docs.repartition(7)).collect()}
    size, taken = defaultdict(int), defaultdict(int)
    for doc_id, text, source, _ in rows:
        assert plan[doc_id]["size"] == len((text or "").split())
        assert plan[doc_id].taken <= 3 * plan[doc_id]["size"] and plan[doc_id].taken == plan[doc_id].copies * plan[doc_id]["size"]
        size[source] += plan[doc_id]["size"]
        taken[source] += plan[doc_id].taken
    expected = plain_targets(size)
    for doc_id, _, source, _ in rows:
        assert plan[doc_id].target == pytest.approx(expected[source]) and plan[doc_id].source_size == size[source]
    assert all(abs(taken[s] - expected[s]) <= 61 for s in size)
    assert sum(taken.values()) <= sum(size.values())
    assert {r.doc_id: r for r in source_mix.mix_plan(docs.repartition(3)).collect()} == plan
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: r.copies for i, r in plan.items() if r.copies})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert source_mix.mix_plan(docs).count() == 0 and source_mix.mixed_documents(docs).count() == 0
