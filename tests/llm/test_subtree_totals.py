"""Subtree sums by contraction against plain recursion."""

from __future__ import annotations

import random

import pytest

from tablesmith.llm import subtree_totals

SCHEMA = "node long, parent long, size long, other long"


def plain_totals(rows):
    parents = {node: parent for node, parent, *_ in rows}
    totals = {node: [0, 0] for node in parents}
    for node, _, size, other in rows:
        while node in parents:
            totals[node][0] += size
            totals[node][1] += other
            node = parents[node]
    return {node: tuple(both) for node, both in totals.items()}


def random_forest(shape: str) -> list[tuple]:
    rng = random.Random(shape)
    choose = {"chain": lambda i: i - 1, "star": lambda i: 0, "bushy": lambda i: rng.randrange(i), "comb": lambda i: i - 1 if i % 2 == 0 else max(0, i - 2),
              "brooms": lambda i: i - 1 if i % 50 else rng.choice([None, i // 2])}[shape]
    ids = rng.sample(range(-5000, 5000), 400)
    rows = [(ids[0], None, 1, 5)]
    for i in range(1, 400):
        parent = choose(i)
        rows.append((ids[i], None if parent is None else ids[parent], 1, rng.randrange(9)))
    return rows


@pytest.mark.parametrize("shape", ["chain", "star", "bushy", "comb", "brooms"])
def test_totals_equal_plain_sums(spark, shape):
    rows = random_forest(shape)
    found = subtree_totals.subtree_totals(spark.createDataFrame(rows, SCHEMA), ["size", "other"]).collect()
    assert len(found) == len(rows)
    assert {r.node: (r.size, r.other) for r in found} == plain_totals(rows)


def test_empty_single_and_unknown_parent(spark):
    assert subtree_totals.subtree_totals(spark.createDataFrame([], SCHEMA), ["size"]).count() == 0
    rows = [(1, None, 2, 0), (2, 99, 3, 0), (3, 2, 4, 0)]
    found = subtree_totals.subtree_totals(spark.createDataFrame(rows, SCHEMA), ["size"]).collect()
    assert {(r.node, r.size) for r in found} == {(1, 2), (2, 7), (3, 4)}


def test_cycle_is_refused(spark, monkeypatch):
    monkeypatch.setattr(subtree_totals, "MAX_ROUNDS", 8)
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals.subtree_totals(spark.createDataFrame([(1, 2, 1, 1), (2, 1, 1, 1)], SCHEMA), ["size"])
