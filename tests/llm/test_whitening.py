"""Whitening against direct computation in higher precision."""

from __future__ import annotations

import numpy as np
import pytest

from tablesmith.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string"


def spectrum(kind: str) -> np.ndarray:
    return {"spread": np.geomspace(1, 1e-6, 40), "equal": np.repeat([3.0, 1.0, 0.25, 0.0], 10),
            "clustered": np.repeat([5.0, 2.0], 20) + np.arange(40) * 1e-9}[kind]


@pytest.mark.parametrize("kind", ["spread", "equal", "clustered"])
def test_refined_eigenvectors_are_exact_to_double_precision(kind):
    turned = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    matrix = (turned * spectrum(kind)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    start = np.linalg.eigh(matrix.astype(np.float32))[1]
    values, vectors = whitening.refine_eigenvectors(matrix, start)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * max(1, values[0])
    assert np.abs(values - np.sort(spectrum(kind))[::-1]).max() < 1e-13
    assert np.abs(start.T @ start - np.eye(40)).max() > 1e-8


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    rows = np.unique(np.floor(rng.normal(size=(500, 20)) @ rng.normal(size=(20, 20)) * 9), axis=0) + 1_000_000
    table = [(i, row.tolist(), "clash") for i, row in enumerate(rows)] + [(7, rows[0].tolist(), "")] * 300  # a repeated vector counts once
    table += [(1000, None, ""), (1001, [], ""), (1002, [1.0, None], ""), (1003, [float("nan")] * 20, ""), (1004, [float("inf")] * 20, ""), (1005, [1.0], "")]
    vectors = spark.createDataFrame(table, SCHEMA).repartition(4)
    distinct = whitening.distinct_vectors(vectors)
    known = whitening.learn_whitening(distinct)
    assert known.n == len(rows) and known.sums == rows.sum(axis=0).tolist()
    found = whitening.whiten(vectors, known, 8).collect()
    assert len(found) == len(rows) + 300
    values = np.array([r.whitened for r in sorted({r.vec_id: r for r in found if r.vec_id != 7}.values(), key=lambda r: r.vec_id)])
    centred = (rows - rows.mean(axis=0)).astype(np.float64)
    exact, vectors_of = np.linalg.eigh(centred.T @ centred / len(rows))
    expected = centred @ vectors_of[:, ::-1][:, :8] / np.sqrt(exact[::-1][:8])
    expected = np.delete(expected, 7, axis=0)
    assert np.abs(np.abs(values) - np.abs(expected)).max() < 1e-9
    assert whitening.identity_error(distinct, known, 8) < 1e-12


def test_few_or_constant_vectors(spark):
    empty = whitening.distinct_vectors(spark.createDataFrame([(1, None, "")], SCHEMA))
    assert whitening.learn_whitening(empty) is None
    vectors = spark.createDataFrame([(1, [1.0, 5.0], ""), (2, [3.0, 5.0], ""), (2, [3.0, 5.0], "")], SCHEMA)
    distinct = whitening.distinct_vectors(vectors)
    known = whitening.learn_whitening(distinct)
    assert sorted(r.whitened for r in whitening.whiten(vectors, known).collect()) == [[-1.0, 0.0], [1.0, 0.0], [1.0, 0.0]]
    assert whitening.identity_error(distinct, known) == 0
    one = whitening.learn_whitening(whitening.distinct_vectors(vectors.limit(1)))
    assert one.n == 1 and [r.whitened for r in whitening.whiten(vectors.limit(1), one).collect()] == [[0.0, 0.0]]


def test_stored_table(spark, odd_dir):
    stored = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, odd_dir)
    assert found.columns == [*stored.columns, "whitened"] and found.count() == stored.where(whitening.usable(stored.embedding)).count()
