"""Whiten embeddings: turn them into uncorrelated components of unit variance.

Spark sums up the covariance of all distinct vectors. Its eigenvectors are first found in single
precision and then corrected by iterations of matrix products in double precision, after Ogita and Aishima. Where
eigenvalues lie too close together to be told apart by a correction, the small problem within their common
subspace is solved by itself. Only matrices of the vectors' dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.session import run_dir

COMPONENTS = 16
MAX_SWEEPS = 20
_ROWS_AT_ONCE = 4096


@dataclass(frozen=True)
class Whitening:
    """What is known of the ``n`` distinct vectors: exact ``sums`` by dimension, and their components by falling variance."""

    n: int
    sums: list[int | float]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])

    def scaled(self, size: int) -> np.ndarray:
        """The first components, divided by their standard deviation; those without variance are zero."""
        varied = self.variances[:size] > 1e-12 * self.total_variance / max(1, len(self.sums))
        return self.components[:, :size] * np.where(varied, 1 / np.sqrt(np.where(varied, self.variances[:size], 1)), 0)


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix to double precision, falling, from approximate eigenvectors."""
    x = vectors
    for precision in (np.float64, np.longdouble):
        x = _corrected(matrix.astype(precision), x.astype(precision))
    values = np.einsum("ij,ij->j", x, matrix @ x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    signs = np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(x))])
    return np.maximum(values[order], 0).astype(np.float64), (x * signs).astype(np.float64)


def _corrected(matrix: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Correct eigenvectors by sweeps in the matrix's precision, until a sweep changes them by less than doubles can show."""
    norm = lambda m: np.linalg.norm(m.astype(np.float64), 2)
    one, size = np.eye(len(matrix)), norm(matrix)
    for _ in range(MAX_SWEEPS):
        skew, inner = one - x.T @ x, x.T @ matrix @ x
        inner = (inner + inner.T) / 2  # rounding must not turn one vector of a pair more than the other
        values = np.diag(inner) / (1 - np.diag(skew))
        unsure = 2 * (norm(inner - np.diag(values)) + size * norm(skew))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (inner + values * skew) / np.where(apart, gaps, 1), skew / 2)
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        for cluster in np.split(order, np.flatnonzero(-np.diff(values[order]) > unsure) + 1):
            if len(cluster) > 1:
                part = x[:, cluster]
                inside = part.T @ (matrix @ part - values[cluster].mean() * part)
                x[:, cluster] = part @ np.linalg.eigh(inside.astype(np.float64))[1]
        if np.abs(change).max() < 1e-16:
            break
    return x


def usable(vector: Column) -> Column:
    """Whether a vector has entries, and all of them are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def covariance(vectors: DataFrame, n: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance, with divisor ``n``, of all ``n`` rows of the vectors in the first column after ``transform``, which centres them."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = transform(_matrix(batch.column(0).slice(first, _ROWS_AT_ONCE)))
                rows = np.column_stack([rows, np.ones(len(rows))])  # the last column gives the sums
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.record_batch({"i": i, "j": j, "value": total[i, j]})

    cells = vectors.mapInArrow(products, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).toArrow()
    i, j, value = (np.asarray(c) for c in cells.columns)
    size = int(j.max())
    out = np.zeros((size + 1, size + 1))
    out[i, j] = out[j, i] = value / n
    return out[:size, :size] - np.outer(out[:size, size], out[:size, size])


def distinct_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Each distinct usable vector of the usual length once, written to the shared work folder.

    The usual length is the most frequent, or the greatest of these.
    """
    known = vectors.select(F.col(column).alias("vector")).where(usable(F.col("vector")))
    usual = known.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    path = run_dir(vectors.sparkSession, "distinct-vectors")
    known.where(F.size("vector") == (usual.length if usual else 0)).distinct().write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def learn_whitening(distinct: DataFrame) -> Whitening | None:
    """The whitening of ``distinct_vectors``, each counted once, or None if there are none."""
    sums = distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    n, totals = sums[0].n, [row.total for row in sums]
    mean = np.array([total / n for total in totals])
    matrix = covariance(distinct, n, lambda rows: rows - mean)
    variances, components = refine_eigenvectors(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    return Whitening(n, totals, variances, components, float(np.trace(matrix)))


def whiten(vectors: DataFrame, known: Whitening, size: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """``vectors`` with an array ``whitened``: their first ``size`` components, or all if the vectors have fewer.

    Vectors that are NULL, of another length or not finite are left out. Components without variance are zero.
    """
    mean, scaled = known.mean, known.scaled(size)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_matrix(batch.column(place)) - mean) @ scaled
            bounds = np.arange(len(values) + 1, dtype=np.int32) * scaled.shape[1]
            yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(bounds, values.ravel())], [*names, "whitened"])

    rows = vectors.drop("whitened").where(usable(F.col(column)) & (F.size(column) == len(known.sums)))
    names, place = rows.columns, rows.columns.index(column)
    return rows.mapInArrow(project, T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def identity_error(distinct: DataFrame, known: Whitening, size: int = COMPONENTS) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, by its worst entry."""
    mean, scaled = known.mean, known.scaled(size)
    scaled = scaled[:, scaled.any(axis=0)]
    if not scaled.shape[1]:
        return 0.0
    return float(np.abs(covariance(distinct, known.n, lambda rows: (rows - mean) @ scaled) - np.eye(scaled.shape[1])).max())


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All usable rows of the embeddings table with their whitened components."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    known = learn_whitening(distinct_vectors(vectors))
    if known is None:
        return vectors.limit(0).withColumn("whitened", F.array().cast("array<double>"))
    return whiten(vectors, known)
