"""Whitening of embedding vectors by shifted Cholesky QR over distributed Gram passes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.tables import TransientFolder
from carestar.session import checkpoint_dir

#: Each number is kept to 1/64 as a whole number around one million, so equal vectors are found exactly.
STEPS, ORIGIN = 64, 1_000_000
#: Passes follow each other until all directions are orthonormal to this error; two or three do.
ORTHOGONAL, MAX_PASSES = 1e-12, 10
#: Share of a direction's length that is left after the shifted pass, below which the vectors don't vary in it.
EMPTY = 1e-12
SUMMED_EXACTLY = 2**63


@dataclass
class Whitening:
    """What whitening needs to know of the fitted vectors; its size depends on their dimensions alone."""

    n: int
    sums: np.ndarray
    #: One unit eigenvector of the covariance per column, by falling eigenvalue.
    directions: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    #: Largest entry of the whitened covariance minus the identity, measured over the fitted vectors.
    identity_error: float


def grid_points(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(``id``, ``x``): the vectors on the grid, without those that are NULL, empty or hold a NULL, NaN or infinity."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    on_grid = F.transform(vector, lambda c: (F.floor(c.cast("double") * STEPS) + ORIGIN).cast("long"))
    return df.where(finite & (F.size(vector) > 0)).select(F.col(id_col).alias("id"), on_grid.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    x = batch.column("x")
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)


def _totals(points: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, 0
        for batch in batches:
            n, sums = n + batch.num_rows, sums + _matrix(batch).sum(0)
        if n:
            columns = [np.arange(len(sums)), sums, np.full(len(sums), n)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "value", "n"])

    parts = points.mapInArrow(add, "cell long, value long, n long")
    rows = sorted(parts.groupBy("cell").agg(F.sum("value"), F.sum("n")).collect())
    return (rows[0][2] if rows else 0), np.array([r[1] for r in rows], np.int64)


def _gram(points: DataFrame, n: int, sums: np.ndarray, shifted: np.ndarray, basis: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Gram matrix of the centred vectors, solved by ``shifted``, turned to ``basis`` and solved by ``factor``.

    Each task sends the sums of its own vectors; the driver gets one number per pair of dimensions.
    """
    size = len(factor)
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = np.linalg.solve(shifted.T, ((n * _matrix(batch) - sums) / n).T)
            rows = np.linalg.solve(factor.T, basis.T @ rows)
            total += rows @ rows.T
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    gram = np.zeros((size, size))
    for cell, value in points.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        gram[upper[0][cell], upper[1][cell]] = gram[upper[1][cell], upper[0][cell]] = value
    return gram


def fit(points: DataFrame) -> Whitening | None:
    """Eigenvectors of the covariance of the distinct vectors in column ``x``; None where they don't vary.

    The first pass takes the Cholesky factor of the centred rows' shifted Gram matrix; the shift
    keeps it defined when dimensions depend on each other. Solving the rows by that factor lifts
    every direction in which they vary, so the empty ones show in the second pass and are left
    out. Further passes factor what is left until it is orthonormal. The composed factor holds
    the singular values of all rows, far more exactly than their covariance does.
    """
    spark = points.sparkSession
    lengths = points.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have between {lengths[0]} and {lengths[1]} dimensions; they must all have as many")
    if lengths[0] is None:
        return None
    with TransientFolder(spark, checkpoint_dir(spark)) as folder:
        points.select("x").distinct().write.parquet(folder.path("fitted"))
        fitted = spark.read.parquet(folder.path("fitted"))
        n, sums = _totals(fitted)
        size, rounding = len(sums), np.finfo(float).eps
        whole = np.eye(size)
        gram = _gram(fitted, n, sums, whole, whole, whole)
        if not gram.any():
            return None
        shift = 11 * (n * size + size * (size + 1)) * rounding / 2 * np.linalg.norm(gram, 2)
        shifted = np.linalg.cholesky(gram + shift * whole).T
        scales, turn = np.linalg.eigh(_gram(fitted, n, sums, shifted, whole, whole))
        basis, gram = turn[:, scales > EMPTY], np.diag(scales[scales > EMPTY])
        factor = np.eye(len(gram))
        for _ in range(MAX_PASSES):
            if np.abs(gram - np.eye(len(gram))).max() < ORTHOGONAL:
                break
            factor = np.linalg.cholesky(gram).T @ factor
            gram = _gram(fitted, n, sums, shifted, basis, factor)
    composed = factor @ basis.T @ shifted
    _, singular, directions = np.linalg.svd(np.linalg.cholesky(gram).T @ composed, full_matrices=False)
    eigenvalues = singular**2 / n
    whitened = composed @ directions.T / np.sqrt(eigenvalues)
    error = whitened.T @ gram @ whitened / n - np.eye(len(eigenvalues))
    return Whitening(n, sums, directions.T, eigenvalues, eigenvalues / eigenvalues.sum(), float(np.abs(error).max()))


def apply(points: DataFrame, fitted: Whitening, components: int = 16) -> DataFrame:
    """One row per vector and component: ``id``, ``component`` (from 1), ``deviation``, ``whitened`` and ``explained``."""
    n, sums = fitted.n, fitted.sums
    explained = fitted.explained[:components]
    scaled = fitted.directions[:, :components] / np.sqrt(fitted.eigenvalues[:components])
    kept = len(explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * _matrix(batch) - sums
            if int(np.abs(away).max(initial=0)) ** 2 * len(sums) < SUMMED_EXACTLY:
                deviation = pa.array((away * away).sum(1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([sum(v * v for v in row) for row in away.tolist()], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(away)), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(each),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(away))),
                    deviation.take(each),
                    pa.array((away / n @ scaled).ravel()),
                    pa.array(np.tile(explained, len(away))),
                ],
                ["id", "component", "deviation", "whitened", "explained"],
            )

    key = points.schema["id"].dataType.simpleString()
    return points.mapInArrow(
        project, f"id {key}, component int, deviation decimal(38,0), whitened double, explained double")


def whiten(df: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Project every vector on the leading components of all distinct ones, each scaled to variance 1.

    Returns per vector and component: id, ``component``, ``n`` (distinct vectors), ``deviation``
    (squared distance from the mean, times n squared, exact), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error``. Vectors that are NULL, empty or
    not finite are left out; repeated rows and NULL ids are kept. Where the vectors vary in fewer
    directions than ``components``, there are only as many components; an empty table, or one
    whose vectors are all equal, gives no rows. Vectors of different lengths raise an error.
    """
    points = grid_points(df, id_col, vector)
    fitted = fit(points)
    if fitted is None:
        points, fitted = points.limit(0), Whitening(0, np.zeros(1), np.ones((1, 1)), np.ones(1), np.ones(1), 0.0)
    return apply(points, fitted, components).select(
        F.col("id").alias(id_col), "component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        "explained", F.lit(fitted.identity_error).alias("identity_error"),
    )
