"""Embeddings projected on their leading principal components, each scaled to variance 1.

The tasks add up the covariance of the distinct vectors, centred first.  It has one cell
for each pair of dimensions, so the driver can take it apart: mirrors (Householder) make it
tridiagonal, counts of sign changes (Sturm) close in on the largest eigenvalues by bisection,
and inverse iteration finds their vectors, kept at right angles where eigenvalues crowd.
The few components are then sent to all tasks, which project every vector.

Defined results: vectors that are null or hold null or non-finite components have no row.
Repeated vectors count once in the mean and covariance and are projected each.  Components
without variance are left out, so equal vectors only, or none, give no rows.  A deviation
beyond 64 bits is null.  Vectors of different lengths end the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.llm.vector_codes import stacked, whole_numbers
from kgrank.session import scratch_path

#: Eigenvalues closer than this, relative to the largest, get their vectors made orthogonal.
CROWD = 1e-3
#: Components with less than this share of the largest variance have none.
LEAST = 1e-10


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and side diagonal of a similar matrix, and the mirrors that lead to it."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        v = v / size if size else v  # a zero column needs no mirror, and a zero one changes nothing
        mirrors.append(v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def _count_below(diagonal: np.ndarray, side: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each value of ``at``."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, found = np.ones_like(at), np.zeros(len(at), int)
    for d, e in zip(diagonal, np.concatenate(([0.0], side)), strict=True):
        pivot = d - at - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot < 0
    return found


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, to double precision."""
    reach = np.abs(diagonal) + np.abs(np.append(side, 0)) + np.abs(np.append(0, side))
    low, high = np.full(count, -reach.max()), np.full(count, reach.max())
    below = len(diagonal) - np.arange(count)  # so many lie below whatever is above the one wanted
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return high
        above = _count_below(diagonal, side, middle) >= below
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns."""
    size = len(covariance)
    scale = np.abs(covariance).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, side, mirrors = tridiagonal(covariance / scale)
    values = leading_eigenvalues(diagonal, side, min(count, size))
    values = values[values > LEAST * values[0]]
    matrix = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    rng, vectors = np.random.default_rng(0), np.zeros((size, len(values)))
    for k, value in enumerate(values):
        crowd = vectors[:, :k][:, values[:k] - value < CROWD * values[0]]
        v = rng.normal(size=size)
        # Slightly off the eigenvalue, each time elsewhere, so that the system can be solved.
        shifted = matrix - (value + (k + 1) * 4 * np.finfo(float).eps * values[0]) * np.eye(size)
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= crowd @ (crowd.T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    for k in reversed(range(len(mirrors))):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    return values * scale, vectors


def _products(change, width: int):
    """Per task, the products of all pairs of columns of ``change(vectors)``, added up: one row a column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = change(stacked(batch.column("x")))
                total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(width), pa.int32()), "cells": pa.array(list(total))})
    return run


def covariance(fit: DataFrame, change, width: int, n: int) -> np.ndarray:
    """Of the columns of ``change(vectors)``, which has mean zero, over the rows of ``fit (x)``."""
    sums = fit.select("x").mapInArrow(_products(change, width), "i int, cells array<double>").groupBy("i").agg(
        F.array(*(F.sum(F.col("cells")[k]) for k in range(width))).alias("cells"))
    found = np.zeros((width, width))
    for i, cells in sums.collect():  # a row for each column
        found[i] = cells
    return (found + found.T) / (2 * n)


def _squared_deviations(rows: np.ndarray, n: int, total: list[int]) -> list[int | None]:
    """The sum of ``(n x - S)^2`` for each row, exactly; None where it leaves 64 bits."""
    largest = n * int(np.abs(rows).max(initial=0)) + max(map(abs, total), default=0)
    kind = np.int64 if largest ** 2 * rows.shape[1] < 2**63 else object
    away = n * rows.astype(kind) - np.array(total, kind)
    return [int(x) if x < 2**63 else None for x in (away * away).sum(1)]


def whiten(rows: DataFrame, components: int = 4, scale: int = 256,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``, a row for each component.

    Vectors are taken as ``floor(scale * x)``.  ``n`` is the number of distinct ones and ``deviation`` a
    vector's squared distance from their mean, times ``n^2``.  ``explained`` is the component's share of all
    variance.  ``identity_error`` tells how far the whitened vectors' covariance is from the identity.
    """
    spark, base = rows.sparkSession, scratch_path(rows.sparkSession, "whitening")
    rows.select(F.col(id_col).alias("vec_id"), whole_numbers(F.col(vector_col), scale).alias("x")) \
        .filter("x is not null").write.parquet(f"{base}/vectors")
    vectors = spark.read.parquet(f"{base}/vectors")
    vectors.select("x").distinct().write.parquet(f"{base}/fit")
    fit = spark.read.parquet(f"{base}/fit")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, deviation long, whitened array<double>"
    first = fit.first()
    width = len(first.x) if first else 0
    n, *total = fit.agg(F.count(F.lit(1)), *(F.sum(F.col("x")[k]) for k in range(width))).first()
    mean = np.array(total, float) / max(n, 1)
    table = covariance(fit, lambda x: x - mean, width, n) if width else np.zeros((0, 0))
    values, axes = principal_components(table, components)
    axes = axes / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = stacked(batch.column("x"))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "deviation": pa.array(_squared_deviations(x, n, total), pa.int64()),
                    "whitened": pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))})

    if not len(values):
        projected, error = spark.createDataFrame([], schema), 0.0
    else:
        projected = vectors.mapInArrow(project, schema)
        error = float(np.abs(covariance(fit, lambda x: (x - mean) @ axes, len(values), n) - np.eye(len(values))).max())
    shares = F.array(*(F.lit(float(v / np.trace(table))) for v in values)).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"))
