"""Whitening of embeddings: uncorrelated components of unit variance.

The components come from a QR factorisation of the centred vectors by shifted
Cholesky steps.  Every pass sums up the products of the columns (their Gram
matrix, a small square whatever the number of rows), factors it and makes the
columns more orthogonal by solving with the triangular factor; the first pass
adds a small shift, so that the factor exists for nearly dependent columns too.
The factors multiply to R, whose singular vectors are the components.  Unlike
one plain covariance matrix, this keeps small components exact.

Entries are cut to a grid first, which makes their sums exact integers that do
not depend on how the rows are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromaint.llm.tables import stored

STEPS_PER_UNIT = 64
# Entries of this size or more cannot be summed exactly.
LARGEST_ENTRY = 2.0**30
# The Gram matrix of orthogonal columns differs from the identity by no more.
ORTHOGONAL = 1e-13
MOST_PASSES = 8
# A direction with a smaller share of the variance has none but rounding noise.
NO_VARIANCE = 1e-13
ROUNDING = 2.0**-53
COMBINING_TASKS = 16


@dataclass
class Whitening:
    """``n`` vectors and their ``sums`` in grid steps; ``components`` (a column each) by falling ``variances``."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return centred(grid, self.n, self.sums) @ (self.components / np.sqrt(self.variances))


def on_grid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, grid) of the vectors that can take part, entries as whole steps.

    Left out are null and empty vectors, those that hold a null, a non-finite or a
    huge entry, and those of another length than most.
    """
    entries = F.col("vector")
    fine = F.size(entries) > 0
    fine = fine & F.forall(entries, lambda x: F.coalesce(F.abs(x) < LARGEST_ENTRY, F.lit(False)))
    whole = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    ).where(fine).select("id", F.transform(entries, lambda x: F.floor(x * STEPS_PER_UNIT)).alias("grid"))
    grid = stored(whole, "whitening")
    usual = grid.groupBy(F.size("grid").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return grid.where(F.size("grid") == usual["length"]) if usual else grid


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(grid: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The vectors minus their mean, rounded once."""
    return (n * grid - sums) / n


def summed(grid: DataFrame, measure: Callable[[np.ndarray], np.ndarray], column: str = "grid") -> np.ndarray | None:
    """The sum of ``measure`` over blocks of rows of the array ``column``; None without rows.

    Tasks hand on one array each, and a few more tasks add these up.
    """
    def add_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(measure(_matrix(batch.column(0))) for batch in batches if batch.num_rows)

    def add_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _total(_matrix(batch.column(0)).sum(axis=0) for batch in batches if batch.num_rows)

    parts = grid.select(column).mapInArrow(add_blocks, "total array<double>")
    rows = parts.repartition(COMBINING_TASKS).mapInArrow(add_totals, "total array<double>").collect()
    return np.sum([row["total"] for row in rows], axis=0) if rows else None


def _total(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for part in parts:
        total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["total"])


def fit_whitening(grid: DataFrame) -> Whitening | None:
    """The whitening of the vectors of ``on_grid``; None if they do not vary."""
    counts = summed(grid, lambda x: np.append(x.sum(axis=0), len(x)))
    if counts is None:
        return None
    n, sums = int(counts[-1]), counts[:-1].astype(np.int64)

    def gram(basis: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
        def products(x: np.ndarray) -> np.ndarray:
            columns = (centred(x, n, sums) @ basis).T
            for factor in factors:
                columns = np.linalg.solve(factor.T, columns)
            return columns @ columns.T

        return summed(grid, products).reshape(basis.shape[1], -1)

    basis = np.eye(len(sums))
    products = gram(basis, [])
    total = np.trace(products)
    if not total:
        return None
    spread, directions = np.linalg.eigh(products)
    if spread[0] <= NO_VARIANCE * total:  # dependent columns: go on within the directions that vary
        basis = directions[:, spread > NO_VARIANCE * total]
        products = basis.T @ products @ basis
    width = len(products)
    shift = min(11 * (n * width + width * (width + 1)) * ROUNDING, 1e-6) * total
    factors = [np.linalg.cholesky(products + shift * np.eye(width)).T]
    for _ in range(MOST_PASSES):
        products = gram(basis, factors)
        if np.abs(products - np.eye(width)).max() <= ORTHOGONAL:
            break
        factors.append(np.linalg.cholesky(products).T)
    r = np.eye(width)
    for factor in factors:
        r = factor @ r
    _, lengths, turned = np.linalg.svd(r)
    components = basis @ turned.T
    largest = np.abs(components).argmax(axis=0)
    components *= np.sign(components[largest, np.arange(width)])
    return Whitening(n, sums, components, lengths**2 / n, float(np.sum(lengths**2) / n))


def first_components(model: Whitening, most: int) -> Whitening:
    return Whitening(model.n, model.sums, model.components[:, :most], model.variances[:most], model.total_variance)


def identity_error(grid: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return white.T @ white

    covariance = summed(grid, products).reshape(len(model.variances), -1) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(grid: DataFrame, model: Whitening, id_column: str = "id") -> DataFrame:
    """(id, deviation, whitened) of every vector of ``on_grid``.

    ``deviation`` is the squared distance from the mean, times n squared, in grid
    steps: an exact integer, null where it exceeds a long.
    """
    def of_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            away = model.n * x - model.sums
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            white = model.apply(x)
            ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((away**2).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(ends, white.ravel())], [id_column, "deviation", "whitened"])

    id_type = grid.schema["id"].dataType.simpleString()
    return grid.select("id", "grid").mapInArrow(
        of_task, f"`{id_column}` {id_type}, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, most: int = 32, id_column: str = "vec_id",
                        vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component, up to ``most`` by falling variance.

    Columns: the id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``.
    Repeated rows count and are returned as often as they occur; a null id is kept.
    Directions without variance have no component, so vectors that are all equal
    give an empty result, as an empty table does.  Other columns are not read.
    """
    grid = on_grid(vectors, id_column, vector_column)
    model = fit_whitening(grid)
    if model is None:
        return whiten(grid.limit(0), Whitening(1, np.zeros(1, np.int64), np.eye(1), np.ones(1), 1.0), id_column).selectExpr(
            f"`{id_column}`", "0 as component", "0L as n", "deviation", "0D as whitened", "0D as explained",
            "0D as identity_error")
    model = first_components(model, most)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return whiten(grid, model, id_column).select(
        id_column, "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        id_column, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("place")].alias("explained"), F.lit(identity_error(grid, model)).alias("identity_error"))
