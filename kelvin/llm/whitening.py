"""Whitened principal components of embeddings, by shifted Cholesky QR.

The rows are orthogonalised without ever being gathered: a pass adds up the Gram
matrix of the centred rows, its Cholesky factor R turns them into nearly orthonormal
ones by a triangular solve, and further passes repeat this on the solved rows until
rounding is all that is left. The first pass shifts the diagonal, so that the factor
exists however the columns depend on each other. The product of the factors has the
singular values and right singular vectors of all rows, from which the components follow.

Only matrices of dimensions x dimensions reach this process, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passes after the shifted one; each squares the error that the one before it left.
FURTHER_PASSES = 2
#: Components below this share of the largest singular value hold rounding only.
LEAST_SHARE = 1e-10
RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


@dataclass(frozen=True)
class Grid:
    """Entries become whole numbers: floor(scale * entry) + offset."""

    scale: float = 1024.0
    offset: int = 100_000

    def rows(self, column: pa.Array, dimensions: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Which rows take part, and their whole numbers; entries that short rows lack count as 0."""
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        at = np.repeat(np.arange(len(column)), lengths)
        usable = pc.is_valid(column).to_numpy(zero_copy_only=False).copy()
        usable[at[~np.isfinite(values)]] = False
        if dimensions is None:
            dimensions = int(lengths[usable].max(initial=0))
        out = np.full((len(column), dimensions), self.offset, np.int64)
        within = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        kept = usable[at]
        limit = 2.0**62
        out[at[kept], within[kept]] = np.clip(np.floor(values[kept] * self.scale), -limit, limit).astype(np.int64) + self.offset
        return usable, out[usable]


@dataclass(frozen=True)
class Centre:
    """Number of rows and the exact sum of every dimension."""

    n: int
    sums: tuple[int, ...]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x - sums / n: whole numbers first, so that no digit is lost to the size of the mean."""
        whole = [s // self.n for s in self.sums]
        rest = np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole, strict=True)])
        return (x - np.array(whole, np.int64)).astype(np.float64) - rest

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Per row, the exact sum of (n * x - sums)^2; None where it exceeds 64 bits."""
        estimate = (self.centred(x) ** 2).sum(axis=1) * float(self.n) ** 2
        with np.errstate(over="ignore"):
            difference = self.n * x - np.array([s % 2**64 for s in self.sums], np.uint64).view(np.int64)
            exact = (difference * difference).sum(axis=1)
        # Sums of products wrap around at 2^64, so they are right wherever the true sum is below 2^63.
        return [int(e) if about < 2.0**63 * (1 - 1e-9) else None for e, about in zip(exact, estimate, strict=True)]


@dataclass(frozen=True)
class Components:
    """Directions as columns, the spread of the rows along each, and their shares of the variance."""

    directions: np.ndarray
    spread: np.ndarray
    explained: np.ndarray

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.directions / self.spread


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Q with Q @ factor = rows, for an upper triangular factor: one column after the other."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular R with R'R = gram + shift; a larger shift where rounding makes it necessary."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram), np.finfo(float).tiny)


def _sums(column: str, grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = grid.rows(batch.column(column))
            # Without the offset, so that missing entries add nothing; dimension -1 counts the rows.
            sums = [int(usable.sum()), *(x - grid.offset).sum(axis=0, dtype=object)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(-1, len(sums) - 1), pa.int32()), pa.array([str(s) for s in sums])], names=["dimension", "total"]
            )

    return run


def _gram(column: str, grid: Grid, dimensions: int, transform: Callable[[np.ndarray], np.ndarray]):
    """Add up a task's rows, as ``transform`` makes them of whole numbers, to the upper half of a Gram matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = transform(grid.rows(batch.column(column), dimensions)[1])
            total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            upper = np.triu_indices(len(total))
            cells = (upper[0] * len(total) + upper[1]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[upper])], names=["cell", "value"])

    return run


def _gram_matrix(vectors: DataFrame, vector: str, grid: Grid, dimensions: int, size: int, transform) -> np.ndarray:
    """The Gram matrix of all transformed rows, which have ``size`` columns."""
    parts = vectors.select(vector).mapInArrow(_gram(vector, grid, dimensions, transform), "cell long, value double")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size * size)
    out[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    out = out.reshape(size, size)
    return out + np.triu(out, 1).T


def fit_centre(vectors: DataFrame, vector: str, grid: Grid) -> Centre:
    parts = vectors.select(vector).mapInArrow(_sums(vector, grid), "dimension int, total string")
    total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    sums = {r["dimension"]: int(r["total"]) for r in parts.groupBy("dimension").agg(total).collect()}
    n = sums.pop(-1, 0)
    return Centre(n, tuple(sums[d] + n * grid.offset for d in sorted(sums)))


def fit_components(vectors: DataFrame, vector: str, grid: Grid, centre: Centre, count: int) -> Components:
    """Principal components of all rows, largest first; those without any variance are left out."""
    size = len(centre.sums)
    factors: list[np.ndarray] = []

    def solved(x: np.ndarray) -> np.ndarray:
        rows = centre.centred(x)
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows

    product = np.eye(size)
    for step in range(1 + FURTHER_PASSES):
        gram = _gram_matrix(vectors, vector, grid, size, size, solved)
        # The bound on the rounding error of a Gram matrix, which the shift has to exceed.
        shift = 11 * size * (centre.n + size + 1) * np.finfo(float).eps / 2 * np.trace(gram) if step == 0 else 0.0
        factors = [*factors, upper_factor(gram, min(shift, np.trace(gram)))]
        product = factors[-1] @ product
    _, singular, right = np.linalg.svd(product)
    found = min(count, int((singular > LEAST_SHARE * max(singular[0], np.finfo(float).tiny)).sum()))
    right = right[:found]
    # Either sign is right; this one doesn't depend on the order in which sums were added.
    right = right * np.sign(right[np.arange(found), np.abs(right).argmax(axis=1)])[:, None]
    return Components(right.T, singular[:found] / np.sqrt(centre.n), singular[:found] ** 2 / (singular**2).sum())


def whiten(
    vectors: DataFrame, components: int = 8, vec_id: str = "vec_id", vector: str = "embedding", grid: Grid | None = None
) -> DataFrame:
    """One row for every usable vector and principal component, with its whitened value.

    Entries become whole numbers x on ``grid``. Returns vec_id, component (from 1, by
    falling variance), n (usable vectors), deviation (the exact sum over dimensions of
    (n * x - sum of x)^2; null beyond 64 bits), whitened (the vector's centred projection
    over its standard deviation), explained (the component's share of the variance) and
    identity_error (how far the covariance of all whitened values is from the identity).

    Vectors that are null or hold null, NaN or infinite entries are left out. Entries
    that shorter vectors lack count as 0. Repeated rows each count and are returned. A
    component along which nothing varies has no whitened value and is left out, so a
    single vector, equal vectors or an empty table give no rows. Other columns are ignored.
    """
    grid = grid or Grid()
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    centre = fit_centre(rows, "vector", grid)
    if not centre.n or not centre.sums:
        return vectors.sparkSession.createDataFrame([], RESULT)
    size = len(centre.sums)
    found = fit_components(rows, "vector", grid, centre, components)
    kept = len(found.spread)
    if not kept:
        return vectors.sparkSession.createDataFrame([], RESULT)
    covariance = _gram_matrix(rows, "vector", grid, size, kept, lambda x: found.whitened(centre.centred(x))) / centre.n
    error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = grid.rows(batch.column("vector"), size)
            values = found.whitened(centre.centred(x))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").filter(pa.array(usable)), pa.array(centre.deviation(x), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * kept, pa.int32()), pa.array(values.ravel())),
                ],
                names=["vec_id", "deviation", "whitened"],
            )

    projected = rows.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
    explained = F.array(*[F.lit(float(e)) for e in found.explained])
    component: Column = F.col("at") + 1
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", component.alias("component"), F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
