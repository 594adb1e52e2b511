"""Exact nearest vectors by inner product: branch and bound over vertical blocks.

Queries are dealt into groups of bounded size and candidates into slices. A task
holds one group and streams one slice past it, a block of rows at a time. Inside
a block the vectors lie column by column: scores grow by a few dimensions at a
time, and after each step the candidates whose best possible score (so far, plus
the largest the remaining dimensions can add) is below the query's k-th best
are left out of the next step. The bound never cuts a vector that belongs to
the answer, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS_PER_STEP = 16


def scaled_vector(vector: str, scale: int) -> Column:
    """floor(scale * x) of every component, computed as double."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def is_usable(vector: str) -> Column:
    """True for vectors without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)))
    return F.col(vector).isNotNull() & finite


class _Group:
    """The queries of one group with their best candidates so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.floats = vectors.astype(np.float64)
        self.rest = _remaining_norms(self.floats)
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ids]

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        rows = vectors.astype(np.float64)
        rest, columns = _remaining_norms(rows), np.ascontiguousarray(rows.T)
        steps = range(0, len(columns), DIMENSIONS_PER_STEP)
        for q, own in enumerate(self.ids):
            scores, found = self.best[q]
            least = scores[-1] if len(scores) == self.k else -np.inf
            alive, total = None, np.zeros(len(ids))
            for d in steps:
                part = columns[d : d + DIMENSIONS_PER_STEP]
                total = total + self.floats[q, d : d + DIMENSIONS_PER_STEP] @ (part if alive is None else part[:, alive])
                end = min(d + DIMENSIONS_PER_STEP, len(columns))
                mass = self.rest[q, end] * (rest[:, end] if alive is None else rest[alive, end])
                # A hair of slack keeps rounding of the norms from cutting a tie.
                keep = total + mass + 1e-9 * (1 + np.abs(total) + mass) >= least
                if not keep.all():
                    alive = np.flatnonzero(keep) if alive is None else alive[keep]
                    total = total[keep]
                if not len(total):
                    break
            alive = np.arange(len(ids)) if alive is None else alive
            alive = alive[ids[alive] != own]
            if len(alive):
                scores = np.concatenate([scores, vectors[alive] @ self.vectors[q]])
                found = np.concatenate([found, ids[alive]])
                order = np.lexsort((found, -scores))[: self.k]
                self.best[q] = scores[order], found[order]

    def result(self) -> pa.RecordBatch:
        counts = [len(s) for s, _ in self.best]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(self.ids, counts)),
                pa.array(np.concatenate([i for _, i in self.best])),
                pa.array(np.concatenate([s for s, _ in self.best])),
            ],
            names=["query_id", "vec_id", "score"],
        )


def _remaining_norms(rows: np.ndarray) -> np.ndarray:
    """Per row, the length of what is left of it from each dimension on."""
    squares = np.zeros((rows.shape[0], rows.shape[1] + 1))
    squares[:, :-1] = np.cumsum(rows[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(squares)


def _search(k: int, dimensions: int):
    """Stream rows ordered by (group, slice, queries first) and yield each group's best of each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group, pending = None, None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in ("query_group", "slice", "is_candidate")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            ids = batch.column("vec_id").to_numpy()
            vectors = _matrix(batch.column("vector"), dimensions)
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if key != (now := tuple(keys[:2, start])):
                    if group is not None:
                        yield group.result()
                    key, group, pending = now, None, []
                if not keys[2, start]:
                    pending.append((ids[start:end], vectors[start:end]))
                    continue
                if group is None and pending:
                    group = _Group(*(np.concatenate(x) for x in zip(*pending, strict=True)), k)
                if group is not None:
                    group.offer(ids[start:end], vectors[start:end])
        if group is not None:
            yield group.result()

    return run


def _matrix(column: pa.ListArray, dimensions: int) -> np.ndarray:
    """The vectors as rows, short ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dimensions), np.int64)
    out[np.arange(dimensions) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    queries_per_group: int = 4096,
    slices: int = 12,
) -> DataFrame:
    """The k rows with the largest inner product for every query row.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id. Components become floor(scale * x), so scores are whole
    numbers. A query is compared with every row but those of its own id.
    Vectors that are null or hold null, NaN or infinite components take no
    part; of vectors of different lengths the missing components count as
    zero. Fewer than k other rows give fewer rows; an empty table gives none.
    Other columns of ``vectors`` are ignored.
    """
    usable = vectors.where(is_usable(vector)).select(
        F.col(vec_id).cast("long").alias("vec_id"), is_query.alias("is_query"),
        scaled_vector(vector, scale).alias("vector"),
    )
    sizes = usable.agg(F.max(F.size("vector")), F.count_if("is_query")).first()
    dimensions, groups = sizes[0] or 0, max(1, math.ceil(sizes[1] / queries_per_group))
    own_group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    own_slice = F.pmod(F.xxhash64("vec_id", F.lit("slice")), F.lit(slices)).cast("int")
    queries = usable.where("is_query").select(
        own_group.alias("query_group"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
        F.lit(0).alias("is_candidate"), "vec_id", "vector",
    )
    candidates = usable.select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("query_group"), own_slice.alias("slice"),
        F.lit(1).alias("is_candidate"), "vec_id", "vector",
    )
    best = (
        queries.unionByName(candidates)
        .repartition(groups * slices, "query_group", "slice")
        .sortWithinPartitions("query_group", "slice", "is_candidate")
        .mapInArrow(_search(k, dimensions), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
