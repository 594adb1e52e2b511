"""Whitened components against numpy's eigenvectors. All vectors here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from kelvin.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def expected(vectors: list[list[float]], size: int):
    """Centred whole numbers, eigenvalues and eigenvectors, largest first."""
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in np.float32(v + [0.0] * (size - len(v))).astype(float)] for v in vectors])
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x, centred, values[::-1], directions[:, ::-1]


def test_equals_eigenvectors_also_for_dependent_columns(spark):
    rng = np.random.default_rng(3)
    free = rng.normal(size=(80, 5)) * [4, 2, 1, 0.5, 0.1]
    # The sixth column is a copy and the seventh constant, so two components have no variance.
    vectors = np.column_stack([free, free[:, 0], np.full(80, 0.25)]).tolist()
    vectors += [vectors[0], vectors[0], [9.0, 1.0]]  # repeated rows and a short one
    odd = [(900, None, "x"), (901, [1.0, float("nan")], "x"), (902, [None] * 7, "x"), (903, [float("inf")] * 7, "x")]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)] + odd, SCHEMA)
    got = whitening.whiten(rows.repartition(5)).collect()

    x, centred, values, directions = expected(vectors, 7)
    rank = int((values > 1e-9 * values[0]).sum())
    assert len(got) == len(vectors) * rank and {r["component"] for r in got} == set(range(1, rank + 1))
    table = np.zeros((len(vectors), rank))
    for r in got:
        table[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == len(vectors)
        assert r["deviation"] == sum((len(x) * int(a) - int(b)) ** 2 for a, b in zip(x[r["vec_id"]], x.sum(axis=0)))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    want = centred @ directions[:, :rank] / np.sqrt(values[:rank])
    assert np.abs(table - want * np.sign((table * want).sum(axis=0))).max() < 1e-8


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x")], [(1, [], "x")], [(1, [1.0], "x"), (2, [1.0], "x")]])
def test_without_variance_there_are_no_components(spark, rows):
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert got.collect() == []
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_deviation_is_exact_up_to_64_bits_and_null_beyond():
    centre = whitening.Centre(10**6, (10**11 + 1, 10**11))
    x = np.array([[100_000, 101_000], [10**10, 100_000]])
    assert centre.deviation(x) == [1 + (10**9) ** 2, None]
