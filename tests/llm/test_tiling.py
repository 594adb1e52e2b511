"""Benchmark leaks against a slow model of greedy string tiling. All texts here are made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from kelvin.llm import tiling


def model_tiles(text, item, shortest):
    """Mark the longest common runs of free words, the first in the text and then in the item first."""
    text, item, tiles = list(text), list(item), []
    while True:
        best = []
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] and text[i + n] == item[j + n]:
                    n += 1
                best.append((n, i, j))
        longest = max((n for n, _, _ in best), default=0)
        if longest < shortest:
            return tiles
        for n, i, j in best:
            if n == longest and all(text[i : i + n]) and all(item[j : j + n]):
                tiles.append((i, j, n))
                text[i : i + n], item[j : j + n] = [0] * n, [None] * n


@pytest.mark.parametrize("words", [1, 2, 4, 30])
def test_tiles_equal_the_model(words):
    rng = random.Random(words)
    for _ in range(60):
        text, item = (np.array([rng.randint(2, 1 + words) for _ in range(rng.randint(0, 24))], np.uint64) for _ in "ab")
        assert tiling.greedy_tiles(text, item, 3) == model_tiles(text.tolist(), item.tolist(), 3)


def test_repetitive_texts_are_tiled_fast():
    start = time.perf_counter()
    tiles = tiling.greedy_tiles(np.full(40_000, 7, np.uint64), np.full(600, 7, np.uint64))
    assert tiles == [(0, 0, 600)] and time.perf_counter() - start < 2


def tables(spark, docs, items):
    return (
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )


def test_leaks_equal_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [a + b for a in "bdfgklmn" for b in "aeiou"]
    phrase = "which of the following is"
    items = [f"{phrase} {' '.join(rng.choices(vocabulary, k=rng.randint(1, 25)))}" for _ in range(12)] + ["ba de", "fo"]
    docs = [None, "", "ba DE", "xx ba de xx", "xba de"]
    for item in items[:12]:
        words = item.split()
        half = len(words) // 2
        for part in (words, words[half:] + words[:half], words[: int(0.6 * len(words))], words[:half], words[:3] + ["x"] + words[3:]):
            docs.append(" ".join(rng.choices(vocabulary, k=6) + part + ["yy"]))
    got = {(r["doc_id"], r["item_id"]): r["covered_words"] for r in tiling.contaminated(*tables(spark, docs, items)).collect()}
    want = {}
    number = {w: i for i, w in enumerate({w for t in [*docs, *items] for w in (t or "").lower().split()}, 2)}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            a, b = ([number[w] for w in (t or "").lower().split()] for t in (doc, item))
            covered = sum(n for _, _, n in model_tiles(a, b, 5)) if len(b) >= 5 else len(b) * any(a[k : k + len(b)] == b for k in range(len(a)))
            if a and b and covered / len(b) >= tiling.MIN_COVERAGE:
                want[d, i] = covered
    assert got == want and len(want) > 30


def test_a_set_phrase_pairs_nobody(spark, monkeypatch):
    """Documents and items that share only a common phrase aren't compared."""
    phrase = "which of the following is"
    docs = [f"a{i} b{i} {phrase} c{i} d{i}" for i in range(60)]
    items = [f"{phrase} {' '.join(f'w{i}x{j}' for j in range(8))}" for i in range(60)]
    item_seeds = spark.createDataFrame([(i, 13, s, 1) for i in range(60) for s in (1, 100 + i)], "item_id long, n_words int, seed long, times long")
    doc_seeds = spark.createDataFrame([(d, 1) for d in range(60)] + [(0, 100)], "doc_id long, seed long")
    kept = tiling.telling_seeds(item_seeds, doc_seeds, 0.6)
    assert [tuple(r) for r in kept.collect()] == [(0, 100)]
    assert tiling.contaminated(*tables(spark, docs, items)).collect() == []
