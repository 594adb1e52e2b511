"""Importance resampling against a plain model. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from kelvin.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, score string, rank string"


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % resampling.BUCKETS for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def model(docs, target, percent):
    of = [features(t) for _, t in docs]
    counts = [{}, {}]
    for count, texts in zip(counts, (of, [features(t) for t in target])):
        for f in texts:
            for b in f:
                count[b] = count.get(b, 0) + 1
    s, t = (sum(c.values()) for c in counts)
    rows = []
    for (i, _), found in zip(docs, of):
        gains = [
            math.floor(1000 * math.log((counts[1].get(b, 0) + 1) * (s + 10_000) / ((counts[0][b] + 1) * (t + 10_000)))) for b in found
        ]
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), sum(gains), sum(gains) + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 20 + 19 + 18), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return rows


@pytest.mark.parametrize(("rows_per_range", "percent"), [(20_000, 30), (7, 30), (7, 100), (7, 0)])
def test_equals_the_model(spark, monkeypatch, rows_per_range, percent):
    monkeypatch.setattr(resampling, "ROWS_PER_RANGE", rows_per_range)
    monkeypatch.setattr(resampling, "SLICE_BYTES", 300)
    rng = random.Random(4)
    words = ["Ab", "ba", "Über", "x1", "né", "漢字", "zz-top", "it's", "q\x00r"]
    lines = [" ".join(rng.choices(words, k=rng.choice([0, 1, 2, 3, 4, 5, 9]))) for _ in range(12)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(90)]
    # Odd ones: nothing, separators alone, other line ends, copies and a very long text.
    texts += [None, "", "\n\n", " . ", "ab\r\nba\x0bab", texts[0], texts[0], "\n".join(rng.choices(lines, k=20_000))]
    docs, target = list(enumerate(texts)), ["Über ba\nx1 x1", "ab ba", None]
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    got = resampling.resample(rows.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(list, got.collect())) == model(docs, target, percent)


def test_seams_are_what_lines_lack():
    text = b"a\n\nb c d e f\ng\nh i"
    whole = resampling.line_features(text)
    apart = [f for line in text.split(b"\n") for f in resampling.line_features(line)]
    assert sorted(whole) == sorted(apart + resampling.seam_features(text))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).collect() == []
    one = spark.createDataFrame([(None, "a " * 30, "x", "y")], SCHEMA)
    assert resampling.resample(one, none, percent=100).first()["rank"] == 1
