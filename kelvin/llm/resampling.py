"""Importance resampling: draw the documents that look most like a target collection.

Texts become counts of hashed word n-grams. A bucket's gain says how much likelier its
n-grams are in the target than in the documents; a document weighs the sum over its
n-grams. Adding Gumbel noise to the weights and keeping the largest sums draws without
replacement, each document as likely as its weight makes it.

Collections repeat many lines, so the documents' n-grams are counted by line: no n-gram's
words lie apart in the text, a newline parts words like a space, so an n-gram belongs
either to one line or to the seam between lines. Each distinct line is hashed once and
counts as often as it occurs; the seams are added from the ends of the lines around them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.llm.scratch import written
from kelvin.llm.words import text_slices
from kelvin.plans.segmented import plan_buckets

BUCKETS = 10_000
#: Text whose n-grams a task holds at once.
SLICE_BYTES = 1 << 20
#: Documents ranked in one task, at least; more where there would be more than MOST_RANGES ranges.
ROWS_PER_RANGE, MOST_RANGES = 20_000, 5_000

# A word is a run of a-z, 0-9 and all characters beyond ASCII; A-Z count as a-z.
_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
WORDS = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WORDS_AND_LINES = WORDS[:10] + b"\n" + WORDS[11:]


def runs(words: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """CRC-32 of every run of one, two and three words, joined by spaces; each goes on from the shorter run."""
    spaced = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced, one))
    return one, two, list(map(crc32, spaced[1:], two))


def line_features(line: bytes) -> list[int]:
    one, two, three = runs(line.translate(WORDS).split())
    return one + two + three


def seam_features(text: bytes) -> list[int]:
    """The runs of words that span a newline.

    They reach at most two words into a line, so of longer lines only the first and
    last two words are looked at.
    """
    words: list[bytes] = []
    line_of: list[int] = []
    for i, line in enumerate(text.translate(WORDS_AND_LINES).split(b"\n")):
        ends = line.split(None, 2)
        if len(ends) == 3:
            ends[2:] = ends[2].rsplit(None, 2)[-2:]
        words += ends
        line_of += [i] * len(ends)
    _, two, three = runs(words)
    return [f for f, a, b in zip(two, line_of, line_of[1:]) if a != b] + [f for f, a, b in zip(three, line_of, line_of[2:]) if a != b]


def _bucket_totals(features, times: str | None = None):
    """Add up a task's features by bucket, each text ``times`` over."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches, SLICE_BYTES):
            found = [features(t) if t else [] for t in batch.column("text").cast(pa.binary()).to_pylist()]
            hashes = np.fromiter((h for f in found for h in f), np.int64)
            weights = None if times is None else np.repeat(batch.column(times).to_numpy(), [len(f) for f in found])
            total += np.bincount(hashes % BUCKETS, weights, BUCKETS).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return run


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    within = lines.mapInArrow(_bucket_totals(line_features, "times"), "bucket long, n long")
    several_lines = texts.where(F.contains("text", F.lit("\n"))).select("text")
    across = several_lines.mapInArrow(_bucket_totals(seam_features), "bucket long, n long")
    found = within.unionAll(across).groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * ln(share in the target / share in the documents)), both shares smoothed by one."""
    s, t = documents.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            found = [line_features(t) if t else [] for t in batch.column("text").cast(pa.binary()).to_pylist()]
            weights = [int(gains[np.array(f, np.int64) % BUCKETS].sum()) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(f) for f in found], pa.int64()), pa.array(weights, pa.int64())],
                names=["doc_id", "n_features", "weight"],
            )

    return run


def _ranked(rows: DataFrame, drawn: int, total: int) -> DataFrame:
    """The rows with the ``drawn`` highest scores, and others, with their rank where they are drawn.

    Ranges of the score are ranked on their own, below the counts of the ranges above.
    """
    ranges = plan_buckets(rows, "score", max(ROWS_PER_RANGE, -(-total // MOST_RANGES)))
    counts = {r["range"]: r["count"] for r in rows.groupBy(ranges.column().alias("range")).count().collect()}
    above, before = 0, {}
    for part in sorted(counts, reverse=True):
        before[part] = above
        above += counts[part]
    reached = [part for part, rank in before.items() if rank < drawn]
    low = min(reached)
    limit = F.col("score") >= F.lit(ranges.limits[low - 1]) if low else F.lit(True)
    offsets = F.array(*[F.lit(before.get(part, 0)) for part in range(low, ranges.count)])
    order = Window.partitionBy("range").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    top = rows.where(limit).withColumn("range", ranges.column())
    rank = F.get(offsets, F.col("range").cast("int") - low) + F.row_number().over(order)
    ranked = top.withColumn("rank", rank.cast("long")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.drop("range").unionByName(rows.where(~limit).withColumn("rank", F.lit(None).cast("long")))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
) -> DataFrame:
    """Every document with its weight and score, and its rank if it is drawn.

    Returns doc_id, n_features, weight, score and rank. Of the documents with at
    least ``least_words`` words, ``percent`` of a hundred are drawn: those with the
    highest scores, ties going to the smaller doc_id. The noise depends on ``seed``
    and doc_id alone, so a run can be repeated, and copies under other ids are drawn
    independently.

    Null and empty texts have no features and weigh 0. Repeated rows count, and can be
    drawn, each time. Rows without a doc_id share their noise and come last among
    ties. An empty target makes all n-grams of the documents about equally unwelcome;
    an empty table gives an empty one. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(feature_counts(texts), feature_counts(target.select(F.col(target_text).alias("text"))))
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / F.lit(float(2**32)))))
    weighed = texts.mapInArrow(_weigh(gains), "doc_id long, n_features long, weight long")
    scored = written(weighed.withColumn("score", F.col("weight") + noise), "document-weights")
    # n words make n + (n - 1) + (n - 2) runs.
    long_enough = F.col("n_features") >= sum(max(0, least_words - i) for i in range(3))
    able = scored.where(long_enough)
    total = able.count()
    unranked = F.lit(None).cast("long").alias("rank")
    if not (drawn := percent * total // 100):
        return scored.select("*", unranked)
    return _ranked(able, drawn, total).unionByName(scored.where(~long_enough).select("*", unranked))
