"""Benchmark decontamination by greedy string tiling, which also finds reordered passages.

Runs of a few words (seeds) that a document shares with a benchmark item make the two a
candidate pair. The seeds that most documents have, such as those of set phrases, are left
out as far as no leak can do without the others. Their words are then tiled: the longest common run that overlaps no
earlier one is marked, again and again, until none of seed length is left. Karp-Rabin
hashes find the runs. A document whose tiles cover enough of an item holds it, in
whatever order its parts come.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvin.llm.scratch import written
from kelvin.llm.spans import BASE, INVERSE
from kelvin.llm.words import WordHashes, shingles, text_slices
from kelvin.llm.workers import returning_memory

#: Words in a seed, which is also the shortest tile.
SEED_WORDS = 5
#: The share of an item's words that tiles must cover.
MIN_COVERAGE = 0.6
#: Bits of the table that tells documents' seeds from those that no item has. Its size is fixed.
FILTER_BITS = 1 << 25
#: Text that a task takes at a time.
TASK_BYTES = 8 << 20


class Runs:
    """Karp-Rabin hashes of all runs of words of any length, each by one subtraction and one product."""

    def __init__(self, words: np.ndarray) -> None:
        with np.errstate(over="ignore"):
            powers, self._inverse = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(len(words), b, np.uint64)])) for b in (BASE, INVERSE)
            )
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])

    def of(self, length: int) -> np.ndarray:
        return (self._sums[length:] - self._sums[:-length]) * self._inverse[: len(self._sums) - length]


def _longest_common(text: Runs, item: Runs, shortest: int, longest: int) -> int:
    """The length of the longest run that both have, from ``shortest`` on; 0 if there is none."""
    found = 0
    # Parts of a common run are common, so the length can be bisected.
    while shortest <= longest:
        length = (shortest + longest) // 2
        if np.isin(text.of(length), item.of(length)).any():
            found, shortest = length, length + 1
        else:
            longest = length - 1
    return found


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Tiles (start in text, start in item, length), longest first; word 0 in ``text`` matches nothing.

    Of equally long runs the first in the text, then in the item, is marked first.
    """
    tiles: list[tuple[int, int, int]] = []
    text, item, length = text.copy(), item.copy(), min(len(text), len(item))
    while length := _longest_common(of_text := Runs(text), of_item := Runs(item), shortest, length):
        hashes, places = of_text.of(length), defaultdict(list)
        for j, h in enumerate(of_item.of(length).tolist()):
            places[h].append(j)
        end = 0
        for i in np.flatnonzero(np.isin(hashes, of_item.of(length))).tolist():
            free = places[int(hashes[i])]
            if i < end or not free:
                continue
            # Places that overlap a marked one stay marked, so they needn't be looked at again.
            while free and not np.array_equal(text[i : i + length], item[free[0] : free[0] + length]):
                free.pop(0)
            if free:
                tiles.append((i, free[0], length))
                # Marked words match nothing from now on: 0 in the text, 1 in the item.
                text[i : i + length], item[free[0] : free[0] + length] = 0, 1
                end = i + length
    return tiles


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A table of FILTER_BITS bits, set at the hash of every seed of the benchmark."""
    words = seeds.groupBy(F.expr(f"pmod(seed, {FILTER_BITS}) div 32").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(pmod(seed, 32)))")).alias("bits")
    )
    table, rows = np.zeros(FILTER_BITS // 32, np.uint32), words.toArrow()
    table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().astype(np.uint32)
    return table


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        words = [hashes.of(t.as_py()) for t in batch.column("text")]
        seeds = [np.unique(shingles(w, SEED_WORDS), return_counts=True) for w in words]
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64())),
             pa.array([s.view(np.int64) for s, _ in seeds], pa.list_(pa.int64())), pa.array([n for _, n in seeds], pa.list_(pa.int64()))],
            names=["item_id", "item_words", "seeds", "times"],
        )


def telling_seeds(item_seeds: DataFrame, documents: DataFrame, min_coverage: float) -> DataFrame:
    """The seeds of each item without its most common ones: item_id and seed.

    ``item_seeds`` has item_id, n_words, seed and times, ``documents`` the seeds of every
    document. Tiles that cover enough of an item hold a seed for every SEED_WORDS of its
    covered words at least. With one fewer left out, they still hold one of the others.
    """
    common = documents.groupBy("seed").agg(F.count("*").alias("docs"))
    order = Window.partitionBy("item_id").orderBy(F.desc("docs"), "seed")
    least = F.ceil(F.lit(min_coverage) * F.col("n_words") / SEED_WORDS - 1e-9)
    return item_seeds.join(common, "seed").withColumn("left_out", F.sum("times").over(order)).where(F.col("left_out") >= least).select("item_id", "seed")


def _known(seeds: np.ndarray, known: np.ndarray) -> np.ndarray:
    place = (seeds & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (known[place >> 5] >> (place & 31).astype(np.uint32)) & np.uint32(1) != 0


def shared_parts(words: np.ndarray, known: np.ndarray, short_items: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The words that lie in a seed some item may have, with a 0 for each gap, and those seeds.

    Every tile consists of such words only, so nothing else is needed to tile. Items of
    fewer words than a seed are a seed of their own length; ``short_items`` has those lengths.
    """
    seeds = shingles(words, SEED_WORDS)
    hit = _known(seeds, known)
    short = [s[_known(s, known)] for n in short_items if n < len(words) for s in [shingles(words, n)]]
    if not hit.any():
        return words[:0], np.unique(np.concatenate([seeds[:0], *short]))
    covered = np.convolve(hit, np.ones(min(SEED_WORDS, len(words)), int)) > 0
    # Keep the first word of each gap, as a 0.
    kept = covered | np.concatenate([[False], covered[:-1]])
    return np.where(covered, words, np.uint64(0))[kept], np.unique(np.concatenate([seeds[hit], *short]))


def contaminated(
    docs: DataFrame, items: DataFrame, min_coverage: float = MIN_COVERAGE, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, item_words, covered_words and coverage.

    One row for each such pair. Null and empty texts hold nothing and are held
    by nothing. An item of fewer than SEED_WORDS words is held wherever its words
    follow one another, however common they are; leave such items out of ``items``
    if they are no sign of a leak. Repeated rows give one row; an empty table on either
    side gives none; other columns are ignored.
    """
    bench = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).distinct()
    bench = written(
        bench.mapInArrow(_item_words, "item_id long, item_words array<long>, seeds array<long>, times array<long>"), "benchmark-seeds"
    )
    n_words = F.size("item_words").alias("n_words")
    item_seeds = bench.select("item_id", n_words, F.inline(F.arrays_zip("seeds", "times")).alias("seed", "times"))
    short_items = [r[0] for r in bench.select(n_words).where(F.col("n_words").between(1, SEED_WORDS - 1)).distinct().collect()]
    known = docs.sparkSession.sparkContext.broadcast(_seed_filter(item_seeds))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = WordHashes(), known.value
        for batch in text_slices(batches, TASK_BYTES):
            found = [shared_parts(hashes.of(t.as_py()), table, short_items) for t in batch.column("text")]
            hit = [i for i, f in enumerate(found) if len(f[1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(hit, pa.int64())),
                 *(pa.array([found[i][c].view(np.int64) for i in hit], pa.list_(pa.int64())) for c in (0, 1))],
                names=["doc_id", "doc_words", "seeds"],
            )

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.to_pandas()
            pairs["covered_words"] = [
                len(i) if len(i) < SEED_WORDS else sum(t[2] for t in greedy_tiles(d.view(np.uint64), i.view(np.uint64)))
                for d, i in zip(pairs["doc_words"], pairs["item_words"], strict=True)
            ]
            pairs["item_words"] = pairs["item_words"].map(len)
            yield pa.RecordBatch.from_pandas(pairs[["doc_id", "item_id", "item_words", "covered_words"]], preserve_index=False)

    shared = written(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
            returning_memory(parts), "doc_id long, doc_words array<long>, seeds array<long>"
        ),
        "shared-seeds",
    )
    doc_seeds = shared.select("doc_id", F.explode("seeds").alias("seed"))
    pairs = doc_seeds.join(telling_seeds(item_seeds, doc_seeds, min_coverage), "seed").select("doc_id", "item_id")
    return (
        pairs.distinct()
        .join(bench.select("item_id", "item_words"), "item_id")
        .join(shared.select("doc_id", "doc_words"), "doc_id")
        .select("doc_id", "item_id", "doc_words", "item_words")
        .mapInArrow(returning_memory(tile), "doc_id long, item_id long, item_words long, covered_words long")
        .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
        .where(F.col("coverage") >= min_coverage)
        .groupBy("doc_id", "item_id")
        .agg(F.max("item_words").alias("item_words"), F.max("covered_words").alias("covered_words"), F.max("coverage").alias("coverage"))
    )
