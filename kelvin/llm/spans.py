"""Substring dedup: passages that repeat anywhere in the collection stay once.

Every text is cut into sentences. From each sentence on, the shortest run of
sentences that is long enough to be no accident is hashed, and so is the shortest
run that ends with it. The hashes meet across all documents; of each repeated run
the first place, by document id and position, stays, and the sentences that any
other place covers are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from kelvin.llm.scratch import numbered, unused_name
from kelvin.llm.words import text_slices
from kelvin.llm.workers import returning_memory

#: A run is complete with this many sentences and words, or with this many words alone.
MIN_SENTENCES, MIN_WORDS, ENOUGH_WORDS = 3, 12, 40
#: Text that a task takes at a time.
TASK_BYTES = 8 << 20

# Chinese and Japanese characters count as a word each. Thai, Lao, Tibetan, Burmese and
# Khmer don't part words either; theirs have about five characters.
IDEOGRAMS = "\u3041-\u3096\u30a1-\u30fa\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
JOINED = "\u0e01-\u0eff\u0f40-\u0fbc\u1000-\u1049\u1780-\u17d3"
UNSPACED = re.compile(f"[{IDEOGRAMS}{JOINED}]")
UNSPACED_WORD = re.compile(f"[{IDEOGRAMS}]|[{JOINED}]{{1,5}}|[^\\W{IDEOGRAMS}{JOINED}]+")

# A sentence ends after its closing marks, which some scripts follow with no space, at a
# line feed, or where a capital follows a space: there text may have been pasted into
# the middle of another sentence.
CAPITALS = "".join(c for c in map(chr, range(0x10000)) if c.isupper())
FULL_STOPS, CLOSING = "。！？｡\u104b\u17d4\u0f0d", "。！？｡」』”’）)】》\u104b\u17d4\u0f0d"
SENTENCE_START = re.compile(
    rf"\n+| +(?=[{CAPITALS}])|(?<=[.!?…]) +(?=\S)"
    rf"|(?<=[{FULL_STOPS}]) *(?=[^\s{CLOSING}])|(?<=[{FULL_STOPS}][」』”’）)】》]) *(?=[^\s{CLOSING}])"
)

# Odd, so it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPAN_FIELDS = "span long, doc_id long, row long, first int, last int, repeated boolean"


def sentence_bounds(text: str) -> np.ndarray:
    """Character offsets at which sentences begin, with the text's length at the end.

    White space between two sentences belongs to the former.
    """
    inner = [m.end() for m in SENTENCE_START.finditer(text)]
    return np.unique(np.array([0, *inner, len(text)]))


def _count_words(sentence: str, words: list[str]) -> int:
    if sentence.isascii() or not UNSPACED.search(sentence):
        return len(words)
    return len(UNSPACED_WORD.findall(sentence))


def _powers(base: int, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.array([1, *[base] * count], np.uint64))


def sentence_runs(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last sentence of every run; letter case and white space don't count."""
    none = np.empty(0, np.int64)
    if not text:
        return none.astype(np.uint64), none, none
    bounds = sentence_bounds(text).tolist()
    sentences = [text[a:b] for a, b in zip(bounds, bounds[1:])]
    words = [s.lower().split() for s in sentences]
    lengths = np.array([_count_words(s, w) for s, w in zip(sentences, words, strict=True)])
    total = np.concatenate([[0], np.cumsum(lengths)])
    n, at = len(words), np.arange(len(words))
    # The earliest end that completes a run from each start, and the latest start for each end.
    ends = np.minimum(
        np.maximum(at + MIN_SENTENCES, np.searchsorted(total, total[:-1] + MIN_WORDS)),
        np.searchsorted(total, total[:-1] + ENOUGH_WORDS),
    )
    starts = np.maximum(
        np.minimum(at + 1 - MIN_SENTENCES, np.searchsorted(total, total[1:] - MIN_WORDS, side="right") - 1),
        np.searchsorted(total, total[1:] - ENOUGH_WORDS, side="right") - 1,
    )
    forward, backward = ends <= n, starts >= 0
    pairs = np.concatenate([at[forward] * (n + 1) + ends[forward], starts[backward] * (n + 1) + at[backward] + 1])
    first, end = np.divmod(np.unique(pairs), n + 1)
    # Karp-Rabin over sentence hashes: any run's hash is one subtraction and one product.
    each = np.array([xxhash.xxh3_64_intdigest(" ".join(w).encode("utf-8", "surrogatepass")) for w in words], np.uint64)
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each * _powers(BASE, n)[:-1], dtype=np.uint64)])
    return (prefix[end] - prefix[first]) * _powers(INVERSE, n)[first], first, end - 1


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each slice of documents; where a slice repeats a run, only its first place has yet to meet others."""
    for batch in text_slices(batches, TASK_BYTES):
        found = [sentence_runs(t.as_py()) for t in batch.column("text")]
        if not found:
            continue
        spans, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
        at = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        rows = batch.column("row").to_numpy()[at]
        # By document id, rows without one last; then by row and position.
        place = np.empty(len(found), np.int64)
        place[pc.sort_indices(batch, [("doc_id", "ascending"), ("row", "ascending")]).to_numpy()] = np.arange(len(found))
        order = np.lexsort((first, place[at], spans))
        spans, first, last, rows, at = spans[order], first[order], last[order], rows[order], at[order]
        repeated = np.concatenate([[False], spans[1:] == spans[:-1]])[: len(spans)]
        # Known repeats need to meet nobody: spread them instead of adding to a frequent hash.
        spans = np.where(repeated, rows.astype(np.uint64) * np.uint64(BASE) + first.astype(np.uint64), spans)
        yield pa.RecordBatch.from_arrays(
            [pa.array(spans.view(np.int64)), batch.column("doc_id").take(pa.array(at)), pa.array(rows),
             pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(repeated)],
            names=["span", "doc_id", "row", "first", "last", "repeated"],
        )


def repeated_runs(docs: DataFrame, row: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every place but the first of each repeated run: row and its first and last sentence, from 0.

    ``row`` names a column that numbers the rows of ``docs``.
    """
    runs = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(row).alias("row"), F.col(text).alias("text")
    ).mapInArrow(returning_memory(_runs), SPAN_FIELDS)
    # A known repeat sorts behind the real runs of its borrowed hash, so it can't displace a first place.
    order = Window.partitionBy("span").orderBy("repeated", F.asc_nulls_last("doc_id"), "row", "first")
    return runs.withColumn("place", F.row_number().over(order)).where("repeated OR place > 1").select("row", "first", "last")


def _without(text: str, runs: list[dict]) -> tuple[str, int]:
    bounds = sentence_bounds(text)
    gone = np.zeros(len(bounds), np.int64)
    np.add.at(gone, [r["first"] for r in runs], 1)
    np.add.at(gone, [r["last"] + 1 for r in runs], -1)
    gone = np.cumsum(gone)[:-1] > 0
    kept = (text[a:b] for a, b, g in zip(bounds[:-1], bounds[1:], gone, strict=True) if not g)
    return "".join(kept), int(gone.sum())


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated passages removed from its texts, and removed_sentences added.

    All rows and columns stay; only the text changes. A text made up of repeats
    becomes empty; null and empty texts stay as they are. Each row counts for
    itself: of rows that share a doc_id one comes first, and rows without a
    doc_id come last. An empty table gives an empty one.
    """
    docs = docs.drop("removed_sentences")
    row, cuts = unused_name(docs, "row"), unused_name(docs, "cuts")
    rows = numbered(docs, row)
    places = repeated_runs(rows, row, doc_id, text).groupBy(F.col("row").alias(row)).agg(
        F.collect_set(F.struct("first", "last")).alias(cuts)
    )
    joined = rows.join(places, row, "left").drop(row)
    columns = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, TASK_BYTES, text):
            texts, removed = batch.column(text).to_pylist(), np.zeros(batch.num_rows, np.int32)
            for i, runs in enumerate(batch.column(cuts).to_pylist()):
                if runs and texts[i]:
                    texts[i], removed[i] = _without(texts[i], runs)
            kept = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(removed)], names=[*columns, "removed_sentences"])

    return joined.mapInArrow(returning_memory(clean), StructType([*docs.schema, StructField("removed_sentences", IntegerType())]))
