"""Exact similarity join of documents on their word n-grams, by prefix trees.

Two documents are linked when the Jaccard similarity of their n-gram sets reaches a
threshold. No pair of documents is ever compared outside a small group:

1. **Group.** Similar sets differ in few n-grams only. Each set is cut into more parts,
   by n-gram hash, than two similar sets can differ in, so they have a part in common.
   Documents that share a part fall into one group; nothing similar is ever parted.
   Parts leave out n-grams that many documents have, such as those of boilerplate,
   so that these don't draw dissimilar documents together.
2. **Join.** Within a group the sets, in one global order, are stored in a prefix tree.
   A set walks down the tree once for all sets that begin alike, carrying the overlap
   so far, and leaves a subtree as soon as the remaining lengths can't make up for
   what is missing, or when all of it is connected with the set already.

Documents with equal sets travel as one. Large groups are split into blocks that meet
pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvin.llm.components import connected_components
from kelvin.llm.scratch import written
from kelvin.llm.words import SLICE_BYTES, mix, shingle_sets, text_slices
from kelvin.llm.workers import returning_memory

#: Sets, and n-grams of all its sets, in one block of a large group; a task holds two blocks.
BLOCK_SETS, BLOCK_NGRAMS = 2000, 2_000_000
LARGEST_SET = 2**31 - 1
#: Text that a task takes at a time while it looks for n-grams and parts that its documents share.
TASK_BYTES = 12 << 20
#: An n-gram is common from so many documents on; tasks hold the most common ones, so their number is bounded.
COMMON_DOCS, MAX_COMMON = 8, 1 << 20
#: Bits of a part's hash that are compared, and ranges of hashes (a power of 2) in which documents with the same part
#: meet. Parts that are only alike in these bits make groups larger and link nothing.
PART_BITS, PART_RANGES = 48, 1024
#: Bands of set sizes span the threshold's inverse to this power; below 1, similar sets could lie further apart.
BAND_WIDTH = 1.75


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` / 100, in whole numbers."""

    percent: int

    def holds(self, overlap: int, sizes: int) -> bool:
        """Whether sets with this overlap and this sum of sizes are similar."""
        return (100 + self.percent) * overlap >= self.percent * sizes

    def most_differences(self, sizes: int) -> int:
        """The most n-grams that only one of two similar sets has."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    @cached_property
    def bands(self) -> np.ndarray:
        """The smallest size of each band; similar sets lie in the same band or in neighbouring ones."""
        edges = [1]
        while edges[-1] <= LARGEST_SET:
            # Wider bands mean fewer sets that must also show themselves in the next one, but more parts for small sets.
            edges.append(max(edges[-1] + 1, math.floor((edges[-1] - 1) * (100 / self.percent) ** BAND_WIDTH) + 1))
        return np.array(edges)

    @cached_property
    def parts(self) -> list[tuple[int, int]]:
        """For each band, the number of parts and how many of them may be empty."""
        counts = []
        for band in range(len(self.bands) - 1):
            most = self.most_differences(2 * (int(self.bands[band + 1]) - 1))
            smallest, empty = max(1, int(self.bands[band]) * self.percent // 100), 0
            for _ in range(8 if most else 0):
                mean = (most + 1 + empty) * math.exp(-smallest / (most + 1 + empty))
                empty = math.ceil(mean + 3 * math.sqrt(mean))
            counts.append((most + 1 + empty, empty))
        return counts

    def part_keys(self, ngrams: np.ndarray, common: np.ndarray) -> np.ndarray:
        """Hashes of the parts of a sorted set, for its band and the next if a partner can lie there.

        ``common`` n-grams, which also dissimilar documents have, are left out at
        first. Similar sets agree in more parts than ``empty`` of their band, so
        one that both have n-grams in is among them, unless both have more empty
        parts than that; such sets show the parts of all their n-grams too.
        """
        size = len(ngrams)
        own = int(np.searchsorted(self.bands, size, side="right")) - 1
        rare = ngrams[common[np.minimum(np.searchsorted(common, ngrams), len(common) - 1)] != ngrams] if len(common) else ngrams
        keys = []
        for band in (own, own + 1) if self.largest_partner(size) >= self.bands[own + 1] else (own,):
            parts, held = self._parts(rare, band, 0)
            keys.append(parts[held])
            if (~held).sum() > self.parts[band][1]:
                parts, held = self._parts(ngrams, band, 1)
                keys.append(parts if (~held).sum() > self.parts[band][1] else parts[held])
        return np.concatenate(keys)

    def _parts(self, ngrams: np.ndarray, band: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each part's n-grams, and which parts have any."""
        count = self.parts[band][0]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ngrams), dtype=np.uint64)])
        limits = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(ngrams, limits), [len(ngrams)]])
        part = np.arange(count, dtype=np.uint64) + np.uint64((2 * band + kind) << 32)
        return mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(part)), np.diff(cuts) > 0


@dataclass(slots=True)
class _Node:
    label: np.ndarray
    depth: int
    low: int
    high: int
    member: int
    mixed: bool = False
    children: dict = field(default_factory=dict)
    ends: list = field(default_factory=list)


class PrefixTree:
    """Sorted sets in a tree that stores common beginnings once; ``add`` links each new set."""

    def __init__(self, similarity: Similarity, sets: list[np.ndarray]) -> None:
        self.similarity, self.sets = similarity, sets
        self.parent = list(range(len(sets)))
        self.root = _Node(np.empty(0, np.uint64), 0, LARGEST_SET, 0, -1)

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def add(self, number: int) -> None:
        """Connect a set with the similar ones in the tree, then store it."""
        self._link(number)
        self._insert(number)

    def _link(self, number: int) -> None:
        ngrams, same = self.sets[number], self.similarity
        size, largest = len(ngrams), same.largest_partner(len(ngrams))
        smallest = -(-size * same.percent // 100)
        stack = [(self.root, 0, 0)]
        while stack:
            node, passed, overlap = stack.pop()
            if node.high < smallest or node.low > largest:
                continue
            if node.member >= 0 and not node.mixed and self.find(node.member) == self.find(number):
                continue
            if len(node.label):
                at = np.searchsorted(ngrams, node.label)
                common = ngrams[np.minimum(at, size - 1)] == node.label
                overlap += int(common.sum())
                passed = int(at[-1]) + int(common[-1])
            best = overlap + min(size - passed, node.high - node.depth)
            if not same.holds(best, size + max(node.low, smallest)):
                continue
            for other in node.ends:
                if same.holds(overlap, size + len(self.sets[other])):
                    self.parent[self.find(other)] = self.find(number)
            after = node.children.get(int(ngrams[passed])) if passed < size else None
            stack += [(child, passed, overlap) for child in node.children.values() if child is not after]
            if after:
                stack.append((after, passed, overlap))

    def _insert(self, number: int) -> None:
        ngrams, node, depth = self.sets[number], self.root, 0
        size = len(ngrams)
        while True:
            if node.member < 0:
                node.member = number
            elif not node.mixed and self.find(node.member) != self.find(number):
                node.mixed = True
            node.low, node.high = min(node.low, size), max(node.high, size)
            if depth == size:
                node.ends.append(number)
                return
            child = node.children.get(int(ngrams[depth]))
            if child is None:
                node.children[int(ngrams[depth])] = _Node(ngrams[depth:], size, size, size, number, ends=[number])
                return
            shared = min(len(child.label), size - depth)
            differs = np.flatnonzero(child.label[:shared] != ngrams[depth : depth + shared])
            shared = int(differs[0]) if len(differs) else shared
            if shared < len(child.label):
                upper = _Node(child.label[:shared], depth + shared, child.low, child.high, child.member, child.mixed)
                child.label = child.label[shared:]
                upper.children[int(child.label[0])] = child
                node.children[int(ngrams[depth])] = child = upper
            node, depth = child, depth + shared


def _worth_joining(sets: list[np.ndarray], percent: int) -> list[int]:
    """The sets of which enough n-grams occur in other sets, smallest first.

    Dropping one can leave another without partners, so this repeats until all stay.
    """
    numbers = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    while numbers:
        _, where, count = np.unique(np.concatenate([sets[i] for i in numbers]), return_inverse=True, return_counts=True)
        ends = np.cumsum([len(sets[i]) for i in numbers])[:-1]
        shared = [int(s.sum()) for s in np.split(count[where] > 1, ends)]
        left = [i for i, s in zip(numbers, shared, strict=True) if 100 * s >= percent * len(sets[i])]
        if len(left) == len(numbers):
            break
        numbers = left
    return numbers


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of set numbers that connect all similar sets, and no others, directly or through each other."""
    tree = PrefixTree(Similarity(percent), sets)
    for number in _worth_joining(sets, percent):
        tree.add(number)
    return [(i, tree.find(i)) for i in range(len(sets)) if tree.find(i) != i]


def _sets(batch: pa.RecordBatch, words_per_ngram: int) -> list[np.ndarray]:
    """The sorted n-gram set of each text."""
    ngrams, ends = shingle_sets(batch, words_per_ngram)
    return [ngrams[start:end] for start, end in pairwise(ends.tolist())]


def _repeated_ngrams(words_per_ngram: int):
    """N-grams that a batch of documents holds in more than one of them, with how many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, TASK_BYTES):
            ngrams, _ = shingle_sets(batch, words_per_ngram)
            ngrams.sort()
            # Runs of equal n-grams start and end where "like the one before" changes.
            alike = np.zeros(len(ngrams) + 1, np.int8)
            alike[1:-1] = ngrams[1:] == ngrams[:-1]
            change = np.diff(alike)
            first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ngrams[first].view(np.int64)), pa.array(last - first + 1)], names=["ngram", "docs"]
            )

    return run


def common_ngrams(rows: DataFrame, words_per_ngram: int) -> np.ndarray:
    """Sorted hashes of n-grams found in many documents, at most MAX_COMMON of them.

    They only decide how documents are grouped. One more or less changes the
    size of groups, never a link.
    """
    counted = rows.select("text").mapInArrow(returning_memory(_repeated_ngrams(words_per_ngram)), "ngram long, docs long").groupBy("ngram")
    found = counted.agg(F.sum("docs").alias("docs")).where(F.col("docs") >= COMMON_DOCS).orderBy(F.desc("docs"), "ngram").limit(MAX_COMMON)
    return np.sort(found.select("ngram").toArrow().column("ngram").to_numpy().view(np.uint64))


def _set_digests(words_per_ngram: int):
    """Per document the size of its set and two hashes that tell whether sets are equal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            ngrams, ends = shingle_sets(batch, words_per_ngram)
            found = np.zeros((3, batch.num_rows), np.int64)
            found[0] = np.diff(ends)
            filled = np.flatnonzero(found[0])
            if len(filled):
                found[1, filled] = np.add.reduceat(mix(ngrams), ends[filled]).view(np.int64)
                found[2, filled] = np.bitwise_xor.reduceat(mix(~ngrams), ends[filled]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, found)], names=["doc_id", "n_shingles", "set_sum", "set_xor"]
            )

    return run


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers with all their first bytes together, then all second ones and so on: like bytes compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _part_holders(words_per_ngram: int, percent: int, common_table):
    """The parts of the documents' sets and the document that holds each, packed into one row for each range of parts.

    Where documents of a slice share a part, only the one with the smallest id is
    left to find others; the rest share with it a part that nobody else has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        similarity, common = Similarity(percent), common_table.value
        for batch in text_slices(batches, TASK_BYTES):
            keys = [similarity.part_keys(s, common) if len(s) else s for s in _sets(batch, words_per_ngram)]
            docs = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(k) for k in keys])
            parts = np.concatenate([np.empty(0, np.uint64), *keys])
            del keys
            docs, parts, first, leaders = _with_leaders(docs, parts)
            named = np.unique(np.stack([docs[~first], leaders[~first]]), axis=1)
            own = mix(named[0].astype(np.uint64) + mix(named[1].astype(np.uint64)))
            parts = np.concatenate([parts[first], own, own]) >> np.uint64(64 - PART_BITS)
            docs = np.concatenate([docs[first], named[0], named[1]])
            order = np.argsort(parts)
            docs, parts = docs[order], parts[order]
            cuts = np.searchsorted(parts, np.arange(PART_RANGES + 1, dtype=np.uint64) << np.uint64(PART_BITS - PART_RANGES.bit_length() + 1))
            held = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.astype(np.int32)), *(pa.array([packed(x[cuts[i] : cuts[i + 1]]) for i in held], pa.binary()) for x in (parts, docs))],
                names=["range", "parts", "docs"],
            )

    return run


def _with_leaders(docs: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Documents and their parts in order of the parts, which rows are a part's first, and each part's smallest document."""
    order = np.lexsort((docs, parts))
    docs, parts = docs[order], parts[order]
    first = np.ones(len(parts), bool)
    first[1:] = parts[1:] != parts[:-1]
    return docs, parts, first, docs[first][np.cumsum(first) - 1]


def _sharing_parts(held: pa.Table) -> pa.Table:
    """Of one range of parts: each document with the smallest one that has a part in common with it."""
    parts, docs = (np.concatenate([unpacked(x.as_py()) for x in held.column(c)]) for c in ("parts", "docs"))
    docs, _, _, leaders = _with_leaders(docs.view(np.int64), parts)
    others = docs != leaders
    return pa.table({"a": docs[others], "b": leaders[others]})


def _join_groups(words_per_ngram: int, percent: int):
    """Links within each (group, block pair) of rows that come sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, docs, sets = None, [], []

        def links() -> pa.RecordBatch:
            pairs = linked_sets(sets, percent)
            return pa.RecordBatch.from_arrays(
                [pa.array([docs[p[side]] for p in pairs], pa.int64()) for side in (0, 1)], names=["a", "b"]
            )

        for batch in text_slices(batches, SLICE_BYTES):
            columns = (batch.column(c).to_pylist() for c in ("cluster", "block", "other", "doc_id"))
            for *group, doc, ngrams in zip(*columns, _sets(batch, words_per_ngram), strict=True):
                if key != group:
                    if len(sets) > 1:
                        yield links()
                    key, docs, sets = group, [], []
                docs.append(doc)
                sets.append(ngrams)
        if len(sets) > 1:
            yield links()

    return run


def near_duplicates(
    docs: DataFrame, words_per_ngram: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per input row: doc_id, n_shingles (size of the set) and
    component_id, the smallest doc_id that is connected with it through links.
    A text with fewer words than an n-gram counts as one n-gram; null texts and
    texts without words have none and stay alone. Rows that share a doc_id count
    as one document; rows without one are left out. An empty table gives an
    empty one; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    common = docs.sparkSession.sparkContext.broadcast(common_ngrams(rows, words_per_ngram))
    signed = written(
        rows.mapInArrow(returning_memory(_set_digests(words_per_ngram)), "doc_id long, n_shingles long, set_sum long, set_xor long"),
        "ngram-sets",
    )
    # There are several parts to an n-gram set, so they are never written, only shuffled once, and packed for that.
    holders = rows.mapInArrow(returning_memory(_part_holders(words_per_ngram, percent, common)), "range int, parts binary, docs binary")
    sharing = holders.groupBy("range").applyInArrow(_sharing_parts, "a long, b long")
    clusters = connected_components(sharing).withColumnRenamed("component", "cluster")

    same_set = ["n_shingles", "set_sum", "set_xor"]
    firsts = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    members = firsts.join(clusters, F.col("first_id") == F.col("node")).select("first_id", "cluster", "n_shingles")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("ngrams")).where("members > 1")
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_SETS, F.col("ngrams") / BLOCK_NGRAMS)).cast("int")
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    placed = (
        members.join(sizes, "cluster")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("met", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("first_id", "cluster", F.least("own", "met").alias("block"), F.greatest("own", "met").alias("other"))
    )
    texts = rows.join(placed, F.col("doc_id") == F.col("first_id")).drop("first_id")
    links = (
        texts.repartition("cluster", "block", "other")
        .sortWithinPartitions("cluster", "block", "other")
        .mapInArrow(returning_memory(_join_groups(words_per_ngram, percent)), "a long, b long")
    )
    components = connected_components(links).withColumnRenamed("node", "first_id")
    found = firsts.join(components, "first_id", "left")
    return signed.select("doc_id", *same_set).join(found, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")
    )
