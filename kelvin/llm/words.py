"""Words of a text as 64-bit hashes, for operators that compare words inside tasks.

A word is a run of bytes other than ASCII white space, with A to Z in lower case.
Two different words share a hash with a chance of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text that is cut into words at a time; so little stays in the processor's cache.
SLICE_BYTES = 1 << 20
#: Longer words are hashed one by one.
LONG_WORD_BYTES = 64
#: Distinct words a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 400_000

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: 1 for every byte that belongs to a word, and the bits that the first 0 to 8 bytes of a number take.
_IN_WORD = bytes(not bytes([b]).isspace() for b in range(256))
_FIRST_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)


class WordHashes(dict):
    """Hashes words on first sight and remembers them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The hashes of the text's words, in order."""
        words = split_words(text)
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: str | None) -> list[bytes]:
    """The text's words in lower case; both byte methods know ASCII only, as intended."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread hashes evenly over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MULTIPLIERS[0]
    values = values ^ (values >> np.uint64(29))
    values = values * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(32))


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` words; a text with fewer words is one run, an empty one none."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        total = mix(total + hashes[i : len(hashes) - n + 1 + i])
    return total


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of their column ``text``; a longer text stays whole."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // max_bytes)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, computed as whole columns, and where each text's words begin, with the end."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = (data.slice(ends[0], ends[-1] - ends[0]).to_pybytes() if data else b"").lower()
    ends = ends - ends[0]
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = np.frombuffer(data.translate(_IN_WORD), bool)
    change = letter[1:] != letter[:-1]
    change[ends] = True  # a word ends with its text
    start = np.flatnonzero(change & letter[1:])
    size = np.flatnonzero(change & letter[:-1]) - start
    # The eight bytes from every place on, as one number.
    eight = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,)).astype(np.uint64)
    hashes = mix(size.astype(np.uint64)) + (eight[start] & _FIRST_BYTES[np.minimum(size, 8)])
    hashes = mix(hashes)
    longer = np.flatnonzero((size > 8) & (size <= LONG_WORD_BYTES))
    for done in range(8, LONG_WORD_BYTES, 8):
        longer = longer[size[longer] > done]
        following = eight[start[longer] + done] & _FIRST_BYTES[np.minimum(size[longer] - done, 8)]
        hashes[longer] = mix(hashes[longer] + following)
    for i in np.flatnonzero(size > LONG_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[start[i] : start[i] + size[i]])
    return hashes, np.searchsorted(start, ends)


def shingle_sets(batch: pa.RecordBatch, n: int, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text in order, text after text, and where each text's begin, with the end."""
    found, counts = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in text_slices([batch], SLICE_BYTES, text):
        hashes, at = _hashed_words(part.column(text))
        words = np.diff(at)
        runs = np.where(words >= n, words - n + 1, np.minimum(words, 1))
        ends = np.concatenate([[0], np.cumsum(runs)])
        whole = np.zeros(len(hashes), bool)  # where a run begins that ends within its text
        whole[np.arange(ends[-1]) + np.repeat(at[:-1] - ends[:-1], runs)] = True
        sets = np.empty(len(hashes), np.uint64)
        if len(hashes) >= n:
            sets[: len(hashes) - n + 1] = shingles(hashes, n)
        for i in np.flatnonzero((words > 0) & (words < n)):
            sets[at[i]] = shingles(hashes[at[i] : at[i + 1]], n)[0]
        sets = sets[whole]
        for start, end in pairwise(ends.tolist()):
            sets[start:end].sort()
        new = np.ones(len(sets), bool)
        new[1:] = sets[1:] != sets[:-1]
        new[ends[:-1][runs > 0]] = True
        found.append(sets[new])
        counts.append(np.diff(np.concatenate([[0], np.cumsum(new)])[ends]))
    return np.concatenate(found), np.cumsum(np.concatenate(counts))
