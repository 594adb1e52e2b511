"""Text probabilities from a log-bilinear neural language model with a full-corpus vocabulary.

Words fall into classes: each of the most frequent words is its own, the rest share
classes by their endings. The model predicts a word's class from the two classes before
it, and the word within its class from corpus counts:

    P(word | context) = P(class | context) * (count + 0.1) / (class total + 0.1 * (words + 1))

The class part is log-bilinear: the context's vectors, each scaled per position, add up to
a prediction that is multiplied with every class vector. It is trained in numpy by noise-
contrastive estimation on class trigrams counted over all training texts, then
normalised for every context in one batched matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvin.llm.scratch import written
from kelvin.llm.words import WordHashes

#: Classes by word ending, and frequent words with a class of their own.
ENDINGS, OWN_CLASSES = 32, 96
CLASSES = ENDINGS + OWN_CLASSES
#: Words whose counts every task holds; the counts of all others are joined.
FREQUENT_WORDS = 131_072
SMOOTHING = 0.1


class EndingHashes(WordHashes):
    """Word hashes whose lowest bits tell the word's ending."""

    def __missing__(self, word: bytes) -> int:
        full = super().__missing__(word)
        self[word] = value = (full & ~(ENDINGS - 1)) | (xxhash.xxh3_64_intdigest(word[-2:]) & (ENDINGS - 1))
        return value

    def tokens(self, text: str | None) -> np.ndarray:
        """The text's words and the end of the text, which no word equals: it holds a space."""
        return np.append(self.of(text), np.uint64(self[b" end"])).view(np.int64)


@dataclass
class FrequentWords:
    """The most frequent words in order of their hashes, with counts and classes."""

    words: np.ndarray
    counts: np.ndarray
    own_class: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> FrequentWords:
        top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toArrow()
        words, times = (top.column(c).to_numpy() for c in ("word", "count"))
        own, order = np.where(np.arange(len(words)) < OWN_CLASSES, ENDINGS + np.arange(len(words)), -1), np.argsort(words)
        return cls(words[order], times[order], own[order])

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts (0 where the word is not among these) and classes of tokens."""
        ending = tokens & (ENDINGS - 1)
        if not len(self.words):
            return np.zeros(len(tokens), np.int64), ending
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        own = self.own_class[at]
        return np.where(known, self.counts[at], 0), np.where(known & (own >= 0), own, ending)


def _contexts(classes: np.ndarray) -> np.ndarray:
    """A number for the two classes before each token; CLASSES stands for the start of the text."""
    padded = np.concatenate([[CLASSES, CLASSES], classes])
    return padded[:-2] * (CLASSES + 1) + padded[1:-1]


def train_log_bilinear(
    cells: np.ndarray, counts: np.ndarray, size: int = 24, steps: int = 1000, batch: int = 2048, noise: int = 64, seed: int = 7
) -> np.ndarray:
    """log10 P(class | context) for every context, from counted cells context * CLASSES + class.

    Each step draws cells as often as the corpus holds them, and noise classes as
    often as they occur; the model learns to tell one from the other.
    """
    rng, total = np.random.default_rng(seed), counts.sum()
    context, target = np.divmod(cells, CLASSES)
    before = np.stack(np.divmod(context, CLASSES + 1))
    unigram = np.bincount(target, counts, CLASSES) + 1.0
    unigram /= unigram.sum()
    weights = {
        "context": rng.normal(0, 0.1, (CLASSES + 1, size)), "position": np.ones((2, size)),
        "class": rng.normal(0, 0.1, (CLASSES, size)), "bias": np.log(unigram),
    }
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    steps = steps if total else 0
    share, noise_share = np.cumsum(counts / max(1, total)), np.cumsum(unigram)
    for step in range(1, steps + 1):
        drawn = np.minimum(np.searchsorted(share, rng.random(batch)), len(cells) - 1)
        false = np.minimum(np.searchsorted(noise_share, rng.random(noise)), CLASSES - 1)
        words, true = before[:, drawn], target[drawn]
        vectors = weights["context"][words]
        predicted = (vectors * weights["position"][:, None]).sum(axis=0)
        true_score = (predicted * weights["class"][true]).sum(axis=1) + weights["bias"][true]
        false_score = predicted @ weights["class"][false].T + weights["bias"][false]
        # The chance of being noise, given the score: what is left to learn from the true, and to unlearn from the false.
        true_error = 1 / (1 + np.exp(np.clip(true_score - np.log(noise * unigram[true]), -30, 30)))
        false_error = -1 / (1 + np.exp(np.clip(np.log(noise * unigram[false]) - false_score, -30, 30)))
        d_predicted = true_error[:, None] * weights["class"][true] + false_error @ weights["class"][false]
        gradient = {k: np.zeros_like(v) for k, v in weights.items()}
        one_hot = np.zeros((CLASSES, batch))
        one_hot[true, np.arange(batch)] = true_error
        gradient["class"] = one_hot @ predicted
        np.add.at(gradient["class"], false, false_error.T @ predicted)
        gradient["bias"] = one_hot.sum(axis=1) + np.bincount(false, false_error.sum(axis=0), CLASSES)
        for i in (0, 1):
            hot = np.zeros((CLASSES + 1, batch))
            hot[words[i], np.arange(batch)] = 1
            gradient["context"] += hot @ (d_predicted * weights["position"][i])
            gradient["position"][i] = (d_predicted * vectors[i]).sum(axis=0)
        rate = 0.02 * (1 - step / (steps + 1))
        for k, (mean, square) in moments.items():
            g = gradient[k] / batch
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            weights[k] += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    scaled = weights["context"] * weights["position"][:, None]
    scores = (scaled[0][:, None] + scaled[1][None]).reshape(-1, size) @ weights["class"].T + weights["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = EndingHashes()
    for batch in batches:
        tokens = [hashes.tokens(t.as_py()) for t in batch.column("text")]
        words, counts = np.unique(np.concatenate([np.empty(0, np.int64), *tokens]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts.astype(np.int64))], names=["word", "count"])


def _count_cells(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, words = EndingHashes(), FrequentWords(*frequent.value)
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for t in batch.column("text"):
                _, classes = words.look_up(hashes.tokens(t.as_py()))
                found.append(_contexts(classes) * CLASSES + classes)
            cells, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts.astype(np.int64))], names=["cell", "count"])

    return run


def _score(frequent, class_scores):
    """Per text: what its frequent words and its classes add up to, and its other words with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, frequent_words, table = EndingHashes(), FrequentWords(*frequent.value), class_scores.value
        for batch in batches:
            rows = {k: [] for k in ("n_tokens", "n_known", "counted", "classes", "rare")}
            for t in batch.column("text"):
                tokens = hashes.tokens(t.as_py())
                counts, classes = frequent_words.look_up(tokens)
                known = counts > 0
                shared = classes < ENDINGS
                log_counts = np.log10(counts[known] + SMOOTHING)
                rows["n_tokens"].append(len(tokens))
                rows["n_known"].append(int(known.sum()))
                rows["counted"].append((float(log_counts.sum()), float(log_counts[shared[known]].sum())))
                rows["classes"].append((
                    float(table["scores"][_contexts(classes), classes].sum(dtype=np.float64)),
                    float(table["totals"][classes[shared]].sum()),
                ))
                words, times = np.unique(tokens[~known], return_counts=True)
                rows["rare"].append([{"word": w, "times": n} for w, n in zip(words.tolist(), times.tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), batch.column("doc_id"), batch.column("training"),
                    pa.array(rows["n_tokens"], pa.int64()), pa.array(rows["n_known"], pa.int64()),
                    *(pa.array([r[i] for r in rows["counted"]], pa.float64()) for i in (0, 1)),
                    pa.array([c[0] - c[1] for c in rows["classes"]], pa.float64()),
                    pa.array(rows["rare"], pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64())]))),
                ],
                names=["row", "doc_id", "training", "n_tokens", "n_known", "counted", "counted_shared", "class_score", "rare"],
            )

    return run


def text_probabilities(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """log10 probabilities of every whole text, learnt from the rows where ``training`` holds.

    Returns doc_id, training, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (smoothed word frequencies alone) and
    score (the model). A null text counts as empty. Rows that repeat are scored,
    and counted, each time; without training rows every word is equally new; an
    empty table gives an empty one. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text")
    )
    learnt = rows.where("training").select("text")
    counts = written(
        learnt.mapInArrow(_count_words, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    words = FrequentWords.of(counts)
    frequent = spark.sparkContext.broadcast((words.words, words.counts, words.own_class))
    cells = learnt.mapInArrow(_count_cells(frequent), "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count"))
    # At most (CLASSES + 1)^2 * CLASSES rows, however large the corpus.
    found = cells.toArrow()
    scores = train_log_bilinear(found.column("cell").to_numpy(), found.column("count").to_numpy())

    # Totals of the shared classes, without the words that have a class of their own.
    own = words.words[words.own_class >= 0].tolist()
    ending = F.col("word").bitwiseAND(F.lit(ENDINGS - 1))
    is_own = F.array_contains(F.lit(own).cast("array<bigint>"), F.col("word")) if own else F.lit(False)
    totals = np.full(ENDINGS, SMOOTHING)
    n = vocabulary = 0
    for r in counts.groupBy(ending.alias("ending"), is_own.alias("own")).agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        n, vocabulary = n + r["n"], vocabulary + r["v"]
        if not r["own"]:
            totals[r["ending"]] += r["n"] + SMOOTHING * r["v"]
    table = spark.sparkContext.broadcast({"scores": scores, "totals": np.log10(totals)})

    scored = written(
        rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            _score(frequent, table),
            "row long, doc_id long, training boolean, n_tokens long, n_known long, counted double, counted_shared double, "
            "class_score double, rare array<struct<word: long, times: long>>",
        ),
        "word-scores",
    )
    count = F.coalesce("count", F.lit(0))
    rest = (
        scored.select("row", F.inline("rare"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(count + SMOOTHING)).alias("rare_counted"),
            F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    each = float(np.log10(n + SMOOTHING * (vocabulary + 1)))
    rare = F.coalesce("rare_counted", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("counted") + rare - F.col("n_tokens") * each).alias("base_score"),
        (F.col("class_score") + F.col("counted_shared") + rare).alias("score"),
    )
