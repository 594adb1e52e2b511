"""Text quality by compression: which labelled texts help more to compress a new one?

Two zstandard dictionaries are trained, one on text labelled good and one on text
labelled bad. A text is compressed with each, piece by piece; the difference of the
two sizes, relative to the text's own, says which kind it resembles, and a size near zero
gives away a text that only repeats itself. A logistic curve, fitted on labelled texts
that no dictionary has seen, turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from kelvin.llm.scratch import written
from kelvin.llm.workers import returning_memory

#: Pieces are compressed apart, so that a long text can't become its own dictionary.
PIECE_CHARS = 2048
#: Texts of each label that the model is fitted on, and pieces of them in a dictionary, at most.
MAX_TEXTS, MAX_PIECES = 8000, 4000
DICTIONARY_BYTES, LEVEL = 112 * 1024, 3
FITTING_TASKS = 16


@dataclass
class QualityModel:
    """Both dictionaries, and the weights of the curve: size difference, density, constant."""

    good: bytes
    bad: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False)
            for d in (self.good, self.bad)
        ]

    def measure(self, text: str | None) -> tuple[float, float]:
        """Difference of the whole text's compressed sizes, and the logarithm of the smaller, both against its bytes."""
        text, sizes, length = text or "", [0, 0], 0
        for i in range(0, len(text), PIECE_CHARS):
            piece = text[i : i + PIECE_CHARS].encode("utf-8", "surrogatepass")
            length += len(piece)
            for c, compressor in enumerate(self._compressors):
                sizes[c] += len(compressor.compress(piece))
        if not length:
            return 0.0, 0.0
        return (sizes[1] - sizes[0]) / length, min(0.0, float(np.log(min(sizes) / length)))

    def score(self, text: str | None) -> float:
        """The probability that a text is good."""
        return float(_curve(np.array([*self.measure(text), 1.0]) @ self.weights))


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _dictionary(pieces: list[str]) -> bytes:
    samples = [p.encode("utf-8", "surrogatepass") for p in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:] or b"-" * 8


def _logistic(features: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights by Newton's method, held slightly towards zero so that clean splits stay finite.

    Each row counts ``counts`` times.
    """
    weights, hold = np.zeros(features.shape[1]), 1e-3
    for _ in range(100):
        p = _curve(features @ weights)
        hessian = (features * (counts * p * (1 - p))[:, None]).T @ features + hold * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ (counts * (labels - p)) - hold * weights)
        weights = weights + np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> QualityModel:
    """Fit the classifier on the texts that ``labels`` calls good (1) or bad (0); other labels are ignored.

    Of each label at most MAX_TEXTS documents, chosen by a hash of their id, take
    part. Half of them supply the dictionaries, the other half fits the curve,
    weighted back to the labels' true shares. With one label only, every text gets
    a score near it; without labels, 0.5.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("labelled"), F.col(label).cast("int").alias("label"))
    of_label = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    good, bad = (usable.where(F.col("label") == v).orderBy(F.xxhash64("labelled"), "labelled").limit(MAX_TEXTS) for v in (1, 0))
    # At most 2 * MAX_TEXTS rows of an id and a label, so every task can hold them.
    chosen = written(
        docs.join(F.broadcast(good.union(bad)), F.col(doc_id) == F.col("labelled"))
        .where(F.length(text) > 0)
        .select(F.col(text).alias("text"), "label", (F.xxhash64(text) % 2 == 0).alias("for_dictionary"))
        .repartition(FITTING_TASKS),
        "labelled-texts",
    )
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(PIECE_CHARS))
    pieces = chosen.where("for_dictionary").select(
        "label", F.explode(F.transform(starts, lambda s: F.substring("text", s, F.lit(PIECE_CHARS)))).alias("piece")
    )
    sample = {
        value: [r["piece"] for r in pieces.where(F.col("label") == value).orderBy(F.xxhash64("piece")).limit(MAX_PIECES).collect()]
        for value in (0, 1)
    }
    model = QualityModel(_dictionary(sample[1]), _dictionary(sample[0]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.measure(t.as_py()) for t in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("label")], names=["difference", "density", "label"]
            )

    unseen = chosen.where("NOT for_dictionary").select("text", "label")
    found = unseen.mapInArrow(returning_memory(measure), "difference double, density double, label int").toPandas()
    if len(found):
        features = np.column_stack([found["difference"], found["density"], np.ones(len(found))])
        shares = found["label"].map(of_label) / found.groupby("label")["label"].transform("size")
        model.weights = _logistic(features, found["label"].to_numpy(float), (shares / shares.mean()).to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with score added: the probability that a text is good, judged by the whole text alone.

    Null and empty texts all get the same score. A column named score is replaced;
    other columns and repeated rows stay, and an empty table gives an empty one.
    """
    docs = docs.drop("score")
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(text)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*columns, "score"])

    return docs.mapInArrow(returning_memory(run), StructType([*docs.schema, StructField("score", DoubleType())]))
