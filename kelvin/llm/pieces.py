"""SentencePiece models run by the ``tokenizers`` library: encode, decode, verify.

The model file is a protobuf message. Its pieces, scores, normaliser and flags are
rebuilt as a ``tokenizers`` pipeline, which encodes whole batches of texts on several
threads. Unigram models keep their scores; BPE models get the merges that their
scores imply. Both fall back to bytes for characters without a piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as spm
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from kelvin.llm.words import text_slices
from kelvin.llm.workers import returning_memory

MARK = "▁"
#: Text that a task takes at a time.
TASK_BYTES = 4 << 20
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def parse_model(path: str) -> spm.ModelProto:
    """Read a SentencePiece model file."""
    proto = spm.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    return proto


def implied_merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best scored result first."""
    merges = []
    for piece, score in scores.items():
        parts = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
        merges += [(-score, a, b) for a, b in parts if a in scores and b in scores]
    return [(a, b) for _, a, b in sorted(merges, key=lambda m: m[0])]


def _normalizer(spec: spm.NormalizerSpec) -> normalizers.Normalizer:
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARK))
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    return normalizers.Sequence(steps)


def build_tokenizer(proto: spm.ModelProto) -> Tokenizer:
    """The ``tokenizers`` pipeline that gives the same ids as the SentencePiece model."""
    pieces, trainer = list(proto.pieces), proto.trainer_spec
    if any(p.type == USER_DEFINED for p in pieces):
        raise ValueError("user-defined pieces are not supported")
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    usable = {p.piece: p.score for p in pieces if p.type in (NORMAL, UNUSED)}
    if trainer.model_type == spm.TrainerSpec.UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in pieces], unk_id=unknown, byte_fallback=trainer.byte_fallback)
    elif trainer.model_type == spm.TrainerSpec.BPE:
        model = models.BPE(
            {p.piece: i for i, p in enumerate(pieces)}, implied_merges(usable), unk_token=pieces[unknown].piece,
            fuse_unk=True, byte_fallback=trainer.byte_fallback,
        )
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(model)
    tokenizer.normalizer = _normalizer(proto.normalizer_spec)
    if all(MARK not in p.lstrip(MARK) for p in usable):
        # No piece reaches from one word into the next, so words can be encoded (and remembered) apart.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    return tokenizer


def piece_bytes(proto: spm.ModelProto) -> list[bytes]:
    """What each id stands for in a text."""
    special = {CONTROL: b"", UNKNOWN: proto.trainer_spec.unk_surface.encode()}
    return [
        bytes([int(p.piece[3:-1], 16)]) if p.type == BYTE else special.get(p.type, p.piece.replace(MARK, " ").encode())
        for p in proto.pieces
    ]


class PieceCodec:
    """A SentencePiece model as bytes; each Python worker builds its own tokenizer from them."""

    def __init__(self, path: str, threads: int = 2) -> None:
        self.proto, self.threads = parse_model(path).SerializeToString(), threads

    def __getstate__(self) -> dict:
        return {"proto": self.proto, "threads": self.threads}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Read by the library when it starts its threads.
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        return build_tokenizer(spm.ModelProto.FromString(self.proto))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @cached_property
    def _pieces(self) -> tuple[list[bytes], int]:
        proto = spm.ModelProto.FromString(self.proto)
        return piece_bytes(proto), int(proto.normalizer_spec.add_dummy_prefix)

    def decode(self, ids: list[list[int]]) -> list[str]:
        """Join the pieces' bytes and drop the space that encoding put in front; broken UTF-8 becomes U+FFFD."""
        table, prefix = self._pieces
        texts = (b"".join(map(table.__getitem__, i)) for i in ids)
        return [(t[prefix:] if t[:1] == b" " else t).decode("utf-8", "replace") for t in texts]

    def verify(self, texts: list[str]) -> None:
        """Raise unless the SentencePiece library gives the same ids for ``texts``."""
        import sentencepiece

        expected = sentencepiece.SentencePieceProcessor(model_proto=self.proto).encode(texts, num_threads=self.threads)
        for text, ours, theirs in zip(texts, self.encode(texts), expected, strict=True):
            if ours != theirs:
                raise ValueError(f"the rebuilt tokenizer differs from the model on {text[:80]!r}")


def _batches_of(texts: list[str], chars: int) -> Iterator[slice]:
    """Slices of about ``chars`` characters, one text at least."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > chars:
            yield slice(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def encode_documents(
    docs: DataFrame, codec: PieceCodec, doc_id: str = "doc_id", text: str = "text", batch_chars: int = 200_000
) -> DataFrame:
    """Token ids of every whole text: doc_id, ids, n_tokens and round_trip.

    round_trip says whether decoding the ids gives the text back; it is false where
    the model's normaliser changes the text. Null and empty texts have no tokens.
    Repeated rows are encoded again; an empty table gives an empty one; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, TASK_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in _batches_of(texts, batch_chars):
                ids = codec.encode(texts[part])
                ids = [i if t else [] for i, t in zip(ids, texts[part], strict=True)]
                same = [a == b for a, b in zip(codec.decode(ids), texts[part], strict=True)]
                counts = np.array([len(i) for i in ids], np.int32)
                offsets = np.concatenate([np.zeros(1, np.int32), np.cumsum(counts, dtype=np.int32)])
                flat = np.fromiter(chain.from_iterable(ids), np.int32, int(offsets[-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[part], pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                     pa.array(counts), pa.array(same, pa.bool_())],
                    names=["doc_id", "ids", "n_tokens", "round_trip"],
                )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(returning_memory(run), "doc_id long, ids array<int>, n_tokens int, round_trip boolean")


def decode_documents(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    """Texts from token ids: doc_id and text. Null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            texts = [t if i is not None else None for t, i in zip(codec.decode([i or [] for i in ids]), ids, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
