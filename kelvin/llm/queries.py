"""The operators applied to whole tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvin.llm import language, licences, near, pieces, quality, resampling, sharding, spans, tiling, topk, whitening


#: Texts on which the rebuilt tokenizer must agree with the SentencePiece library before it runs.
PARITY_TEXTS = 200


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, equal texts together."""
    shards = sharding.minimax_shards(_table(spark, tables_dir, "documents"), shards=24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return topk.exact_top_k(vectors, is_query=F.col("vec_id") % 20 == 0, k=20, scale=64)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with passages that an earlier place already holds removed from their texts."""
    return spans.remove_repeats(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and how much of it is there."""
    return tiling.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of them, by id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def piece_ids(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document under a SentencePiece model, by default the one in TOKENIZER_DIR."""
    codec = pieces.PieceCodec(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, tables_dir, "documents")
    codec.verify([r["text"] or "" for r in docs.select("text").limit(PARITY_TEXTS).collect()])
    return pieces.encode_documents(docs, codec)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more on word trigrams."""
    return near.near_duplicates(_table(spark, tables_dir, "documents"), words_per_ngram=3, percent=90)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model probability of every document; a tenth of them, by id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = language.text_probabilities(_table(spark, tables_dir, "documents"), training=~held_out)
    return scores.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def licence_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that declares a known licence."""
    return licences.licence_statements(_table(spark, tables_dir, "documents"))


def whitened_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"), components=8)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, and among them the twentieth part drawn for being like the benchmark's texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), percent=5)
