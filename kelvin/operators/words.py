"""Tokenizers and word counts over text lines, exact and approximate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, LF, vertical tab, form feed, CR. No-break space is a letter here.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]+"


def space_tokens(line: Column) -> Column:
    """Tokens at single spaces; empty tokens at the end go, leading and inner ones stay.

    An empty line gives one empty token; a line of spaces gives none.
    """
    stripped = F.regexp_replace(line, " +\\z", "")
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1)
    )


def whitespace_tokens(line: Column) -> Column:
    """Tokens at runs of ASCII whitespace, with empty tokens dropped."""
    return F.filter(F.split(line, ASCII_WHITESPACE, -1), lambda t: t != "")


def _explode(lines: DataFrame, tokens: Column, keep: list[str]) -> DataFrame:
    return lines.select(*keep, F.posexplode(tokens).alias("_pos", "token")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("pos"), "token"
    )


def tokenize_space(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """line_id, pos (1-based), token for each single-space token."""
    return _explode(lines, space_tokens(F.col("line")), keep or ["line_id"])


def tokenize_whitespace(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """line_id, pos (1-based among the line's tokens), token for each whitespace token."""
    return _explode(lines, whitespace_tokens(F.col("line")), keep or ["line_id"])


def word_count(tokens: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(keys..., word, count): one row per distinct token; map-side combine before the shuffle."""
    keys = keys or []
    return tokens.groupBy(*keys, F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def file_word_count(lines: DataFrame) -> DataFrame:
    """Words at single spaces, counted over every line (the batch word count)."""
    return word_count(lines.select(F.explode(space_tokens(F.col("line"))).alias("token")))


def whitespace_word_count(lines: DataFrame) -> DataFrame:
    """Words at runs of whitespace, counted over every line."""
    return word_count(lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("token")))


def word_count_by_source(lines: DataFrame) -> DataFrame:
    """source, word, count for whitespace tokens of each channel."""
    tokens = lines.select("source", F.explode(whitespace_tokens(F.col("line"))).alias("token"))
    return word_count(tokens, ["source"])


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """rank, word, count of the k most frequent whitespace tokens; ties by code point.

    Counts are aggregated first (one row per word); the ordered limit then keeps
    the best k of each partition before they meet, so the final step sees at
    most k rows per partition.
    """
    counts = whitespace_word_count(lines)
    # Comparing UTF-8 bytes orders strings by code point.
    order = [F.col("count").desc(), F.encode("word", "UTF-8").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count"
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """source and an estimate of its distinct whitespace tokens (HyperLogLog++, ~1% error)."""
    tokens = lines.select("source", F.explode(whitespace_tokens(F.col("line"))).alias("token"))
    return tokens.groupBy("source").agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_words")
    )


def approx_heavy_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    N, the number of tokens, is one small aggregate; the counts are combined map
    side, so each word costs one row per task before the shuffle. The reported
    counts are exact, which meets any error bound.
    """
    n = lines.agg(F.sum(F.size(whitespace_tokens(F.col("line")))).alias("n")).first()["n"] or 0
    return whitespace_word_count(lines).where(F.col("count") >= F.lit(share * n)).select(
        "word", F.col("count").cast("double").alias("approx_count")
    )
