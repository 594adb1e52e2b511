"""Word jobs over text lines: tokenizers, exact counts, top words and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelvin.operators import words as Wd
from kelvin.session import scratch_path
from kelvin.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


# Whitespace tokens in DuckDB: split on the same six ASCII characters, empty tokens dropped.
_WS = "'[ \\t\\n\\x0B\\f\\r]+'"
_WS_TOKENS = f"""
SELECT line_id, source, t.token, t.pos FROM (
  SELECT line_id, source,
         unnest(list_filter(regexp_split_to_array(line, {_WS}), lambda x: x <> '')) AS token,
         generate_subscripts(list_filter(regexp_split_to_array(line, {_WS}), lambda x: x <> ''), 1) AS pos
  FROM text_lines) t
"""

# Single-space tokens: trailing spaces removed; a line of spaces gives none, an empty line one ''.
_SPACE_LIST = (
    "CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(line, ' '), ' ') END"
)
_SPACE_TOKENS = f"""
SELECT line_id, unnest({_SPACE_LIST}) AS token, generate_subscripts({_SPACE_LIST}, 1) AS pos
FROM text_lines
"""


def tokenize_space_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Wd.tokenize_space(_lines(spark, tables_dir))


TOKENIZE_SPACE_SQL = f"SELECT line_id, pos::INTEGER AS pos, token FROM ({_SPACE_TOKENS})"


def tokenize_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Wd.tokenize_whitespace(_lines(spark, tables_dir))


TOKENIZE_WHITESPACE_SQL = f"SELECT line_id, pos::INTEGER AS pos, token FROM ({_WS_TOKENS})"


def file_word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each word's count below ``out_dir`` (default: a fresh scratch folder) and return them."""
    out = out_dir or scratch_path(spark, "file_word_count")
    Wd.file_word_count(_lines(spark, tables_dir)).write.mode("overwrite").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


FILE_WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({_SPACE_TOKENS}) GROUP BY 1"


def word_count_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Wd.word_count_by_source(_lines(spark, tables_dir))


WORD_COUNT_BY_SOURCE_SQL = f"SELECT source, token AS word, count(*) AS count FROM ({_WS_TOKENS}) GROUP BY 1, 2"


def top_words_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return Wd.top_words(_lines(spark, tables_dir), k)


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word COLLATE "binary")::INTEGER AS rank, word, count
FROM (SELECT token AS word, count(*) AS count FROM ({_WS_TOKENS}) GROUP BY 1)
ORDER BY count DESC, word COLLATE "binary" LIMIT 20
"""


def approx_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Wd.approx_distinct_words(_lines(spark, tables_dir))


def approx_heavy_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Wd.approx_heavy_words(_lines(spark, tables_dir))


# Exact values the estimates are checked against (error bounds, not equality).
EXACT_DISTINCT_WORDS_SQL = f"SELECT source, count(DISTINCT token) AS distinct_words FROM ({_WS_TOKENS}) GROUP BY 1"
EXACT_WORD_COUNTS_SQL = f"SELECT token AS word, count(*) AS count FROM ({_WS_TOKENS}) GROUP BY 1"
