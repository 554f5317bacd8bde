"""Text jobs over ``text_lines``: tokens, word counts, ranking and watched-word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text
from tessera.sources.tables import read_table

TOP_N = 100
WATCHED_WORD = "nginx"
SUPPORT = 0.001
ERROR = 0.0001


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Every token occurrence of every line."""
    return text.tokenize(read_table(spark, root, "text_lines"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each distinct token."""
    return text.word_count(read_table(spark, root, "text_lines"))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent tokens, ties by word in byte order."""
    return text.top_words(text.word_count(read_table(spark, root, "text_lines")), TOP_N)


def token_counter(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens and of tokens equal to the watched word."""
    return text.token_counter(read_table(spark, root, "text_lines"), WATCHED_WORD)


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Words above 0.1% of all tokens, with counts within 0.01% of all tokens, in bounded memory."""
    return text.frequent_words(read_table(spark, root, "text_lines"), SUPPORT, ERROR)


# Reference SQL (DuckDB) stating what each job returns, for tests.
TOKENS_SQL = r"""
SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM ({TOKENS_SQL}) t GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count
FROM ({WORD_COUNT_SQL}) c ORDER BY count DESC, word LIMIT {TOP_N}
"""

TOKEN_COUNTER_SQL = f"""
SELECT count(*)::BIGINT AS tokens, count_if(word = '{WATCHED_WORD}')::BIGINT AS matched FROM ({TOKENS_SQL}) t
"""

