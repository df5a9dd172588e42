"""Jobs over lines of text (``text_lines.parquet``) and the word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import WHITESPACE, split_space, split_whitespace
from tally.operators.words import at_least, top_terms, word_counts
from tally.sources.tables import read_table

MIN_COUNT = 20
TOP_K = 300
MIN_TERMS = 3


def word_list(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The words of one list of ``word_lists`` ('stop' or 'track')."""
    return read_table(spark, folder, "word_lists").where(F.col("list_name") == name).select("word")


def frequent_words(spark: SparkSession, folder: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Whitespace-separated words seen at least ``min_count`` times, with their counts."""
    lines = read_table(spark, folder, "text_lines")
    return at_least(word_counts(lines, "value", WHITESPACE), min_count)


_WORDS = r"SELECT unnest(string_split_regex(value, '[ \t\n\x0B\f\r]+')) AS word FROM text_lines"

FREQUENT_WORDS_SQL = f"SELECT word, count(*) AS n FROM ({_WORDS}) t GROUP BY word HAVING count(*) >= 20"


def non_stop_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every word that is not a stop word; the lookup ignores case, the counts do not."""
    lines = read_table(spark, folder, "text_lines")
    return word_counts(lines, "value", WHITESPACE, stopwords=word_list(spark, folder, "stop"))


_STOP = "SELECT lower(word) FROM word_lists WHERE list_name = 'stop'"

NON_STOP_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS n FROM ({_WORDS}) t
WHERE lower(word) NOT IN ({_STOP}) GROUP BY word
"""


def corpus_top_terms(
    spark: SparkSession, folder: str, k: int = TOP_K, min_count: int = MIN_COUNT, min_terms: int = MIN_TERMS
) -> DataFrame:
    """The ``k`` most frequent non-stop words, each seen at least ``min_count`` times, with weights.

    Stop words are removed before counting, so the cut to ``k`` words only
    ever sees words that may appear in the result.
    """
    counts = non_stop_word_counts(spark, folder)
    return top_terms(counts, k=k, min_count=min_count, min_terms=min_terms)


CORPUS_TOP_TERMS_SQL = f"""
SELECT word, n, CAST(n AS DOUBLE) / max(n) OVER () AS weight FROM (
  SELECT word, count(*) AS n FROM ({_WORDS}) w
  WHERE lower(word) NOT IN ({_STOP})
  GROUP BY word HAVING count(*) >= 20 ORDER BY n DESC, word LIMIT 300) t
QUALIFY count(*) OVER () >= 3
"""


def whitespace_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each line split at runs of whitespace, empty edge tokens kept."""
    lines = read_table(spark, folder, "text_lines")
    return lines.select("file_name", "line_no", split_whitespace("value").alias("tokens"))


WHITESPACE_TOKENS_SQL = r"""
SELECT file_name, line_no, string_split_regex(value, '[ \t\n\x0B\f\r]+') AS tokens FROM text_lines
"""


def space_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each line split at every single space."""
    lines = read_table(spark, folder, "text_lines")
    return lines.select("file_name", "line_no", split_space("value").alias("tokens"))


SPACE_TOKENS_SQL = "SELECT file_name, line_no, string_split(value, ' ') AS tokens FROM text_lines"
