"""An index of text files that tells where any word occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import NON_WORD
from tally.operators.words import tokens
from tally.scratch import new_folder
from tally.sources.tables import read_table

_SCHEMA = "word STRING, file_name STRING, n BIGINT, lines ARRAY<BIGINT>"


def index_words(lines: DataFrame) -> DataFrame:
    """(word, file_name, n, lines) for every word of ``lines`` (file_name, line_no, value).

    Words are runs of letters, digits and underscores in lower case; ``n``
    counts all their occurrences and ``lines`` has the numbers of the lines
    that hold them, ascending and each once.
    """
    words = tokens(lines, "value", NON_WORD, keep=("file_name", "line_no")).where("word <> ''")
    by_line = words.groupBy(F.lower("word").alias("word"), "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return by_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("lines")
    )


def write_index(index: DataFrame, path: str) -> None:
    """Write an index in the order of its words, each file holding a range of them.

    A word that very many files hold is spread over several.
    """
    index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name").write.parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Where ``word`` occurs, in any case, from a written index.

    Parquet keeps the first and last word of each part, so parts that can't hold it are skipped.
    """
    return spark.read.schema(_SCHEMA).parquet(path).where(F.col("word") == F.lower(F.lit(word)))


def word_index(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the index of the ``text_lines`` files to ``path`` and return it."""
    path = path or new_folder(spark, "word-index")
    write_index(index_words(read_table(spark, folder, "text_lines")), path)
    return spark.read.schema(_SCHEMA).parquet(path)


# The capital I with a dot becomes two characters, an i and a combining dot.
WORD_INDEX_SQL = r"""
WITH words AS (
    SELECT file_name, line_no,
           lower(unnest(regexp_extract_all(replace(value, chr(304), 'i' || chr(775)), '[\p{L}\p{N}_\x{307}]+'))) AS word
    FROM text_lines
)
SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines FROM words GROUP BY word, file_name
"""
