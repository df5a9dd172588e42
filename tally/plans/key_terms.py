"""The words that set each text file apart from the rest of a collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import NON_WORD
from tally.operators.words import tokens
from tally.sources.tables import read_table


def document_key_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each file with the highest n * ln(files / files with the word).

    Words are runs of letters, digits and underscores in lower case.  Words in
    every file score 0 and are left out; ties go by word.
    """
    lines = read_table(spark, folder, "text_lines")
    files = lines.select(F.count_distinct("file_name")).first()[0]
    words = tokens(lines, "value", NON_WORD, keep=("file_name",)).where("word <> ''")
    counts = words.groupBy("file_name", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < files)
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.log(F.lit(float(files)) / F.col("files")), 6))
    place = F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), "word"))
    return scored.withColumn("position", place).where(F.col("position") <= k).select("file_name", "word", "position", "n", "score")
