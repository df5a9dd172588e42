"""Telling documents of an unwanted domain by single words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def telling_words(
    examples: DataFrame, is_unwanted: Column, words: str = "words", least_documents: int = 5, least_share: float = 0.9
) -> list[str]:
    """Words that at least ``least_documents`` unwanted examples hold, and hardly any others.

    Of the ``examples`` with such a word at least ``least_share`` are
    unwanted.  Their number limits that of the words.
    """
    known = examples.select(is_unwanted.alias("unwanted"), F.explode(F.array_distinct(words)).alias("word"))
    counts = known.groupBy("word").agg(F.count_if("unwanted").alias("bad"), F.count("*").alias("all"))
    found = counts.filter((F.col("bad") >= least_documents) & (F.col("bad") >= least_share * F.col("all")))
    return sorted(r["word"] for r in found.select("word").collect())


def holds_any(words: str, wanted: list[str]) -> Column:
    """Whether an array of words has one of ``wanted``: one is enough, even in a long text."""
    return F.arrays_overlap(words, F.array(*map(F.lit, wanted))) if wanted else F.lit(False)
