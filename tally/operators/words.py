"""Word frequencies: tokenize, filter stop words, count, threshold, top terms."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import WHITESPACE, split_on

# Word lists up to this many entries are inlined in the plan as a literal set,
# evaluated inside the scan's generated code.  Longer lists are joined.
INLINE_LIST_LIMIT = 2_000


def tokens(
    df: DataFrame,
    column: str = "value",
    pattern: str = WHITESPACE,
    word: str = "word",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per token of ``column`` split at ``pattern``; empty tokens are kept.

    A NULL value gives no row.
    """
    return df.select(*keep, F.explode(split_on(F.col(column), pattern)).alias(word))


def _lowered_words(words: DataFrame | Iterable[str], column: str = "word") -> DataFrame | list[str]:
    """A word list, lower-cased and distinct: a sorted Python list when it is short,
    else a one-column DataFrame (``_w``)."""
    if isinstance(words, DataFrame) and "_w" in words.columns and len(words.columns) == 1:
        return words
    if isinstance(words, DataFrame):
        lowered = words.select(F.lower(F.col(column)).alias("_w")).distinct()
        head = lowered.limit(INLINE_LIST_LIMIT + 1).collect()
        if len(head) <= INLINE_LIST_LIMIT:
            return sorted(r["_w"] for r in head)
        return lowered
    return sorted({w.lower() for w in words})


def without_stopwords(
    df: DataFrame, stopwords: DataFrame | Iterable[str], word: str = "word", list_column: str = "word"
) -> DataFrame:
    """Drop rows whose ``word``, lower-cased, equals a lower-cased stop word.

    The counts keep case: only the lookup ignores it.  ``stopwords`` is a
    Python collection or a DataFrame with the words in ``list_column``.  A
    short list is applied as a filter before any shuffle; a long one by an
    anti join on the lower-cased word.
    """
    lowered = stopwords if isinstance(stopwords, list) else _lowered_words(stopwords, list_column)
    if isinstance(lowered, list):
        lowered = sorted({w.lower() for w in lowered})
        if not lowered:
            return df
        return df.where(~F.lower(F.col(word)).isin(lowered))
    return df.join(lowered, F.lower(F.col(word)) == F.col("_w"), "left_anti")


def word_counts(
    df: DataFrame,
    column: str = "value",
    pattern: str = WHITESPACE,
    stopwords: DataFrame | Iterable[str] | None = None,
    word: str = "word",
    count: str = "n",
) -> DataFrame:
    """Occurrences of each exact token of ``column`` (case and punctuation kept).

    The count is a partial aggregate per task followed by one shuffle on the
    word, so a frequent word is combined map-side rather than sent row by row.
    Stop words, when given, are dropped: a short list as a filter on the
    tokens before counting, a long one by an anti join on the counted words,
    so that the join sees each word once however frequent it is.  A stream
    joins its tokens instead, as its counts change with every trigger.
    """
    t = tokens(df, column, pattern, word)
    if stopwords is None:
        return t.groupBy(word).agg(F.count(F.lit(1)).alias(count))
    lowered = _lowered_words(stopwords)
    if isinstance(lowered, list):
        return without_stopwords(t, lowered, word).groupBy(word).agg(F.count(F.lit(1)).alias(count))
    if df.isStreaming:
        return without_stopwords(t, lowered, word).groupBy(word).agg(F.count(F.lit(1)).alias(count))
    counts = t.groupBy(word).agg(F.count(F.lit(1)).alias(count))
    return counts.join(lowered, F.lower(F.col(word)) == F.col("_w"), "left_anti")


def at_least(counts: DataFrame, min_count: int, count: str = "n") -> DataFrame:
    """Keep groups whose count is at least ``min_count`` (a HAVING filter)."""
    return counts.where(F.col(count) >= F.lit(min_count))


def top_terms(
    counts: DataFrame,
    k: int = 300,
    min_count: int = 20,
    min_terms: int = 3,
    word: str = "word",
    count: str = "n",
) -> DataFrame:
    """The ``k`` most frequent words with at least ``min_count`` occurrences, and weights.

    Ties break by word in code point order.  ``weight`` is the count over the
    largest count, so the first word weighs 1.  Fewer than ``min_terms``
    surviving words give an empty result.  The cut is a top-k per task
    followed by a merge of at most ``k`` rows per task; the weights are then
    computed over those ``k`` rows only.
    """
    top = at_least(counts, min_count, count).orderBy(F.col(count).desc(), F.col(word).asc()).limit(k)
    return weigh_terms(top, min_terms, word=word, count=count)


def weigh_terms(
    top: DataFrame, min_terms: int = 3, by: tuple[str, ...] = (), word: str = "word", count: str = "n"
) -> DataFrame:
    """Add ``weight = n / largest n`` to already cut top terms, per group of ``by``.

    Groups with fewer than ``min_terms`` words are dropped.  The input holds
    at most k rows per group, so the windows stay small.
    """
    group = Window.partitionBy(*by)
    return (
        top.withColumn("_terms", F.count(F.lit(1)).over(group))
        .withColumn("weight", F.col(count).cast("double") / F.max(count).over(group))
        .where(F.col("_terms") >= F.lit(min_terms))
        .select(*by, word, count, "weight")
    )


def mentions_any(text: Column, keywords: Iterable[str], pattern: str) -> Column:
    """True when a token of ``text`` split at ``pattern`` equals a keyword, ignoring case."""
    from tally.functions.text import lower_all

    wanted = sorted({k.lower() for k in keywords})
    if not wanted:
        return F.lit(False)
    return F.exists(lower_all(split_on(text, pattern)), lambda token: token.isin(wanted))
