"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The prediction for texts without a letter.
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three characters in ``text``, and how often each occurs.

    Letters are lower-cased and whatever lies between words counts as one
    blank, so an n-gram shows where words begin and end.  An n-gram is a
    number with 21 bits for each character.
    """
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(np.int64)
    chars = np.where(_letters()[chars], chars, 32)
    chars = chars[np.append(True, (chars[1:] != 32) | (chars[:-1] != 32))]
    pairs = chars[:-1] << 21 | chars[1:]
    triples = pairs[:-1] << 21 | chars[2:]
    return np.unique(np.concatenate([chars[chars != 32], pairs, triples[chars[1:-1] != 32]]), return_counts=True)


def _most_frequent(grams: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` most frequent n-grams in order, ties by their number."""
    return grams[np.argsort(-counts, kind="stable")[:n]]


class Profiles:
    """The most frequent n-grams of each language, in order of frequency."""

    def __init__(self, ranked: dict[str, list[int]], size: int):
        self.languages = sorted(ranked)
        self.size = size
        self.grams = np.unique(np.array([g for r in ranked.values() for g in r], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for i, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, ranked[language]), i] = range(len(ranked[language]))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest out-of-place distance, and how alike its profile is, from 0 to 1."""
        grams, counts = _grams(text or "")
        if not (grams >> 21 == 0).any():
            return UNDETERMINED, 0.0
        if not self.languages:
            return UNDETERMINED, 0.0
        own = _most_frequent(grams, counts, self.size)
        at = np.searchsorted(self.grams, own)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        ranks = self.ranks[at]
        moved = np.where(ranks < 0, self.size, np.minimum(abs(ranks - np.arange(len(own))[:, None]), self.size))
        distances = moved.sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], float(1 - distances[best] / (self.size * len(own)))


def learn_profiles(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    size: int = 400,
    texts_per_language: int = 5000,
) -> Profiles:
    """Learn a profile of ``size`` n-grams for every non-null ``lang`` of ``labelled``.

    About ``texts_per_language`` texts of each language are read, chosen by a
    hash of the text, or all if there are fewer.  Rows with a null text or
    language teach nothing; repeated rows are read together or not at all.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    shares = {r["lang"]: min(1.0, texts_per_language / r["n"]) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not shares:
        return Profiles({}, size)
    share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for language, texts in frame.groupby("lang")["text"]:
                found = [_grams(t) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in found])).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(grams)), "gram": grams, "n": n})

    totals = sample.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked: dict[str, list[int]] = {}
    for row in totals.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        ranked.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(ranked, size)


def language_of(text: str | Column, profiles: Profiles) -> Column:
    """A struct (lang, score) for a text column.

    ``lang`` is the language whose profile is nearest to the text's own most
    frequent n-grams, ties going to the first in alphabetical order, and
    ``score`` how alike they are: 1 for equal ranks, 0 if no n-gram is shared.
    Null and texts without a letter give ``und`` and 0.
    """

    @F.pandas_udf("lang string, score double")
    def closest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.closest(t) for t in texts], columns=["lang", "score"])

    return closest(text)


def identify_languages(docs: DataFrame, profiles: Profiles, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``id``, lang_pred, score) for every row of ``docs``; see ``language_of``."""
    found = docs.select(F.col(id).alias(id), language_of(F.col(text), profiles).alias("_found"))
    return found.select(id, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
