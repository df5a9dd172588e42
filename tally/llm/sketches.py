"""Document fingerprints that keep a fixed fraction of all shingle hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_REMEMBERED = 100_000
_AT_ONCE = 1 << 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class _WordHashes(dict):
    """The hash of each word, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_words = _WordHashes()


def _kept(text: str | None, words_each: int, fraction: float) -> np.ndarray:
    """The distinct shingle hashes below ``fraction`` of their range, in order."""
    words = (text or "").lower().split()
    width = min(words_each, len(words))
    if not width:
        return np.empty(0, np.uint64)
    found = []
    for i in range(0, len(words) - width + 1, _AT_ONCE):
        some = words[i : i + _AT_ONCE + width - 1]
        hashes = np.fromiter(map(_words.__getitem__, some), np.uint64, len(some))
        mixed = np.zeros(len(some) - width + 1, np.uint64)
        for k in range(width):
            mixed = (mixed ^ hashes[k : k + len(mixed)]) * _ODD[0]
            mixed ^= mixed >> np.uint64(29)
        mixed *= _ODD[1]
        mixed ^= mixed >> np.uint64(32)
        found.append(mixed[mixed < np.uint64(fraction * 2**64)] if fraction < 1 else mixed)
    return np.unique(np.concatenate(found))


def sketch(text: str | Column, shingle_words: int = 5, fraction: float = 0.25) -> Column:
    """The fingerprint of a text column as a string, equal for equal texts.

    It is a digest of the whole text, a colon, and every hash of a shingle of
    ``shingle_words`` words (lower-cased; a shorter text is one shingle) that
    falls into the lowest ``fraction`` of all hashes, as 16 hexadecimal digits
    each.  As the threshold is the same for all texts, the hashes of a
    collection are the union of its members', and the part of a short text
    inside a long one can be estimated from them.  Texts that share ten or more
    shingles have a hash in common in all but 1 of 18 cases at a ``fraction`` of
    one quarter.  Null counts as empty.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                f"{xxhash.xxh64_hexdigest(t or '')}:{_kept(t, shingle_words, fraction).astype('>u8').tobytes().hex()}"
                for t in texts
            ],
            dtype=object,
        )

    return prints(text)


def _shared(a: str | None, b: str | None) -> tuple[int, int, int]:
    """The numbers of hashes in both sketches, in ``a`` and in ``b``."""
    x, y = (np.frombuffer(bytes.fromhex(s.partition(":")[2]), ">u8") for s in (a, b))
    return len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)


def containment(a: str | Column, b: str | Column) -> Column:
    """The estimated part of the smaller of two sketched texts that the other contains, from 0 to 1.

    Texts with equal digests contain each other whole.  Otherwise a sketch
    without hashes shares nothing.  Null if a sketch is null.
    """

    @F.pandas_udf("double")
    def part(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right):
            if x is None or y is None:
                found.append(None)
            elif x == y:
                found.append(1.0)
            else:
                both, n, m = _shared(x, y)
                found.append(both / min(n, m) if n and m else 0.0)
        return pd.Series(found, dtype="float64")

    return part(a, b)
