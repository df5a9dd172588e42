"""Exact token counts and token ids of whole texts, merging each distinct word only once."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Letters, numbers and white space up to U+017F, where the classes of all Unicode versions agree.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ſ"
_NUMBERS = "0-9²³¹¼-¾"
_SPACES = "\\t-\\r \x85\xa0"
#: Texts of these characters (with dashes, quotes and currency signs) are split here; others by the tokenizer.
_LATIN = re.compile("[\0-ſ‐-‧‰-⁞₠-₿]*")
_SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"
_BYTE_LEVEL = re.compile(
    f"{_SUFFIXES}| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_WORD_LEVEL = re.compile(f"{_SUFFIXES}|[{_LETTERS}]+|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")

#: Byte-level models write a printable Latin-1 byte as itself and the other bytes, in order, as U+0100 onwards.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

#: Words remembered by a task; beyond, it starts afresh. Longer words are merged each time.
_REMEMBERED = 300_000
_LONGEST = 64


def _merged(tokenizer: Tokenizer, piece: str) -> list:
    """The tokens of a single pre-token."""
    return tokenizer.model.tokenize(piece.encode().decode("latin-1").translate(_BYTE_SIGNS))


class ByteLevelCounts(dict):
    """The number of tokens of each pre-token of a byte-level BPE tokenizer.

    Starts with the vocabulary strings that are proven to encode alone as one
    token; any other pre-token is merged when it first occurs.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        ids = range(self.tokenizer.get_vocab_size(with_added_tokens=False))
        alone = self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
        encoded = self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)
        super().__init__((text, 1) for i, text, e in zip(ids, alone, encoded) if e.ids == [i])
        self.whole = len(self)

    def __missing__(self, piece: str) -> int:
        n = len(_merged(self.tokenizer, piece))
        if len(piece) <= _LONGEST:
            if len(self) >= self.whole + _REMEMBERED:
                for known in list(self)[self.whole :]:
                    del self[known]
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special.search(text) or not _LATIN.fullmatch(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, _BYTE_LEVEL.findall(text)))


class WordLevelIds(dict):
    """The ids of each word of a lower-casing BPE tokenizer with word ends, as little-endian bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")

    def __missing__(self, word: str) -> bytes:
        ids = np.array([token.id for token in _merged(self.tokenizer, word)], "<u4").tobytes()
        if len(word) <= _LONGEST:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.special.search(text) or not _LATIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, _WORD_LEVEL.findall(text.lower())))


@cache
def byte_level_counts(path: str) -> ByteLevelCounts:
    return ByteLevelCounts(path)


@cache
def word_level_ids(path: str) -> WordLevelIds:
    return WordLevelIds(path)


def token_count(text: str | Column, tokenizer: str) -> Column:
    """How many tokens the byte-level BPE tokenizer in the file ``tokenizer`` makes of a text column.

    No begin, end or other special tokens are added; their strings inside a
    text count as one token each, as the tokenizers library has it.  Null
    counts as empty.  The file must be readable on every executor.
    """

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([byte_level_counts(tokenizer).count(t) for t in texts], dtype="int64")

    return counted(text)
