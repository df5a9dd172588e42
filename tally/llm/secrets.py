"""Secrets in source code, configuration and prose, found by what they are assigned to."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "named")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Parts of names that promise a secret.
SENSITIVE = re.compile(
    r"pass(word|wd|phrase|code)?$|pwd$|secret|token$|credential|auth$|(api|access|private|secret|signing|encryption|account)_?key$",
    re.IGNORECASE,
)
#: Values that stand in for a secret.
PLACEHOLDER = re.compile(r"(?i)^(<.*>|\$?\{.*\}|%.*%|x+|\*+|\.+|(your|my|some|change|example|dummy|test|todo)[\w-]*|none|null|true|false|undefined)$")

_OPERATOR = re.compile(r":=|=>|(?<![=!<>:])=(?![=~>])|:(?![:/=])")
_NAME = re.compile(r"""([A-Za-z_][\w.-]*)(?:["'\]]|\[["'])*[ \t]*$""")
_TERM = re.compile(r"""[ \t(]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|`([^`\n]*)`|([^\s"'`,;(){}\[\]+]{1,256}+))""")
_PLUS = re.compile(r"[ \t)]*\+")
_NAME_WINDOW = 200
#: From this length on, which no name reaches, bare values and their characters are found in one pass for all that end alike.
_LONG = 256
_LONG_BARE = re.compile(r"""[^\s"'`,;(){}\[\]+]{256,}+""")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _Traits(NamedTuple):
    """What tells how secret a value is, without writing out one that may be very long.

    ``counts`` has the number of times each character occurs, divided by 2 to the ``power``.
    """

    head: str
    last: str
    counts: Mapping[str, float]
    power: int = 0

    def sample(self) -> str:
        """The value if it is short, or else one with the same first, last and distinct characters."""
        short = not self.power and sum(self.counts.values()) <= len(self.head)
        return self.head if short else "".join([self.head, *self.counts, self.last])


def _traits(text: str, start: int, end: int, counts: Mapping[str, float]) -> _Traits:
    return _Traits(text[start : min(end, start + 16)], text[max(start, end - 1) : end], counts)


def _joined(terms: Iterable[_Traits]) -> _Traits:
    """The traits of the values of ``terms`` one after another."""
    head, last, power = "", "", 0
    counts: dict[str, float] = {}
    for term in terms:
        if term.power > power:
            counts = {c: math.ldexp(n, power - term.power) for c, n in counts.items()}
            power = term.power
        for c, n in term.counts.items():
            counts[c] = counts.get(c, 0.0) + math.ldexp(n, term.power - power)
        if max(counts.values(), default=0.0) > 2.0**500:
            counts, power = {c: math.ldexp(n, -400) for c, n in counts.items()}, power + 400
        head = head if len(head) >= 16 else (head + term.head)[:16]
        last = term.last or last
    return _Traits(head, last, counts, power)


class _Source:
    """A text whose long values are counted from one another where they end alike."""

    def __init__(self, text: str):
        self.text = text
        self._long_ends: list[int] | None = None
        self._counted: dict[int, tuple[int, Counter]] = {}

    def bare_end(self, at: int) -> int:
        """Where the long bare value around ``at`` ends."""
        if self._long_ends is None:
            self._long_ends = [m.end() for m in _LONG_BARE.finditer(self.text)]
        return self._long_ends[bisect_left(self._long_ends, at)]

    def traits(self, start: int, end: int) -> _Traits:
        """The traits of a part of the text, to be used before those of another are asked for."""
        if end - start < _LONG:
            return _traits(self.text, start, end, Counter(self.text[start:end]))
        at, counts = self._counted.get(end) or (end, Counter())
        if start < at:
            counts.update(self.text[start:at])
        for c, n in Counter(self.text[at:start]).items():
            counts[c] -= n
            if not counts[c]:
                del counts[c]
        self._counted[end] = start, counts
        return _traits(self.text, start, end, counts)


def _spans(terms: Iterable[tuple], once: bool = True) -> Iterator[tuple[int, int]]:
    """The places in the text that nested ``terms`` come from, in order, each term ``once`` or as often as it occurs."""
    seen, left = set(), list(terms)[::-1]
    while left:
        term = left.pop()
        if once and id(term) in seen:
            continue
        seen.add(id(term))
        if isinstance(term[0], int):
            yield term
        else:
            left += reversed(term)


class Literal:
    """A constant, perhaps joined from several.

    Lines such as ``a = a + a`` double a constant each, so the whole value is
    only written out when asked for.
    """

    __slots__ = ("source", "term", "_joined")

    def __init__(self, source: _Source, term: tuple, joined: _Traits | None = None):
        self.source, self.term, self._joined = source, term, joined

    @property
    def value(self) -> str:
        return "".join(self.source.text[a:b] for a, b in _spans([self.term], once=False))

    @property
    def parts(self) -> tuple[tuple[int, int], ...]:
        """Where the distinct parts stand in the text."""
        return tuple(_spans([self.term]))

    def traits(self) -> _Traits:
        return self._joined or self.source.traits(*self.term)

    def secrecy(self, name: str) -> float:
        """How likely the value is a secret when it is assigned to ``name``, see ``secrecy``."""
        return _secrecy(self.traits()) if _is_sensitive(name) else 0.0


def _join(literals: list[Literal]) -> Literal:
    if len(literals) == 1:
        return literals[0]
    return Literal(literals[0].source, tuple(x.term for x in literals), _joined(x.traits() for x in literals))


def _bits_per_character(counts: Mapping[str, float]) -> float:
    n = sum(counts.values())
    return -sum(c / n * math.log2(c / n) for c in counts.values() if c / n)


def _is_sensitive(name: str) -> bool:
    plain = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).replace("-", "_").replace(".", "_")
    return bool(SENSITIVE.search(plain))


def _secrecy(value: _Traits) -> float:
    n = math.inf if value.power else sum(value.counts.values())
    if n < 6:
        return 0.0
    sample = value.sample()
    if PLACEHOLDER.match(sample):
        return 0.0
    mixed = bool(re.search(r"\d", sample)) and bool(re.search(r"[^\W\d_]", sample))
    return min(1.0, 0.1 * mixed + 0.3 * min(1.0, n / 16) + 0.6 * min(1.0, _bits_per_character(value.counts) / 3.5))


def secrecy(name: str, value: str) -> float:
    """How likely ``value`` is a secret when it is assigned to ``name``, from 0 to 1.

    Only sensitive names count.  Placeholders score 0; longer and more
    irregular values score higher, and so do those that mix letters with
    digits.
    """
    return _secrecy(_traits(value, 0, len(value), Counter(value))) if _is_sensitive(name) else 0.0


def assignments(text: str) -> Iterator[tuple[str, Literal]]:
    """The (name, literal) pairs of assignments, keyword arguments and key-value lines.

    A value may be quoted or bare, joined with ``+``, or the name of a
    constant assigned further up, whose literal then stands for it.
    """
    known: dict[str, Literal] = {}
    source = _Source(text)
    for operator in _OPERATOR.finditer(text):
        name = _NAME.search(text, max(0, operator.start() - _NAME_WINDOW), operator.start())
        if not name:
            continue
        found: list[Literal] = []
        at = operator.end()
        while term := _TERM.match(text, at):
            start, end = term.span(term.lastindex)
            if term.lastindex == 4 and end - start == _LONG:
                end = source.bare_end(end)
            constant = known.get(term[4]) if term.lastindex == 4 else None
            if term.lastindex == 4 and not constant and found:
                break
            found.append(constant or Literal(source, (start, end)))
            plus = _PLUS.match(text, end if term.lastindex == 4 else term.end())
            if not plus:
                break
            at = plus.end()
        if found:
            known[name[1]] = literal = _join(found)
            yield name[1], literal


def secret_spans(text: str | None, threshold: float = 0.75) -> list[Span]:
    """All spans of ``text`` that hold a secret, by start and then by kind; null has none.

    ``assign``, ``access`` and ``hex`` spans follow fixed patterns.  ``named``
    spans are literals that reach a sensitive name with a ``secrecy`` of at
    least ``threshold`` and that no other span covers.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    if SENSITIVE_HINT.search(lower):
        named = set(_spans([literal.term for name, literal in assignments(text) if literal.secrecy(name) >= threshold]))
        fixed = sorted(found, key=lambda s: s.start)
        starts, ends = [s.start for s in fixed], [-1, *accumulate((s.end for s in fixed), max)]
        found += [Span("named", a, b) for a, b in named if a < b and ends[bisect_right(starts, a)] < b]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


#: A text without any of these has no sensitive name.
SENSITIVE_HINT = re.compile(r"pass|pwd|secret|token|credential|auth|key")


def secrets_in(text: str | Column, threshold: float = 0.75) -> Column:
    """The spans (kind, start, end) of a text column, in code points with the end exclusive."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[s._asdict() for s in secret_spans(t, threshold)] for t in texts], dtype=object)

    return spans(text)


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", threshold: float = 0.75) -> DataFrame:
    """(``id``, spans) for every row of ``docs``; texts without secrets and null texts have an empty list."""
    return docs.select(F.col(id).alias(id), secrets_in(F.col(text), threshold).alias("spans"))


def masked(text: str | Column, threshold: float = 0.75, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping spans are replaced as one, null stays null."""

    def without(text: str | None) -> str | None:
        spans = secret_spans(text, threshold)
        if not spans:
            return text
        pieces, at = [], 0
        for span in spans:
            if span.start >= at:
                pieces += [text[at : span.start], mask]
            at = max(at, span.end)
        return "".join([*pieces, text[at:]])

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([without(t) for t in texts], dtype=object)

    return clean(text)
