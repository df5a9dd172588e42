"""Packing tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.common import numbered, settled
from tally.llm.tokens import word_level_ids

#: Classes of lengths for which the repeats of patterns are fitted.
_CLASSES = 64


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    Returns (``id``, piece, start, length, ids) with ``ids`` as little-endian
    32-bit numbers: the document's tokens followed by one ``separator``.  Only
    documents above the capacity are cut, into full pieces and a last one that
    may be shorter.  Null and empty texts are a separator alone; repeated rows
    give repeated pieces.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_level_ids(tokenizer)
        end = np.array([separator], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for i, body in zip(batch.column(0), batch.column(1)):
                ids = known.ids(body.as_py()) + end
                rows += [(i.as_py(), k, k * capacity, ids[at : at + 4 * capacity]) for k, at in enumerate(range(0, len(ids), 4 * capacity))]
            columns = [*zip(*rows)] or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns[0], batch.schema.field(0).type),
                    pa.array(columns[1], pa.int32()),
                    pa.array(columns[2], pa.int64()),
                    pa.array([len(x) // 4 for x in columns[3]], pa.int64()),
                    pa.array(columns[3], pa.binary()),
                ],
                names=[id, "piece", "start", "length", "ids"],
            )

    schema = T.StructType([T.StructField(id, docs.schema[id].dataType)])
    for name, kind in (("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType())):
        schema.add(name, kind)
    return docs.select(F.col(id), F.col(text)).mapInArrow(pieces, schema)


def _nonnegative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least squares of ``a @ x - b``, by growing the set of positive entries."""
    x = np.zeros(a.shape[1])
    positive = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(abs(a.T @ b).max()))
    for _ in range(5 * a.shape[0]):
        slope = np.where(positive, -np.inf, a.T @ (b - a @ x))
        if slope.max() <= tolerance:
            break
        positive[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[positive] = np.linalg.lstsq(a[:, positive], b, rcond=None)[0]
            falling = positive & (best <= 0)
            if not falling.any():
                break
            step = (x[falling] / np.maximum(x[falling] - best[falling], 1e-300)).min()
            x += step * (best - x)
            positive &= x > 1e-12
            x[~positive] = 0
        x = best
    return x


def _patterns(classes: int) -> list[tuple[int, ...]]:
    """Two or three length classes, longest first, with lengths that can fill a sequence exactly."""
    found = [(a, b) for total in (classes, classes + 1) for a in range(1, classes + 1) if 1 <= (b := total - a) <= a]
    return found + [
        (a, b, c)
        for total in (classes, classes + 1, classes + 2)
        for a in range(1, classes)
        for b in range(1, a + 1)
        if 1 <= (c := total - a - b) <= b
    ]


class _Plan:
    """Sequences of equal make-up, counted rather than listed, for a histogram of lengths."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.capacity = len(counts) - 1
        self.filled: list[tuple[tuple[int, ...], int]] = []  # cannot take anything more
        self.open: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free room

    def add(self, lengths: tuple[int, ...], repeats: int) -> None:
        room = self.capacity - sum(lengths)
        (self.open.setdefault(room, []) if room else self.filled).append((lengths, repeats))

    def follow_patterns(self, share: float) -> None:
        """Fit how often each pattern is repeated, round ``share`` of it down, and take lengths that fill sequences exactly."""
        width = -(-self.capacity // _CLASSES)
        n = -(-self.capacity // width)
        of = -(-np.arange(self.capacity + 1) // width)
        patterns = _patterns(n)
        if not patterns:
            return
        a = np.zeros((n, len(patterns)))
        for i, pattern in enumerate(patterns):
            for k in pattern:
                a[k - 1, i] += 1
        repeats = np.floor(share * _nonnegative_fit(a, np.bincount(of, self.left, n + 1)[1:])).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            todo = int(repeats[i])
            some = [range(min(k * width, self.capacity), (k - 1) * width, -1) for k in patterns[i][:-1]]
            for most in product(*some):
                last = self.capacity - sum(most)
                if todo and last > 0 and self.left[last] and all(self.left[x] for x in most):
                    lengths = (*most, last)
                    times = min(todo, *(int(self.left[x]) // lengths.count(x) for x in lengths))
                    if times:
                        for x in lengths:
                            self.left[x] -= times
                        self.add(lengths, times)
                        todo -= times

    def fit_rest(self) -> None:
        """Put what is left, longest first, where it leaves the least room."""
        rooms = np.zeros(self.capacity + 1, bool)
        rooms[list(self.open)] = True
        for length in range(self.capacity, 0, -1):
            n = int(self.left[length])
            while n:
                fits = np.flatnonzero(rooms[length:])
                if not len(fits):
                    each = min(n, self.capacity // length)
                    taken = n // each
                    self.add((length,) * each, taken)
                    n -= each * taken
                    rooms[self.capacity - each * length] = each * length < self.capacity
                    continue
                room = length + int(fits[0])
                lengths, repeats = self.open[room].pop()
                if repeats > n:
                    self.open[room].append((lengths, repeats - n))
                taken = min(repeats, n)
                self.add((*lengths, length), taken)
                n -= taken
                rooms[room] = bool(self.open[room])
                rooms[room - length] = room > length
            self.left[length] = 0

    def sequences(self) -> list[tuple[tuple[int, ...], int]]:
        return self.filled + [x for runs in self.open.values() for x in runs]


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How to pack ``counts[n]`` pieces of each length n: (lengths, repeats) of the sequences.

    Patterns use up the short pieces that would fill the last gaps, so plans
    that hold some repeats back are tried too, and the shortest one is kept.
    """
    plans = []
    for share in (1.0, 0.9):
        plan = _Plan(counts)
        plan.follow_patterns(share)
        plan.fit_rest()
        plans.append(plan.sequences())
    return min(plans, key=lambda sequences: sum(repeats for _, repeats in sequences))


def pack(pieces: DataFrame, order: list[str], length: str = "length", capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces``, so that no sequence exceeds ``capacity``.

    The plan depends on the histogram of lengths alone, which has at most
    ``capacity`` entries however many pieces there are: patterns of two or
    three lengths that fill a sequence are repeated as often as a non-negative
    least-squares fit says, and the rest goes where it fits best.  Pieces then
    take the places for their length in the order of a number.

    ``order`` names columns that identify a piece; rows equal in them are
    interchangeable.  Lengths must be between 1 and ``capacity``.  Existing
    columns named like the new ones are replaced.
    """
    spark = pieces.sparkSession
    pieces = settled(pieces.drop("sequence_id", "offset"), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for n, rows in pieces.groupBy(length).agg(F.count("*")).collect():
        if n is None or not 1 <= n <= capacity:
            raise ValueError(f"a piece has {n} tokens; a sequence holds 1 to {capacity}")
        counts[n] = rows
    slots, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, repeats in plan_sequences(counts):
        offset = 0
        for n in lengths:
            slots.append((n, int(used[n]), int(used[n]) + repeats, sequence - int(used[n]), offset))
            used[n] += repeats
            offset += n
        sequence += repeats
    places = spark.createDataFrame(slots, "_length long, _from long, _to long, _shift long, offset long")
    found = numbered(pieces, [length], order, "_number")
    fits = (F.col(length) == F.col("_length")) & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to"))
    return found.join(F.broadcast(places), fits).select(
        *pieces.columns, (F.col("_number") + F.col("_shift")).alias("sequence_id"), "offset"
    )
