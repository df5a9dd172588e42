"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.common import settled
from tally.llm.components import components

#: Hashes summed at a time, so that a very long text needs no more memory than a page of it.
_AT_ONCE = 1 << 16
#: Fingerprints compared with each other at a time; a larger bucket is divided by more bits.
_BUCKET = 4096
_BLOCK = 512


def _fingerprint(text: str | None, words_each: int) -> int:
    """A signed 64-bit fingerprint: each bit is the majority among the shingles' hashes."""
    words = (text or "").encode().lower().split()  # of bytes, both touch ASCII only
    if not words:
        return 0
    width = min(words_each, len(words))
    n = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _AT_ONCE):
        some = words[i : i + _AT_ONCE + width - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(some[k:] for k in range(width)))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a long.

    Words are separated by ASCII white space and lower-cased in A-Z only; a
    text of fewer words than a shingle counts as one shingle, and null or a
    text without words gives 0.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return prints(text)


def _close(prints: np.ndarray, radius: int) -> np.ndarray:
    """A bit matrix: which fingerprints (rows) lie within ``radius`` bits of which others (columns).

    Bit planes hold one bit of 64 fingerprints in a word.  Counters of the
    differences are bit planes too: adding a plane is a carry-save step, and
    they start so high that they overflow just beyond the radius.  Rows are
    given up once all their columns have overflowed.
    """
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    own = -bits.astype(np.int64).view(np.uint64).reshape(n, 64) if n else bits  # a row's bit in all places of a word
    full = np.uint64(0xFFFFFFFFFFFFFFFF)

    far = np.ones((n, padded.shape[1]), np.uint8)
    far[:, :n] = np.eye(n, dtype=np.uint8)  # neither itself nor the padding counts as close
    over = np.packbits(far, axis=1, bitorder="little").view("<u8")
    start = (1 << radius.bit_length()) - 1 - radius
    counters = [np.full_like(over, full if start >> k & 1 else 0) for k in range(radius.bit_length())]
    rows = np.arange(n)
    for p in range(64):
        carry = planes[p] ^ own[rows, p][:, None]
        for counter in counters:
            both = counter & carry
            counter ^= carry
            carry = both
        over |= carry
        if p % 8 == 7:
            alive = (over != full).any(axis=1)
            if not alive.any():
                break
            if alive.sum() * 2 < len(rows):
                rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
    close = np.zeros((n, over.shape[1]), "<u8")
    close[rows] = ~over
    return close


def _stars(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius``, each group by links to its first member only."""
    close = _close(prints, radius)
    left = np.packbits(np.pad(np.ones(len(prints), np.uint8), (0, -len(prints) % 64)), bitorder="little").view("<u8")
    links = []
    for first in np.flatnonzero(close.any(axis=1)):
        if not left[first // 64] >> np.uint64(first % 64) & np.uint64(1):
            continue
        left[first // 64] &= ~(np.uint64(1) << np.uint64(first % 64))
        todo = [first]
        while todo:
            new = close[todo.pop()] & left
            if new.any():
                left &= ~new
                found = np.flatnonzero(np.unpackbits(new.view(np.uint8), bitorder="little"))
                links += [(int(prints[first]), int(prints[i])) for i in found]
                todo += found.tolist()
    return links


def _bit_groups(radius: int) -> Iterator[list[int]]:
    """Level by level, the bits that the buckets of each table have in common, as signed masks.

    A table's free bits are divided into one group more than the radius, of
    which two close fingerprints must share one.
    """
    tables = [(0, list(range(64)))]
    while True:
        below = []
        for mask, free in tables:
            cuts = [len(free) * i // (radius + 1) for i in range(radius + 2)]
            for lo, hi in zip(cuts, cuts[1:]):
                below.append((mask | sum(1 << b for b in free[lo:hi]), free[:lo] + free[hi:]))
        tables = below
        yield [m - (1 << 64) if m >> 63 else m for m, _ in tables]


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``prints`` (fingerprint) within ``radius`` bits.

    Fingerprints are distinct.  They meet in buckets of equal bits, once for
    each group of bits; buckets of more than 4096 are divided by further bits
    until all are smaller, which the number of bits left guarantees.  The
    links are enough to connect each group, not all its pairs.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be between 0 and 3 bits")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare whole buckets; small ones share a block."""
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

        def linked(block: np.ndarray) -> pa.RecordBatch:
            found = _stars(np.unique(block), radius)
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], schema=schema)

        kept, kept_buckets = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            kept = np.concatenate([kept, batch.column("fingerprint").to_numpy()])
            kept_buckets = np.concatenate([kept_buckets, batch.column("bucket").to_numpy()])
            ends = np.flatnonzero(kept_buckets[1:] != kept_buckets[:-1]) + 1
            start = 0
            for i, end in enumerate(ends):
                if i + 1 == len(ends) or ends[i + 1] - start > _BLOCK:
                    yield linked(kept[start:end])
                    start = end
            kept, kept_buckets = kept[start:], kept_buckets[start:]
        if len(kept):
            yield linked(kept)

    links = None
    level = prints.select("fingerprint", F.lit(0).alias("table"))
    for masks in _bit_groups(radius):
        children = F.explode(F.sequence(F.col("table") * (radius + 1), F.col("table") * (radius + 1) + radius))
        level = level.select("fingerprint", children.alias("table"))
        shared = F.col("fingerprint").bitwiseAND(F.element_at(F.array(*map(F.lit, masks)).cast("array<bigint>"), F.col("table") + 1))
        level = level.withColumn("bucket", F.xxhash64("table", shared))
        crowded = level.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > _BUCKET).select("bucket")
        done = crowded.isEmpty()
        small = level if done else level.join(crowded, "bucket", "left_anti")
        found = small.select("bucket", "fingerprint").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compared, "a long, b long")
        links = found if links is None else links.unionByName(found)
        if done:
            return links
        level = settled(level.join(crowded, "bucket", "left_semi").select("fingerprint", "table"), "crowded")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents whose SimHash fingerprints link up within ``radius`` differing bits.

    Returns (``id``, fingerprint long, component_id) for every row of
    ``docs``: the smallest id that can be reached over such links, its own
    included.  Equal fingerprints are one node of the graph, however many
    documents have them.  Rows with a null id are grouped like others but
    never name a group; a group of only such rows has a null component.
    Null and empty texts share the fingerprint 0.  Repeated rows are kept.
    """
    prints = settled(docs.select(F.col(id).alias("id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")), "prints")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(near_links(nodes.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    firsts = roots.join(nodes, "fingerprint").groupBy("root").agg(F.min("first").alias("component"))
    linked = roots.join(firsts, "root").select("fingerprint", "component")
    named = nodes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")
