"""Ranked lexical search: the documents that match texts best by their terms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.common import settled, small_batches

_BLOCK = 8192
_FOUND = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])
_POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"

# Terms are runs of ASCII letters and digits and of all characters beyond
# ASCII; only A-Z have a lower case.
_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats."""
    return (text or "").encode().translate(_BYTES).split()


class Collection(NamedTuple):
    """What scores depend on beside a document: sizes of the collection and the weight of each term."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """How much each occurrence list of a term in a document of ``length`` terms adds to a score."""
        damping = 75 + 25 * length * self.documents // max(self.terms, 1)
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 12 * damping))


class Pair(NamedTuple):
    """The documents that hold both terms of a pair, summed up."""

    most: int  # the largest joint impact, or that of one term alone if it is larger
    kth: int  # the k-th largest joint impact, which as many documents reach


class Unit(NamedTuple):
    """One or two terms of an item that are looked up together."""

    terms: list[tuple[int, int]]  # with how often the item holds them
    bound: int


class Block:
    """An inverted index of some documents that answers items by MaxScore with bounds for pairs of terms."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, k: int):
        self.ids, self.k = ids, k
        order = np.lexsort((docs, terms))
        self.docs, self.impacts, terms = docs[order], impacts[order], terms[order]
        present, starts = np.unique(terms, return_index=True)
        ends = np.append(starts[1:], len(terms))
        self.lists = {int(t): slice(a, b) for t, a, b in zip(present, starts, ends)}
        self.most = {t: int(self.impacts[s].max()) for t, s in self.lists.items()}
        self.pairs: dict[tuple[int, int], Pair] = {}

    def pair(self, a: int, b: int) -> Pair:
        """What is known of a pair, its intersection being computed once for all items."""
        if (a, b) not in self.pairs:
            x, y = self.lists[a], self.lists[b]
            _, i, j = np.intersect1d(self.docs[x], self.docs[y], assume_unique=True, return_indices=True)
            joint = self.impacts[x][i] + self.impacts[y][j]
            kth = int(np.partition(joint, -self.k)[-self.k]) if len(joint) >= self.k else 0
            self.pairs[a, b] = Pair(max(int(joint.max(initial=0)), self.most[a], self.most[b]), kth)
        return self.pairs[a, b]

    def units(self, item: Counter) -> tuple[list[Unit], int]:
        """The item's terms in pairs, those with the highest bounds first, and a score that ``k`` documents reach.

        Neighbours by frequency are paired.  No document can have more from a
        pair than its bound, which is lower than the sum of both terms' own
        unless one document has both highest impacts.
        """
        terms = sorted((t for t in item if t in self.lists), key=lambda t: (self.lists[t].start - self.lists[t].stop, t))
        units, reached = [], 0
        for a, b in zip(terms[::2], terms[1::2]):
            pair, often = self.pair(a, b), min(item[a], item[b])
            extra = (item[a] - often) * self.most[a] + (item[b] - often) * self.most[b]
            units.append(Unit([(a, item[a]), (b, item[b])], often * pair.most + extra))
            reached = max(reached, often * pair.kth)
        if len(terms) % 2:
            last = terms[-1]
            units.append(Unit([(last, item[last])], item[last] * self.most[last]))
        return sorted(units, key=lambda u: -u.bound), reached

    def search(self, item: Counter, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of documents among which are the ``k`` best that score ``floor`` or more."""
        units, reached = self.units(item)
        floor = max(floor, reached, 1)
        left = sum(u.bound for u in units)
        scores = np.zeros(len(self.ids), np.int64)
        at = 0
        # While documents that hold none of the terms so far can still reach the floor, whole lists are added.
        while at < len(units) and left >= floor:
            for term, often in units[at].terms:
                s = self.lists[term]
                scores[self.docs[s]] += often * self.impacts[s]
            left -= units[at].bound
            at += 1
            if len(scores) > self.k and at % 2 == 0:
                floor = max(floor, int(np.partition(scores, -self.k)[-self.k]))
        docs = np.flatnonzero(scores + left >= floor)
        # From here on, only these documents are looked up in the lists left.
        for unit in units[at:]:
            for term, often in unit.terms:
                s = self.lists[term]
                place = np.searchsorted(self.docs[s], docs).clip(max=s.stop - s.start - 1)
                has = self.docs[s][place] == docs
                scores[docs[has]] += often * self.impacts[s][place[has]]
            left -= unit.bound
            docs = docs[scores[docs] + left >= floor]
        docs = docs[scores[docs] >= floor]
        return self.ids[docs], scores[docs]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:k]
    return ids[first], scores[first]


def _searched(batches: Iterator[pa.RecordBatch], items: list[Counter], collection: Collection, k: int) -> Iterator[pa.RecordBatch]:
    """Each item's ``k`` best documents of one partition, block by block, each block having to beat those before."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
    waiting: list[pa.RecordBatch] = []

    def search() -> None:
        table = pa.Table.from_batches(waiting).combine_chunks()
        waiting.clear()
        terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
        sizes = np.diff(terms.offsets.to_numpy())
        docs = np.repeat(np.arange(len(table)), sizes)
        term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        impacts = collection.impacts(term, count, np.repeat(table.column("n").to_numpy(), sizes))
        block = Block(table.column("doc_id").to_numpy(), docs, term, impacts, k)
        for i, item in enumerate(items):
            ids, scores = best[i]
            more_ids, more = block.search(item, int(scores[-1]) if len(scores) == k else 1)
            best[i] = _best(np.concatenate([ids, more_ids]), np.concatenate([scores, more]), k)

    if not items:
        return
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= _BLOCK:
            search()
    if waiting:
        search()
    number = np.repeat(np.arange(len(items), dtype=np.int32), [len(ids) for ids, _ in best])
    ids, scores = (np.concatenate([b[i] for b in best]) for i in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(ids), pa.array(scores)], schema=_FOUND)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    items_at_once: int = 5000,
) -> DataFrame:
    """The ``k`` documents that match each of ``items`` best by their terms, with scores above 0.

    Returns (``item``, rank from 1, ``id``, score long), equal scores by
    ascending id.  Rare terms weigh more, and further occurrences in a document
    less, the more so in long documents; scores are whole numbers.  Statistics
    cover all documents.  Repeated rows are documents of their own; those
    without an id count in the statistics but are not found.  Null texts have
    no terms.  Of several items with the same id the first text counts, and
    items without an id are not asked.

    Documents are read once for each ``items_at_once`` items, and reduced to
    how often they hold the items' terms.  Blocks of them are indexed and
    searched side by side; what bounds their search is described in ``Block``.
    """
    spark = docs.sparkSession
    small_batches(spark)
    asked = items.filter(F.col(item).isNotNull()).groupBy(F.col(item).alias("id")).agg(F.min(item_text).alias("text"))
    asked = settled(asked, "items")
    rounds = max(1, -(-asked.count() // items_at_once))
    found = [
        _rank(docs, asked.filter(F.pmod(F.xxhash64("id"), F.lit(rounds)) == i), k, id, text) for i in range(rounds)
    ]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    key = items.schema[item].dataType
    return result.select(F.col("id").cast(key).alias(item), "rank", F.col("doc_id").alias(id), "score")


def _rank(docs: DataFrame, asked: DataFrame, k: int, id: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    rows = asked.orderBy("id").collect()
    vocabulary: dict[bytes, int] = {}
    wanted = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(r["text"])) for r in rows]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each document holds the terms of the vocabulary, and its number of terms."""
        for batch in batches:
            lengths, sizes, terms, counts = [], [0], [], []
            for value in batch.column("text"):
                all_terms = terms_of(value.as_py())
                known = Counter(map(vocabulary.get, all_terms, repeat(-1)))
                known.pop(-1, None)
                lengths.append(len(all_terms))
                terms += known.keys()
                counts += known.values()
                sizes.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"]
            )

    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    postings = settled(texts.mapInArrow(counted, _POSTINGS), "postings")
    documents, terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[r["term"]] = r["count"]
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    collection = Collection(documents, terms, weights)

    best = postings.filter("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        lambda batches: _searched(batches, wanted, collection, k), "item int, doc_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], "item int, id " + asked.schema["id"].dataType.simpleString())
    top = best.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top.join(F.broadcast(names), "item").select("id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
