"""Ranked lexical search against SQL and against plain scoring."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from tally.llm.jobs import BENCHMARK_MATCHES_SQL, benchmark_matches
from tally.llm.lexical import Block, rank_documents, terms_of
from tests.helpers import assert_same

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def test_matches_equal_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert_same(benchmark_matches(spark, folder), folder, BENCHMARK_MATCHES_SQL)


def test_terms_keep_case_beyond_ascii():
    text = "Héllo-WORLD_9 ÀB\tİx\x00y {z}"
    lower = text.translate({c: c + 32 for c in range(65, 91)})
    assert [t.decode() for t in terms_of(text)] == TERM.findall(lower) and terms_of(None) == []


def _plain(docs, items, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    held = [c for _, c in counts if c]
    total = sum(c.total() for c in held)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            score = 0
            for term in terms_of(text):
                if c[term]:
                    df = sum(term in other for other in held)
                    w = floor(1000 * log((2 * len(held) + 2) / (2 * df + 1)))
                    m = 75 + 25 * c.total() * len(held) // total
                    score += w * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
            if score and i is not None:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("items_at_once", [1, 100])
def test_odd_rows(spark, items_at_once):
    # Made up: ties, a repeated row, null and empty texts, a missing id, a very long text, clashing column names.
    docs = [(i, f"red {'sky ' * (i % 4)}w{i % 3} blue") for i in range(40)] + [(3, "red sky"), (None, "rare sky"), (90, None), (91, ""), (92, "sky " * 60_000)]
    items = [(1, "Sky sky, RED w1"), (2, "rare"), (3, None), (4, "blue w2 w2 sky none")]
    table = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, score int, item int").repartition(3)
    asked = spark.createDataFrame([*items, (None, "red")], "item_id int, text string")
    found = [tuple(r) for r in rank_documents(table, asked, k=5, items_at_once=items_at_once).collect()]
    assert set(found) == _plain(docs, items, 5) and len(set(found)) == len(found)
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0


def test_bounds_never_lose_a_document():
    chance = np.random.default_rng(1)
    held = chance.random((500, 12)) < np.linspace(0.02, 0.9, 12)
    impacts = np.where(held, (chance.pareto(2, held.shape) * 100).astype(np.int64) + 1, 0)
    docs, terms = np.nonzero(held)
    block = Block(np.arange(500), docs, terms.astype(np.int32), impacts[docs, terms], k=5)
    for _ in range(60):
        item = Counter(chance.integers(0, 14, 7).tolist())
        scores = sum(n * impacts[:, t] for t, n in item.items() if t < 12)
        best = np.lexsort((np.arange(500), -scores))[:5]
        ids, found = block.search(item, int(chance.integers(0, scores[best[-1]] + 1)))
        assert {(i, scores[i]) for i in best if scores[i]} <= set(zip(ids, found))
