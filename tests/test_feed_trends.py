"""Audience and bursts of the feed, and the word index."""

from datetime import datetime, timedelta
from itertools import product
from math import log

import numpy as np
from tally.plans import word_index
from tally.plans.bursts import bursting, feed_bursting_terms
from tests.helpers import assert_same, plan_of


def _cost(states, holding, messages, share):
    before, cost = False, 0.0
    for state, r, d in zip(states, holding, messages):
        q = 3 * share if state else share
        cost += -r * log(q) - (d - r) * log(1 - q) + (log(len(messages)) if state and not before else 0)
        before = state
    return cost


def test_bursts_are_the_cheapest_states():
    chance = np.random.default_rng(3)
    messages = np.array([20, 30, 1, 25, 40, 22, 30], float)
    holding = np.array([chance.binomial(messages.astype(int), p) for p in chance.choice([0.05, 0.5], (12, 7))], float)
    share = np.minimum(holding.sum(axis=1) / messages.sum(), 0.3)
    found = bursting(holding, messages, share)
    assert found.any() and not found.all()
    for states, row, p in zip(found, holding, share):
        best = min(product([False, True], repeat=7), key=lambda s: (round(_cost(s, row, messages, p), 9), sum(s)))
        assert tuple(states) == best


def test_word_that_takes_off_is_found(spark, workdir):
    # Made-up posts: "storm" is rare but for two hours, "tea" is steady, and "the" is in all.
    rows = []
    for hour in range(40):
        for i in range(20):
            word = "Storm, storm!" if hour in (11, 12) and i < 15 or i == hour == 3 else "tea" if i % 5 == 0 else "x"
            at = datetime(2026, 2, 1) + timedelta(hours=hour, minutes=i)
            rows.append((len(rows), at, f'{{"text": "the {word}", "user": {{"screen_name": "a"}}}}'))
    spark.createDataFrame(rows, "msg_id long, received_at timestamp, payload string").write.parquet(f"{workdir}/feed_posts.parquet")
    found = [tuple(r) for r in feed_bursting_terms(spark, workdir).collect()]
    assert found == [("storm", datetime(2026, 2, 1, 11), datetime(2026, 2, 1, 12), 30)]


def test_word_index_equals_sql_and_finds_words(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.01"
    index = word_index.word_index(spark, folder, f"{workdir}/index")
    assert_same(index, folder, word_index.WORD_INDEX_SQL)
    found = word_index.find_word(spark, f"{workdir}/index", "THE")
    assert found.count() == index.where("word = 'the'").count() > 0
    assert "EqualTo(word,the)" in plan_of(found)
    ranges = index.selectExpr("input_file_name() AS file", "word").groupBy("file").agg({"word": "min"}).count()
    one = found.selectExpr("input_file_name() AS file").distinct().count()
    assert one <= max(1, ranges // 2)
