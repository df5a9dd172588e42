"""Live sessions, responses and phrases: late and resumed input gives the result of one pass."""

import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta
from tally.plans import live
from tally.streaming.frequent import frequent_values, merged_counts
from tests.test_resume import write


def _readings(times):
    return [json.dumps({"Creation_Time": t, "Device": d, "gt": "sit"}) for d, t in times]


def _feed(spark, folder, name, posts):
    """One file of made-up posts (msg_id, received_at, author, text)."""
    rows = [(i, at, json.dumps({"text": text, "user": {"screen_name": who}})) for i, at, who, text in posts]
    spark.createDataFrame(rows, "msg_id long, received_at timestamp, payload string").coalesce(1).write.parquet(f"{folder}/{name}")


def test_responses_within_a_day_across_files(spark, workdir):
    start, day = datetime(2026, 2, 2), timedelta(days=1)
    posts = [
        (1, start, "Ann", "hello"),
        (2, start, "bob", "@ann at the same time"),
        (3, start + timedelta(hours=1), "bob", "RT @ANN: hello @ann @ann_ x@Bob"),
        (4, start + day, "cid", "thanks,@aNN!"),
        (5, start + day + timedelta(microseconds=1), "cid", "@ann @bob"),
        (6, start + day + timedelta(hours=2), "ann", "@bob @ann"),
    ]
    data, ckpt = os.path.join(workdir, "feed"), os.path.join(workdir, "ckpt")
    _feed(spark, data, "a", posts[:3])
    assert {tuple(r)[:4] for r in live.feed_responses(spark, data, checkpoint=ckpt).collect()} == {(1, 3, "Ann", "bob")}
    _feed(spark, data, "b", posts[3:])
    found = [tuple(r)[:4] for r in live.feed_responses(spark, data, checkpoint=ckpt).collect()]
    assert sorted(found) == [(1, 3, "Ann", "bob"), (1, 4, "Ann", "cid"), (3, 5, "bob", "cid")]


def test_frequent_values_keep_their_bounds(spark):
    chance = random.Random(2)
    share, counters = 0.05, 80
    values = [f"v{int(chance.paretovariate(0.7))}" for _ in range(6000)]
    summary, true = None, Counter()
    for i in range(0, len(values), 1500):
        some = values[i : i + 1500]
        true.update(some)
        summary = merged_counts(summary, spark.createDataFrame([(v,) for v in some], "value string"), counters)
        summary = spark.createDataFrame(summary.collect(), summary.schema)
        assert summary.count() <= counters + 1
        found = {r["value"]: (r["n_low"], r["n_high"]) for r in frequent_values(summary, share).collect()}
        n = true.total()
        assert {v for v, c in true.items() if c >= share * n} <= set(found)
        for value, (low, high) in found.items():
            assert low <= true[value] <= high <= low + share * n / 2 and true[value] >= share * n / 2
    assert summary.where("value IS NULL").first()["missed"] > 0


def test_phrases_survive_a_restart(spark, workdir):
    data, ckpt, at = os.path.join(workdir, "feed"), os.path.join(workdir, "ckpt"), datetime(2026, 2, 2)
    _feed(spark, data, "a", [(1, at, "a", "Red sky, red-SKY"), (2, at, "a", "one"), (3, at, "a", "")])
    live.feed_phrases(spark, data, ckpt)
    _feed(spark, data, "b", [(4, at, "a", "the red sky")])
    found = {tuple(r) for r in live.feed_phrases(spark, data, ckpt).collect()}
    assert found == {("red sky", 3, 3), ("sky red", 1, 1), ("the red", 1, 1)}
