"""Shop items bought together, influence of accounts, and recognised activities."""

import json
import math

import pytest

from tally.plans.baskets import ITEMS_BOUGHT_TOGETHER_SQL, items_bought_together
from tally.plans.influence import feed_account_influence
from tally.plans.recognition import LAST_WEEK, activity_recognition
from tests.helpers import assert_same


def test_items_bought_together_equal_sql(spark, small):
    assert_same(items_bought_together(spark, small), small, ITEMS_BOUGHT_TOGETHER_SQL)


def test_influence_equals_a_plain_computation(spark, workdir):
    # Made-up posts.
    posts = [("Ann", "@bob hi @Cy"), ("bob", "RT @ann: x@cy"), ("cy", "@cy alone"), ("dee", "@ann @ann @"), ("eve", "nobody")]
    rows = [(i, json.dumps({"id": i, "text": t, "user": {"screen_name": n}})) for i, (n, t) in enumerate(posts)]
    spark.createDataFrame([*rows, (9, "{")], "msg_id long, payload string").write.parquet(f"{workdir}/feed_posts.parquet")
    links = {"ann": ["bob", "cy"], "bob": ["ann", "cy"], "cy": [], "dee": ["ann"], "eve": []}
    score = dict.fromkeys(links, 0.2)
    for _ in range(200):
        lone = sum(score[a] for a in links if not links[a])
        score = {a: 0.03 + 0.85 * (lone / 5 + sum(score[b] / len(to) for b, to in links.items() if a in to)) for a in links}
    found = {r["account"]: r for r in feed_account_influence(spark, workdir).collect()}
    assert {a: r["n_mentioned_by"] for a, r in found.items()} == {"ann": 2, "bob": 1, "cy": 2, "dee": 0, "eve": 0}
    assert all(found[a]["score"] == pytest.approx(s, rel=1e-3) for a, s in score.items())
    assert math.isclose(sum(r["score"] for r in found.values()), 1)


def test_most_later_readings_are_recognised(spark, small):
    readings = spark.read.parquet(f"{small}/readings.parquet")
    later = readings.where(f"Creation_Time >= {LAST_WEEK} AND gt IS NOT NULL AND abs(x + y + z) < double('infinity')").count()
    found = activity_recognition(spark, small).collect()
    assert sum(r["n_actual"] for r in found) == sum(r["n_predicted"] for r in found) == later
    assert all(r["n_correct"] <= min(r["n_actual"], r["n_predicted"]) for r in found)
    assert sum(r["n_correct"] for r in found) >= 0.6 * later
