"""Stream jobs stopped and resumed with nothing but their checkpoint, old files included."""

import json
import os
import time

import pytest

from tally.plans import live

# Made-up sensor readings, posts and lines.
WORDS = ["red", "green", "blue", "white"]
DAY = 86_400


def write(folder, name, lines, age=0.0):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (time.time() - age,) * 2)


def readings(n, label):
    hour = 3_600_000_000_000
    return [json.dumps({"Creation_Time": i * hour, "gt": label, "Model": "m", "x": 1.0, "y": 2.0, "z": 3.0}) for i in range(n)]


def sensor_jobs():
    def rows(job):
        return lambda spark, folder, ckpt: sorted(map(repr, job(spark, folder, checkpoint=ckpt).collect()))

    return {
        "labels": rows(live.activity_label_counts),
        "cube": rows(live.activity_cube),
        "models": rows(live.model_counts),
        "raw": rows(live.raw_activity_label_counts),
        "records": rows(live.streamed_sensor_records),
        "hourly": rows(live.hourly_activity),
        "lines": rows(live.line_totals),
        "words": rows(live.frequent_line_words),
    }


@pytest.mark.parametrize("name", sorted(sensor_jobs()))
def test_resumed_jobs_lose_nothing(spark, workdir, name):
    job = sensor_jobs()[name]
    data = os.path.join(workdir, "in")
    write(data, "a.json", readings(30, "sit"))
    first = job(spark, data, os.path.join(workdir, "ckpt"))
    write(data, "b with space.json", readings(25, "walk"), age=20 * DAY)
    resumed = job(spark, data, os.path.join(workdir, "ckpt"))
    assert resumed != first
    assert resumed == job(spark, data, os.path.join(workdir, "fresh"))
    assert resumed == job(spark, data, os.path.join(workdir, "ckpt"))


def feed(spark, folder, start, words, age=0.0, first_id=None, hour=0):
    ids = range(start if first_id is None else first_id, 1 << 40)
    payload = [json.dumps({"id": i, "text": f"sky {w}", "user": {"screen_name": "u"}}) for i, w in zip(ids, words)]
    rows = [(start + i, p) for i, p in enumerate(payload)]
    spark.createDataFrame(rows, "msg_id long, payload string").selectExpr(
        "msg_id", f"timestamp '2026-02-02' + interval {hour} hours received_at", "payload"
    ).coalesce(1).write.parquet(f"{folder}/chunk{start}")
    for name in os.listdir(f"{folder}/chunk{start}"):
        os.utime(f"{folder}/chunk{start}/{name}", (time.time() - age,) * 2)


def test_resumed_feed_jobs_lose_nothing(spark, workdir):
    data, ckpt = os.path.join(workdir, "feed"), os.path.join(workdir, "ckpt")

    def terms(checkpoint):
        return sorted(map(tuple, live.feed_top_terms(spark, data, ["sky"], ["the"], checkpoint=checkpoint).collect()))

    def posts(checkpoint):
        return sorted(map(tuple, live.ingested_posts(spark, data, checkpoint=checkpoint).collect()))

    feed(spark, data, 0, WORDS[:3] * 30)
    terms(ckpt), posts(ckpt + "-posts")
    feed(spark, data, 1000, WORDS[1:] * 30, age=20 * DAY)
    assert terms(ckpt) == terms(ckpt + "-fresh") == terms(ckpt)
    assert {(w, n) for w, n, _ in terms(ckpt)} == {("sky", 180), ("red", 30), ("green", 60), ("blue", 60), ("white", 30)}
    assert len(posts(ckpt + "-posts")) == 180 == len(posts(ckpt + "-posts"))


def test_resumed_unique_posts_keep_the_first_delivery(spark, workdir):
    data, ckpt = os.path.join(workdir, "feed"), os.path.join(workdir, "ckpt")

    def posts(checkpoint):
        return sorted((r.post_id, r.msg_id, r.text) for r in live.unique_posts(spark, data, checkpoint=checkpoint).collect())

    feed(spark, data, 0, ["red", "green"], first_id=7)
    feed(spark, data, 10, ["late", "blue"], first_id=8)
    expected = [(7, 0, "sky red"), (8, 1, "sky green"), (9, 11, "sky blue")]
    assert posts(ckpt) == expected
    feed(spark, data, 20, ["x", "y", "z", "white"], first_id=7, hour=900)
    expected.append((10, 23, "sky white"))
    assert posts(ckpt) == expected == posts(ckpt) == posts(ckpt + "-fresh")


def test_resumed_hourly_terms_count_every_hour_once(spark, workdir):
    data, ckpt = os.path.join(workdir, "feed"), os.path.join(workdir, "ckpt")

    def terms(checkpoint):
        found = live.feed_terms_by_hour(spark, data, ["sky"], ["the"], checkpoint=checkpoint).collect()
        return sorted((r.hour_start.day, r.hour_start.hour, r.word, r.n, r.weight) for r in found)

    feed(spark, data, 0, ["red", "green", "the"], hour=1)
    first = [(2, 1, "green", 1, 1 / 3), (2, 1, "red", 1, 1 / 3), (2, 1, "sky", 3, 1.0)]
    assert terms(ckpt) == first
    feed(spark, data, 100, ["red", "red"], hour=1)
    feed(spark, data, 200, ["the", "red"], hour=30)  # two words are too few
    feed(spark, data, 300, ["red", "blue"], hour=60)
    expected = [(2, 1, "green", 1, 0.2), (2, 1, "red", 3, 0.6), (2, 1, "sky", 5, 1.0)]
    expected += [(4, 12, "blue", 1, 0.5), (4, 12, "red", 1, 0.5), (4, 12, "sky", 2, 1.0)]
    assert terms(ckpt) == expected == terms(ckpt) == terms(ckpt + "-fresh")


def test_empty_folders_give_empty_results(spark, workdir):
    data = os.path.join(workdir, "nothing")
    os.makedirs(data)
    for job in (live.activity_label_counts, live.activity_cube, live.hourly_activity, live.frequent_line_words, live.ingested_posts, live.unique_posts):
        assert job(spark, data).count() == 0
    assert [tuple(r) for r in live.line_totals(spark, data).collect()] == [(0, 0)]
