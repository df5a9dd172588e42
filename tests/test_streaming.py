import json
import os
import time

from pyspark.sql import functions as F
from tally.operators.words import at_least, word_counts
from tally.plans import live
from tally.streaming import jobs
from tally.streaming.live import newest_snapshot
from tally.functions.text import SPACE

LABELS = ["sit", "walk", None, "null", "Walk", "sit "]


def write_json_file(folder, name, rows, stamp):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")
    os.utime(path, (stamp, stamp))


def reading(i):
    """A made-up sensor reading for the test."""
    label = LABELS[i % len(LABELS)]
    row = {"Index": i, "Model": f"m{i % 3}", "x": i / 7, "y": float(i % 5), "z": None}
    if label is not None:
        row["gt"] = label
    return row


def stage(folder, files, start=0):
    base = time.time() - 1000
    for k in files:
        write_json_file(folder, f"part-{k:03d}.json", [reading(i) for i in range(k * 50, k * 50 + 50)], base + k)


def write_lines(folder, name, lines, stamp):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


def test_word_snapshots_restart_and_threshold(spark, workdir):
    data = os.path.join(workdir, "lines")
    os.makedirs(data)
    base = time.time() - 1000
    write_lines(data, "a.txt", ["to be  or", "not to be"], base)
    write_lines(data, "b.txt", ["to be\r", "be"], base + 1)
    ckpt, out = os.path.join(workdir, "ckpt"), os.path.join(workdir, "out")
    table = jobs.frequent_words_live(spark, data, ckpt, out, "t_words", min_count=3, files_per_trigger=1).drain(120)
    assert dict(table.current(spark).collect()) == {"be": 4, "to": 3}
    write_lines(data, "c.txt", ["or or"], base + 2)
    table = jobs.frequent_words_live(spark, data, ckpt, out, "t_words", min_count=3, files_per_trigger=1).drain(120)
    want = at_least(word_counts(spark.read.text(data), "value", SPACE), 3)
    assert dict(table.current(spark).collect()) == dict(want.collect()) == {"be": 4, "to": 3, "or": 3}
    assert newest_snapshot(spark, out) == 2 and newest_snapshot(spark, out, before=2) == 1


def test_appended_posts_are_written_once(spark, workdir):
    data = os.path.join(workdir, "feed")
    os.makedirs(data)
    # Made-up feed messages for the test.
    msgs = [(i, f'{{"text": "post {i}", "user": {{"screen_name": "u{i % 4}"}}}}') for i in range(30)]
    msgs.append((30, '{"delete": {"status": {"id": 1}}}'))
    df = spark.createDataFrame(msgs, "msg_id BIGINT, payload STRING").withColumn("received_at", F.current_timestamp())
    df.where("msg_id < 15").select("msg_id", "received_at", "payload").write.parquet(os.path.join(data, "c1"))
    sink, ckpt = os.path.join(workdir, "sink"), os.path.join(workdir, "ckpt")
    assert live.ingested_posts(spark, data, sink, ckpt).count() == 15
    df.where("msg_id >= 15").select("msg_id", "received_at", "payload").write.parquet(os.path.join(data, "c2"))
    got = live.ingested_posts(spark, data, sink, ckpt)
    assert got.count() == 30 and got.select("msg_id").distinct().count() == 30


def test_running_live_table_is_named_and_stoppable(spark, workdir):
    data = os.path.join(workdir, "in")
    os.makedirs(data)
    stage(data, range(2))
    table = jobs.label_counts_live(
        jobs.sensor_stream(spark, data), os.path.join(workdir, "c"), os.path.join(workdir, "o"), "t_running",
        trigger="100 milliseconds",
    )
    try:
        table.drain(120)
        assert [q.name for q in spark.streams.active].count("t_running") == 1
        assert sum(r.n for r in spark.sql("SELECT * FROM t_running").collect()) == 100
    finally:
        table.stop()
    assert "t_running" not in [q.name for q in spark.streams.active]


def test_line_totals_bounded_by_bytes(spark, workdir):
    data = os.path.join(workdir, "lines")
    os.makedirs(data)
    base = time.time() - 1000
    lines = ["héllo  world", "", "\ttab", "x" * 50]
    for k in range(5):
        write_lines(data, f"f{k}.txt", lines, base + k)
    table = jobs.line_totals_live(
        spark, data, os.path.join(workdir, "ckpt"), os.path.join(workdir, "out"), "t_totals", bytes_per_trigger=150
    )
    table.drain(120)
    got = table.current(spark).first()
    assert (got.n, got.chars) == (20, 5 * sum(len(v) for v in lines))
    assert len(table.query.recentProgress) >= 2


def test_hourly_windows_drop_only_readings_later_than_the_watermark(spark, workdir):
    from datetime import datetime, timezone

    data = os.path.join(workdir, "in")
    os.makedirs(data)
    base = time.time() - 1000

    def ns(day, hour, minute=0):
        return int(datetime(2026, 2, day, hour, minute, tzinfo=timezone.utc).timestamp()) * 10**9

    write_json_file(data, "f0.json", [{"Creation_Time": ns(2, 10), "gt": "sit"}, {"Creation_Time": ns(2, 10, 30), "gt": "sit"}], base)
    write_json_file(data, "f1.json", [{"Creation_Time": ns(5, 8), "gt": "walk"}, {"Creation_Time": ns(2, 10, 59), "gt": "sit"}], base + 1)
    write_json_file(data, "f2.json", [{"Creation_Time": ns(9, 1), "gt": "sit"}, {"gt": "run"}], base + 2)
    write_json_file(data, "f3.json", [{"Creation_Time": ns(2, 6), "gt": "walk"}, {"Creation_Time": ns(6, 2), "gt": "sit"}], base + 3)
    got = live.hourly_activity(spark, data, os.path.join(workdir, "c"), os.path.join(workdir, "o"), "t_hours", lateness="3 days")
    rows = {(r.window_start.day, r.window_start.hour, r.gt): r.n for r in got.collect()}
    # Spark filters late readings with the watermark of the trigger before: by the
    # fourth file it has passed Feb 2 08:00, so the reading of Feb 2 06:00 is
    # dropped, while the one of Feb 2 10:59 came in time and the one of Feb 6 is
    # within 3 days of the newest reading.
    assert rows == {(2, 10, "sit"): 3, (5, 8, "walk"): 1, (9, 1, "sit"): 1, (6, 2, "sit"): 1}


def test_state_width_is_set_per_job_and_the_session_restored(spark, workdir):
    from tally.streaming.live import SMALL_STATE_PARTITIONS

    data = os.path.join(workdir, "in")
    os.makedirs(data)
    stage(data, range(2))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    table = jobs.label_counts_live(
        jobs.sensor_stream(spark, data), os.path.join(workdir, "c"), os.path.join(workdir, "o"), "t_width"
    ).drain(120)
    state = table.query.lastProgress["stateOperators"][0]
    assert state["numShufflePartitions"] == SMALL_STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    words = jobs.frequent_words_live(spark, data, os.path.join(workdir, "c2"), os.path.join(workdir, "o2"), "t_wide").drain(120)
    assert words.query.lastProgress["stateOperators"][0]["numShufflePartitions"] == int(before)


def test_top_k_merge_equals_a_full_ranking_after_every_trigger(spark, workdir):
    from collections import Counter

    from tally.sources.streams import line_stream
    from tally.streaming.live import publish_top_k

    data = os.path.join(workdir, "lines")
    os.makedirs(data)
    base = time.time() - 1000
    files = [["b b c", "a"], ["d d d", "c c"], ["a a a a", "e"], ["e e e e e", "b"]]
    for i, lines in enumerate(files[:3]):
        write_lines(data, f"f{i}.txt", lines, base + i)
    ckpt, out = os.path.join(workdir, "ckpt"), os.path.join(workdir, "out")

    def run():
        counts = word_counts(line_stream(spark, data, files_per_trigger=1), "value", SPACE)
        return publish_top_k(counts, "t_top", ckpt, out, k=2, finish=lambda t: t).drain(120)

    def brute(upto):
        c = Counter(w for lines in files[:upto] for line in lines for w in line.split(" "))
        return sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:2]

    table = run()
    write_lines(data, "f3.txt", files[3], base + 3)
    table = run()
    snaps = table.snapshots(spark).collect()
    for batch in range(4):
        got = sorted(((r.word, r.n) for r in snaps if r.batch == batch), key=lambda kv: (-kv[1], kv[0]))
        assert got == brute(batch + 1)
    assert [(r.word, r.n) for r in table.current(spark).orderBy(F.desc("n")).collect()] == brute(4)


def test_activity_snapshots_follow_every_trigger(spark, workdir):
    data = os.path.join(workdir, "in")
    os.makedirs(data)
    stage(data, range(3))
    snaps = live.activity_snapshots(spark, data, os.path.join(workdir, "c"))
    counts = snaps.where("live_table = 'activity_counts'")
    for k in range(3):
        got = {r.gt: r.n for r in counts.where(counts.snapshot == k).collect()}
        want = {}
        for i in range(0, (k + 1) * 50):
            label = reading(i).get("gt")
            want[label] = want.get(label, 0) + 1
        assert got == want
    cube = snaps.where("live_table = 'device_counts' AND gid = 3")
    assert sorted(r.snapshot for r in cube.collect()) == [0, 1, 2]
    # Both live tables come from one stream and show its last result.
    assert len([name for name in os.listdir(os.path.join(workdir, "c")) if name.endswith("checkpoint")]) == 1
    assert {r.gt: r.n for r in spark.table("activity_counts").collect()} == want
    last = snaps.where("live_table = 'device_counts' AND snapshot = 2").drop("live_table", "snapshot", "n")
    assert sorted(map(repr, spark.table("device_counts").collect())) == sorted(map(repr, last.collect()))


def test_draining_takes_any_time_while_triggers_go_on():
    import pytest

    from tally.streaming.live import drain

    class Query:
        """Stands for a stream that finishes ``triggers``, each within the time waited, and then stops or hangs."""

        name, stopped = "t_slow", False

        def __init__(self, triggers, hangs):
            self.left, self.hangs, self.lastProgress = triggers, hangs, None

        def awaitTermination(self, timeout):
            if self.left:
                self.left -= 1
                self.lastProgress = {"batchId": -self.left}
                return False
            return not self.hangs

        def exception(self):
            return None

        def stop(self):
            self.stopped = True

    assert drain(Query(5, hangs=False), 1).left == 0
    hanging = Query(3, hangs=True)
    with pytest.raises(TimeoutError):
        drain(hanging, 1)
    assert hanging.stopped and hanging.left == 0


def test_hourly_windows_read_many_small_files_in_one_trigger(spark, workdir):
    data, out = os.path.join(workdir, "in"), os.path.join(workdir, "o")
    os.makedirs(data)
    for k in range(4):
        write_json_file(data, f"f{k}.json", [{"Creation_Time": k * 10**9, "gt": "sit"}], time.time() - 1000 + k)
    got = live.hourly_activity(spark, data, os.path.join(workdir, "c"), out, "t_small_files")
    assert [r.n for r in got.collect()] == [4]
    assert [f for f in os.listdir(out) if f.startswith("batch=")] == ["batch=0"]


def test_checkpoints_on_mounted_disks_are_renamed_plainly(spark, workdir):
    from tally.streaming import live as tables

    seen = []

    class Writer:
        """Notes the session's setting at the start of a stream."""

        def option(self, *_):
            return self

        def trigger(self, **_):
            return self

        def start(self):
            seen.append(spark.conf.get(tables.FILE_MANAGER, None))

    tables._start(spark, Writer(), workdir, None)
    assert spark.conf.get(tables.FILE_MANAGER, None) is None
    with tables.stream_settings(spark, more={tables.FILE_MANAGER: "chosen"}):
        tables._start(spark, Writer(), workdir, None)
    assert seen == [tables.PLAIN_FILE_MANAGER, "chosen"]


def test_sources_opened_after_the_start_rename_plainly_too(spark, workdir):
    from tally.streaming import live as tables

    seen = []

    class Query:
        """Opens its sources a while after its start, under the session's setting."""

        isActive = True

        @property
        def status(self):
            seen.append(spark.conf.get(tables.FILE_MANAGER, None))
            return {"message": "Initializing sources" if len(seen) < 3 else "Getting offsets"}

    class Writer:
        def option(self, *_):
            return self

        def trigger(self, **_):
            return self

        def start(self):
            return Query()

    tables._start(spark, Writer(), workdir, None)
    assert seen == [tables.PLAIN_FILE_MANAGER] * 3
    assert spark.conf.get(tables.FILE_MANAGER, None) is None
