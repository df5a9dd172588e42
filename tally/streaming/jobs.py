"""Streaming jobs: each reads a folder as a stream and keeps a live result.

Every job takes the folder to watch and a checkpoint folder, and returns the
``LiveTable`` (or query) after draining what is available.  Calling a job
again with the same checkpoint resumes it: files already read are not read
again, and the running aggregates continue from their saved state.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tally.functions.text import POST_BREAK, SPACE
from tally.operators.posts import extract_posts, mentioning, post_ids
from tally.operators.summaries import averages, count_by
from tally.operators.words import at_least, tokens, weigh_terms, without_stopwords, word_counts
from tally.sources.schemas import SENSOR_FIELDS, SENSOR_RECORD
from tally.sources.streams import file_stream, json_line_stream, line_stream
from tally.streaming.live import (
    SMALL_STATE_PARTITIONS,
    LiveTable,
    append_to_files,
    drain,
    publish_snapshots,
    publish_top_k,
    stream_settings,
)

FEED_FIELDS = "msg_id BIGINT, received_at TIMESTAMP, payload STRING"

# Text streams bound each micro-batch by volume rather than by file count.
LINE_BYTES_PER_TRIGGER = 128 * 1024 * 1024


def sensor_stream(
    spark: SparkSession, folder: str, files_per_trigger: int = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Sensor readings from JSON Lines files arriving in ``folder``, one file or up to ``bytes_per_trigger`` per trigger."""
    return file_stream(spark, folder, SENSOR_FIELDS, "json", files_per_trigger, bytes_per_trigger)


def label_counts_live(
    readings: DataFrame,
    checkpoint: str,
    path: str,
    name: str = "activity_counts",
    label: str = "gt",
    trigger: str | None = None,
) -> LiveTable:
    """Running number of readings per label, republished after every trigger.

    The state holds one count per label; NULL labels form a group.
    """
    return publish_snapshots(
        count_by(readings, label), name, checkpoint, path, trigger=trigger, state_partitions=SMALL_STATE_PARTITIONS
    )


def cube_live(
    readings: DataFrame,
    checkpoint: str,
    path: str,
    name: str = "device_counts",
    keys: Iterable[str | tuple[str, str]] = ("gt", ("Model", "model")),
    measures: Iterable[str] = ("x", "y", "z"),
    trigger: str | None = None,
) -> LiveTable:
    """Running cube of means over every subset of ``keys``, with ``gid`` per subtotal."""
    cube = averages(readings, list(keys), measures=list(measures), cube=True)
    return publish_snapshots(cube, name, checkpoint, path, trigger=trigger, state_partitions=SMALL_STATE_PARTITIONS)


def raw_label_counts_live(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    checkpoint: str,
    path: str,
    name: str = "activity_counts",
    any_type: Collection[str] = (),
    trigger: str | None = None,
) -> LiveTable:
    """Label counts over raw JSON Lines parsed under ``schema``; corrupt lines count under NULL.

    The schema is typically sampled from one file, where a field that mixes
    numbers and text becomes text; name such fields in ``any_type`` to accept
    any JSON value in them.
    """
    records = json_line_stream(spark, folder, schema, any_type=any_type)
    return label_counts_live(records, checkpoint, path, name, trigger=trigger)


def append_sensor_records(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, schema: StructType = SENSOR_RECORD
) -> StreamingQuery:
    """Append every non-blank line of the JSON files in ``folder`` as a record to ``sink``."""
    records = json_line_stream(spark, folder, schema)
    return drain(append_to_files(records, sink, checkpoint))


def line_totals_live(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    path: str,
    name: str = "line_totals",
    trigger: str | None = None,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = LINE_BYTES_PER_TRIGGER,
) -> LiveTable:
    """Running number of lines and of characters (code points) in them."""
    lines = line_stream(spark, folder, files_per_trigger, None if files_per_trigger else bytes_per_trigger)
    totals = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("chars"),
    )
    return publish_snapshots(totals, name, checkpoint, path, trigger=trigger, state_partitions=SMALL_STATE_PARTITIONS)


def frequent_words_live(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    path: str,
    name: str = "all_words",
    min_count: int = 20,
    pattern: str = SPACE,
    trigger: str | None = None,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = LINE_BYTES_PER_TRIGGER,
    state_partitions: int | None = None,
) -> LiveTable:
    """Running counts of the words of a line stream, published once a word reaches ``min_count``.

    The threshold filters what is published, not the state: a word appears
    with its full count as soon as it reaches the threshold.  The vocabulary
    grows with the data, so snapshots go to parquet rather than to memory,
    the state lives in RocksDB, and it is as wide as ``state_partitions`` or
    else the session's shuffles when the query first starts.
    """
    lines = line_stream(spark, folder, files_per_trigger, None if files_per_trigger else bytes_per_trigger)
    counts = at_least(word_counts(lines, "value", pattern), min_count)
    return publish_snapshots(
        counts, name, checkpoint, path, trigger=trigger, state_partitions=state_partitions, rocksdb=True
    )


def feed_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw feed messages from parquet files arriving in ``folder``."""
    return file_stream(spark, folder, FEED_FIELDS, fmt="parquet", files_per_trigger=files_per_trigger)


def ingest_posts(
    spark: SparkSession, folder: str, sink: str, checkpoint: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Append the text and author of every well-formed message to ``sink``, each exactly once."""
    posts = extract_posts(feed_stream(spark, folder, files_per_trigger), keep=("msg_id",))
    return drain(append_to_files(posts, sink, checkpoint))


def _first_delivery(key: tuple, deliveries: Iterator[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
    """The delivery with the lowest ``msg_id`` of a post that no earlier trigger has seen."""
    if seen.exists:
        return
    first = None
    for some in deliveries:
        lowest = some.loc[[some["msg_id"].idxmin()]]
        if first is None or lowest["msg_id"].iloc[0] < first["msg_id"].iloc[0]:
            first = lowest
    seen.update((True,))
    yield first


def ingest_unique_posts(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append every post to ``sink`` once, from its first delivery, however late others follow.

    A post is known by the integer ``id`` of its payload; messages without one
    are skipped.  The state keeps one flag per post and no text, in RocksDB,
    and never expires.  Files must arrive in ``msg_id`` order.
    """
    posts = post_ids(feed_stream(spark, folder, files_per_trigger), keep=("msg_id", "received_at"))
    # As text, the time passes through pandas unchanged in any time zone.
    sent = posts.where("post_id IS NOT NULL").withColumn("received_at", F.unix_micros("received_at").cast("string"))
    unique = sent.groupBy("post_id").applyInPandasWithState(
        _first_delivery,
        "post_id BIGINT, msg_id BIGINT, received_at STRING, text STRING, screen_name STRING",
        "seen BOOLEAN",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    timed = unique.withColumn("received_at", F.timestamp_micros(F.col("received_at").cast("bigint")))
    with stream_settings(spark, state_partitions, rocksdb=True):
        query = append_to_files(timed, sink, checkpoint)
    return drain(query)


def hourly_terms_live(
    spark: SparkSession,
    folder: str,
    keywords: DataFrame | Iterable[str],
    stopwords: DataFrame | Iterable[str],
    checkpoint: str,
    path: str,
    name: str = "hourly_terms",
    lateness: str = "1 hour",
    trigger: str | None = None,
    files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> LiveTable:
    """Words per hour of receipt in the posts that mention a keyword, stop words left out.

    Each trigger writes the counts it changed, so the last hour is there
    without waiting for a later message (see ``top_terms_by_hour``).  Hours
    that ended more than ``lateness`` before the newest message leave the
    state; messages that arrive for them afterwards are not counted.
    """
    posts = mentioning(extract_posts(feed_stream(spark, folder, files_per_trigger), keep=("received_at",)), keywords)
    words = tokens(posts.withWatermark("received_at", lateness), "text", POST_BREAK, keep=("received_at",))
    hour = F.window("received_at", "1 hour").alias("hour")
    counts = without_stopwords(words, stopwords).groupBy(hour, "word").agg(F.count(F.lit(1)).alias("n"))
    flat = counts.select(F.col("hour.start").alias("hour_start"), "word", "n")
    return publish_snapshots(
        flat, name, checkpoint, path, mode="update", trigger=trigger, state_partitions=state_partitions, rocksdb=True
    )


def top_terms_by_hour(snapshots: DataFrame, k: int = 300, min_terms: int = 3) -> DataFrame:
    """The ``k`` most frequent words of each hour with weights, from the counts that triggers wrote.

    Counts only grow, so the largest is the newest.  Hours with fewer than
    ``min_terms`` words are left out.
    """
    counts = snapshots.groupBy("hour_start", "word").agg(F.max("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("_rank", rank).where(F.col("_rank") <= F.lit(k)).drop("_rank")
    return weigh_terms(top, min_terms, by=("hour_start",))


def feed_top_terms_live(
    spark: SparkSession,
    folder: str,
    keywords: DataFrame | Iterable[str],
    stopwords: DataFrame | Iterable[str],
    checkpoint: str,
    path: str,
    name: str = "top_terms",
    k: int = 300,
    min_count: int = 20,
    min_terms: int = 3,
    trigger: str | None = None,
    files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> LiveTable:
    """Top terms of the posts that mention a keyword, refreshed after every trigger.

    Posts are parsed and matched in the stream; their words (split at single
    spaces and line breaks), minus stop words, are counted in the stream's
    state.  Each trigger passes on only the words whose counts changed and
    have reached ``min_count`` (the state keeps every word), and they are
    merged into the stored top ``k`` (see ``publish_top_k``).  The published
    table adds the weights and is empty while fewer than ``min_terms`` words
    qualify.
    """
    posts = mentioning(extract_posts(feed_stream(spark, folder, files_per_trigger), keep=("msg_id",)), keywords)
    counts = at_least(word_counts(posts, "text", POST_BREAK, stopwords=stopwords), min_count)
    return publish_top_k(
        counts,
        name,
        checkpoint,
        path,
        k,
        finish=lambda top: weigh_terms(top, min_terms),
        trigger=trigger,
        state_partitions=state_partitions,
        rocksdb=True,
    )


__all__ = [
    "append_sensor_records",
    "cube_live",
    "feed_stream",
    "feed_top_terms_live",
    "frequent_words_live",
    "hourly_terms_live",
    "ingest_posts",
    "ingest_unique_posts",
    "label_counts_live",
    "line_totals_live",
    "raw_label_counts_live",
    "sensor_stream",
    "latest_window_counts",
    "top_terms_by_hour",
    "windowed_label_counts_live",
]


def created_at(column: str = "Creation_Time") -> Column:
    """Event time of a reading: its creation time in nanoseconds as a timestamp."""
    return F.timestamp_micros(F.expr(f"`{column}` div 1000"))


def windowed_label_counts_live(
    readings: DataFrame,
    checkpoint: str,
    path: str,
    name: str = "activity_windows",
    window: str = "1 hour",
    lateness: str | None = None,
    label: str = "gt",
    trigger: str | None = None,
) -> LiveTable:
    """Readings per label and event-time window, late readings included.

    The event time is the creation time.  Every reading counts, and the state
    keeps one number per window and label.  With ``lateness``, windows that
    much older than the newest reading are dropped from the state, and so are
    readings that arrive for them afterwards.  Each trigger writes the windows whose
    counts changed (update mode) as a snapshot; the latest row per window and
    label is its current count (see ``latest_window_counts``).
    """
    events = readings.withColumn("_created", created_at())
    if lateness:
        events = events.withWatermark("_created", lateness)
    counts = events.where(F.col("_created").isNotNull()).groupBy(F.window("_created", window).alias("window"), F.col(label)).agg(
        F.count(F.lit(1)).alias("n")
    )
    flat = counts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), label, "n"
    )
    return publish_snapshots(flat, name, checkpoint, path, mode="update", trigger=trigger, state_partitions=SMALL_STATE_PARTITIONS)


def latest_window_counts(snapshots: DataFrame, label: str = "gt") -> DataFrame:
    """The newest count of every (window, label) across update-mode snapshots."""
    return snapshots.groupBy("window_start", "window_end", label).agg(F.max_by("n", "batch").alias("n"))
