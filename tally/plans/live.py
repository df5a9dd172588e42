"""Streaming jobs that run to the end of their input and return the live result.

Each job watches a folder, keeps its result as a named live table while it
runs, and returns the table once everything available has been read.  The
checkpoint defaults to a fresh folder below the session's checkpoint folder;
pass the same one again to resume a job without losing or re-reading input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.operators.order import with_position
from tally.operators.records import mixed_fields
from tally.operators.words import weigh_terms
from tally.operators.summaries import averages
from tally.scratch import new_folder, scratch_root
from tally.sources.files import inferred_schema, read_lines, sample_file
from tally.sources.schemas import SENSOR_RECORD
from tally.streaming import jobs
from tally.streaming.frequent import feed_phrases_live
from tally.streaming.live import SMALL_STATE_PARTITIONS, LiveTable, publish_snapshots
from tally.streaming.responses import append_responses
from tally.streaming.sessions import device_sessions_live

TIMEOUT = 900.0
MIN_TERMS = 3


def _ckpt(spark: SparkSession, checkpoint: str | None, label: str) -> str:
    return checkpoint or new_folder(spark, f"{label}-checkpoint")


def _folders(spark: SparkSession, checkpoint: str | None, label: str) -> tuple[str, str]:
    """The checkpoint and, beside it, the folder of the live table's snapshots."""
    ckpt = _ckpt(spark, checkpoint, label)
    return ckpt, f"{ckpt.rstrip('/')}-tables/{label}"


def _appended(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The records that a stream has appended to ``sink``; none if it has not begun."""
    path = spark._jvm.org.apache.hadoop.fs.Path(sink)
    begun = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return spark.read.schema(schema).parquet(sink) if begun else spark.createDataFrame([], schema)


def activity_label_counts(
    spark: SparkSession, folder: str, checkpoint: str | None = None, name: str = "activity_counts"
) -> DataFrame:
    """Running readings per activity label over sensor files, one file per trigger."""
    stream = jobs.sensor_stream(spark, folder)
    table = jobs.label_counts_live(stream, *_folders(spark, checkpoint, name), name).drain(TIMEOUT)
    return table.current(spark)


def activity_cube(
    spark: SparkSession, folder: str, checkpoint: str | None = None, name: str = "device_counts"
) -> DataFrame:
    """Running cube of mean x, y, z by label and model over sensor files."""
    stream = jobs.sensor_stream(spark, folder)
    table = jobs.cube_live(stream, *_folders(spark, checkpoint, name), name).drain(TIMEOUT)
    return table.current(spark)


def model_counts(
    spark: SparkSession, folder: str, checkpoint: str | None = None, name: str = "model_counts"
) -> DataFrame:
    """Running readings per phone model, published as ``name`` after every trigger."""
    stream = jobs.sensor_stream(spark, folder)
    table = jobs.label_counts_live(stream, *_folders(spark, checkpoint, name), name, label="Model").drain(TIMEOUT)
    return table.current(spark)


def query_model_counts(
    spark: SparkSession,
    folder: str,
    sql: str = "SELECT * FROM model_counts WHERE Model <> 'kestrel4'",
    checkpoint: str | None = None,
    name: str = "model_counts",
) -> DataFrame:
    """Run ``sql`` against the live model counts while their stream is still running.

    The stream keeps a processing-time trigger; once it has read everything
    available the query is answered from the live table, its answer is
    checkpointed, and only then is the stream stopped.
    """
    scratch_root(spark)
    stream = jobs.sensor_stream(spark, folder)
    table = jobs.label_counts_live(
        stream, *_folders(spark, checkpoint, name), name, label="Model", trigger="100 milliseconds"
    )
    try:
        table.drain(TIMEOUT)
        return spark.sql(sql).checkpoint(eager=True)
    finally:
        table.stop()


def activity_snapshots(spark: SparkSession, folder: str, checkpoint: str | None = None) -> DataFrame:
    """Every snapshot of the live label counts and the live cube, one per trigger.

    A single stream keeps the cube with the number of readings per group, whose
    subtotals by label are the label counts.  While it runs, both are live
    tables, ``activity_counts`` and ``device_counts``.  Each trigger's complete
    result is stored, so the history is exact rather than sampled by polling.
    Rows carry the table name and the trigger number; label-count rows have
    ``n`` and cube rows ``model``, ``gid`` and the means.
    """
    base = _ckpt(spark, checkpoint, "activity-snapshots")
    means = [f"avg_{m}" for m in "xyz"]
    readings = jobs.sensor_stream(spark, folder)
    cube = averages(readings, ["gt", ("Model", "model")], measures=["x", "y", "z"], cube=True, count="n")
    spark.createDataFrame([], cube.schema).createOrReplaceTempView("counted_cube")
    # Spark keeps the text of these views, so they follow the table that each trigger replaces.
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW activity_counts AS SELECT gt, n FROM counted_cube WHERE gid = 1")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW device_counts AS "
        f"SELECT gt, model, gid, {', '.join(means)} FROM counted_cube"
    )
    table = publish_snapshots(
        cube, "counted_cube", f"{base}/counted-checkpoint", f"{base}/counted", state_partitions=SMALL_STATE_PARTITIONS
    ).drain(TIMEOUT)
    table.current(spark)
    stored = table.snapshots(spark).withColumn("snapshot", F.col("batch").cast("bigint"))
    a = stored.where("gid = 1").select(
        F.lit("activity_counts").alias("live_table"), "snapshot", "gt", F.lit(None).cast("string").alias("model"),
        F.lit(None).cast("bigint").alias("gid"), "n", *[F.lit(None).cast("double").alias(m) for m in means],
    )
    b = stored.select(
        F.lit("device_counts").alias("live_table"), "snapshot", "gt", "model", "gid",
        F.lit(None).cast("bigint").alias("n"), *means,
    )
    return a.unionByName(b)


def raw_activity_label_counts(
    spark: SparkSession, folder: str, checkpoint: str | None = None, name: str = "activity_counts"
) -> DataFrame:
    """Live label counts over raw JSON files, under the schema of the first file.

    The schema is inferred from the first file before the stream starts and
    imposed on every file; lines that are malformed or hold a value of the
    wrong type count under a NULL label.
    """
    sample = sample_file(spark, folder)
    schema = inferred_schema(spark, sample)
    mixed = mixed_fields(read_lines(spark, sample), schema)
    table = jobs.raw_label_counts_live(
        spark, folder, schema, *_folders(spark, checkpoint, name), name, any_type=mixed
    ).drain(TIMEOUT)
    return table.current(spark)


def streamed_sensor_records(
    spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Append every record of the raw sensor files to ``sink``, file by file, and read it back."""
    checkpoint, own = _folders(spark, checkpoint, "sensor-records")
    jobs.append_sensor_records(spark, folder, sink or own, checkpoint, SENSOR_RECORD)
    return _appended(spark, sink or own, SENSOR_RECORD)


def line_totals(spark: SparkSession, folder: str, checkpoint: str | None = None, name: str = "line_totals") -> DataFrame:
    """Running number of lines and characters over text files arriving in ``folder``."""
    table = jobs.line_totals_live(spark, folder, *_folders(spark, checkpoint, name), name).drain(TIMEOUT)
    totals = table.current(spark)
    return spark.createDataFrame([(0, 0)], totals.schema) if totals.isEmpty() else totals


def frequent_line_words(
    spark: SparkSession, folder: str, checkpoint: str | None = None, path: str | None = None, name: str = "all_words"
) -> DataFrame:
    """Words of the line stream seen at least 20 times, most frequent first, with ``position``."""
    checkpoint, own = _folders(spark, checkpoint, name)
    table = jobs.frequent_words_live(spark, folder, checkpoint, path or own, name).drain(TIMEOUT)
    return with_position(table.current(spark), [F.col("n").desc(), F.col("word").asc()], stable=True)


def ingested_posts(spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Append the posts of the feed files to ``sink``, each message once, and read them back."""
    checkpoint, own = _folders(spark, checkpoint, "posts")
    jobs.ingest_posts(spark, folder, sink or own, checkpoint)
    return _appended(spark, sink or own, StructType.fromDDL("msg_id BIGINT, text STRING, screen_name STRING"))


def unique_posts(spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Append each post of the feed files to ``sink`` once, from its first delivery, and read them back."""
    checkpoint, own = _folders(spark, checkpoint, "unique-posts")
    jobs.ingest_unique_posts(spark, folder, sink or own, checkpoint)
    schema = "post_id BIGINT, msg_id BIGINT, received_at TIMESTAMP, text STRING, screen_name STRING"
    return _appended(spark, sink or own, StructType.fromDDL(schema))


def feed_terms_by_hour(
    spark: SparkSession,
    folder: str,
    keywords: DataFrame | Iterable[str],
    stopwords: DataFrame | Iterable[str],
    checkpoint: str | None = None,
    path: str | None = None,
    name: str = "hourly_terms",
) -> DataFrame:
    """The top terms of every hour of the feed, whose files arrive in order of receipt."""
    checkpoint, own = _folders(spark, checkpoint, name)
    table = jobs.hourly_terms_live(spark, folder, keywords, stopwords, checkpoint, path or own, name).drain(TIMEOUT)
    return jobs.top_terms_by_hour(table.snapshots(spark))


def _feed_terms(
    spark: SparkSession,
    folder: str,
    keywords: DataFrame | Iterable[str],
    stopwords: DataFrame | Iterable[str],
    checkpoint: str | None,
    path: str | None,
    name: str,
) -> LiveTable:
    checkpoint, own = _folders(spark, checkpoint, name)
    return jobs.feed_top_terms_live(
        spark, folder, keywords, stopwords, checkpoint, path or own, name
    ).drain(TIMEOUT)


def feed_top_terms(
    spark: SparkSession,
    folder: str,
    keywords: DataFrame | Iterable[str],
    stopwords: DataFrame | Iterable[str],
    checkpoint: str | None = None,
    path: str | None = None,
    name: str = "top_terms",
) -> DataFrame:
    """The current top-terms table of the feed once every file has been read."""
    return _feed_terms(spark, folder, keywords, stopwords, checkpoint, path, name).current(spark)


def feed_top_terms_snapshots(
    spark: SparkSession,
    folder: str,
    keywords: DataFrame | Iterable[str],
    stopwords: DataFrame | Iterable[str],
    checkpoint: str | None = None,
    path: str | None = None,
    name: str = "top_terms",
) -> DataFrame:
    """Every top-terms snapshot of the feed job, one per trigger, as a refreshed word cloud shows them."""
    table = _feed_terms(spark, folder, keywords, stopwords, checkpoint, path, name)
    stored = table.snapshots(spark).withColumnRenamed("batch", "snapshot")
    weighed = weigh_terms(stored, MIN_TERMS, by=("snapshot",))
    return weighed.select(F.col("snapshot").cast("bigint").alias("snapshot"), "word", "n", "weight")


def hourly_activity(
    spark: SparkSession,
    folder: str,
    checkpoint: str | None = None,
    path: str | None = None,
    name: str = "activity_windows",
    lateness: str | None = None,
) -> DataFrame:
    """Readings per activity label and hour of creation, however late they arrive unless ``lateness`` is given.

    Readings without a creation time have no hour and are left out.  Many
    small files share a trigger, except with ``lateness``, which is judged
    from file to file.
    """
    checkpoint, own = _folders(spark, checkpoint, name)
    stream = jobs.sensor_stream(spark, folder, bytes_per_trigger=None if lateness else jobs.LINE_BYTES_PER_TRIGGER)
    table = jobs.windowed_label_counts_live(stream, checkpoint, path or own, name, lateness=lateness).drain(TIMEOUT)
    return jobs.latest_window_counts(table.snapshots(spark))


def device_sessions(
    spark: SparkSession, folder: str, checkpoint: str | None = None, name: str = "device_sessions"
) -> DataFrame:
    """Each device's sessions of use without a break of an hour, over sensor files in any order of creation."""
    stream = jobs.sensor_stream(spark, folder)
    table = device_sessions_live(stream, *_folders(spark, checkpoint, name), name).drain(TIMEOUT)
    return table.current(spark)


def feed_responses(spark: SparkSession, folder: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Append each pair of a post and a later mention of its author within a day to ``sink``, and read them back."""
    checkpoint, own = _folders(spark, checkpoint, "responses")
    append_responses(spark, folder, sink or own, checkpoint)
    schema = "msg_id BIGINT, response_id BIGINT, author STRING, responder STRING, received_at TIMESTAMP, response_at TIMESTAMP"
    return _appended(spark, sink or own, StructType.fromDDL(schema))


def feed_phrases(spark: SparkSession, folder: str, checkpoint: str | None = None, name: str = "phrases") -> DataFrame:
    """The feed's most common two-word phrases, each with limits of its number of occurrences."""
    table = feed_phrases_live(spark, folder, *_folders(spark, checkpoint, name), name).drain(TIMEOUT)
    return table.current(spark)
