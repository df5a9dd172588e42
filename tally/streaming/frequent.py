"""The most frequent values of a stream, counted in limited memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.text import NON_WORD, lower_all, split_on
from tally.operators.posts import extract_posts
from tally.streaming.jobs import feed_stream
from tally.streaming.live import LiveTable, newest_snapshot, publish_batches


def merged_counts(earlier: DataFrame | None, values: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` counts after adding ``values`` (value) to an ``earlier`` result.

    Returns (value, n, missed).  The row without a value has the number of all
    values so far in ``n``, and in ``missed`` by how much any other count may be
    too low: at most that number divided by ``counters`` + 1.  If more values
    compete than there are counters, the count of the first one left out is
    taken off all of them.
    """
    # The rollup also counts all values, in a row without one.
    counts = values.rollup("value").agg(F.count(F.lit(1)).alias("n")).withColumn("missed", F.lit(0).cast("bigint"))
    if earlier is not None:
        counts = counts.unionByName(earlier).groupBy("value").agg(F.sum("n").alias("n"), F.sum("missed").alias("missed"))
    is_total = F.col("value").isNull()
    first = counts.orderBy(F.desc(is_total), F.desc("n"), "value").limit(counters + 2)
    everything = Window.partitionBy(F.lit(0))
    over = F.when(F.count(F.lit(1)).over(everything) == counters + 2, F.min("n").over(everything)).otherwise(0)
    cut = first.withColumn("_cut", over.cast("bigint"))
    return cut.select(
        "value",
        F.when(is_total, F.col("n")).otherwise(F.col("n") - F.col("_cut")).alias("n"),
        F.when(is_total, F.col("missed") + F.col("_cut")).otherwise(0).alias("missed"),
    ).where("n > 0")


def frequent_values(summary: DataFrame, share: float) -> DataFrame:
    """(value, n_low, n_high) of the values that may make up ``share`` of all, from ``merged_counts``."""
    total = summary.where("value IS NULL").select(F.col("n").alias("_total"), F.col("missed").alias("_missed"))
    high = F.col("n") + F.col("_missed")
    found = summary.where("value IS NOT NULL").join(F.broadcast(total))
    return found.where(high >= F.col("_total") * share).select("value", F.col("n").alias("n_low"), high.alias("n_high"))


def publish_frequent(
    values: DataFrame, name: str, checkpoint: str, path: str, share: float, column: str = "value", trigger: str | None = None
) -> LiveTable:
    """Keep the values (``value``) that make up at least ``share`` of a stream, republished after every trigger.

    Every such value is there, and none with less than half of ``share``.
    ``n_low`` and ``n_high`` enclose the true count and differ by at most a
    quarter of ``share``.  What is stored between triggers is limited by
    ``share`` alone, however many different values appear.
    """
    counters = round(4 / share)

    def finish(summary: DataFrame) -> DataFrame:
        return frequent_values(summary, share).withColumnRenamed("value", column)

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        before = newest_snapshot(batch.sparkSession, path, before=batch_id)
        earlier = None if before is None else batch.sparkSession.read.parquet(f"{path}/batch={before}")
        return merged_counts(earlier, batch, counters)

    return publish_batches(values, merge, name, checkpoint, path, finish, "value string, n bigint, missed bigint", trigger=trigger)


def _phrases(text: str) -> Column:
    """The pairs of successive words of a text, in lower case with a space between them."""
    words = lower_all(F.filter(split_on(text, NON_WORD), lambda w: w != ""))
    one_less = F.size(words) - 1
    pairs = F.zip_with(F.slice(words, F.lit(1), one_less), F.slice(words, F.lit(2), one_less), lambda a, b: F.concat_ws(" ", a, b))
    return F.when(one_less > 0, pairs)


def feed_phrases_live(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    path: str,
    name: str = "phrases",
    share: float = 1 / 2000,
    trigger: str | None = None,
    files_per_trigger: int = 1,
) -> LiveTable:
    """The two-word phrases that make up at least ``share`` of all phrases of the feed, see ``publish_frequent``."""
    posts = extract_posts(feed_stream(spark, folder, files_per_trigger), keep=("msg_id",))
    phrases = posts.select(F.explode(_phrases("text")).alias("value"))
    return publish_frequent(phrases, name, checkpoint, path, share, column="phrase", trigger=trigger)
