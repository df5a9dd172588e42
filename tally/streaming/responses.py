"""Feed posts matched with the later posts that mention their authors."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators.posts import extract_posts
from tally.streaming.jobs import feed_stream
from tally.streaming.live import append_to_files, drain, stream_settings

_MENTION = "@([A-Za-z0-9_]+)"


def _account(name: Column) -> Column:
    """An account's name with A-Z in lower case."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def responses(posts: DataFrame, answers: DataFrame, within: str = "24 hours", spread: int = 4) -> DataFrame:
    """Pairs of a post and a later one that mentions its author, at most ``within`` apart and by another author.

    Both inputs have (msg_id, received_at, text, screen_name); on streams they
    need watermarks.  An account that very many mention is spread over
    ``spread`` tasks, to each of which its posts are sent.
    """
    authored = posts.select(
        "msg_id",
        "received_at",
        F.col("screen_name").alias("author"),
        _account(F.col("screen_name")).alias("account"),
        F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"),
    )
    mentioned = F.array_distinct(F.regexp_extract_all(_account(F.col("text")), F.lit(_MENTION), F.lit(1)))
    mentions = answers.select(
        F.col("msg_id").alias("response_id"),
        F.col("received_at").alias("response_at"),
        F.col("screen_name").alias("responder"),
        F.pmod("msg_id", F.lit(spread)).cast("int").alias("response_part"),
        F.explode(mentioned).alias("mentioned"),
    )
    pairs = authored.join(
        mentions,
        (F.col("account") == F.col("mentioned"))
        & (F.col("part") == F.col("response_part"))
        & (F.col("response_at") > F.col("received_at"))
        & (F.col("response_at") <= F.col("received_at") + F.expr(f"INTERVAL {within}"))
        & (F.col("account") != _account(F.col("responder"))),
    )
    return pairs.select("msg_id", "response_id", "author", "responder", "received_at", "response_at")


def append_responses(
    spark: SparkSession,
    folder: str,
    sink: str,
    checkpoint: str,
    within: str = "24 hours",
    lateness: str = "1 hour",
    files_per_trigger: int = 1,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append every pair of ``responses`` in the feed files to ``sink``, each exactly once.

    Posts stay in the state until none can respond to them any more.  Files
    must arrive in order of receipt; messages may be late by ``lateness``.
    """

    def posts() -> DataFrame:
        sound = extract_posts(feed_stream(spark, folder, files_per_trigger), keep=("msg_id", "received_at"))
        return sound.withWatermark("received_at", lateness)

    with stream_settings(spark, state_partitions, rocksdb=True):
        query = append_to_files(responses(posts(), posts(), within), sink, checkpoint)
    return drain(query)
