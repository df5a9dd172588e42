"""Jobs over raw feed messages (``feed_posts.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.posts import extract_posts, mentioning, post_ids
from tally.plans.text import word_list
from tally.sources.tables import read_table


def posts(spark: SparkSession, folder: str) -> DataFrame:
    """``msg_id``, ``text`` and ``screen_name`` of every well-formed post."""
    return extract_posts(read_table(spark, folder, "feed_posts"), keep=("msg_id",))


_POSTS = """
WITH parsed AS (
  SELECT msg_id, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM feed_posts
), typed AS (
  SELECT msg_id, j FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.text') = 'VARCHAR'
    AND json_type(j, '$.user') = 'OBJECT'
    AND json_type(j, '$.user.screen_name') = 'VARCHAR'
)
SELECT msg_id, json_extract_string(j, '$.text') AS text,
       json_extract_string(j, '$.user.screen_name') AS screen_name
FROM typed
"""

POSTS_SQL = _POSTS


def posts_mentioning_tracked(spark: SparkSession, folder: str) -> DataFrame:
    """``msg_id`` of the posts that mention a tracked keyword as a whole word."""
    found = mentioning(posts(spark, folder), word_list(spark, folder, "track"), key="msg_id")
    return found.select("msg_id")


POSTS_MENTIONING_TRACKED_SQL = f"""
WITH posts AS ({_POSTS})
SELECT msg_id FROM posts p
WHERE EXISTS (
  SELECT 1 FROM unnest(regexp_split_to_array(p.text, '[^\\p{{L}}\\p{{N}}_]+')) AS t(tok)
  JOIN word_lists w ON w.list_name = 'track' AND lower(t.tok) = lower(w.word)
)
"""


def distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post, however often the feed delivered it.

    A post is identified by the integer ``id`` of its payload; redeliveries
    arrive under new ``msg_id`` values.  Each post keeps its first delivery
    (lowest ``msg_id``), its text and author from that delivery, and the number
    of deliveries.  A post without an integer id stands alone.
    """
    found = post_ids(read_table(spark, folder, "feed_posts"), keep=("msg_id",))
    key = F.struct("post_id", F.when(F.col("post_id").isNull(), F.col("msg_id")).alias("lone"))
    return (
        found.groupBy(key.alias("_key"))
        .agg(
            F.min("msg_id").alias("msg_id"),
            F.min_by("text", "msg_id").alias("text"),
            F.min_by("screen_name", "msg_id").alias("screen_name"),
            F.count(F.lit(1)).alias("deliveries"),
        )
        .select(F.col("_key.post_id").alias("post_id"), "msg_id", "text", "screen_name", "deliveries")
    )


DISTINCT_POSTS_SQL = f"""
WITH posts AS ({_POSTS}),
ids AS (
  SELECT p.*, CASE WHEN json_type(CAST(f.payload AS JSON), '$.id') IN ('BIGINT', 'UBIGINT')
                   THEN CAST(json_extract(CAST(f.payload AS JSON), '$.id') AS BIGINT) END AS post_id
  FROM posts p JOIN feed_posts f USING (msg_id)
)
SELECT post_id, min(msg_id) AS msg_id, arg_min(text, msg_id) AS text, arg_min(screen_name, msg_id) AS screen_name,
       count(*) AS deliveries
FROM ids GROUP BY post_id, CASE WHEN post_id IS NULL THEN msg_id END
"""
