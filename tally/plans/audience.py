"""How many accounts post in the feed over any span of hours, from hourly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.posts import extract_posts
from tally.scratch import new_folder
from tally.sources.tables import read_table

#: Sketches of 2 ** 14 registers have a standard error of 0.8%.
_PRECISION = 14


def hourly_accounts(posts: DataFrame) -> DataFrame:
    """(hour, accounts): a mergeable sketch of the accounts that posted in each hour since the epoch."""
    hour = F.floor(F.unix_seconds("received_at") / 3600).alias("hour")
    return posts.groupBy(hour).agg(F.hll_sketch_agg(F.lower("screen_name"), _PRECISION).alias("accounts"))


def accounts_within(summaries: DataFrame, hours: int) -> DataFrame:
    """(hour, n): about how many different accounts posted in the ``hours`` that end with each hour.

    Hours without a summary belong to the span but are no rows of the result.
    The hours are cut into blocks as long as the span, and each also goes to
    the block after its own, so that blocks are merged side by side.
    """
    block = F.floor(F.col("hour") / hours)
    spread = summaries.select("*", block.alias("_own"), F.explode(F.array(block, block + 1)).alias("_block"))
    span = Window.partitionBy("_block").orderBy("hour").rangeBetween(-(hours - 1), 0)
    merged = spread.withColumn("n", F.hll_sketch_estimate(F.hll_union_agg("accounts").over(span)))
    return merged.where("_own = _block").select("hour", F.col("n").cast("double").alias("n"))


def feed_audience(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """For each hour with posts, the accounts that posted in the hour, day and week up to it.

    The posts are read once, for the hourly summaries written to ``path``;
    all numbers come from those and are within 5% of the true ones.
    """
    path = path or new_folder(spark, "hourly-accounts")
    posts = extract_posts(read_table(spark, folder, "feed_posts"), keep=("received_at",))
    hourly_accounts(posts).write.parquet(path)
    summaries = spark.read.schema("hour BIGINT, accounts BINARY").parquet(path)
    result = summaries.select(
        "hour",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        F.hll_sketch_estimate("accounts").cast("double").alias("accounts_hour"),
    )
    for name, hours in (("accounts_day", 24), ("accounts_week", 168)):
        result = result.join(accounts_within(summaries, hours).withColumnRenamed("n", name), "hour")
    return result.drop("hour")
