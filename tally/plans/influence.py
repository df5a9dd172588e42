"""Influence of the feed's accounts, by who mentions whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.posts import extract_posts
from tally.scratch import scratch_root
from tally.sources.tables import read_table

#: Steps computed between two checks of how much the scores still change.
_STEPS = 4


def page_rank(links: DataFrame, accounts: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(account, score) for every row of ``accounts`` (account), given distinct ``links`` (source, target).

    Scores sum to 1, and accounts without links spread theirs evenly over all.
    That adds the same amount to every account, so it is left out of the steps
    and made up for by scaling the sum to 1 at the end.  Only scores of
    accounts that link to others feed back; the steps run over those alone
    until none changes by more than ``tolerance`` of itself.
    """
    scratch_root(links.sparkSession)
    out = links.groupBy("source").agg(F.count(F.lit(1)).alias("links"))
    weighted = links.join(out, "source").select("source", "target", (damping / F.col("links")).alias("weight")).checkpoint()
    sources = out.select(F.col("source").alias("account"))
    inner = weighted.join(sources, F.col("target") == F.col("account"), "left_semi").checkpoint()

    def received(scores: DataFrame, along: DataFrame) -> DataFrame:
        given = along.join(scores, F.col("source") == F.col("account")).select("target", (F.col("score") * F.col("weight")).alias("part"))
        return given.groupBy("target").agg(F.sum("part").alias("part"))

    def step(scores: DataFrame) -> DataFrame:
        parts = received(scores, inner)
        score = 1 + F.coalesce("part", F.lit(0.0))
        return scores.join(parts, F.col("account") == F.col("target"), "left").select(
            "account", score.alias("score"), (score / F.col("score") - 1).alias("change")
        )

    scores = sources.select("account", F.lit(1.0).alias("score"))
    change = 1.0
    while change > tolerance:
        for _ in range(_STEPS):
            scores = step(scores)
        scores = scores.checkpoint()
        change = scores.agg(F.max(F.abs("change"))).first()[0] or 0.0
    raw = accounts.join(received(scores, weighted), F.col("account") == F.col("target"), "left").select(
        "account", (1 + F.coalesce("part", F.lit(0.0))).alias("score")
    )
    raw = raw.checkpoint()
    total = raw.agg(F.sum("score")).first()[0] or 1.0
    return raw.withColumn("score", F.col("score") / total)


def feed_account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How many accounts mention each account of the feed, and its PageRank among them.

    Accounts are the authors of well-formed posts and the names that follow an
    ``@`` in their texts, in lower case.  An author links once to each other
    account mentioned in any post.
    """
    scratch_root(spark)
    posts = extract_posts(read_table(spark, folder, "feed_posts"), keep=())
    names = F.regexp_extract_all("text", F.lit("@([A-Za-z0-9_]+)"), F.lit(1))
    found = posts.select(
        F.lower("screen_name").alias("source"), F.explode_outer(F.transform(names, F.lower)).alias("target")
    ).distinct().checkpoint()
    accounts = found.select(F.explode(F.array_compact(F.array("source", "target"))).alias("account")).distinct()
    links = found.where("source <> target")
    mentioned = links.groupBy(F.col("target").alias("account")).agg(F.count(F.lit(1)).alias("n"))
    return page_rank(links, accounts).join(mentioned, "account", "left").select(
        "account", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_mentioned_by"), "score"
    )
