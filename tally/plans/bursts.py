"""Words that suddenly take off in the feed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import NON_WORD, lower_all, split_on
from tally.operators.posts import extract_posts
from tally.sources.tables import read_table

_RUNS = "array<struct<first:int,last:int,n:bigint>>"
#: Far below any real difference in cost, so it only settles ties.
_TIE = 1e-9
_CELLS_AT_ONCE = 4_000_000


def bursting(holding: np.ndarray, messages: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Whether each word (row) bursts in each hour (column), by the cheapest sequence of states.

    ``holding`` has each word's messages by hour, ``messages`` all messages by
    hour, and ``share`` each word's part of all messages, below 1/3.  In a
    burst a word is three times as frequent as usual.  States cost what they
    make the counts unlikely, and each beginning of a burst the logarithm of
    the number of hours.  Of equally cheap sequences the one with the fewest
    bursting hours counts.
    """
    words, hours = holding.shape
    begin = math.log(hours)
    missed = np.log1p(-3 * share) - np.log1p(-share)
    calm, burst = np.zeros(words), np.full(words, np.inf)
    ends, goes_on = np.empty((hours, words), bool), np.empty((hours, words), bool)
    for h in range(hours):
        # Costs are relative to those of a calm hour.
        extra = _TIE - holding[:, h] * math.log(3) - (messages[h] - holding[:, h]) * missed
        ends[h], goes_on[h] = burst < calm, burst <= calm + begin
        calm, burst = np.minimum(calm, burst), np.minimum(burst, calm + begin) + extra
    states = np.empty((hours, words), bool)
    state = burst < calm
    for h in reversed(range(hours)):
        states[h] = state
        state = np.where(state, goes_on[h], ends[h])
    return states.T


def _runs(states: np.ndarray, holding: np.ndarray) -> list[tuple[int, int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], states.astype(np.int8), [0]])))
    return [(int(a), int(b) - 1, int(holding[a:b].sum())) for a, b in zip(edges[::2], edges[1::2])]


def feed_bursting_terms(spark: SparkSession, folder: str, least_messages: int = 20) -> DataFrame:
    """From which hour to which each word of the feed was far more frequent than usual, and in how many messages.

    Words are runs of letters, digits and underscores in lower case that at
    least ``least_messages`` posts hold and fewer than a third.  Hours without
    posts are skipped.  Words are counted per hour by Spark, and one row per
    word, no longer than the feed has hours, goes on to the search for bursts.
    """
    hour = F.date_trunc("hour", "received_at")
    posts = extract_posts(read_table(spark, folder, "feed_posts"), keep=("received_at",)).select(hour.alias("hour"), "text")
    by_hour = [tuple(r) for r in posts.groupBy("hour").agg(F.count(F.lit(1))).orderBy("hour").collect()]
    messages = np.array([n for _, n in by_hour], np.float64)
    total = int(messages.sum())

    hours = spark.createDataFrame([(h, i) for i, (h, _) in enumerate(by_hour)], "hour timestamp, at int")
    words = posts.select("hour", F.explode(F.array_distinct(lower_all(split_on("text", NON_WORD)))).alias("word"))
    counts = words.where("word <> ''").groupBy("word", "hour").agg(F.count(F.lit(1)).alias("n"))
    listed = (
        counts.join(F.broadcast(hours), "hour")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.collect_list("at").alias("at"), F.collect_list("n").alias("by_hour"))
        .where((F.col("n") >= least_messages) & (3 * F.col("n") < total))
    )

    @F.pandas_udf(_RUNS)
    def runs(n: pd.Series, at: pd.Series, by_hour: pd.Series) -> pd.Series:
        found: list = []
        block = max(1, _CELLS_AT_ONCE // len(messages))
        for i in range(0, len(n), block):
            some = slice(i, i + block)
            holding = np.zeros((len(n[some]), len(messages)))
            for row, places, numbers in zip(holding, at[some], by_hour[some]):
                row[places] = numbers
            states = bursting(holding, messages, n[some].to_numpy() / total)
            found += [[dict(zip(("first", "last", "n"), r)) for r in _runs(s, h)] for s, h in zip(states, holding)]
        return pd.Series(found, dtype=object)

    start = F.broadcast(hours.select(F.col("at").alias("first"), F.col("hour").alias("start_hour")))
    end = F.broadcast(hours.select(F.col("at").alias("last"), F.col("hour").alias("end_hour")))
    bursts = listed.select("word", F.inline(runs("n", "at", "by_hour")))
    return bursts.join(start, "first").join(end, "last").select("word", "start_hour", "end_hour", "n")
