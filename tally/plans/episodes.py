"""Activity episodes: when each device's wearer began and ended each activity."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.scratch import scratch_root
from tally.sources.tables import read_table

_DAY = 86_400_000_000_000


def _merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join successive runs of the same activity within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("start_time", "activity")
    begins = F.coalesce(F.col("activity") != F.lag("activity").over(order), F.lit(True))
    marked = runs.withColumn("_begins", begins.cast("int"))
    numbered = marked.withColumn("_run", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run", "activity").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("n").alias("n")
    )


def activity_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Longest runs of readings of a device with the same activity, by creation time.

    ``activity`` is the label in lower case without outer spaces, and ``n``
    counts distinct creation times.  Readings without device, time or label
    are ignored.  Runs are found day by day and then joined across days, so a
    device with very many readings is spread over its days.
    """
    readings = read_table(spark, folder, "readings").where("Device IS NOT NULL AND Creation_Time IS NOT NULL AND gt IS NOT NULL")
    moments = readings.select(
        "Device", F.lower(F.trim("gt")).alias("activity"), F.col("Creation_Time").alias("start_time")
    ).distinct()
    single = moments.withColumn("end_time", F.col("start_time")).withColumn("n", F.lit(1).cast("bigint"))
    daily = _merge_runs(single.withColumn("_day", F.floor(F.col("start_time") / _DAY)), ["Device", "_day"])
    return _merge_runs(daily.drop("_day", "_run"), ["Device"]).select("Device", "activity", "start_time", "end_time", "n")


ACTIVITY_EPISODES_SQL = """
WITH moments AS (
    SELECT DISTINCT Device, lower(trim(gt, ' ')) AS activity, Creation_Time AS t FROM readings
    WHERE Device IS NOT NULL AND Creation_Time IS NOT NULL AND gt IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY Device ORDER BY t, activity)
              - row_number() OVER (PARTITION BY Device, activity ORDER BY t) AS run FROM moments
)
SELECT Device, activity, min(t) AS start_time, max(t) AS end_time, count(*) AS n
FROM numbered GROUP BY Device, activity, run
"""


def common_activity_orders(spark: SparkSession, folder: str, least_share: float = 0.05, least_devices: int = 2) -> DataFrame:
    """The orders in which many wearers go through their activities, with other episodes in between or not.

    ``n`` is the number of devices whose episodes hold ``activities`` in that
    order.  It is at least ``least_share`` of all devices with readings, and
    ``least_devices``.  Orders are grown entry by entry from the episodes that
    can still follow, and have no largest length.
    """
    scratch_root(spark)
    episodes = activity_episodes(spark, folder)
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("start_time", "activity"))), lambda e: F.array(e["activity"]))
    devices = episodes.groupBy("Device").agg(in_order.alias("sequence")).select("sequence").checkpoint()
    total, longest = devices.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    least = max(ceil(Fraction(str(least_share)) * total), least_devices)
    if total < least:
        return spark.createDataFrame([], "activities array<string>, n bigint")
    # Half a device less, so that rounding the share can't ask for one more.
    spans = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest)
    return spans.findFrequentSequentialPatterns(devices).select(
        F.flatten("sequence").alias("activities"), F.col("freq").alias("n")
    )
