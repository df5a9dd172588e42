"""Generated data and random columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numeric import bucket_id


def with_random(df: DataFrame, name: str = "r", seed: int = 0, partitions: int | None = None) -> DataFrame:
    """Append a uniform double in [0, 1) per row, repeatable for a seed and partitioning.

    Spark's ``rand`` draws per row from a generator seeded by ``seed`` and the
    partition index, so values repeat when the rows arrive in the same
    partitions in the same order.  Without ``partitions`` the input keeps its
    own partitioning (a file scan splits the same files the same way every
    time) and nothing moves.  With ``partitions`` a row's content decides its
    partition and its place in it, so the values do not depend on the files.
    """
    if partitions:
        columns = [F.col(f"`{c}`") for c in df.columns]
        df = df.repartition(int(partitions), *columns).sortWithinPartitions(*columns)
    return df.withColumn(name, F.rand(seed))


def bucketed_uniform(
    spark: SparkSession, rows: int, width: int, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """``rows`` generated rows: ``id`` = row number div ``width`` (INT) and ``v`` uniform in [0, 1)."""
    base = spark.range(0, int(rows), 1, partitions) if partitions else spark.range(0, int(rows))
    return base.select(bucket_id("id", width).alias("id"), F.rand(seed).alias("v"))
