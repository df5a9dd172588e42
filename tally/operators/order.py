"""Ordered results with a 1-based position column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.scratch import scratch_root

# Results up to this many rows are numbered by one window in one task.
SMALL_RESULT = 200_000


def with_position(df: DataFrame, order: list[Column], name: str = "position", stable: bool = False) -> DataFrame:
    """``df`` sorted by ``order`` with ``name`` = 1-based place in that order.

    Unless ``stable`` says the input is already a plain read of stored files,
    it is first materialized with ``checkpoint`` in the session's checkpoint
    folder, so the rows are computed once and survive the loss of an executor.  A small result is then numbered by a single window; a large
    one is range-partitioned by the sort, each partition's first position is
    derived from the sizes of the partitions before it (a table with one row
    per partition), and rows are numbered within their partition, so no task
    ever holds more than its own range.
    """
    scratch_root(df.sparkSession)
    fixed = df if stable else df.checkpoint(eager=True)
    if fixed.count() <= SMALL_RESULT:
        ranked = fixed.withColumn(name, F.row_number().over(Window.orderBy(*order)))
        return ranked.orderBy(F.col(name))
    cols = fixed.columns
    tagged = (
        fixed.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    # One row per partition: a size bound that does not grow with the data.
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")
    )
    return numbered.select(*cols, name).sortWithinPartitions(name)


def sort_by_count(counts: DataFrame, key: str, count: str = "n", name: str = "position") -> DataFrame:
    """Groups from most to least frequent; ties with a NULL key first, then by key."""
    return with_position(counts, [F.col(count).desc(), F.col(key).asc_nulls_first()], name)
