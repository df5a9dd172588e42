"""As-of lookups: each row beside the latest earlier one of another source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.time import HOUR, time_range


def _latest(value: Column, order) -> Column:
    """The last ``value`` that is not null up to and including each row."""
    return F.last(value, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))


def with_latest_other(
    rows: DataFrame, group: str, source: str, time: str, values: list[str], name: str = "other", width: int = HOUR
) -> DataFrame:
    """Add ``name``: the latest strictly earlier row of the same ``group`` from a different ``source``.

    ``name`` is a struct of ``source``, ``time`` and ``values``, and null where
    there is no such row.  Of several at the same time, it is the one with the
    lowest source, then the lowest values, NaN and then NULL being the highest.
    ``group``, ``source`` and ``time`` (whole numbers) must not be null.

    Rows are searched in ranges of ``width`` time units, so no group is a
    single task.  What lies before a range is known from one row for each
    earlier one: its last row, and the latest from another source than that.
    """
    # In this order the row to choose is always the last one before.
    order = Window.partitionBy(group, "_range").orderBy(time, F.desc(source), *(F.desc_nulls_first(v) for v in values))
    this = F.struct(source, time, *values)
    before = F.lag("_this").over(order)

    def of_other(row: str) -> Column:
        return F.when(F.col(f"{row}.{source}") != F.col(source), F.col(row))

    found = (
        rows.withColumn("_range", time_range(time, width))
        .withColumn("_this", this)
        .withColumn("_before", before)
        .withColumn("_other", _latest(of_other("_before"), order))
        .withColumn("_before_other", F.lag("_other").over(order))
        .withColumn("_starts", F.col(f"_before.{time}") != F.col(time))
        .withColumn("_earlier", _latest(F.when(F.col("_starts"), F.struct("_before", "_before_other")), order))
        .withColumn("_is_last", F.lead(F.lit(True)).over(order).isNull())
    )

    across = Window.partitionBy(group).orderBy("_range")
    ends = found.where("_is_last").select(group, "_range", source, F.col("_this").alias("_end"), F.col("_other").alias("_end_other"))
    carried = (
        ends.withColumn("_last", F.lag("_end").over(across))
        .withColumn("_end_other", _latest(F.coalesce("_end_other", of_other("_last")), across))
        .select(group, "_range", "_last", F.lag("_end_other").over(across).alias("_last_other"))
    )
    inside = F.coalesce(
        F.when(F.col(f"_earlier._before.{source}") != F.col(source), F.col("_earlier._before")),
        F.when(F.col(f"_earlier._before.{source}") == F.col(source), F.col("_earlier._before_other")),
    )
    return found.join(carried, [group, "_range"]).select(
        *rows.columns, F.coalesce(inside, of_other("_last"), F.col("_last_other")).alias(name)
    )
