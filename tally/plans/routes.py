"""Jobs over the route summary table (``route_summary.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.summaries import value_frequencies
from tally.sources.tables import read_table

BUSY_ROUTE = 5_000


def busy_route_travellers(spark: SparkSession, folder: str, above: int = BUSY_ROUTE) -> DataFrame:
    """Total travellers on routes whose count exceeds ``above``; NULL when none does."""
    routes = read_table(spark, folder, "route_summary")
    return routes.where(F.col("count") > F.lit(above)).agg(F.sum(F.col("count").cast("bigint")).alias("total"))


BUSY_ROUTE_TRAVELLERS_SQL = 'SELECT CAST(sum("count") AS BIGINT) AS total FROM route_summary WHERE "count" > 5000'


def route_count_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How many routes have each value of ``count`` (rows counted, counts never summed)."""
    return value_frequencies(read_table(spark, folder, "route_summary"), "count")


ROUTE_COUNT_FREQUENCIES_SQL = 'SELECT "count" AS value, count(*) AS n FROM route_summary GROUP BY 1'


def traveller_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Travellers per destination and per origin country: the sum of ``count``, from one scan.

    Where the frequency tables count routes, this adds up the people on them.
    NULL counts are skipped; a country whose counts are all NULL has a NULL
    total.  NULL names form their own group.
    """
    routes = read_table(spark, folder, "route_summary")
    pairs = F.array(
        F.struct(F.lit("dest").alias("dimension"), F.col("DEST_COUNTRY_NAME").alias("value"), F.col("count").alias("c")),
        F.struct(F.lit("origin").alias("dimension"), F.col("ORIGIN_COUNTRY_NAME").alias("value"), F.col("count").alias("c")),
    )
    return (
        routes.select(F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.sum(F.col("c").cast("bigint")).alias("travellers"))
    )


TRAVELLER_TOTALS_SQL = """
SELECT 'dest' AS dimension, DEST_COUNTRY_NAME AS value, CAST(sum("count") AS BIGINT) AS travellers
FROM route_summary GROUP BY 2
UNION ALL
SELECT 'origin', ORIGIN_COUNTRY_NAME, CAST(sum("count") AS BIGINT) FROM route_summary GROUP BY 2
"""


def route_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which routes are new, gone or differ in travellers in each summary compared with the one before.

    Summaries follow each other by file name, and an empty one comes before
    the first.  A route's travellers are the sum over its rows, NULL if none
    has a count; NULL names are names like others.  Every route is sent to
    its own summary and to the next one, where one grouping compares both.
    """
    routes = read_table(spark, folder, "route_summary")
    order = Window.orderBy("file_name")
    files = routes.select("file_name").distinct().select("file_name", F.lead("file_name").over(order).alias("next_file"))
    sums = routes.groupBy("file_name", "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME").agg(F.sum("count").alias("travellers"))
    here = F.struct(F.col("file_name"), F.lit(True).alias("is_after"))
    there = F.struct(F.col("next_file").alias("file_name"), F.lit(False).alias("is_after"))
    sent = sums.join(files, "file_name").select(
        F.explode(F.array(here, there)).alias("to"), "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "travellers"
    )
    after = F.col("to.is_after")
    both = (
        sent.where("to.file_name IS NOT NULL")
        .groupBy(F.col("to.file_name").alias("file_name"), "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME")
        .agg(
            F.bool_or(~after).alias("was"),
            F.bool_or(after).alias("is"),
            F.max(F.when(~after, F.col("travellers"))).alias("travellers_before"),
            F.max(F.when(after, F.col("travellers"))).alias("travellers_after"),
        )
    )
    change = (
        F.when(~F.col("was"), "added")
        .when(~F.col("is"), "removed")
        .when(~F.col("travellers_before").eqNullSafe(F.col("travellers_after")), "changed")
    )
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "file_name", "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "change", "travellers_before", "travellers_after"
    )


ROUTE_CHANGES_SQL = """
WITH sums AS (
    SELECT dense_rank() OVER (ORDER BY file_name) AS i, DEST_COUNTRY_NAME AS d, ORIGIN_COUNTRY_NAME AS o,
           CAST(sum("count") AS BIGINT) AS n
    FROM route_summary GROUP BY file_name, d, o
), files AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS i FROM (SELECT DISTINCT file_name FROM route_summary))
SELECT file_name, coalesce(a.d, b.d) AS DEST_COUNTRY_NAME, coalesce(a.o, b.o) AS ORIGIN_COUNTRY_NAME,
       CASE WHEN b.i IS NULL THEN 'added' WHEN a.i IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.n AS travellers_before, a.n AS travellers_after
FROM sums a
FULL JOIN (SELECT i + 1 AS i, d, o, n FROM sums WHERE i < (SELECT max(i) FROM sums)) b
  ON a.i = b.i AND a.d IS NOT DISTINCT FROM b.d AND a.o IS NOT DISTINCT FROM b.o
JOIN files f ON f.i = coalesce(a.i, b.i)
WHERE a.i IS NULL OR b.i IS NULL OR a.n IS DISTINCT FROM b.n
"""
