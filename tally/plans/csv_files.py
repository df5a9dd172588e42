"""Jobs over folders of CSV files: retail invoice lines and route summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import substring_flag
from tally.operators.reuse import cached
from tally.operators.summaries import count_by_flag
from tally.scratch import scratch_root
from tally.sources.files import read_csv

NEEDLE = "GLASS"
ROUTE_KEYS = {"dest": "DEST_COUNTRY_NAME", "origin": "ORIGIN_COUNTRY_NAME", "count": "count"}


def retail_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines, every column as text; quoted values may hold line breaks."""
    return read_csv(spark, folder, multiline=True)


def glass_flag_counts(spark: SparkSession, folder: str, needle: str = NEEDLE, partitions: int = 2) -> DataFrame:
    """Invoice lines by whether the description contains ``needle`` (true, false or NULL).

    The flags alone are spread round-robin over ``partitions`` partitions
    before counting, so the count runs in that many tasks whatever the file
    sizes.
    """
    flags = retail_csv(spark, folder).select(substring_flag(F.col("Description"), needle).alias("is_glass"))
    return count_by_flag(flags.repartition(partitions), F.col("is_glass"), "is_glass")


def routes_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Route summaries with column types inferred from all rows."""
    return read_csv(spark, folder, infer=True)


def _route_count(routes: DataFrame, dimension: str, column: str) -> DataFrame:
    return routes.groupBy(F.col(f"`{column}`").cast("string").alias("value")).agg(
        F.lit(dimension).alias("dimension"), F.count(F.lit(1)).alias("n")
    ).select("dimension", "value", "n")


def route_counts_cached(spark: SparkSession, folder: str) -> DataFrame:
    """Routes by destination, by origin and by count value, parsing the files once.

    The parsed table is cached and filled before the three counts run over
    it; the result is checkpointed before the cache is released, so the
    returned table no longer depends on it.
    """
    scratch_root(spark)
    with cached(routes_csv(spark, folder)) as routes:
        parts = [_route_count(routes, d, c) for d, c in ROUTE_KEYS.items()]
        result = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return result.checkpoint(eager=True)


def route_counts_uncached(spark: SparkSession, folder: str) -> DataFrame:
    """The same three counts, each reading and parsing the files afresh."""
    parts = [_route_count(routes_csv(spark, folder), d, c) for d, c in ROUTE_KEYS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
