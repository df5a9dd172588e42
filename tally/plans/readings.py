"""Jobs over the sensor readings table (``readings.parquet``).

Each job is ``(spark, folder) -> DataFrame`` where ``folder`` holds the
parquet tables.  The ``*_SQL`` constants state each result in SQL over the
same tables, for checking the jobs with another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numeric import bucket_id
from tally.functions.udfs import arrow_plus_one, plus_one
from tally.operators.columns import drop_ignoring_case
from tally.operators.generate import with_random
from tally.operators.order import sort_by_count
from tally.operators.summaries import averages, count_by, multi_key_counts
from tally.sources.tables import read_table

X_THRESHOLD = 10.0
BUCKET_WIDTH = 100_000
RANDOM_SEED = 42
RANDOM_PARTITIONS = 32
PREVIEW_ROWS = 20


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of readings, repeated rows and all-NULL rows included."""
    return readings(spark, folder).agg(F.count(F.lit(1)).alias("n"))


ROW_COUNT_SQL = "SELECT count(*) AS n FROM readings"


def count_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per device, NULL devices forming one group."""
    return count_by(readings(spark, folder), "Device")


COUNT_BY_DEVICE_SQL = "SELECT Device, count(*) AS n FROM readings GROUP BY Device"


def averages_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every numeric column per activity label, the measures found from the schema."""
    return averages(readings(spark, folder), ["gt"])


AVERAGES_BY_LABEL_SQL = """
SELECT gt, avg(Arrival_Time) AS avg_Arrival_Time, avg(Creation_Time) AS avg_Creation_Time,
       avg("Index") AS avg_Index, avg(x) AS avg_x, avg(y) AS avg_y, avg(z) AS avg_z
FROM readings GROUP BY gt
"""


def acceleration_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Mean x, y and z for every subset of (model, user), with ``gid`` marking subtotals."""
    return averages(readings(spark, folder), [("Model", "model"), ("User", "user")], measures=["x", "y", "z"], cube=True)


ACCELERATION_CUBE_SQL = """
SELECT Model AS model, "User" AS "user", CAST(grouping(Model, "User") AS BIGINT) AS gid,
       avg(x) AS avg_x, avg(y) AS avg_y, avg(z) AS avg_z
FROM readings GROUP BY CUBE (Model, "User")
"""


def key_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency tables of device, model, user and label from one scan."""
    keys = {"Device": "Device", "Model": "Model", "User": "User", "gt": "gt"}
    return multi_key_counts(readings(spark, folder), keys)


KEY_FREQUENCIES_SQL = """
SELECT 'Device' AS dimension, Device AS value, count(*) AS n FROM readings GROUP BY 2
UNION ALL SELECT 'Model', Model, count(*) FROM readings GROUP BY 2
UNION ALL SELECT 'User', "User", count(*) FROM readings GROUP BY 2
UNION ALL SELECT 'gt', gt, count(*) FROM readings GROUP BY 2
"""


def x_plus_one_by_row(spark: SparkSession, folder: str) -> DataFrame:
    """``v2 = x + 1`` computed by a Python function called once per row."""
    df = readings(spark, folder).select("Device", "Index", "x")
    return df.withColumn("v2", plus_one()(F.col("x")))


def x_plus_one_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """``v2 = x + 1`` computed by a pandas function called once per Arrow batch."""
    df = readings(spark, folder).select("Device", "Index", "x")
    return df.withColumn("v2", arrow_plus_one()(F.col("x")))


X_PLUS_ONE_SQL = 'SELECT Device, "Index", x, x + 1 AS v2 FROM readings'


def large_x(spark: SparkSession, folder: str, threshold: float = X_THRESHOLD) -> DataFrame:
    """Readings with x strictly above ``threshold``; the filter reaches the parquet scan."""
    df = readings(spark, folder)
    return df.where(F.col("x") > F.lit(threshold)).select("source_file", "Device", "Index", "x")


LARGE_X_SQL = 'SELECT source_file, Device, "Index", x FROM readings WHERE x > 10.0'


def flag_large_x(spark: SparkSession, folder: str, threshold: float = X_THRESHOLD) -> DataFrame:
    """Device, Index and ``is_large = x >= threshold`` (NULL for NULL x)."""
    return readings(spark, folder).selectExpr("Device", "Index", f"x >= {float(threshold)} AS is_large")


FLAG_LARGE_X_SQL = 'SELECT Device, "Index", x >= 10.0 AS is_large FROM readings'


def shifted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All columns, with x replaced by x + 1 in place and x2 = y * 2 appended."""
    return readings(spark, folder).withColumns({"x": F.col("x") + 1.0, "x2": F.col("y") * 2.0})


SHIFTED_READINGS_SQL = """
SELECT source_file, Arrival_Time, Creation_Time, Device, "Index", Model, "User", gt,
       x + 1 AS x, y, z, y * 2 AS x2
FROM readings
"""

DROPPED = ("arrival_time", "CREATION_TIME", "Index", "battery")


def without_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Readings without the time and counter columns, named in any case."""
    return drop_ignoring_case(readings(spark, folder), DROPPED)


WITHOUT_COUNTERS_SQL = 'SELECT source_file, Device, Model, "User", gt, x, y, z FROM readings'


def labels_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per label, most frequent first, with the 1-based ``position``."""
    return sort_by_count(count_by(readings(spark, folder), "gt"), "gt")


LABELS_BY_FREQUENCY_SQL = """
SELECT gt, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, gt ASC NULLS FIRST) AS INTEGER) AS position
FROM readings GROUP BY gt
"""

PREVIEW_ORDER = [
    "Creation_Time", "Device", "Index", "source_file", "Arrival_Time", "Model", "User", "gt", "x", "y", "z",
]


def first_readings(spark: SparkSession, folder: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` readings by creation time, ties broken by every other column.

    Runs as a top-k: each task keeps its best ``rows`` rows and the driver
    merges those few.
    """
    df = readings(spark, folder)
    order = [F.col(f"`{c}`").asc_nulls_last() for c in PREVIEW_ORDER]
    return df.orderBy(*order).limit(rows)


FIRST_READINGS_SQL = """
SELECT source_file, Arrival_Time, Creation_Time, Device, "Index", Model, "User", gt, x, y, z
FROM readings
ORDER BY Creation_Time NULLS LAST, Device NULLS LAST, "Index" NULLS LAST, source_file NULLS LAST,
         Arrival_Time NULLS LAST, Model NULLS LAST, "User" NULLS LAST, gt NULLS LAST,
         x NULLS LAST, y NULLS LAST, z NULLS LAST
LIMIT 20
"""


def index_buckets(spark: SparkSession, folder: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Bucket of the sample counter: ``Index div width`` as INT, failing on overflow."""
    return readings(spark, folder).select("Device", "Index", bucket_id("Index", width).alias("bucket"))


INDEX_BUCKETS_SQL = 'SELECT Device, "Index", CAST(trunc("Index" / 100000.0) AS INTEGER) AS bucket FROM readings'


def with_uniform(spark: SparkSession, folder: str, seed: int = RANDOM_SEED, partitions: int | None = RANDOM_PARTITIONS) -> DataFrame:
    """Device, Index and ``r`` uniform in [0, 1), repeatable for the seed and partitioning.

    A fixed partition count makes the values independent of how the files are
    split; with None the rows keep the partitions of the table scan.
    """
    return with_random(readings(spark, folder).select("Device", "Index"), "r", seed, partitions)
