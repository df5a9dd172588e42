"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.scratch import new_folder
from tally.sources import read_table

#: Whole texts sent to a Python worker at a time; Spark's defaults suit short rows.
_BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def small_batches(spark: SparkSession) -> None:
    """Let the session send whole texts to Python in batches that take little memory."""
    for name, value in _BATCH.items():
        spark.conf.set(name, value)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table, to be sent to Python in small batches."""
    small_batches(spark)
    return read_table(spark, folder, "documents")


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps read the files, so neither a lost executor nor a second use
    computes ``df`` again.  The files go when the session ends.
    """
    spark = df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def shuffle_width(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: the rows of each key numbered from 0 without gaps.

    A key's rows are spread over as many parts as the session has shuffle
    partitions, numbered part by part and shifted by the sizes of the parts
    before, so a key with a third of all rows is no single task's work.
    ``df`` is read twice; pass a settled one.  Keys must not be null.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(shuffle_width(df))))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.groupBy(*keys, "_part")
        .agg(F.count("*").alias("_size"))
        .select(*keys, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys, "_part").orderBy(*order)
    return (
        parts.withColumn("_place", F.row_number().over(inside))
        .join(starts, [*keys, "_part"])
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_part", "_place", "_start")
    )


def only_first_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """``df`` with one row of each non-null ``key`` and ``text``, where rows may be repeated.

    Whole rows are shuffled only for the keys that really occur twice.
    """
    twice = df.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).filter("_key IS NOT NULL AND _n > 1")
    if twice.isEmpty():
        return df
    is_twice: Column = df[key] == F.col("_key")
    once = df.join(twice.select("_key"), is_twice, "left_anti")
    return once.unionByName(df.join(twice.select("_key"), is_twice, "left_semi").dropDuplicates([key, text]))
