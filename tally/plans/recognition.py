"""Recognising activities from accelerations."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.scratch import new_folder
from tally.sources.tables import read_table

#: 2026-02-23 00:00 UTC in nanoseconds since the epoch.
LAST_WEEK = 1_771_804_800_000_000_000


def recognise(known: DataFrame, unknown: DataFrame, trees: int = 20, depth: int = 8, seed: int = 1) -> DataFrame:
    """``unknown`` (x, y, z) with ``predicted``, learned from ``known`` (x, y, z, activity).

    A random forest on the three accelerations, which Spark trains on all
    rows of ``known`` where they lie.
    """
    labels = StringIndexer(inputCol="activity", outputCol="_label", stringOrderType="alphabetAsc").fit(known)
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_index", numTrees=trees, maxDepth=depth,
        featureSubsetStrategy="all", subsamplingRate=0.7, seed=seed,
    )
    model = Pipeline(stages=[features, forest]).fit(labels.transform(known))
    named = IndexToString(inputCol="_index", outputCol="predicted", labels=labels.labels)
    return named.transform(model.transform(unknown)).select(*unknown.columns, "predicted")


def activity_recognition(spark: SparkSession, folder: str, since: int = LAST_WEEK, path: str | None = None) -> DataFrame:
    """Label the readings created from ``since`` on, learning from earlier ones, and count the hits per activity.

    Every later reading goes with its prediction to a table at ``path``, by
    default a new one below the session's checkpoint folder.  Readings need a
    creation time, a label and finite accelerations.
    """
    finite = " AND ".join(f"abs({c}) < double('infinity')" for c in "xyz")  # false for NaN, which Spark orders last
    readings = (
        read_table(spark, folder, "readings")
        .where(f"Creation_Time IS NOT NULL AND gt IS NOT NULL AND {finite}")
        .select("source_file", "Device", "Index", "Creation_Time", "x", "y", "z", F.lower(F.trim("gt")).alias("activity"))
    )
    known, later = (readings.where(F.col("Creation_Time") < since), readings.where(F.col("Creation_Time") >= since))
    if later.isEmpty():
        predicted = later.withColumn("predicted", F.lit(None).cast("string"))
    elif known.isEmpty():
        raise ValueError("there are no earlier readings to learn from")
    else:
        predicted = recognise(known.select("x", "y", "z", "activity"), later)
    path = path or new_folder(spark, "recognised-activities")
    predicted.write.parquet(path)
    table = spark.read.schema(predicted.schema).parquet(path)
    hit = (F.col("activity") == F.col("predicted")).cast("bigint")
    actual = table.groupBy("activity").agg(F.count(F.lit(1)).alias("n_actual"), F.sum(hit).alias("n_correct"))
    guessed = table.groupBy(F.col("predicted").alias("activity")).agg(F.count(F.lit(1)).alias("n_predicted"))
    counts = readings.select("activity").distinct().join(actual, "activity", "left").join(guessed, "activity", "left")
    return counts.select("activity", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_actual", "n_predicted", "n_correct")))
