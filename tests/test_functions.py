import pandas as pd
import pytest
from pyspark.sql import functions as F

from tally.functions.numeric import bucket_id
from tally.functions.text import substring_position
from tally.functions.udfs import arrow_plus_one, plus_one, python_column
from tally.operators.generate import bucketed_uniform, with_random


def test_substring_position_counts_characters(spark):
    df = spark.createDataFrame([("SUNGLASSES",), ("CAFÉ GLASS",), ("glass",), (None,)], "d STRING")
    assert [r[0] for r in df.select(substring_position("d", "GLASS")).collect()] == [4, 6, 0, None]


def test_bucket_truncates_toward_zero(spark):
    df = spark.createDataFrame([(150_000,), (-150_000,), (99_999,), (None,)], "Index BIGINT")
    assert [r[0] for r in df.select(bucket_id("Index", 100_000)).collect()] == [1, -1, 0, None]


def test_bucket_outside_int_range_fails(spark):
    df = spark.createDataFrame([(2**40,)], "Index BIGINT")
    with pytest.raises(Exception):
        df.select(bucket_id("Index", 1)).collect()


def test_random_column_is_repeatable_and_uniform(spark):
    df = spark.range(20_000).withColumn("k", F.col("id") % 7)
    a = with_random(df, "r", seed=7, partitions=5)
    b = with_random(df, "r", seed=7, partitions=5)
    ra = sorted((r.id, r.r) for r in a.collect())
    rb = sorted((r.id, r.r) for r in b.collect())
    assert ra == rb
    values = [r for _, r in ra]
    assert all(0.0 <= v < 1.0 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.02


def test_generated_buckets(spark):
    df = bucketed_uniform(spark, 50_000, 10_000, seed=1, partitions=3)
    got = dict(df.groupBy("id").count().collect())
    assert got == {i: 10_000 for i in range(5)}


@pytest.mark.parametrize("factory", [plus_one, arrow_plus_one])
def test_udfs_add_one_and_pass_null(spark, factory):
    df = spark.createDataFrame([(1.5,), (None,), (-2.0,), (1e300,)], "x DOUBLE")
    got = df.select("x", factory()(F.col("x")).alias("v2"), (F.col("x") + 1).alias("native")).collect()
    assert [r.v2 for r in got] == [r.native for r in got]
    assert got[1].v2 is None


def test_pandas_udf_does_not_depend_on_batches(spark):
    df = spark.range(5000).select((F.col("id") / 3).alias("x"))
    results = []
    for size in (7, 1000):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(size))
        results.append(sorted(r[0] for r in df.select(arrow_plus_one()(F.col("x"))).collect()))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert results[0] == results[1]


def test_python_column_row_and_batch_agree(spark):
    df = spark.createDataFrame([(1.0,), (2.5,)], "x DOUBLE")

    def add_two_rows(v):
        return None if v is None else v + 2.0

    def add_two_batch(v: pd.Series) -> pd.Series:
        return v + 2.0

    a = python_column(df, "x", "y", add_two_rows, vectorized=False).collect()
    b = python_column(df, "x", "y", add_two_batch, vectorized=True).collect()
    assert [r.y for r in a] == [r.y for r in b] == [3.0, 4.5]


def test_only_udf_plans_evaluate_python(spark, small):
    from tally.plans import readings, text

    for df in (readings.large_x(spark, small), text.frequent_words(spark, small)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
    assert "BatchEvalPython" in readings.x_plus_one_by_row(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in readings.x_plus_one_by_batch(spark, small)._jdf.queryExecution().executedPlan().toString()


def test_nan_in_udfs(spark):
    import math

    df = spark.createDataFrame([(float("nan"),), (None,)], "x DOUBLE")
    by_row = [r[0] for r in df.select(plus_one()(F.col("x"))).collect()]
    by_batch = [r[0] for r in df.select(arrow_plus_one()(F.col("x"))).collect()]
    assert math.isnan(by_row[0]) and by_row[1] is None
    assert math.isnan(by_batch[0]) and by_batch[1] is None
