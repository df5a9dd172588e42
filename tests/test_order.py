import random

from pyspark.sql import functions as F

import tally.operators.order as order


def brute_force(rows):
    ranked = sorted(rows, key=lambda r: (-r[1], (r[0] is not None, r[0] or "")))
    return [(w, n, i + 1) for i, (w, n) in enumerate(ranked)]


def test_positions_small_and_large_paths_agree(spark, monkeypatch):
    rnd = random.Random(3)
    rows = [(f"w{i}", rnd.randint(1, 40)) for i in range(3000)] + [(None, 5)]
    df = spark.createDataFrame(rows, "word STRING, n BIGINT").repartition(6)
    expected = brute_force(rows)
    small = [tuple(r) for r in order.sort_by_count(df, "word").collect()]
    assert small == expected
    monkeypatch.setattr(order, "SMALL_RESULT", 10)
    large = order.sort_by_count(df, "word")
    assert sorted((tuple(r) for r in large.collect()), key=lambda r: r[2]) == expected
    assert [tuple(r) for r in large.orderBy("position").collect()] == expected
    assert large.agg(F.max("position")).first()[0] == len(rows)
