"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from tally.llm.negatives import Bucket, hard_negatives


def _plain(rows, anchors, positives=5, negatives=3):
    used = [(i, l, np.floor(256 * np.array(v))) for i, l, v in rows if i is not None and l is not None and v and None not in v and np.isfinite(v).all() and len(v) == 3]
    found = []
    for anchor, label, vector in {r[0]: r for r in used if r[0] in anchors}.values():
        scores = sorted((-int(v @ vector), i, l) for i, l, v in used if i != anchor)
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            hard = [(i, -s) for s, i, l in scores if l != label and 50 * -p <= 100 * -s <= 95 * -p]
            found += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard[:negatives], 1)]
    return found


@pytest.mark.parametrize("bucket_rows", [16, 4096])
def test_negatives_equal_all_pairs(spark, bucket_rows):
    # Made-up vectors of very different lengths, with equal ones, null parts and a label that most have.
    chance = np.random.default_rng(7)
    vectors = (chance.standard_normal((150, 3)) * chance.choice([0.1, 1, 20], (150, 1))).round(2)
    rows = [(i, int(chance.choice([0, 0, 0, 1, 2])), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(200 + i, (l + 1) % 3, v) for i, l, v in rows[:20]]
    rows += [(300, None, [1.0, 1.0, 1.0]), (305, 1, None), (310, 1, [1.0, None, 1.0]), (315, 1, [float("nan")] * 3), (320, 1, [1.0]), (325, 1, [0.0] * 3), (None, 1, [9.0] * 3)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    found = hard_negatives(table, table.filter("vec_id % 5 = 0"), bucket_rows=bucket_rows, anchor_rows=bucket_rows).collect()
    assert sorted(map(tuple, found)) == sorted(_plain(rows, {i for i in range(0, 400, 5)})) and found
    assert hard_negatives(table.limit(0), table).count() == hard_negatives(table, table.limit(0)).count() == 0


def test_coordinate_ranges_keep_all_that_count_and_leave_out_most_of_clustered_vectors():
    chance = np.random.default_rng(2)
    centres = chance.standard_normal((40, 32))
    vectors = np.repeat(centres, 50, axis=0) + chance.standard_normal((2000, 32)) * 0.2
    bucket, verified = Bucket(vectors), 0
    for anchor in vectors[::50]:
        least = 0.8 * anchor @ anchor
        rows = bucket.candidates(anchor, least)
        rows = np.arange(2000) if rows is None else rows
        assert set(np.flatnonzero(vectors @ anchor >= least)) <= set(rows)
        verified += len(rows)
    assert verified < 0.2 * 40 * 2000


def test_unclustered_vectors_are_scored_without_looking_each_up():
    vectors = np.random.default_rng(3).standard_normal((2000, 32))
    bucket = Bucket(vectors)
    bucket.order = None
    assert all(bucket.candidates(anchor, 0.1 * anchor @ anchor) is None for anchor in vectors[:50])
