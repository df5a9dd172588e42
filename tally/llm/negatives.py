"""Hard negatives: vectors nearly as close to an anchor as its positives, but of another label."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.common import settled

_CELLS_AT_ONCE = 1 << 20
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
_EMPTY = pa.schema([(n, pa.int64()) for n in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


class Bucket:
    """Vectors of similar length, with a sorted list of the values of each coordinate."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = lengths.max()
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = self.directions.argsort(axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, least: float, focus: int = 8) -> np.ndarray | None:
        """Which vectors may have an inner product of ``least`` or more with ``anchor``; None if that could be most of them.

        The angle to the anchor is then limited, and with it the range of
        values of each coordinate.  The ranges of the anchor's ``focus``
        largest coordinates are looked up in their lists and intersected.
        What those coordinates add to the inner product, and the most that
        the others can, rules out further ones.
        """
        length = np.sqrt(anchor @ anchor)
        cosine = least / max(length * self.longest, 1e-300)
        if cosine > 1 + 1e-9:
            return np.empty(0, np.int64)
        if cosine <= 0:
            return None
        reach = np.arccos(min(cosine, 1.0))
        focused = np.argsort(-np.abs(anchor))[:focus]
        angles = np.arccos(np.clip(anchor[focused] / length, -1, 1))
        low, high = np.cos(np.minimum(angles + reach, np.pi)) - 1e-9, np.cos(np.maximum(angles - reach, 0)) + 1e-9
        direction = anchor[focused] / length
        rest = max(0, 1 - direction @ direction)

        def near(inside: np.ndarray) -> np.ndarray:
            others = np.sqrt(rest * np.maximum(0, 1 - (inside**2).sum(axis=1)))
            return (inside >= low).all(axis=1) & (inside <= high).all(axis=1) & (inside @ direction + others >= cosine - 1e-9)

        # Looking at most vectors this way takes longer than scoring them all, so some tell whether it is worth it.
        if near(self.directions[::16, focused]).mean() > 0.5:
            return None
        ranges = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right")) for f, a, b in zip(focused, low, high)]
        smallest = min(range(len(ranges)), key=lambda i: ranges[i][1] - ranges[i][0])
        rows = np.sort(self.order[slice(*ranges[smallest]), focused[smallest]])
        rows = rows[near(self.directions[rows[:, None], focused])]
        return None if 2 * len(rows) > len(self.directions) else rows


def _best_first(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The places of the ``allowed`` scores from the largest down, of equal ones the first."""
    places = np.flatnonzero(allowed)
    return places[np.argsort(-scores[places], kind="stable")]


def _search(
    vectors: pa.Table, anchors: pa.Table, choose: Callable[[np.ndarray, np.ndarray, np.ndarray, dict], tuple]
) -> pa.Table:
    """What ``choose`` takes of one bucket for each anchor, all scores being exact."""
    if not len(vectors) or not len(anchors):
        return _EMPTY.empty_table()
    vectors = vectors.sort_by("vec_id")
    ids, labels = (vectors.column(c).to_numpy() for c in ("vec_id", "label"))
    points, asked = _matrix(vectors.column("vector")), _matrix(anchors.column("vector"))
    bucket = Bucket(points)
    few = [bucket.candidates(a, least) for a, least in zip(asked, anchors.column("least").to_numpy())]
    found, wanted = [], anchors.drop(["vector"]).to_pylist()
    some = np.array([i for i, c in enumerate(few) if c is None], np.int64)
    step = max(1, _CELLS_AT_ONCE // len(ids))
    for i in range(0, len(some), step):
        rows = some[i : i + step]
        for row, scores in zip(rows, (asked[rows] @ points.T).astype(np.int64)):
            found.append(choose(scores, ids, labels, wanted[row]))
    for i, columns in enumerate(few):
        if columns is not None and len(columns):
            found.append(choose((points[columns] @ asked[i]).astype(np.int64), ids[columns], labels[columns], wanted[i]))
    if not found:
        return _EMPTY.empty_table()
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=_EMPTY)


def _positives(k: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> tuple:
    """The ``k`` best vectors of the anchor's own label."""
    allowed = (labels == anchor["label"]) & (ids != anchor["anchor_id"]) & (scores >= anchor["least"])
    best = _best_first(scores, allowed)[:k]
    return np.full(len(best), anchor["anchor_id"]), ids[best], scores[best], ids[best], scores[best]


def _negatives(k: int, low: int, high: int, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> tuple:
    """For each positive of the anchor the ``k`` best vectors of other labels with ``low`` to ``high`` percent of its score."""
    positive, score = (np.array([p[f] for p in anchor["positives"]], np.int64) for f in ("vec_id", "score"))
    percent = 100 * scores
    allowed = (labels != anchor["label"]) & (percent >= low * score.min()) & (percent <= high * score.max())
    best = _best_first(scores, allowed)
    falling = percent[best]
    # For each positive, the first that is not too good and those that follow it.
    places = np.searchsorted(-falling, -high * score)[:, None] + np.arange(k)
    which, place = np.nonzero(places < len(best))
    taken = places[which, place]
    good = falling[taken] >= low * score[which]
    which, taken = which[good], best[taken[good]]
    return np.full(len(which), anchor["anchor_id"]), positive[which], score[which], ids[taken], scores[taken]


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: float = 256.0,
    bucket_rows: int = 4096,
    anchor_rows: int = 4096,
) -> DataFrame:
    """For each anchor and each of its best positives, the best vectors of other labels that score a bit less.

    Returns (anchor_id, positive_id, rank from 1, negative_id, positive_score,
    negative_score).  A score is the inner product of two vectors, whose
    components are first multiplied by ``scale`` and rounded down; ties go to
    the smaller id.  Positives are the ``positives`` best others of the
    anchor's label, and negatives have ``low`` to ``high`` percent of a
    positive's score.  ``anchors`` are rows like those of ``vectors``.

    Rows without id or label take no part, nor do vectors that are null, hold
    null or non-finite numbers, or have another length than most.  Repeated
    ids are different rows, but never a positive of their own; of several
    anchors with the same id, one is asked.

    Vectors are dealt to buckets by their length.  An anchor goes to every
    bucket whose longest vector can still reach the score that counts, and
    there only candidates within the ranges of ``Bucket`` are scored, unless
    that would be most of it.  Scores are exact below 2 ** 50.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        # Zero times a number is zero unless the number is null or not finite.
        finite = F.aggregate(v, F.lit(0.0), lambda a, x: a + x * 0.0) == 0.0
        whole = F.transform(v, lambda x: F.floor(x * scale).cast("double"))
        sound = df.filter(F.col(id).isNotNull() & F.col(label).isNotNull() & finite)
        found = sound.select(F.col(id).alias("vec_id"), F.col(label).cast("long").alias("label"), whole.alias("vector"))
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
        return found.withColumn("size", F.size("vector")).withColumn("length", length).filter("size > 0")

    rows = settled(usable(vectors), "vectors")
    sizes = {r["size"]: r["count"] for r in rows.groupBy("size").count().collect()}
    if not sizes:
        result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], result)
    width = max(sizes, key=lambda s: (sizes[s], s))
    rows, asked = rows.filter(F.col("size") == width), usable(anchors).filter(F.col("size") == width)

    # At most 64 classes of length, each divided into buckets of about equal size.
    classes = min(64, -(-sizes[width] // bucket_rows))
    quantiles = rows.select(F.percentile_approx("length", [i / classes for i in range(1, classes)] or [0.5])).first()[0]
    bounds = F.array(*map(F.lit, sorted(set(quantiles)))) if classes > 1 else F.array().cast("array<double>")
    length_class = F.size(F.filter(bounds, lambda b: b < F.col("length")))
    index = rows.withColumn("class", length_class)
    found = index.groupBy("class").agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()
    parts = F.create_map(*(F.lit(x) for r in found for x in (r["class"], -(-r["n"] // bucket_rows))))
    part = F.pmod(F.xxhash64("vec_id"), F.coalesce(parts[F.col("class")], F.lit(1))).cast("int")
    index = index.withColumn("part", part)
    asked = asked.dropDuplicates(["vec_id"]).withColumn("class", length_class).withColumn("part", part)
    asked = settled(asked.withColumnRenamed("vec_id", "anchor_id"), "anchors")
    buckets = [(r["class"], p, r["longest"]) for r in found for p in range(-(-r["n"] // bucket_rows))]
    reachable = spark.createDataFrame(buckets, "class int, part int, longest double")
    groups = max(1, -(-asked.count() // anchor_rows))
    spread = index.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    group = F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int")

    keys = ("class", "part", "group")

    def reaching(these: DataFrame) -> DataFrame:
        near = F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("least")
        return these.drop("class", "part").join(F.broadcast(reachable), near)

    def search(sent: DataFrame, choose: Callable) -> DataFrame:
        asking = sent.withColumn("group", group).groupBy(*keys)
        return spread.groupBy(*keys).cogroup(asking).applyInArrow(partial(_search, choose=choose), _FOUND)

    # An anchor's own bucket tells how good its positives are at least.
    take = partial(_positives, positives)
    own = search(asked.withColumn("least", F.lit(float("-inf"))), take).groupBy("anchor_id")
    reached = own.agg(F.when(F.count("*") >= positives, F.min("score")).alias("reached"))
    bounded = asked.join(reached, "anchor_id", "left").withColumn("least", F.coalesce("reached", F.lit(float("-inf"))).cast("double"))
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    near = search(reaching(bounded.drop("reached")), take).withColumn("rank", best).filter(F.col("rank") <= positives)
    listed = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    known = settled(asked.join(listed, "anchor_id"), "positives")
    least = F.array_min(F.transform("positives", lambda p: p["score"])) * (low / 100)
    hard = search(reaching(known.withColumn("least", least.cast("double"))), partial(_negatives, negatives, low, high))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
