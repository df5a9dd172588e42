"""Approximate nearest neighbours by stable projections and a kd-tree."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.common import settled

_FOUND = "query_id long, vec_id long, score double"


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of ``degrees`` stays below with probability ``p``."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1.0
    while below(high) < p:
        high *= 2
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


class Tree:
    """A kd-tree over projected vectors whose leaves are boxes of about equal numbers of rows."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.planes: list[tuple[int, float]] = []  # of the inner nodes, the children of i being 2i + 1 and 2i + 2
        boxes = [(sample, np.full((2, sample.shape[1]), [[-np.inf], [np.inf]]))]
        while len(boxes) < leaves:
            below = []
            for rows, box in boxes:
                axis = int(np.ptp(rows, axis=0).argmax()) if len(rows) else 0
                cut = float(np.median(rows[:, axis])) if len(rows) else 0.0
                self.planes.append((axis, cut))
                left, right = box.copy(), box.copy()
                left[1, axis] = right[0, axis] = cut
                below += [(rows[rows[:, axis] < cut], left), (rows[rows[:, axis] >= cut], right)]
            boxes = below
        self.boxes = np.array([box for _, box in boxes])

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        axes, cuts = (np.array(x) for x in zip(*self.planes)) if self.planes else (np.empty(0, int), np.empty(0))
        while self.planes and len(node) and node[0] < len(self.planes):
            node = 2 * node + 1 + (points[np.arange(len(points)), axes[node]] >= cuts[node])
        return node - len(self.planes)

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distances from a projected point to every leaf's box."""
        return (np.maximum(0, np.maximum(self.boxes[:, 0] - point, point - self.boxes[:, 1])) ** 2).sum(axis=1)


def _matrix(column: pd.Series | pa.Array) -> np.ndarray:
    return np.array([np.asarray(v, np.float64) for v in column]) if len(column) else np.empty((0, 0))


def _search(rows: pd.DataFrame, queries: pd.DataFrame, projection: np.ndarray, k: int, stop: float) -> pd.DataFrame:
    """Each query's nearest rows of one leaf.

    Rows are verified in the order of their projected distance, until the
    next one is so far away that, by the chi-square distribution of projected
    distances, it is unlikely to be nearer than the k-th found or known.
    """
    out = []
    if len(rows) and len(queries):
        rows = rows.sort_values("vec_id", kind="stable")
        ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
        projected = vectors @ projection
        for query, vector, reach in zip(queries["query_id"], _matrix(queries["vector"]), queries["reach"]):
            gaps = ((projected - vector @ projection) ** 2).sum(axis=1)
            order = np.argsort(gaps, kind="stable")
            best_ids, best = np.empty(0, np.int64), np.empty(0)
            limit = reach**2 * (1 + 1e-9)
            for i in range(0, len(order), 256):
                if gaps[order[i]] > stop * limit:
                    break
                some = order[i : i + 256]
                some = some[(ids[some] != query) & (gaps[some] <= stop * limit)]
                best_ids = np.concatenate([best_ids, ids[some]])
                best = np.concatenate([best, np.sqrt(((vectors[some] - vector) ** 2).sum(axis=1))])
                first = np.lexsort((best_ids, best))[:k]
                best_ids, best = best_ids[first], best[first]
                if len(best) == k:
                    limit = min(limit, best[-1] ** 2 * (1 + 1e-9))
            out.append(pd.DataFrame({"query_id": query, "vec_id": best_ids, "score": best}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _nearest(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id: str = "vec_id",
    vector: str = "embedding",
    dimensions: int = 8,
    confidence: float = 0.98,
    leaf_rows: int = 4096,
    sample_rows: int = 50_000,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance.

    Returns (query_id, rank from 1, vec_id, score), score being the distance
    in double precision; ties go to the smaller id, and a query is not its own
    neighbour.  Queries are rows with the same columns as ``vectors``; of several
    with the same id, one is asked.
    Vectors that are null, all zero, or hold null or non-finite numbers take
    no part, nor do those with another length than most; repeated ids are
    different rows.

    All rows are projected to ``dimensions`` (an even number) by a Gaussian
    matrix and dealt to the leaves of a kd-tree, whose planes are fitted to at
    most about ``sample_rows`` of them.  A query first searches its own leaf.
    The distance of the k-th row found bounds the others: a true neighbour's
    projected distance exceeds it by more than the chi-square quantile only
    with probability 1 - ``confidence``, so leaves beyond that are left out.
    Leaves with more than twice ``leaf_rows`` are searched in parts, and so are
    the queries of a leaf, so a task holds a bounded number of both.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(id).alias("vec_id"), v.alias("vector")).filter(
            F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)
        )

    rows, asked = usable(vectors), usable(queries)
    sizes = {r["size"]: r["n"] for r in rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(sizes, key=lambda s: (sizes[s], s))
    rows, asked = (df.filter(F.size("vector") == width) for df in (rows, asked))
    total = sizes[width]
    projection = np.random.default_rng(seed).standard_normal((width, dimensions))
    share = min(1.0, sample_rows / total)
    sample = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).select("vector")

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.asarray(batch.column(0).flatten()).reshape(-1, width) @ projection
            yield pa.RecordBatch.from_arrays([pa.array(points.tolist(), pa.list_(pa.float64()))], names=["point"])

    points = [r["point"] for r in sample.mapInArrow(projected, "point array<double>").collect()]
    leaves = 1 << math.ceil(math.log2(max(1, min(total / leaf_rows, len(points) / 16))))
    tree = Tree(np.array(points, float).reshape(-1, dimensions), leaves)
    stop = chi_square_quantile(confidence, dimensions)

    @F.pandas_udf("long")
    def leaf_of(column: pd.Series) -> pd.Series:
        return pd.Series(tree.leaf(_matrix(column) @ projection) if len(column) else [], dtype="int64")

    @F.pandas_udf("array<long>")
    def leaves_within(column: pd.Series, reach: pd.Series, own: pd.Series) -> pd.Series:
        near = [np.flatnonzero(tree.distances(v @ projection) <= stop * r**2) for v, r in zip(_matrix(column), reach)]
        return pd.Series([n[n != o].tolist() for n, o in zip(near, own)], dtype=object)

    index = settled(rows.withColumn("leaf", leaf_of("vector")), "index")
    asked = settled(asked.dropDuplicates(["vec_id"]).withColumn("leaf", leaf_of("vector")), "queries")
    counts = index.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * leaf_rows)).alias("parts"))
    index = index.join(F.broadcast(counts), "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))

    def search(these: DataFrame) -> DataFrame:
        """Search the leaf named in each row, in all its parts."""
        blocks = these.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * leaf_rows)).alias("blocks"))
        block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block")
        ask = these.join(F.broadcast(counts), "leaf").join(F.broadcast(blocks), "leaf")
        ask = ask.select("leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), block, F.col("vec_id").alias("query_id"), "vector", "reach")
        have = index.join(F.broadcast(blocks), "leaf")
        have = have.select("leaf", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vec_id", "vector")
        find = partial(_search, projection=projection, k=k, stop=stop)
        group = ("leaf", "part", "block")
        return have.groupBy(*group).cogroup(ask.groupBy(*group)).applyInPandas(find, _FOUND)

    first = settled(_nearest(search(asked.withColumn("reach", F.lit(float("inf")))), k), "nearest")
    reach = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.max("score").alias("far"), F.count("*").alias("n"))
    known = asked.join(reach, "vec_id", "left").withColumn("reach", F.when(F.col("n") == k, F.col("far")).otherwise(float("inf")))
    others = known.withColumn("leaf", F.explode(leaves_within("vector", "reach", "leaf")))
    return _nearest(first.drop("rank").unionByName(search(others)), k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )
