"""Balanced shards of documents by vector bin packing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.common import numbered, settled

#: Groups above one part in so many of a shard are placed one by one; smaller ones travel in bundles.
_FINE = 1000
_BUNDLES = 4096


def place(loads: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each row of ``loads`` (units x dimensions), sums nearly equal in every dimension.

    Units are taken from the largest down.  Each goes to the shard whose
    residual capacity has the highest dot product with it, so a unit heavy in
    one dimension goes where that dimension has room.
    """
    total = np.maximum(loads.sum(axis=0), 1)
    share = loads / total
    residual = np.full((shards, loads.shape[1]), 1 / shards)
    shard = np.zeros(len(loads), np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        shard[i] = (residual @ share[i]).argmax()
        residual[shard[i]] -= share[i]
    return shard


def text_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text plus one for its end; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_documents(docs: DataFrame, shards: int = 16, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put documents into ``shards`` shards of nearly equal bytes, tokens and rows.

    Returns (``id``, size, text_crc32, shard, slot) for every row of ``docs``:
    the bytes of the text plus one, the unsigned CRC-32 of its UTF-8 form, the
    shard from 0 and the place in it from 0 without gaps.  Tokens are words
    between white space.  Null texts count as empty.

    Equal texts share a shard unless together they exceed one; such a group
    is divided into quarters of a shard by a hash of the id.  The driver places only groups above a
    thousandth of a shard, of which there are at most 3,000 a shard, and 4,096
    bundles of the others.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = settled(
        docs.select(
            F.col(id).alias("id"),
            text_size(F.col(text)).alias("size"),
            F.crc32(body).alias("text_crc32"),
            F.xxhash64(body).alias("group"),
            F.when(F.trim(body) == "", 0).otherwise(F.regexp_count(body, F.lit(r"\S+"))).cast("long").alias("tokens"),
        ),
        "sizes",
    )
    key = ["group", "text_crc32", "size"]
    measures = (F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    groups = settled(rows.groupBy(*key).agg(*measures), "groups")
    total = groups.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bytes", "tokens", "rows"))).first()
    share = F.greatest(*(F.col(c) / max(1, total[c]) for c in ("bytes", "tokens", "rows")))
    bundle = F.pmod(F.col("group"), F.lit(_BUNDLES))
    parts = F.when(share * shards > 1, F.ceil(4 * share * shards)).otherwise(1).cast("long")
    heavy = groups.withColumn("parts", parts).filter(share > 1 / (shards * _FINE)).collect()
    light = groups.filter(share <= 1 / (shards * _FINE)).groupBy(bundle.alias("bundle")).agg(
        *(F.sum(c).alias(c) for c in ("bytes", "tokens", "rows"))
    ).collect()
    units = [(h, part) for h in heavy for part in range(h["parts"])]
    loads = [[h[c] / h["parts"] for c in ("bytes", "tokens", "rows")] for h, _ in units]
    loads += [[u[c] for c in ("bytes", "tokens", "rows")] for u in light]
    placed = place(np.array(loads, float).reshape(-1, 3), shards).tolist()
    alone = spark.createDataFrame(
        [(h["group"], h["text_crc32"], h["size"], h["parts"], part, s) for (h, part), s in zip(units, placed)],
        "group long, text_crc32 long, size long, parts long, part long, own_shard int",
    )
    together = spark.createDataFrame(
        [(u["bundle"], s) for u, s in zip(light, placed[len(units) :])], "bundle long, bundle_shard int"
    )
    parts = alone.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("part", "own_shard"))).alias("own"))
    placed_rows = (
        rows.join(F.broadcast(parts), key, "left")
        .withColumn("bundle", bundle)
        .join(F.broadcast(together), "bundle", "left")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce(F.size("own"), F.lit(1))).cast("long"))
        .select("id", "size", "text_crc32", F.coalesce(F.col("own")[F.col("part")], "bundle_shard").alias("shard"))
    )
    numbers = numbered(placed_rows, ["shard"], ["id", "text_crc32", "size"], "slot")
    return numbers.select(F.col("id").alias(id), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
