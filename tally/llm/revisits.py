"""Which archive records repeat a payload that another record holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_revisits(records: DataFrame, order: str, least_bytes: int = 1000) -> DataFrame:
    """Set record_type and refers_to on records (record_id, payload) so that equal payloads are stored once.

    Of records with equal payloads of at least ``least_bytes``, the one with
    the largest ``order`` is a response and the others are revisits that refer
    to its record_id.  Smaller payloads and null ones are always responses.
    Records with a null ``order`` stay responses too.
    """
    keyed = records.drop("record_type", "refers_to").withColumn(
        "_digest",
        F.when((F.octet_length("payload") >= least_bytes) & F.col(order).isNotNull(), F.sha1("payload")),
    )
    first = (
        keyed.filter("_digest IS NOT NULL")
        .groupBy("_digest")
        .agg(F.max(F.struct(F.col(order), F.col("record_id"))).alias("_first"), F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    again = F.col("_first").isNotNull() & (F.col("record_id") != F.col("_first.record_id"))
    return (
        keyed.join(first, "_digest", "left")
        .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(again, F.col("_first.record_id")))
        .drop("_digest", "_first", "_copies")
    )
