"""Streaming readers over folders that receive new files.

Spark's file source takes new files oldest first; ``files_per_trigger``
caps how many each micro-batch reads.  Progress is tracked in the query's
checkpoint, so a restarted query neither loses nor re-reads a file.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Spark skips files that are this much older than the newest one it has seen; none may be.
_ANY_AGE = "36500d"


def line_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = 1, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Unbounded stream of text lines (``value``) from the files arriving below ``path``.

    ``files_per_trigger`` or ``bytes_per_trigger`` (a number of bytes) bound
    the size of each micro-batch; the byte bound adapts to file sizes.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", _ANY_AGE)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(bytes_per_trigger))
    elif files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.text(path)


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    fmt: str = "parquet",
    files_per_trigger: int | None = 1,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded stream of records from files of format ``fmt`` under a declared schema.

    ``bytes_per_trigger``, if given, bounds each micro-batch instead of ``files_per_trigger``.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", _ANY_AGE)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(bytes_per_trigger))
    elif files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.format(fmt).load(path)


def json_line_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = 1, any_type: Collection[str] = ()
) -> DataFrame:
    """Stream of JSON records parsed from text lines, malformed lines kept.

    Lines are read as text and parsed with the full schema, so a wrong-typed
    field marks its line corrupt even when a query reads only other fields.
    Text fields in ``any_type`` take any JSON value.
    """
    from tally.operators.records import parse_json_lines

    return parse_json_lines(line_stream(spark, path, files_per_trigger), schema, any_type=any_type)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded stream of text lines (``value``) read from a TCP socket.

    The socket is read by the driver and cannot be replayed, so a restarted
    query loses what was sent while it was down; it suits demonstrations.
    Folders of files (``line_stream``) are the source that scales and recovers.
    """
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
