"""Jobs over folders of raw sensor JSON Lines files.

Files whose names start with ``_`` or ``.`` are skipped and blank lines give
no record.  Lines are read as text and parsed with ``from_json`` wherever a
malformed line must be recognized, so every field of every line is checked
no matter which columns the job reads afterwards.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.functions.json import is_blank
from tally.operators.records import corrupt_by_file, corruption_counts, parse_json_lines
from tally.sources.files import folder_files, inferred_schema, read_json, read_lines, read_lines_located, sample_schema
from tally.sources.schemas import SENSOR_FIELDS

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def inferred_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank line as a record, under the schema inferred from all files.

    Malformed lines keep their text in ``_corrupt_record``.
    """
    return read_json(spark, folder)


def schema_preview(spark: SparkSession, folder: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The inferred schema (logged as a tree, and the result's columns) with the first records.

    The schema comes from every file.  The records come from the first files
    by name only: files are added in doubling steps until they hold ``rows``
    non-blank lines, the first ``rows`` of those lines in file then line order
    are found by a top-k over (file, position), and only they are parsed.
    """
    schema = inferred_schema(spark, folder)
    log.info("inferred schema of %s:\n%s", folder, schema.treeString())
    files = folder_files(spark, folder)
    take = 1
    while True:
        chosen = files[:take]
        lines = read_lines_located(spark, chosen).where(~is_blank(F.col("value")))
        if take >= len(files) or lines.limit(rows).count() >= rows:
            break
        take *= 2
    first = lines.orderBy("file_path", "line_key").limit(rows)
    parsed = parse_json_lines(first, schema, keep=("file_path", "line_key"), strict_text=False)
    return parsed.orderBy("file_path", "line_key").select(schema.fieldNames())


def corruption_by_label(spark: SparkSession, folder: str, schema: StructType = SENSOR_FIELDS) -> DataFrame:
    """Lines per (``is_corrupt``, ``gt``) under the declared schema; corrupt lines have a NULL label."""
    records = parse_json_lines(read_lines(spark, folder), schema)
    return corruption_counts(records, "gt")


def corrupt_lines_by_file(spark: SparkSession, folder: str, schema: StructType = SENSOR_FIELDS) -> DataFrame:
    """Per file: non-blank lines and how many of them fail to parse under ``schema``.

    Files are named by their path below ``folder``.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/")
    decoded = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    below = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "").substr(F.lit(len(root) + 2), F.length(decoded))
    lines = read_lines_located(spark, folder).withColumn("file_name", below)
    return corrupt_by_file(parse_json_lines(lines, schema, keep=("file_name",)), "file_name")


def _fields_table(spark: SparkSession, schema: StructType) -> DataFrame:
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "field STRING, data_type STRING")


def sample_schema_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types of the schema inferred from the first file of ``folder`` alone."""
    return _fields_table(spark, sample_schema(spark, folder))


def fields_lost_by_sampling(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields of the whole folder's schema that the first file's schema lacks."""
    full = inferred_schema(spark, folder)
    sample = set(sample_schema(spark, folder).fieldNames())
    lost = [(name,) for name in full.fieldNames() if name not in sample]
    return spark.createDataFrame(lost, "field STRING")


__all__ = [
    "corrupt_lines_by_file",
    "corruption_by_label",
    "fields_lost_by_sampling",
    "inferred_records",
    "sample_schema_fields",
    "schema_preview",
]
