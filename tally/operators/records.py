"""JSON Lines records: parse lines under a schema and keep the bad ones."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tally.functions.json import CORRUPT_RECORD, is_blank, json_objects, with_corrupt_field


def parse_json_lines(
    lines: DataFrame,
    schema: StructType,
    value: str = "value",
    keep: tuple[str, ...] = (),
    corrupt: str = CORRUPT_RECORD,
    strict_text: bool = True,
    any_type: Collection[str] = (),
) -> DataFrame:
    """One record per non-blank line of ``lines`` under ``schema``.

    A sound line gives its declared fields (NULL when absent or JSON null;
    undeclared fields are dropped) and a NULL corrupt-record column.  A line
    that is not a JSON object, or whose field holds a value of another JSON
    type, gives NULL in every declared field and its own text in ``corrupt``.
    With ``strict_text`` a text field must hold a JSON string (text fields are
    parsed as VARIANT to see their type, in the same single parse); without
    it a text field takes any JSON value as its JSON text, as Spark's JSON
    reader does, and so do the text fields named in ``any_type``.  Columns follow ``schema``; the corrupt-record column is
    appended when the schema lacks it.  Works on batch and streaming
    DataFrames alike.
    """
    full = with_corrupt_field(schema, corrupt)
    fields = [f for f in full.fields if f.name != corrupt]
    text = [f.name for f in fields if strict_text and f.name not in any_type and isinstance(f.dataType, StringType)]
    parse = StructType([StructField(f.name, VariantType() if f.name in text else f.dataType) for f in fields])
    parsed = json_objects(lines.where(~is_blank(F.col(value))), value, parse, keep)
    field = F.col("_record").getField
    bad = F.col("_record").isNull()
    for name in text:
        bad = bad | F.coalesce(~F.schema_of_variant(field(name)).isin("STRING", "VOID"), F.lit(False))
    columns = []
    for f in full.fields:
        if f.name == corrupt:
            columns.append(F.when(bad, F.col("_line")).alias(corrupt))
        elif f.name in text:
            columns.append(F.when(~bad, F.variant_get(field(f.name), "$", "string")).alias(f.name))
        else:
            columns.append(F.when(~bad, field(f.name)).alias(f.name))
    return parsed.select(*keep, *columns)


def mixed_fields(lines: DataFrame, schema: StructType, value: str = "value") -> list[str]:
    """The text fields of ``schema`` that hold something else than a JSON string in some line."""
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType) and f.name != CORRUPT_RECORD]
    if not text:
        return []
    parsed = json_objects(lines, value, StructType([StructField(name, VariantType()) for name in text]))
    kinds = [F.schema_of_variant(F.col("_record").getField(name)) for name in text]
    found = parsed.agg(*(F.bool_or(~kind.isin("STRING", "VOID")).alias(f"m{i}") for i, kind in enumerate(kinds))).first()
    return [name for name, mixed in zip(text, found) if mixed]


def corruption_counts(records: DataFrame, label: str = "gt", corrupt: str = CORRUPT_RECORD) -> DataFrame:
    """Records per (``is_corrupt``, label); corrupt records count under a NULL label."""
    return records.groupBy(
        F.col(corrupt).isNotNull().alias("is_corrupt"), F.col(label).alias(label)
    ).agg(F.count(F.lit(1)).alias("n"))


def corrupt_by_file(
    records: DataFrame, file_col: str = "file_name", corrupt: str = CORRUPT_RECORD
) -> DataFrame:
    """Per file: ``n_lines`` parsed and ``n_corrupt`` of them malformed."""
    return records.groupBy(F.col(file_col).alias("source_file")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.col(corrupt)).cast("bigint").alias("n_corrupt"),
    )
