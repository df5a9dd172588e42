"""Strict JSON parsing: one object per text, every field of its declared type."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

CORRUPT_RECORD = "_corrupt_record"

# What Spark's reader accepts beyond the JSON standard.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Field names that no text can know, and so neither close nor replace the list it is put into.
_ITEMS, _END = (f"_{name}_{uuid.uuid4().hex}" for name in ("items", "end"))

# Characters a JSON parser skips between tokens; a line of only these is blank.
_JSON_BLANK = r"^[ \t\r\n]*$"


def with_corrupt_field(schema: StructType, corrupt: str = CORRUPT_RECORD) -> StructType:
    """``schema`` with a string field for the raw text of malformed records, if absent."""
    if corrupt in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField(corrupt, StringType(), True)])


def is_blank(c: Column) -> Column:
    """True for an empty line or one holding only JSON whitespace."""
    return c.rlike(_JSON_BLANK)


def json_objects(df: DataFrame, value: str, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the JSON object in ``value``: the ``keep`` columns, ``_line`` (the text) and ``_record``.

    ``_record`` is NULL unless the text is exactly one JSON object whose
    fields hold values of their declared types.  The text is parsed as the
    first of two elements of a list, since Spark's parser ignores whatever
    follows the first value.  The generator keeps later filters from parsing it
    a second time.
    """
    wrapped = F.concat(F.lit(f'{{"{_ITEMS}":['), F.col(value), F.lit(f',{{"{_END}":true}}]}}'))
    item = StructType([*schema.fields, StructField(_END, BooleanType())])
    outer = StructType([StructField(_ITEMS, ArrayType(item)), StructField("_malformed", StringType())])
    parsed = F.from_json(wrapped, outer, {**STRICT_JSON, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"})
    sound = F.col("_malformed").isNull() & (F.size(_ITEMS) == 2) & F.get(_ITEMS, F.lit(1))[_END]
    return df.select(*keep, F.col(value).alias("_line"), F.inline(F.array(parsed))).select(
        *keep, "_line", F.when(sound, F.get(_ITEMS, F.lit(0)).dropFields(_END)).alias("_record")
    )


def json_string_field(v: Column) -> Column:
    """The text of a VARIANT value that is a JSON string, else NULL.

    Numbers, booleans, objects, arrays and JSON null all give NULL, so a
    field must really be a string to count as present.
    """
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
