"""Column expressions used by the operators and jobs."""

from tally.functions.json import (
    CORRUPT_RECORD,
    is_blank,
    json_objects,
    json_string_field,
    with_corrupt_field,
)
from tally.functions.numeric import bucket_id
from tally.functions.text import (
    LINE_BREAK,
    NON_WORD,
    POST_BREAK,
    SPACE,
    WHITESPACE,
    lower_all,
    split_on,
    split_space,
    split_whitespace,
    substring_flag,
    substring_position,
)
from tally.functions.udfs import arrow_plus_one, plus_one, python_column

__all__ = [
    "CORRUPT_RECORD",
    "LINE_BREAK",
    "NON_WORD",
    "POST_BREAK",
    "SPACE",
    "WHITESPACE",
    "bucket_id",
    "is_blank",
    "json_objects",
    "json_string_field",
    "lower_all",
    "arrow_plus_one",
    "plus_one",
    "python_column",
    "split_on",
    "split_space",
    "split_whitespace",
    "substring_flag",
    "substring_position",
    "with_corrupt_field",
]
