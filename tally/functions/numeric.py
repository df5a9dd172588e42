"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def bucket_id(column: str, width: int) -> Column:
    """Fixed-width bucket of an integral column: ``column div width`` as INT.

    The division truncates toward zero (-150 div 100 is -1).  A bucket outside
    the 32-bit range fails the job instead of wrapping around, whatever the
    session's ANSI setting.
    """
    if int(width) <= 0:
        raise ValueError("width must be a positive integer")
    quotient = F.expr(f"`{column}` div {int(width)}")
    in_range = quotient.between(INT_MIN, INT_MAX)
    return F.when(quotient.isNull(), F.lit(None).cast("int")).when(
        in_range, quotient.cast("int")
    ).otherwise(F.raise_error(F.lit(f"bucket of {column} outside the INT range")).cast("int"))
