"""Python functions applied to columns, once per row or once per Arrow batch.

The factories build the functions as closures, so Spark ships them to the
Python workers by value and the workers need not import this package.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType


def plus_one() -> Callable[[Column], Column]:
    """A row-at-a-time Python UDF returning ``v + 1.0``; NULL stays NULL."""

    def add_one(v):
        if v is None:
            return None
        return float(v) + 1.0

    return F.udf(add_one, DoubleType(), useArrow=False)


def arrow_plus_one() -> Callable[[Column], Column]:
    """A vectorized UDF returning ``v + 1.0`` for a whole Arrow batch.

    Each value depends only on its own row, so the result does not depend on
    how rows are cut into batches.  NULL stays NULL and NaN stays NaN.
    """

    def add_one(v: pa.Array) -> pa.Array:
        return pc.add(v.cast(pa.float64()), 1.0)

    return F.arrow_udf(add_one, DoubleType())


def python_column(
    df: DataFrame,
    column: str,
    output: str,
    fn: Callable,
    return_type: DataType = DoubleType(),
    vectorized: bool = True,
) -> DataFrame:
    """Append ``output = fn(column)`` computed by a Python function.

    ``vectorized`` selects a pandas UDF (one call per Arrow batch) over a
    row UDF (one call per row).  ``fn`` maps a value (or a pandas Series) to
    the result.
    """
    if vectorized:
        udf = F.pandas_udf(fn, return_type)
    else:
        udf = F.udf(fn, return_type, useArrow=False)
    return df.withColumn(output, udf(F.col(column)))
