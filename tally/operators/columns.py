"""Column selection helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def drop_ignoring_case(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove every column whose name equals one of ``names`` ignoring case.

    Names that match no column are ignored.  The other columns keep their order.
    """
    gone = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in gone])
