"""Jobs over retail invoice lines (``retail_lines.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import SPACE, substring_position
from tally.operators.words import tokens
from tally.sources.tables import read_table

NEEDLE = "GLASS"


def description_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated word of each description, empty words included."""
    lines = read_table(spark, folder, "retail_lines")
    return tokens(lines, "Description", SPACE, "word", keep=("InvoiceNo", "StockCode"))


DESCRIPTION_WORDS_SQL = """
SELECT InvoiceNo, StockCode, unnest(string_split(Description, ' ')) AS word FROM retail_lines
"""


def glass_position(spark: SparkSession, folder: str, needle: str = NEEDLE) -> DataFrame:
    """1-based position of ``needle`` in each description; 0 when absent, NULL for NULL."""
    lines = read_table(spark, folder, "retail_lines")
    return lines.select("InvoiceNo", "StockCode", substring_position("Description", needle).alias("pos"))


GLASS_POSITION_SQL = """
SELECT InvoiceNo, StockCode, CAST(instr(Description, 'GLASS') AS INTEGER) AS pos FROM retail_lines
"""


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: lines, total quantity and amount, and whether it is a cancellation.

    Quantities and prices are parsed from their text (a value that does not
    parse counts as NULL); the amount is the exact decimal sum of quantity
    times unit price.  Cancellations (invoice numbers starting with ``C``)
    carry negative quantities, so their totals are negative.  Repeated lines
    count each time.
    """
    lines = read_table(spark, folder, "retail_lines")
    quantity = F.col("Quantity").try_cast("bigint")
    price = F.col("UnitPrice").try_cast("decimal(17,8)")
    return lines.groupBy("InvoiceNo").agg(
        F.col("InvoiceNo").startswith("C").alias("is_cancellation"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(quantity).alias("quantity"),
        F.sum(quantity.cast("decimal(20,0)") * price).cast("decimal(38,8)").alias("amount"),
    ).select("InvoiceNo", "is_cancellation", "n_lines", "quantity", "amount")


INVOICE_TOTALS_SQL = """
SELECT InvoiceNo, starts_with(InvoiceNo, 'C') AS is_cancellation, count(*) AS n_lines,
       CAST(sum(TRY_CAST(Quantity AS BIGINT)) AS BIGINT) AS quantity,
       CAST(sum(TRY_CAST(Quantity AS BIGINT) * TRY_CAST(UnitPrice AS DECIMAL(17,8))) AS DECIMAL(38,8)) AS amount
FROM retail_lines GROUP BY InvoiceNo
"""
