"""Shop items that are often bought together, in pairs and in sets of any size."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources.tables import read_table


def items_bought_together(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For each item, the ``k`` others that share the most invoices with it.

    Stock codes are compared in upper case, an item counts once an invoice,
    and cancellations (invoice numbers starting with ``C``) are left out.
    ``share`` is the part of the item's invoices that hold the companion too;
    ties go by companion.  Each pair on an invoice is counted in one direction
    and mirrored only after counting.
    """
    lines = read_table(spark, folder, "retail_lines").where(~F.col("InvoiceNo").startswith("C"))
    items = lines.select("InvoiceNo", F.upper("StockCode").alias("item")).distinct()
    pairs = (
        items.join(items.withColumnRenamed("item", "other"), "InvoiceNo")
        .where("item < other")
        .groupBy("item", "other")
        .agg(F.count(F.lit(1)).alias("n_together"))
    )
    both = F.explode(F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other"))))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("n_together"), "companion"))
    best = (
        pairs.select(both.alias("pair"), "n_together")
        .select("pair.item", F.col("pair.other").alias("companion"), "n_together")
        .withColumn("position", place)
        .where(F.col("position") <= k)
    )
    invoices = items.groupBy("item").agg(F.count(F.lit(1)).alias("invoices"))
    share = F.col("n_together") / F.col("invoices")
    return best.join(invoices, "item").select(
        F.col("item").alias("StockCode"), "companion", "position", "n_together", share.alias("share")
    )


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT DISTINCT InvoiceNo, upper(StockCode) AS item FROM retail_lines WHERE NOT starts_with(InvoiceNo, 'C')
), pairs AS (
    SELECT a.item AS StockCode, b.item AS companion, count(*) AS n_together
    FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.item <> b.item GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY StockCode ORDER BY n_together DESC, companion) AS INTEGER) AS position
    FROM pairs QUALIFY position <= 5
)
SELECT StockCode, companion, position, n_together, n_together / invoices AS share
FROM ranked JOIN (SELECT item, count(*) AS invoices FROM items GROUP BY item) ON item = StockCode
"""


def frequent_item_sets(spark: SparkSession, folder: str, least_share: float = 0.01, least_invoices: int = 10) -> DataFrame:
    """All sets of items, of any size, that enough invoices hold.

    A set is frequent if at least ``least_share`` of the invoices and at least
    ``least_invoices`` hold all of its items.  Items and invoices are those of
    ``items_bought_together``.  Pattern trees are grown item by item, each from
    the invoices that hold the item, so no pair is counted that isn't frequent.
    """
    lines = read_table(spark, folder, "retail_lines").where(~F.col("InvoiceNo").startswith("C"))
    invoices = lines.groupBy("InvoiceNo").agg(F.collect_set(F.upper("StockCode")).alias("items"))
    total = lines.select(F.count_distinct("InvoiceNo")).first()[0]
    least = max(ceil(Fraction(str(least_share)) * total), least_invoices)
    if total < least:
        return spark.createDataFrame([], "items array<string>, n bigint, share double")
    # Half an invoice less, so that rounding the share can't ask for one more.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(invoices).freqItemsets
    return found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n"), (F.col("freq") / total).alias("share"))
