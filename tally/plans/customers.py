"""What the shop's customers do after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources.tables import read_table


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each week's new customers buy in that and in later weeks.

    Weeks begin on Monday, and ``weeks_later`` is 0 for the week of the first
    purchase.  Cancellations, lines without a customer and lines without a
    valid date are left out.  Each customer is first reduced to the weeks in
    which they bought.
    """
    lines = read_table(spark, folder, "retail_lines").where(~F.col("InvoiceNo").startswith("C") & F.col("CustomerID").isNotNull())
    week = F.date_trunc("week", F.try_to_timestamp("InvoiceDate", F.lit("M/d/yyyy H:mm"))).cast("date")
    bought = lines.select("CustomerID", week.alias("week")).where("week IS NOT NULL").distinct()
    first = F.min("week").over(Window.partitionBy("CustomerID"))
    weeks_later = (F.date_diff("week", "first_week") / 7).cast("int")
    counts = (
        bought.withColumn("first_week", first)
        .groupBy("first_week", weeks_later.alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    new = F.first("n").over(Window.partitionBy("first_week").orderBy("weeks_later"))
    return counts.withColumn("share", F.col("n") / new)


CUSTOMER_RETENTION_SQL = """
WITH bought AS (
    SELECT DISTINCT CustomerID, CAST(date_trunc('week', try_strptime(InvoiceDate, '%-m/%-d/%Y %-H:%M')) AS DATE) AS week
    FROM retail_lines WHERE NOT starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL
), firsts AS (
    SELECT CustomerID, week, min(week) OVER (PARTITION BY CustomerID) AS first_week FROM bought WHERE week IS NOT NULL
), sizes AS (SELECT first_week, count(DISTINCT CustomerID) AS new FROM firsts GROUP BY first_week)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS n, count(*) / any_value(new) AS share
FROM firsts JOIN sizes USING (first_week) GROUP BY ALL
"""
