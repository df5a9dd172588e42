"""Comparing the devices that measure side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.time import DAY, HOUR, time_range
from tally.operators.asof import with_latest_other
from tally.sources.tables import read_table

AXES = ["x", "y", "z"]


def readings_beside_other_device(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading beside the last one that another device of the same user took before it.

    Readings without user, device or creation time are left out, also as
    companions.  The companion may be any time back and from any file.
    """
    known = read_table(spark, folder, "readings").where("User IS NOT NULL AND Device IS NOT NULL AND Creation_Time IS NOT NULL")
    beside = with_latest_other(
        known.select("User", "Device", "Creation_Time", *AXES), group="User", source="Device", time="Creation_Time", values=AXES
    )
    return beside.select(
        "User",
        "Device",
        "Creation_Time",
        *AXES,
        F.col("other.Device").alias("other_device"),
        F.col("other.Creation_Time").alias("other_time"),
        *(F.col(f"other.{a}").alias(f"other_{a}") for a in AXES),
    )


READINGS_BESIDE_OTHER_DEVICE_SQL = """
WITH used AS (
    SELECT User, Device, Creation_Time AS t, x, y, z FROM readings
    WHERE User IS NOT NULL AND Device IS NOT NULL AND Creation_Time IS NOT NULL
), moments AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (PARTITION BY User, Device, t ORDER BY x NULLS LAST, y NULLS LAST, z NULLS LAST) = 1
), asked AS (
    SELECT u.User, u.Device, u.t, d.Device AS other
    FROM (SELECT DISTINCT User, Device, t FROM used) u
    JOIN (SELECT DISTINCT User, Device FROM used) d ON d.User = u.User AND d.Device <> u.Device
), found AS (
    SELECT a.User, a.Device, a.t, m.Device AS other_device, m.t AS other_time, m.x AS other_x, m.y AS other_y, m.z AS other_z
    FROM asked a ASOF JOIN moments m ON a.User = m.User AND a.other = m.Device AND a.t > m.t
    QUALIFY row_number() OVER (PARTITION BY a.User, a.Device, a.t ORDER BY m.t DESC, m.Device) = 1
)
SELECT User, Device, t AS Creation_Time, x, y, z, other_device, other_time, other_x, other_y, other_z
FROM used LEFT JOIN found USING (User, Device, t)
"""


def readings_on_time_grid(spark: SparkSession, folder: str, longest_gap: int = DAY) -> DataFrame:
    """Accelerations of every device at every full hour, on the straight line between the readings around it.

    Hours in a gap of more than ``longest_gap`` nanoseconds between two
    readings stay out, and so do those before a device's first reading or
    after its last.  Readings at the same time count as one with their mean.

    Of each device and hour only the first and the last reading matter, so
    lines are drawn over a table with one row for each.
    """
    readings = read_table(spark, folder, "readings").where("Device IS NOT NULL AND Creation_Time IS NOT NULL")
    for a in AXES:
        readings = readings.where(F.col(a).isNotNull() & ~F.isnan(a) & (F.abs(a) < float("inf")))
    moments = readings.groupBy("Device", F.col("Creation_Time").alias("t")).agg(*(F.avg(a).alias(a) for a in AXES))
    moment = F.struct("t", *AXES)
    hours = moments.groupBy("Device", time_range("t", HOUR).alias("hour")).agg(
        F.min(moment).alias("next"), F.max(moment).alias("last")
    )
    order = Window.partitionBy("Device").orderBy("hour")
    around = hours.withColumn("before", F.lag("last").over(order)).withColumn("before_hour", F.lag("hour").over(order))
    is_exact = F.col("next.t") == F.col("hour") * HOUR
    near = F.col("next.t") - F.col("before.t") <= longest_gap
    grid = around.select(
        "Device",
        "before",
        "next",
        F.explode(F.when(near, F.sequence(F.col("before_hour") + 1, "hour")).when(is_exact, F.array("hour"))).alias("hour"),
    )
    at = F.col("hour") * HOUR
    part = (at - F.col("before.t")) / (F.col("next.t") - F.col("before.t"))

    def value(axis: str) -> Column:
        start, end = F.col(f"before.{axis}"), F.col(f"next.{axis}")
        return F.when(F.col("next.t") == at, end).otherwise(start + (end - start) * part).alias(axis)

    return grid.select("Device", F.timestamp_seconds(F.col("hour") * 3600).alias("grid_time"), *map(value, AXES))


READINGS_ON_TIME_GRID_SQL = """
WITH moments AS (
    SELECT Device, Creation_Time AS t, avg(x) AS x, avg(y) AS y, avg(z) AS z FROM readings
    WHERE Device IS NOT NULL AND Creation_Time IS NOT NULL AND isfinite(x) AND isfinite(y) AND isfinite(z)
    GROUP BY ALL
), ends AS (
    SELECT Device, min(t) // 3600000000000 AS low, max(t) // 3600000000000 + 1 AS high FROM moments GROUP BY Device
), grid AS (
    SELECT Device, unnest(range(low, high + 1)) * 3600000000000 AS full_hour FROM ends
), between_two AS (
    SELECT g.Device, g.full_hour, a, b FROM grid g
    ASOF JOIN (SELECT Device, t, m AS a FROM moments m) p ON p.Device = g.Device AND g.full_hour >= p.t
    ASOF JOIN (SELECT Device, t, m AS b FROM moments m) n ON n.Device = g.Device AND g.full_hour <= n.t
    WHERE b.t - a.t <= 86400000000000
)
SELECT Device, make_timestamp(full_hour // 1000) AS grid_time,
       CASE WHEN a.t = b.t THEN a.x ELSE a.x + (b.x - a.x) * ((full_hour - a.t) / (b.t - a.t)) END AS x,
       CASE WHEN a.t = b.t THEN a.y ELSE a.y + (b.y - a.y) * ((full_hour - a.t) / (b.t - a.t)) END AS y,
       CASE WHEN a.t = b.t THEN a.z ELSE a.z + (b.z - a.z) * ((full_hour - a.t) / (b.t - a.t)) END AS z
FROM between_two
"""
