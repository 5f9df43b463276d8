"""Hours that readings cover: trailing means and gaps.

A reading covers the full UTC hour at or next after its time: 05:00 covers 05:00,
05:20 covers 06:00.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def span(hours: int) -> Column:
    return F.make_dt_interval(hours=F.lit(hours))


def covered_hour(ts: Column) -> Column:
    """The full hour at or next after a time."""
    start = F.date_trunc("hour", ts)
    return F.when(start == ts, start).otherwise(start + span(1))


def trailing_means(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Mean of each city's readings over the ``hours`` before every full hour, with its coverage.

    Readings are first summed by the hour they cover.  Each of these sums belongs to
    the ``hours`` windows from that hour on, so windows are sums of at most that
    many rows, hours without readings get theirs too, and no city is in one task.
    """
    sums = readings.groupBy("city", "parameter", covered_hour(F.col("measurement_time")).alias("hour")).agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    ends = F.explode(F.sequence("hour", F.col("hour") + span(hours - 1), span(1)))
    return sums.select("city", "parameter", "total", "n", ends.alias("hour_end")).groupBy("city", "parameter", "hour_end").agg(
        (F.sum("total") / F.sum("n")).alias("avg_value"), F.sum("n").alias("readings"),
        F.count(F.lit(1)).cast("int").alias("hours_covered"))


def missing_hours(readings: DataFrame) -> DataFrame:
    """Ranges of hours between a station's first and last reading of a pollutant that no reading covers.

    Gaps lie between successive covered hours.  A station's window holds each covered hour
    once, however many readings there are, so its size is bounded by the time span.
    """
    key = ["city", "location", "parameter"]
    covered = readings.select(*key, covered_hour(F.col("measurement_time")).alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy(*key).orderBy("hour"))
    gaps = covered.withColumn("next", following).where(F.col("next") > F.col("hour") + span(1))
    hours = (F.unix_seconds("next") - F.unix_seconds("hour")) / 3600 - 1
    return gaps.select(*key, (F.col("hour") + span(1)).alias("first_hour"), (F.col("next") - span(1)).alias("last_hour"),
                       hours.cast("long").alias("hours"))
