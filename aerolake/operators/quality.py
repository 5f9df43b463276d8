"""Data-quality reports over the log and the landed sensor hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values the upstream service uses to mean "no reading".
SENTINEL_VALUES = (-999.0,)


def unit_spellings(processed: DataFrame) -> DataFrame:
    """Per parameter and unit spelling: rows, cities and the first and last event day.

    Cities of one city name and parameter may report in different units
    (``ppm`` and ``ppb``); this lists every spelling before units are merged.
    """
    return processed.groupBy("parameter", "unit").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("city", 0.01).cast("long").alias("approx_cities"),
        F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"),
    )


def sentinel_hours_by_poll(hours: DataFrame) -> DataFrame:
    """Per poll: landed hours, null values, sentinel values and unreadable period ends."""
    sentinel = F.col("value").isin(*SENTINEL_VALUES)
    return hours.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(sentinel).alias("sentinel_values"),
        F.count_if(F.col("period_end").isNull()).alias("unreadable_period"),
        F.count_distinct("sensor_id").alias("sensors"),
    )


def station_silence_by_day(messages: DataFrame) -> DataFrame:
    """Per station and log day: messages and the longest gap between consecutive ones.

    Gaps are measured on the log time within the day (the first message of a
    day has no gap).  Messages are ordered within their hour, and the hours of
    a day by their first and last message, so no task sorts a station's day.
    """
    m = messages.select("location", "timestamp", F.date_trunc("hour", "timestamp").alias("hour"))
    inside = Window.partitionBy("location", "hour").orderBy("timestamp")

    def seconds(later, earlier):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000

    hours = m.withColumn("gap_s", seconds(F.col("timestamp"), F.lag("timestamp").over(inside))).groupBy("location", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.max("gap_s").alias("gap_s"),
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).withColumn("day", F.to_date("hour"))
    across = Window.partitionBy("location", "day").orderBy("hour")
    return hours.withColumn("before_s", seconds(F.col("first"), F.lag("last").over(across))).groupBy("day", "location").agg(
        F.sum("messages").alias("messages"),
        F.max(F.greatest("gap_s", "before_s")).alias("longest_gap_s"),
    )


def station_uptime_by_day(locations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per station name and fetch day: polls that listed it and polls it answered.

    A poll answers for a station when the station's entry produced a
    snapshot (at least one tracked pollutant with a reading).  Both counts
    are pre-aggregated per station and day before they meet.
    """
    listed = locations.select("poll_id", "loc_pos", "name",
                              F.to_date("fetched_at").alias("day"))
    answered = snapshots.select("poll_id", "loc_pos", F.lit(True).alias("_answered"))
    j = listed.join(answered, ["poll_id", "loc_pos"], "left")
    return j.groupBy("day", "name").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.count_distinct(F.when(F.col("_answered"), F.col("poll_id"))).alias("answered"),
    ).withColumn("uptime", F.col("answered") / F.col("polls"))
