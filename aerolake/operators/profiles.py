"""Small summaries of a day's measurements that can be merged into those of any period.

A summary holds an exact count, a HyperLogLog sketch of the stations and a KLL sketch
of the values.  Its size is bounded however many rows it covers, and sketches of
separate batches merge to what one sketch of all their rows would say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard error 0.8% for more than a few thousand stations; smaller numbers are practically exact.
STATION_BITS = 14
#: Ranks are 0.3% off at most in 99 of 100 sketches; up to this many values they are exact.
VALUE_K = 1000


def day_profiles(processed: DataFrame) -> DataFrame:
    """One summary per event day, city and parameter; null keys are groups of their own."""
    # The sketch passes over empty texts, so every name gets a character in front.
    station = F.concat(F.lit("="), "location")
    return processed.groupBy("event_date", "city", "parameter").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg(station, STATION_BITS).alias("stations"),
        F.kll_sketch_agg_double("value", VALUE_K).alias("values"))


def period_profiles(profiles: DataFrame, period: str = "month") -> DataFrame:
    """Rows, stations, median and 95th percentile per period, city and parameter from stored summaries alone.

    ``period`` is ``week``, ``month``, ``quarter`` or ``year``, and names the column of its first day.
    """
    merged = profiles.groupBy(F.trunc("event_date", period).alias(period), "city", "parameter").agg(
        F.sum("n").alias("n"), F.hll_union_agg("stations").alias("s"), F.kll_merge_agg_double("values", VALUE_K).alias("v"))
    return merged.select(
        period, "city", "parameter", "n", F.hll_sketch_estimate("s").alias("stations"),
        F.kll_sketch_get_quantile_double("v", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("v", F.lit(0.95)).alias("p95"))
