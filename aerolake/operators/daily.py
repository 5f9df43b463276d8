"""Daily summaries over processed measurements and the message log.

All aggregations here are hash aggregations with a map-side partial step, so
a hot city or station is pre-aggregated inside each task before the shuffle
and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.text import unicode_trim

CURATED_KEYS = ["event_date", "city", "parameter", "unit"]
CURATED_MEASURES = ["avg_value", "max_value", "min_value", "sample_count",
                    "last_measurement_time"]
TRACKED_POLLUTANTS = ("pm25", "pm10", "co")


def daily_city_summary(processed: DataFrame) -> DataFrame:
    """Average, max, min, count and latest time per day, city, parameter and unit."""
    return processed.groupBy(*CURATED_KEYS).agg(
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.count(F.lit(1)).alias("sample_count"),
        F.max("measurement_time").alias("last_measurement_time"),
    )


def stamp_snapshot(curated: DataFrame, as_of) -> DataFrame:
    """Add the processing time and its day to per-batch summary rows."""
    from aerolake.operators.messages import as_of_literal
    ts = as_of_literal(as_of)
    return curated.withColumn("snapshot_ts", ts).withColumn("snapshot_date", F.to_date(ts))


def merge_curated_snapshots(curated: DataFrame) -> DataFrame:
    """Combine per-batch summary rows into one row per key.

    Averages are weighted by their counts; averaging ``avg_value`` directly
    or keeping only the newest snapshot would be wrong.
    """
    return curated.groupBy(*CURATED_KEYS).agg(
        (F.sum(F.col("avg_value") * F.col("sample_count")) / F.sum("sample_count"))
        .alias("avg_value"),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        F.sum("sample_count").cast("long").alias("sample_count"),
        F.max("last_measurement_time").alias("last_measurement_time"),
    )


def daily_total_revisions(processed: DataFrame) -> DataFrame:
    """How each day's totals changed as messages arrived: a row per key and date on which rows of it became known.

    Totals cover all rows known by the end of that date.  Rows are first summed up
    by date, so the running totals pass over one row per key and date.
    """
    known = processed.groupBy(*CURATED_KEYS, F.to_date("kafka_timestamp").alias("known_on")).agg(
        F.count(F.lit(1)).alias("new_rows"), F.sum("value").alias("total"), F.max("value").alias("high"), F.min("value").alias("low"))
    order = Window.partitionBy(*CURATED_KEYS).orderBy("known_on")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = known.select(
        *CURATED_KEYS, "known_on", F.row_number().over(order).alias("revision"), "new_rows",
        (F.sum("total").over(so_far) / F.sum("new_rows").over(so_far)).alias("avg_value"),
        F.max("high").over(so_far).alias("max_value"), F.min("low").over(so_far).alias("min_value"),
        F.sum("new_rows").over(so_far).alias("sample_count"))
    return totals.withColumn("previous_avg", F.lag("avg_value").over(order))


def city_daily_pollutant_wide(curated: DataFrame) -> DataFrame:
    """Per city and day, the count-weighted daily mean of pm25, pm10 and co side by side."""
    aggs = []
    for p in TRACKED_POLLUTANTS:
        hit = F.col("parameter") == p
        weighted = F.when(hit, F.col("avg_value") * F.col("sample_count"))
        count = F.when(hit, F.col("sample_count"))
        aggs.append((F.sum(weighted) / F.sum(count)).alias(f"{p}_avg"))
        aggs.append(F.coalesce(F.sum(count), F.lit(0)).cast("long").alias(f"{p}_count"))
    return curated.groupBy("event_date", "city").agg(*aggs)


def approx_value_quantiles(processed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile per city, day and parameter.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches across tasks; rank error is at most ``n / accuracy``.
    """
    return processed.groupBy("event_date", "city", "parameter").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("q"),
    ).select("event_date", "city", "parameter", "n",
             F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_stations_per_city_day(processed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per city and day (HyperLogLog++ sketch), exact rows."""
    return processed.groupBy("event_date", "city").agg(
        F.approx_count_distinct("location", rsd).cast("long").alias("approx_stations"),
        F.count(F.lit(1)).alias("rows"),
    )


def distinct_readings(processed_with_pos: DataFrame) -> DataFrame:
    """Each physical reading once.

    A reading is (city, location, parameter, measurement_time); repeat polls
    and republished copies collapse to the value of the earliest log position.
    """
    return (
        processed_with_pos.where(F.col("measurement_time").isNotNull())
        .groupBy("city", "location", "parameter", "measurement_time")
        .agg(F.min_by(F.struct("value", "unit", "event_date"),
                      F.struct("kafka_partition", "kafka_offset", "pos")).alias("r"))
        .select("city", "location", "parameter", "measurement_time", "r.value", "r.unit", "r.event_date")
    )


def reading_level_daily_summary(processed_with_pos: DataFrame) -> DataFrame:
    """Daily summary counting each physical reading once."""
    readings = distinct_readings(processed_with_pos)
    return readings.groupBy("event_date", "city", "parameter").agg(
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
        F.count(F.lit(1)).alias("readings"),
        F.max("measurement_time").alias("last_measurement_time"),
    )


def common_unit_value(parameter: Column, value: Column, unit: Column) -> Column:
    """Particulates in micrograms a cubic metre and carbon monoxide in ppm, however the unit is spelt; null for other units."""
    unit = F.lower(unicode_trim(unit))
    return F.when(parameter.isin("pm25", "pm10") & unit.rlike(r"^[u\u00b5\u03bc]g/m[3\u00b3]\z"), value).when(
        parameter == "co", F.when(unit == "ppm", value).when(unit == "ppb", value / 1000))


def monthly_city_ranking(readings: DataFrame) -> DataFrame:
    """Cities by their mean of each tracked pollutant and month, spellings of cities and units brought together.

    Readings in another unit are counted as skipped; a city needs at least one usable reading.
    """
    known = readings.where(F.col("parameter").isin(*TRACKED_POLLUTANTS)).select(
        F.trunc("measurement_time", "month").alias("month"), "parameter", F.lower(unicode_trim(F.col("city"))).alias("city"),
        common_unit_value(F.col("parameter"), F.col("value"), F.col("unit")).alias("value"))
    means = known.where("city != ''").groupBy("month", "parameter", "city").agg(
        F.avg("value").alias("avg_value"), F.count("value").alias("readings"), F.count_if(F.col("value").isNull()).alias("skipped"))
    # A row per city is left here, so a month's ranking is small.
    order = Window.partitionBy("month", "parameter").orderBy(F.round("avg_value", 6).desc())
    return means.where("readings > 0").select("month", "parameter", "city", F.rank().over(order).alias("rank"),
                                              "avg_value", "readings", "skipped")


def late_arrivals_by_day(processed: DataFrame) -> DataFrame:
    """Per event day: rows, rows logged on a later day, and the longest delay in seconds."""
    late = F.to_date("kafka_timestamp") > F.col("event_date")
    delay = F.floor(
        (F.unix_micros("kafka_timestamp") - F.unix_micros("measurement_time")) / 1_000_000)
    return processed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(delay).cast("long").alias("max_delay_s"),
    )


def hot_station_share(messages: DataFrame) -> DataFrame:
    """Each station's share of the day's decoded messages.

    Counts are pre-aggregated per (day, location); the day totals come from a
    second aggregation of those counts, not from a window over raw rows.
    """
    per_station = messages.groupBy(F.to_date("timestamp").alias("day"), "location").agg(
        F.count(F.lit(1)).alias("messages"))
    per_day = per_station.groupBy("day").agg(F.sum("messages").alias("day_messages"))
    return per_station.join(per_day, "day").select(
        "day", "location", "messages",
        (F.col("messages") / F.col("day_messages")).alias("share"))


def republished_messages(raw: DataFrame) -> DataFrame:
    """Messages whose exact bytes were logged at more than one position.

    Copies are grouped on the SHA-256 of the payload (32 bytes), not on the
    payload itself, so the shuffle carries a fixed-size key per message
    instead of the whole log's text; the partial aggregation also collapses
    copies of a hot station's message inside each task.  The location is
    decoded before the shuffle.
    """
    from aerolake.operators.messages import decode_payload
    d = decode_payload(raw.where(F.col("payload").isNotNull()))
    keyed = d.select(
        F.unhex(F.sha2(F.col("payload"), 256)).alias("h"),
        "kafka_partition", "kafka_offset",
        F.when(F.col("is_object"), F.col("doc.result.location")).alias("location"),
    )
    groups = keyed.groupBy("h").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("kafka_partition", "kafka_offset")).alias("first"),
        F.first("location").alias("location"),
    ).where("copies > 1")
    return groups.select(
        F.col("first.kafka_partition").alias("first_partition"),
        F.col("first.kafka_offset").alias("first_offset"),
        "copies", "location",
    )
