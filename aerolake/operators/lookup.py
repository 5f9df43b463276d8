"""City lookups: candidate stations for a request and the latest readings answer.

A request names a country and a city.  Its candidates are the stations of the
country's latest poll at request time (an as-of lookup per country), text
matches first.  The answer is the first candidate with a timestamped reading.
Requests repeat the same cities heavily, so matching runs once per distinct
(poll, city text) and is joined back to the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.text import has_text, unicode_trim
from aerolake.operators.scans import asof_last
from aerolake.operators.stations import city_match
from aerolake.session import checkpoint_root


def request_polls(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Each usable request with the poll it is answered from.

    The poll is the one of the request's country whose latest fetch time is
    the greatest not after the request (ties: greater poll id).  Requests
    without a country or city text, or without such a poll, drop out.
    """
    r = requests.where(F.col("country_id").isNotNull() & has_text(F.col("city")))
    polls = locations.groupBy("country_id", "poll_id").agg(
        F.max("fetched_at").alias("polled_at"))
    a = asof_last(r, polls, ["country_id"], "requested_at", "polled_at", ["poll_id"],
                  tiebreak=[F.col("poll_id")], name="p")
    return a.where(F.col("p").isNotNull()).select(
        "request_id", "requested_at", "country_id", "city",
        F.col("p.poll_id").alias("poll_id"))


def rank_city_candidates(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Every station of the request's country in its poll, ranked: text matches first, then the rest."""
    rp = request_polls(requests, locations)
    st = locations.select("poll_id", "country_id", "loc_pos", "name", "locality", "timezone")
    c = rp.join(st, ["poll_id", "country_id"]).withColumn(
        "matched", city_match(F.col("city"), F.col("name"), F.col("locality"),
                              F.col("timezone")))
    w = Window.partitionBy("request_id").orderBy(F.col("matched").desc(), F.col("loc_pos"))
    return c.select("request_id", F.row_number().over(w).cast("int").alias("rank"),
                    "poll_id", "loc_pos", "matched")


def latest_by_city(requests: DataFrame, locations: DataFrame, wide: DataFrame) -> DataFrame:
    """Answer each request from its first candidate that has a timestamped reading.

    ``wide`` is one row per station entry with ``pm25``, ``pm10``, ``co`` and
    ``updated_at``.  The first matching station with a reading wins; without
    one, the country's first station in the poll with a reading answers unmatched.
    """
    rp = request_polls(requests, locations).withColumn(
        "_c", F.lower(unicode_trim(F.col("city"))))
    ready = wide.where(F.col("updated_at").isNotNull()).join(
        locations.select("poll_id", "country_id", "loc_pos", "name", "locality", "timezone"),
        ["poll_id", "loc_pos"])
    # Stations with readings feed both the matched and the fallback answer;
    # checkpointing them runs the sensor and hour lookups once.
    checkpoint_root(ready.sparkSession)
    ready = ready.checkpoint(eager=True)
    station = F.struct("loc_pos", "name", "pm25", "pm10", "co", "updated_at")
    place = ["poll_id", "country_id"]
    asks = rp.select(*place, "_c").distinct()
    matched = (
        asks.join(ready, place)
        .where(city_match(F.col("_c"), F.col("name"), F.col("locality"), F.col("timezone")))
        .groupBy(*place, "_c").agg(F.min_by(station, F.col("loc_pos")).alias("hit"))
    )
    fallback = ready.groupBy(*place).agg(F.min_by(station, F.col("loc_pos")).alias("first"))
    j = rp.join(matched, [*place, "_c"], "left").join(fallback, place, "left")
    best = F.coalesce(F.col("hit"), F.col("first"))
    out = j.where(best.isNotNull()).select(
        "request_id", "poll_id", best.alias("s"), F.col("hit").isNotNull().alias("matched"))
    return out.select("request_id", "poll_id", F.col("s.loc_pos").alias("loc_pos"),
                      F.col("s.name").alias("location"), F.col("s.pm25").alias("pm25"),
                      F.col("s.pm10").alias("pm10"), F.col("s.co").alias("co"),
                      F.col("s.updated_at").alias("updated_at"), "matched")


def city_requests_answered(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per country and day: requests, answered, matched and unanswered counts."""
    a = answers.select("request_id", F.lit(True).alias("_answered"), "matched")
    j = requests.join(a, "request_id", "left")
    g = j.groupBy("country_id", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(F.col("_answered"), F.lit(False))).alias("answered"),
        F.count_if(F.coalesce(F.col("matched"), F.lit(False))).alias("matched"),
    )
    return g.withColumn("unanswered", F.col("requests") - F.col("answered"))
