"""Landed station and sensor-hour responses to station snapshots.

The ingestion service walks each poll's stations, picks one sensor per
pollutant and looks up that sensor's hour.  Here that is relational: the
station list is unnested with its positions, joined to each sensor's chosen
hour on (poll_id, sensor_id), and the winner per station and pollutant is a
``min_by``/``max_by`` aggregation (partial aggregation, no sort per group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.ids import ingest_sensor_id, lookup_sensor_id
from aerolake.functions.text import has_text, unicode_trim
from aerolake.functions.times import parse_iso_utc

TRACKED_POLLUTANTS = ("pm25", "pm10", "co")


def scan_locations(locations: DataFrame) -> DataFrame:
    """One typed row per landed station entry; text copied unchanged."""
    return locations.select(
        "poll_id", "loc_pos", "country_id", "name", "locality", "timezone",
        F.col("country.code").alias("country_code"),
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
        F.when(F.col("sensors").isNull(), F.lit(0)).otherwise(F.size("sensors"))
        .cast("int").alias("n_sensors"),
    )


def scan_sensor_hours(sensor_hours: DataFrame) -> DataFrame:
    """Value and period end per landed hour; nulls and sentinels kept as they are."""
    text = F.col("period.datetimeTo.utc")
    return sensor_hours.select(
        "poll_id", "sensor_id", "hour_pos", "value",
        text.alias("period_end_text"),
        parse_iso_utc(text).alias("period_end"),
    )


def filter_locations_by_country(locations: DataFrame, country_id: int | None) -> DataFrame:
    """Stations of one requested country; ``None`` keeps all."""
    if country_id is None:
        return locations
    return locations.where(F.col("country_id") == F.lit(country_id))


def city_match(city_col, name, locality, timezone):
    """Whether trimmed, lower-cased city text is a substring of name, locality and timezone.

    Blank city text matches every station.  The timezone is part of the text,
    so a city named in a zone matches every station of that zone.
    """
    c = F.lower(unicode_trim(city_col))
    text = F.lower(unicode_trim(F.concat_ws(
        " ", F.coalesce(name, F.lit("")), F.coalesce(locality, F.lit("")),
        F.coalesce(timezone, F.lit("")))))
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit(True)).otherwise(F.instr(text, c) > 0)


def filter_locations_by_city(locations: DataFrame, city: str | None) -> DataFrame:
    """Stations whose name, locality or timezone text contains ``city``, ignoring case."""
    if city is None:
        return locations
    return locations.where(city_match(F.lit(city), F.col("name"), F.col("locality"),
                                      F.col("timezone")))


def limit_locations(locations: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` stations of each poll's response (by position).

    A rank filter on a per-poll window; Spark plans it as a group limit that
    keeps at most ``n`` rows per poll before the window sort.
    """
    if n is None:
        return locations
    from pyspark.sql import Window
    w = Window.partitionBy("poll_id").orderBy("loc_pos")
    return locations.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") <= n).drop("_rk")


def sensor_tokens(locations: DataFrame) -> DataFrame:
    """One row per element of ``sensors`` with its position and raw id token."""
    s = locations.select("poll_id", "loc_pos",
                         F.posexplode("sensors").alias("sensor_pos", "s"))
    return s.select("poll_id", "loc_pos", F.col("sensor_pos").cast("int").alias("sensor_pos"),
                    F.col("s.id").alias("token"), F.col("s.parameter").alias("parameter"))


def coerce_sensor_ids(locations: DataFrame) -> DataFrame:
    """Each sensor id token under the ingestion rule and the lookup rule."""
    t = sensor_tokens(locations)
    return t.select("poll_id", "loc_pos", "sensor_pos", "token",
                    ingest_sensor_id(F.col("token")).alias("ingest_id"),
                    lookup_sensor_id(F.col("token")).alias("lookup_id"))


def unnest_sensors(locations: DataFrame, id_rule: str = "ingest") -> DataFrame:
    """Usable sensors of each station in listed order.

    Entries without a parameter object or an id the rule accepts are skipped;
    ``id_rule`` is ``ingest`` (JSON numbers only) or ``lookup`` (numeric
    strings too).
    """
    t = sensor_tokens(locations)
    rule = ingest_sensor_id if id_rule == "ingest" else lookup_sensor_id
    return t.select(
        "poll_id", "loc_pos", "sensor_pos", rule(F.col("token")).alias("sensor_id"),
        F.col("parameter.name").alias("param_raw"),
        F.col("parameter.units").alias("units"),
        F.col("parameter").isNotNull().alias("_has_param"),
    ).where(F.col("_has_param") & F.col("sensor_id").isNotNull()).drop("_has_param")


def normalize_parameter(col):
    """Parameter name trimmed of Unicode white space and lower-cased."""
    return F.lower(unicode_trim(col))


def keep_pollutants(sensors: DataFrame, pollutants=TRACKED_POLLUTANTS) -> DataFrame:
    """Sensors of the tracked pollutants, with the normalized parameter name."""
    return sensors.select(
        "poll_id", "loc_pos", "sensor_pos", "sensor_id",
        normalize_parameter(F.col("param_raw")).alias("parameter"), "units",
    ).where(F.col("parameter").isin(*pollutants))


def latest_sensor_hour(hours: DataFrame, response_order: bool = False,
                       null_as_zero: bool = False) -> DataFrame:
    """One reading per sensor and poll.

    By default the hour with the greatest period end (null ends rank lowest;
    ties to the smallest ``hour_pos``, then the largest value).  With
    ``response_order`` the first hour of the response wins.  A null value is
    no reading, unless ``null_as_zero`` asks for the upstream decoder's habit
    of reading a missing value as 0.0.
    """
    if null_as_zero:
        hours = hours.withColumn("value", F.coalesce(F.col("value"), F.lit(0.0)))
    h = hours.where(F.col("value").isNotNull())
    row = F.struct("hour_pos", "value", "period_end_text", "period_end")
    if response_order:
        pick = F.min_by(row, F.struct("hour_pos", F.negative("value")))
    else:
        order = F.struct(
            F.col("period_end").isNotNull(),
            F.coalesce(F.unix_micros("period_end"), F.lit(0)),
            F.negative("hour_pos"),
            F.col("value"),
        )
        pick = F.max_by(row, order)
    return h.groupBy("poll_id", "sensor_id").agg(pick.alias("r")).select(
        "poll_id", "sensor_id", "r.hour_pos", "r.value", "r.period_end_text", "r.period_end")


def attach_sensor_readings(pollutant_sensors: DataFrame, latest_hours: DataFrame) -> DataFrame:
    """Tracked sensors with their chosen hour; sensors without one drop out.

    The unit is the sensor's own, never the hour's.
    """
    h = latest_hours.select("poll_id", "sensor_id", "value", "period_end_text")
    return pollutant_sensors.join(h, ["poll_id", "sensor_id"], "inner").select(
        "poll_id", "loc_pos", "sensor_pos", "sensor_id", "parameter", "units", "value",
        "period_end_text")


def first_working_sensor(readings: DataFrame) -> DataFrame:
    """Per station and pollutant, the first listed sensor that has a reading."""
    row = F.struct("sensor_pos", "sensor_id", "value", "units", "period_end_text")
    return readings.groupBy("poll_id", "loc_pos", "parameter").agg(
        F.min_by(row, F.col("sensor_pos")).alias("r")
    ).select("poll_id", "loc_pos", "parameter", "r.sensor_pos", "r.sensor_id", "r.value",
             "r.units", "r.period_end_text")


def last_listed_sensor(pollutant_sensors: DataFrame, latest_hours: DataFrame) -> DataFrame:
    """Per station and pollutant, the last listed sensor, with its reading if any."""
    last = pollutant_sensors.groupBy("poll_id", "loc_pos", "parameter").agg(
        F.max_by(F.struct("sensor_pos", "sensor_id"), F.col("sensor_pos")).alias("r")
    ).select("poll_id", "loc_pos", "parameter", "r.sensor_pos", "r.sensor_id")
    h = latest_hours.select("poll_id", "sensor_id", "value", "period_end_text")
    return last.join(h, ["poll_id", "sensor_id"], "left").select(
        "poll_id", "loc_pos", "parameter", "sensor_pos", "sensor_id", "value",
        "period_end_text")


def sensor_choice_disagreement(first: DataFrame, last: DataFrame) -> DataFrame:
    """Station pollutants where the first working and last listed sensors differ."""
    a = first.select("poll_id", "loc_pos", "parameter",
                     F.col("sensor_id").alias("first_sensor_id"),
                     F.col("value").alias("first_value"))
    b = last.select("poll_id", "loc_pos", "parameter",
                    F.col("sensor_id").alias("last_sensor_id"),
                    F.col("value").alias("last_value"))
    j = a.join(b, ["poll_id", "loc_pos", "parameter"], "full_outer")
    return j.where(~F.col("first_sensor_id").eqNullSafe(F.col("last_sensor_id"))
                   | F.col("first_sensor_id").isNull() | F.col("last_sensor_id").isNull())


def describe_stations(locations: DataFrame, default_country: str | None) -> DataFrame:
    """Station descriptor: city from locality or name, country from its code or a default."""
    return locations.select(
        "poll_id", "loc_pos", F.col("name").alias("location"),
        F.when(has_text(F.col("locality")), F.col("locality")).otherwise(F.col("name"))
        .alias("city"),
        F.when(has_text(F.col("country.code")), F.col("country.code"))
        .otherwise(F.lit(default_country)).alias("country"),
        F.col("coordinates.latitude").alias("latitude"),
        F.col("coordinates.longitude").alias("longitude"),
    )


def station_snapshots(locations: DataFrame, hours: DataFrame, city: str | None = None,
                      country_id: int | None = None, default_country: str | None = None,
                      limit: int | None = None) -> DataFrame:
    """One snapshot per station with at least one reading, readings in sensor order.

    Stations pass the optional limit, country and city filters; each tracked
    pollutant takes its first listed sensor that has a reading.  The fetch
    time is the poll's earliest, truncated to the second, shared by all its
    snapshots.
    """
    stations = limit_locations(locations, limit)
    stations = filter_locations_by_country(stations, country_id)
    stations = filter_locations_by_city(stations, city)
    sensors = keep_pollutants(unnest_sensors(stations, "ingest"))
    readings = attach_sensor_readings(sensors, latest_sensor_hour(scan_sensor_hours(hours)))
    winners = first_working_sensor(readings)
    nested = winners.groupBy("poll_id", "loc_pos").agg(
        F.array_sort(F.collect_list(F.struct(
            "sensor_pos", "parameter", "value", F.col("units").alias("unit"),
            F.col("period_end_text").alias("lastUpdated")))).alias("m"))
    measurements = F.transform(F.col("m"), lambda x: F.struct(
        x.getField("parameter").alias("parameter"), x.getField("value").alias("value"),
        x.getField("unit").alias("unit"), x.getField("lastUpdated").alias("lastUpdated")))
    poll_time = locations.groupBy("poll_id").agg(
        F.date_trunc("second", F.min("fetched_at")).alias("fetched_at"))
    desc = describe_stations(stations, default_country)
    return (
        nested.join(desc, ["poll_id", "loc_pos"], "inner")
        .join(poll_time, "poll_id", "inner")
        .select("poll_id", "loc_pos", "fetched_at", "location", "city", "country", "latitude",
                "longitude", measurements.alias("measurements"))
    )


def wrap_envelopes(snapshots: DataFrame, source: str | None, country: str | None) -> DataFrame:
    """Envelope fields of each snapshot, with source, configured country and fetch time."""
    return snapshots.select(
        "poll_id", "loc_pos",
        F.lit(source).cast("string").alias("source"),
        F.lit(country).cast("string").alias("country"),
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("fetched_at"),
        F.col("location").alias("result_location"),
        F.col("city").alias("result_city"),
        F.col("country").alias("result_country"),
        F.col("latitude").alias("result_latitude"),
        F.col("longitude").alias("result_longitude"),
        F.col("measurements").alias("result_measurements"),
    )


def envelope_records(envelopes: DataFrame) -> DataFrame:
    """Keyless log records carrying each envelope as UTF-8 JSON text."""
    doc = F.struct(
        F.col("source"), F.col("country"), F.col("fetched_at"),
        F.struct(
            F.col("result_location").alias("location"),
            F.col("result_city").alias("city"),
            F.col("result_country").alias("country"),
            F.struct(F.col("result_latitude").alias("latitude"),
                     F.col("result_longitude").alias("longitude")).alias("coordinates"),
            F.col("result_measurements").alias("measurements"),
        ).alias("result"),
    )
    return envelopes.select(
        "poll_id", "loc_pos",
        F.lit(None).cast("binary").alias("key"),
        F.to_json(doc, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def poll_pollutant_averages(snapshots: DataFrame) -> DataFrame:
    """Per poll: sum, count and mean of each pollutant over its snapshots, ignoring units."""
    m = snapshots.select("poll_id", F.explode("measurements").alias("m"))
    aggs = []
    for p in TRACKED_POLLUTANTS:
        v = F.when(F.col("m.parameter") == p, F.col("m.value"))
        aggs += [F.sum(v).alias(f"{p}_sum"), F.count(v).alias(f"{p}_count")]
    out = m.groupBy("poll_id").agg(*aggs)
    cols = ["poll_id"]
    for p in TRACKED_POLLUTANTS:
        out = out.withColumn(f"{p}_avg", F.col(f"{p}_sum") / F.col(f"{p}_count"))
        cols += [f"{p}_sum", f"{p}_count", f"{p}_avg"]
    return out.select(*cols)


def _is_parameter(name: str):
    def test(x):
        return x.getField("parameter") == name
    return test


def snapshot_coverage_by_poll(locations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per poll: stations landed, snapshots produced and readings per pollutant."""
    landed = locations.groupBy("poll_id").agg(F.count(F.lit(1)).alias("stations"))
    aggs = [F.count(F.lit(1)).alias("snapshots")]
    for p in TRACKED_POLLUTANTS:
        aggs.append(F.sum(F.size(F.filter("measurements", _is_parameter(p)))).alias(p))
    snaps = snapshots.groupBy("poll_id").agg(*aggs)
    out = landed.join(snaps, "poll_id", "left")
    return out.select("poll_id", "stations",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["snapshots", *TRACKED_POLLUTANTS]])


def station_latest_wide(last_sensors: DataFrame) -> DataFrame:
    """Per station entry: lookup readings of pm25, pm10 and co and the greatest update time."""
    aggs = [F.max(F.when(F.col("parameter") == p, F.col("value"))).alias(p)
            for p in TRACKED_POLLUTANTS]
    text = F.col("period_end_text")
    aggs.append(F.max(F.when(text != "", text)).alias("updated_at"))
    return last_sensors.groupBy("poll_id", "loc_pos").agg(*aggs)
