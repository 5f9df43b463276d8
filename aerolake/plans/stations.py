"""Jobs over landed station and sensor-hour responses and city lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import daily, lookup, stations
from aerolake.session import apply_job_conf, work_dir
from aerolake.sources.log import append_records, read_log
from aerolake.sources.tables import read_table

# Envelope settings used by the named jobs; the service is configured with
# its source name and the country it polls.
DEFAULT_SOURCE = "station-feed"
DEFAULT_COUNTRY = "TH"
DEFAULT_COUNTRY_ID = 4101


def _locations(spark: SparkSession, lake_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, lake_dir, "locations")


def _hours(spark: SparkSession, lake_dir: str) -> DataFrame:
    return read_table(spark, lake_dir, "sensor_hours")


def scan_locations(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.scan_locations(_locations(spark, lake_dir))


def scan_sensor_hours(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.scan_sensor_hours(_hours(spark, lake_dir))


def filter_locations_by_country(spark: SparkSession, lake_dir: str,
                                country_id: int = DEFAULT_COUNTRY_ID) -> DataFrame:
    return stations.filter_locations_by_country(_locations(spark, lake_dir), country_id).select(
        "poll_id", "loc_pos", "name")


def filter_locations_by_city(spark: SparkSession, lake_dir: str,
                             city: str = "Munmirro") -> DataFrame:
    return stations.filter_locations_by_city(_locations(spark, lake_dir), city).select(
        "poll_id", "loc_pos", "name")


def limit_locations(spark: SparkSession, lake_dir: str, n: int = 3) -> DataFrame:
    return stations.limit_locations(_locations(spark, lake_dir), n).select(
        "poll_id", "loc_pos", "name")


def coerce_sensor_id(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.coerce_sensor_ids(_locations(spark, lake_dir))


def unnest_sensors(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.unnest_sensors(_locations(spark, lake_dir), "ingest")


def keep_pollutants(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.keep_pollutants(stations.unnest_sensors(_locations(spark, lake_dir)))


def describe_stations(spark: SparkSession, lake_dir: str,
                      default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    return stations.describe_stations(_locations(spark, lake_dir), default_country)


def latest_sensor_hour(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.latest_sensor_hour(stations.scan_sensor_hours(_hours(spark, lake_dir)))


def _latest_hours(spark, lake_dir):
    return stations.latest_sensor_hour(stations.scan_sensor_hours(_hours(spark, lake_dir)))


def attach_sensor_readings(spark: SparkSession, lake_dir: str) -> DataFrame:
    sensors = stations.keep_pollutants(stations.unnest_sensors(_locations(spark, lake_dir)))
    return stations.attach_sensor_readings(sensors, _latest_hours(spark, lake_dir))


def first_working_sensor(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.first_working_sensor(attach_sensor_readings(spark, lake_dir))


def last_listed_sensor(spark: SparkSession, lake_dir: str) -> DataFrame:
    sensors = stations.keep_pollutants(
        stations.unnest_sensors(_locations(spark, lake_dir), "lookup"))
    return stations.last_listed_sensor(sensors, _latest_hours(spark, lake_dir))


def sensor_choice_disagreement(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.sensor_choice_disagreement(first_working_sensor(spark, lake_dir),
                                               last_listed_sensor(spark, lake_dir))


def station_latest_wide(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.station_latest_wide(last_listed_sensor(spark, lake_dir))


def station_snapshots(spark: SparkSession, lake_dir: str, city: str | None = None,
                             country_id: int | None = None,
                             default_country: str | None = DEFAULT_COUNTRY) -> DataFrame:
    """One snapshot per station and poll with one reading per tracked pollutant."""
    return stations.station_snapshots(_locations(spark, lake_dir), _hours(spark, lake_dir),
                                      city=city, country_id=country_id,
                                      default_country=default_country)


def ingest_station_snapshots(spark: SparkSession, lake_dir: str, city: str | None = None,
                             country_id: int | None = None,
                             default_country: str | None = DEFAULT_COUNTRY,
                             source: str = DEFAULT_SOURCE, out_dir: str | None = None) -> DataFrame:
    """Turn landed responses into snapshots, publish them and update each poll's gauges.

    Writes three tables under ``out_dir``: ``snapshots``; ``log``, a keyless
    JSON record per snapshot; and ``gauges``, each poll's pollutant sums,
    counts and means.  The last two are made from the first.  Returns the snapshots.
    """
    out_dir = out_dir or work_dir(spark, "ingest")
    station_snapshots(spark, lake_dir, city, country_id, default_country).write.parquet(f"{out_dir}/snapshots")
    snapshots = spark.read.parquet(f"{out_dir}/snapshots")
    records = stations.envelope_records(stations.wrap_envelopes(snapshots, source, default_country))
    append_records(records, f"{out_dir}/log", extra=["poll_id", "loc_pos"])
    stations.poll_pollutant_averages(snapshots).write.parquet(f"{out_dir}/gauges")
    return snapshots


def wrap_envelopes(spark: SparkSession, lake_dir: str, source: str = DEFAULT_SOURCE,
                   country: str = DEFAULT_COUNTRY) -> DataFrame:
    return stations.wrap_envelopes(station_snapshots(spark, lake_dir), source, country)


def poll_pollutant_averages(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.poll_pollutant_averages(station_snapshots(spark, lake_dir))


def snapshot_coverage_by_poll(spark: SparkSession, lake_dir: str) -> DataFrame:
    return stations.snapshot_coverage_by_poll(_locations(spark, lake_dir),
                                              station_snapshots(spark, lake_dir))


def rank_city_candidates(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lookup.rank_city_candidates(read_table(spark, lake_dir, "requests"),
                                       _locations(spark, lake_dir))


def latest_by_city(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lookup.latest_by_city(read_table(spark, lake_dir, "requests"),
                                 _locations(spark, lake_dir),
                                 station_latest_wide(spark, lake_dir))


def city_requests_answered(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lookup.city_requests_answered(read_table(spark, lake_dir, "requests"),
                                         latest_by_city(spark, lake_dir))


def publish_messages(spark: SparkSession, lake_dir: str, source: str = DEFAULT_SOURCE,
                     country: str = DEFAULT_COUNTRY, log_dir: str | None = None) -> DataFrame:
    """Publish every snapshot to a log folder and read the records back."""
    env = stations.wrap_envelopes(station_snapshots(spark, lake_dir), source, country)
    recs = stations.envelope_records(env)
    target = log_dir or work_dir(spark, "published-log")
    append_records(recs, target, topic="air-quality", extra=["poll_id", "loc_pos"])
    return read_log(spark, target).select("poll_id", "loc_pos", "key", "value")


def station_responses_to_daily_totals(spark: SparkSession, lake_dir: str,
                                      source: str = DEFAULT_SOURCE,
                                      country: str = DEFAULT_COUNTRY) -> DataFrame:
    """End to end: station responses to messages to processed rows to daily totals.

    The published records are placed in one log partition with consecutive
    offsets in (poll_id, loc_pos) order and the snapshot's fetch time as
    their log time.
    """
    from aerolake.operators.messages import processed_measurements, records_as_raw
    from aerolake.operators.scans import consecutive_index
    from aerolake.plans.common import DEFAULT_AS_OF
    snaps = station_snapshots(spark, lake_dir)
    env = stations.wrap_envelopes(snaps, source, country)
    recs = stations.envelope_records(env).join(
        snaps.select("poll_id", "loc_pos", "fetched_at"), ["poll_id", "loc_pos"])
    indexed = consecutive_index(recs, [F.col("poll_id"), F.col("loc_pos")], "offset")
    log = indexed.select("key", "value", F.lit("air-quality").alias("topic"),
                         F.lit(0).alias("partition"), "offset",
                         F.col("fetched_at").alias("timestamp"))
    processed = processed_measurements(records_as_raw(log), DEFAULT_AS_OF)
    return daily.daily_city_summary(processed)


# ---------------------------------------------------------------------------
# Expected rows as DuckDB SQL (over the landed tables registered as views under
# their own names), compared with the jobs above in the test suite.
# ---------------------------------------------------------------------------

# Unicode white space at either end of a text.
_EDGE_SPACE_SQL = (r"'^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                   r"\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}"
                   r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$'")
_JSON_NUMBER_SQL = r"'-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, {_EDGE_SPACE_SQL}, '', 'g')"


def _int_token_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, {_JSON_NUMBER_SQL}) "
            f"AND try_cast({x} AS DOUBLE) = floor(try_cast({x} AS DOUBLE)) "
            f"THEN try_cast({x} AS DOUBLE)::BIGINT END")


SENSORS_CTE_SQL = f"""
tokens AS (
  SELECT l.poll_id, l.loc_pos, u.s, (u.pos - 1)::INTEGER AS sensor_pos
  FROM locations l, LATERAL (SELECT unnest(l.sensors) AS s,
                                    generate_subscripts(l.sensors, 1) AS pos) u
), ids AS (
  SELECT poll_id, loc_pos, sensor_pos, s.id AS token, s.parameter AS param,
    {_int_token_sql('s.id')} AS ingest_id,
    coalesce({_int_token_sql('s.id')},
             CASE WHEN regexp_full_match(s.id, '".*"')
                  THEN {_int_token_sql("substr(s.id, 2, length(s.id) - 2)")} END) AS lookup_id
  FROM tokens
), hours AS (
  SELECT poll_id, sensor_id, hour_pos, value, period.datetimeTo.utc AS period_end_text,
    (CASE WHEN regexp_full_match(period.datetimeTo.utc,
            '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?(Z|[+-]\\d{{2}}(:?\\d{{2}})?)?)?')
          THEN try_cast(period.datetimeTo.utc AS TIMESTAMPTZ) END) AS period_end
  FROM sensor_hours
), latest AS (
  SELECT * FROM hours WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY poll_id, sensor_id
    ORDER BY period_end IS NULL, period_end DESC, hour_pos, value DESC) = 1
), ingest_sensors AS (
  SELECT poll_id, loc_pos, sensor_pos, ingest_id AS sensor_id,
         lower({_trim_sql('param.name')}) AS parameter, param.units AS units
  FROM ids WHERE param IS NOT NULL AND ingest_id IS NOT NULL
), lookup_sensors AS (
  SELECT poll_id, loc_pos, sensor_pos, lookup_id AS sensor_id,
         lower({_trim_sql('param.name')}) AS parameter, param.units AS units
  FROM ids WHERE param IS NOT NULL AND lookup_id IS NOT NULL
), readings AS (
  SELECT s.poll_id, s.loc_pos, s.sensor_pos, s.sensor_id, s.parameter, s.units, h.value,
         h.period_end_text
  FROM ingest_sensors s JOIN latest h USING (poll_id, sensor_id)
  WHERE s.parameter IN ('pm25', 'pm10', 'co')
), first_working AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY poll_id, loc_pos, parameter ORDER BY sensor_pos) = 1
), last_listed AS (
  SELECT s.poll_id, s.loc_pos, s.parameter, s.sensor_pos, s.sensor_id, h.value,
         h.period_end_text
  FROM (SELECT * FROM lookup_sensors WHERE parameter IN ('pm25', 'pm10', 'co')
        QUALIFY row_number() OVER (PARTITION BY poll_id, loc_pos, parameter
                                   ORDER BY sensor_pos DESC) = 1) s
  LEFT JOIN latest h USING (poll_id, sensor_id)
), wide AS (
  SELECT poll_id, loc_pos,
    max(value) FILTER (WHERE parameter = 'pm25') AS pm25,
    max(value) FILTER (WHERE parameter = 'pm10') AS pm10,
    max(value) FILTER (WHERE parameter = 'co') AS co,
    max(period_end_text) FILTER (WHERE period_end_text <> '') AS updated_at
  FROM last_listed GROUP BY ALL
), snapshots AS (
  SELECT f.poll_id, f.loc_pos,
    date_trunc('second', (SELECT min(fetched_at) FROM locations x WHERE x.poll_id = f.poll_id))
      AT TIME ZONE 'UTC' AS fetched_at,
    l.name AS location,
    CASE WHEN {_trim_sql('l.locality')} <> '' THEN l.locality ELSE l.name END AS city,
    CASE WHEN {_trim_sql('l.country.code')} <> '' THEN l.country.code ELSE 'TH' END AS country,
    l.coordinates.latitude AS latitude, l.coordinates.longitude AS longitude,
    list({{'parameter': f.parameter, 'value': f.value, 'unit': f.units,
           'lastUpdated': f.period_end_text}} ORDER BY f.sensor_pos) AS measurements
  FROM first_working f JOIN locations l USING (poll_id, loc_pos)
  GROUP BY f.poll_id, f.loc_pos, l.name, l.locality, l.country.code, l.coordinates.latitude,
           l.coordinates.longitude
)"""

SCAN_LOCATIONS_SQL = """
SELECT poll_id, loc_pos, country_id, name, locality, timezone, country.code AS country_code,
       coordinates.latitude AS latitude, coordinates.longitude AS longitude,
       coalesce(len(sensors), 0)::INTEGER AS n_sensors
FROM locations"""

COERCE_SENSOR_ID_SQL = "WITH " + SENSORS_CTE_SQL + """
SELECT poll_id, loc_pos, sensor_pos, token, ingest_id, lookup_id FROM ids"""

UNNEST_SENSORS_SQL = "WITH " + SENSORS_CTE_SQL + """
SELECT poll_id, loc_pos, sensor_pos, ingest_id AS sensor_id, param.name AS param_raw,
       param.units AS units
FROM ids WHERE param IS NOT NULL AND ingest_id IS NOT NULL"""

KEEP_POLLUTANTS_SQL = "WITH " + SENSORS_CTE_SQL + """
SELECT * FROM ingest_sensors WHERE parameter IN ('pm25', 'pm10', 'co')"""

LATEST_SENSOR_HOUR_SQL = "WITH " + SENSORS_CTE_SQL + """
SELECT poll_id, sensor_id, hour_pos, value, period_end_text,
       period_end AT TIME ZONE 'UTC' AS period_end
FROM latest"""

ATTACH_SENSOR_READINGS_SQL = "WITH " + SENSORS_CTE_SQL + "\nSELECT * FROM readings"

FIRST_WORKING_SENSOR_SQL = "WITH " + SENSORS_CTE_SQL + """
SELECT poll_id, loc_pos, parameter, sensor_pos, sensor_id, value, units, period_end_text
FROM first_working"""

LAST_LISTED_SENSOR_SQL = "WITH " + SENSORS_CTE_SQL + "\nSELECT * FROM last_listed"

STATION_LATEST_WIDE_SQL = "WITH " + SENSORS_CTE_SQL + "\nSELECT * FROM wide"

SENSOR_CHOICE_DISAGREEMENT_SQL = "WITH " + SENSORS_CTE_SQL + """
SELECT coalesce(f.poll_id, l.poll_id) AS poll_id, coalesce(f.loc_pos, l.loc_pos) AS loc_pos,
       coalesce(f.parameter, l.parameter) AS parameter, f.sensor_id AS first_sensor_id,
       f.value AS first_value, l.sensor_id AS last_sensor_id, l.value AS last_value
FROM first_working f FULL OUTER JOIN last_listed l USING (poll_id, loc_pos, parameter)
WHERE f.sensor_id IS DISTINCT FROM l.sensor_id OR f.sensor_id IS NULL OR l.sensor_id IS NULL"""

INGEST_STATION_SNAPSHOTS_SQL = "WITH " + SENSORS_CTE_SQL + "\nSELECT * FROM snapshots"

POLL_POLLUTANT_AVERAGES_SQL = "WITH " + SENSORS_CTE_SQL + """,
m AS (SELECT poll_id, unnest(measurements, recursive := true) FROM snapshots)
SELECT poll_id,
  sum(value) FILTER (WHERE parameter = 'pm25') AS pm25_sum,
  count(value) FILTER (WHERE parameter = 'pm25') AS pm25_count,
  avg(value) FILTER (WHERE parameter = 'pm25') AS pm25_avg,
  sum(value) FILTER (WHERE parameter = 'pm10') AS pm10_sum,
  count(value) FILTER (WHERE parameter = 'pm10') AS pm10_count,
  avg(value) FILTER (WHERE parameter = 'pm10') AS pm10_avg,
  sum(value) FILTER (WHERE parameter = 'co') AS co_sum,
  count(value) FILTER (WHERE parameter = 'co') AS co_count,
  avg(value) FILTER (WHERE parameter = 'co') AS co_avg
FROM m GROUP BY poll_id"""

SNAPSHOT_COVERAGE_BY_POLL_SQL = "WITH " + SENSORS_CTE_SQL + """,
landed AS (SELECT poll_id, count(*) AS stations FROM locations GROUP BY poll_id),
snaps AS (
  SELECT poll_id, count(*) AS snapshots,
    sum(len(list_filter(measurements, lambda x: x.parameter = 'pm25'))) AS pm25,
    sum(len(list_filter(measurements, lambda x: x.parameter = 'pm10'))) AS pm10,
    sum(len(list_filter(measurements, lambda x: x.parameter = 'co'))) AS co
  FROM snapshots GROUP BY poll_id
)
SELECT poll_id, stations, coalesce(snapshots, 0) AS snapshots, coalesce(pm25, 0) AS pm25,
       coalesce(pm10, 0) AS pm10, coalesce(co, 0) AS co
FROM landed LEFT JOIN snaps USING (poll_id)"""

DESCRIBE_STATIONS_SQL = f"""
SELECT poll_id, loc_pos, name AS location,
  CASE WHEN {_trim_sql('locality')} <> '' THEN locality ELSE name END AS city,
  CASE WHEN {_trim_sql('country.code')} <> '' THEN country.code ELSE 'TH' END AS country,
  coordinates.latitude AS latitude, coordinates.longitude AS longitude
FROM locations"""

FILTER_LOCATIONS_BY_COUNTRY_SQL = """
SELECT poll_id, loc_pos, name FROM locations WHERE country_id = 4101"""

_MATCH_TEXT_SQL = ("lower(" + _trim_sql(
    "concat_ws(' ', coalesce(name, ''), coalesce(locality, ''), coalesce(timezone, ''))") + ")")

FILTER_LOCATIONS_BY_CITY_SQL = f"""
SELECT poll_id, loc_pos, name FROM locations
WHERE contains({_MATCH_TEXT_SQL}, 'munmirro')"""

LIMIT_LOCATIONS_SQL = """
SELECT poll_id, loc_pos, name FROM locations
QUALIFY rank() OVER (PARTITION BY poll_id ORDER BY loc_pos) <= 3"""

CANDIDATES_CTE_SQL = SENSORS_CTE_SQL + f""",
polls_by_country AS (
  SELECT country_id, poll_id, max(fetched_at) AS polled_at FROM locations GROUP BY ALL
), rp AS (
  SELECT r.request_id, r.requested_at, r.country_id, r.city, p.poll_id
  FROM requests r JOIN polls_by_country p
    ON p.country_id = r.country_id AND p.polled_at <= r.requested_at
  WHERE r.country_id IS NOT NULL AND {_trim_sql('r.city')} <> ''
  QUALIFY row_number() OVER (PARTITION BY r.request_id
                             ORDER BY p.polled_at DESC, p.poll_id DESC) = 1
), cand AS (
  SELECT rp.request_id, l.poll_id, l.loc_pos, l.name,
    contains({_MATCH_TEXT_SQL}, lower({_trim_sql('rp.city')})) AS matched
  FROM rp JOIN locations l USING (poll_id, country_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY matched DESC, loc_pos)::INTEGER
    AS rank
  FROM cand
), answers AS (
  SELECT k.request_id, k.poll_id, k.loc_pos, k.name AS location, w.pm25, w.pm10, w.co,
         w.updated_at, k.matched
  FROM ranked k JOIN wide w USING (poll_id, loc_pos)
  WHERE w.updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k.request_id ORDER BY k.rank) = 1
)"""

RANK_CITY_CANDIDATES_SQL = "WITH " + CANDIDATES_CTE_SQL + """
SELECT request_id, rank, poll_id, loc_pos, matched FROM ranked"""

LATEST_BY_CITY_SQL = "WITH " + CANDIDATES_CTE_SQL + "\nSELECT * FROM answers"

CITY_REQUESTS_ANSWERED_SQL = "WITH " + CANDIDATES_CTE_SQL + """
SELECT r.country_id, CAST(r.requested_at AT TIME ZONE 'UTC' AS DATE) AS day,
  count(*) AS requests, count(a.request_id) AS answered,
  count(*) FILTER (WHERE a.matched) AS matched, count(*) - count(a.request_id) AS unanswered
FROM requests r LEFT JOIN answers a USING (request_id)
GROUP BY ALL"""
