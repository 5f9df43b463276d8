"""Jobs over the message log: decoding, measurements and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import daily, hourly, messages
from aerolake.plans.common import DEFAULT_AS_OF, processed_rows, raw_log


def parse_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Decoded envelope of every record whose payload is a JSON object."""
    return messages.parse_messages(raw_log(spark, lake_dir)).drop("timestamp")


def flatten_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per measurement entry of each decoded message."""
    return messages.flatten_measurements(raw_log(spark, lake_dir)).drop("fetched_at_text")


def keep_valid_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Kept and dropped flattened rows per parameter spelling."""
    return messages.valid_measurement_counts(
        messages.flatten_measurements(raw_log(spark, lake_dir)))


def parse_event_times(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fetch and measurement times of every flattened row, in UTC."""
    return messages.parse_event_times(messages.flatten_measurements(raw_log(spark, lake_dir)))


def measurement_event_id(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Content id of every valid flattened row."""
    return messages.measurement_event_ids(
        messages.flatten_measurements(raw_log(spark, lake_dir)))


def dedup_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Content ids repeated within a message, with copies and the kept entry."""
    return messages.repeated_measurements(raw_log(spark, lake_dir))


def processed_measurements(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Validated, de-duplicated measurements of the whole log."""
    return processed_rows(spark, lake_dir, DEFAULT_AS_OF)


def curated_daily_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily totals per city, parameter and unit over all processed measurements."""
    return daily.daily_city_summary(processed_rows(spark, lake_dir, DEFAULT_AS_OF))


def daily_total_revisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What readers saw as a day's totals on each date, and how late messages changed it."""
    return daily.daily_total_revisions(processed_rows(spark, lake_dir, DEFAULT_AS_OF))


def city_daily_pollutant_wide(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily pm25, pm10 and co means per city side by side."""
    return daily.city_daily_pollutant_wide(curated_daily_totals(spark, lake_dir))


def approx_stations_per_city_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per city and day."""
    return daily.approx_stations_per_city_day(processed_rows(spark, lake_dir, DEFAULT_AS_OF))


def approx_daily_value_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile per city and pollutant."""
    return daily.approx_value_quantiles(processed_rows(spark, lake_dir, DEFAULT_AS_OF))


def hot_station_share(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each station's share of the day's messages."""
    return daily.hot_station_share(messages.parse_messages(raw_log(spark, lake_dir)))


def republished_messages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Messages logged more than once, with copy counts."""
    return daily.republished_messages(raw_log(spark, lake_dir))


def reading_level_daily_summary(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily summary counting each physical reading once."""
    return daily.reading_level_daily_summary(
        processed_rows(spark, lake_dir, DEFAULT_AS_OF, with_pos=True))


def city_trailing_day_means(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Mean of each pollutant over the 24 hours before every full hour, per city, each reading counted once."""
    return hourly.trailing_means(daily.distinct_readings(processed_rows(spark, lake_dir, DEFAULT_AS_OF, with_pos=True)))


def monthly_city_ranking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cities ranked by each pollutant's monthly mean, with one spelling per city and unit."""
    return daily.monthly_city_ranking(daily.distinct_readings(processed_rows(spark, lake_dir, DEFAULT_AS_OF, with_pos=True)))


def hours_to_refetch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ranges of hours that a station skipped for a pollutant, to fetch again after an outage."""
    return hourly.missing_hours(daily.distinct_readings(processed_rows(spark, lake_dir, DEFAULT_AS_OF, with_pos=True)))


# Daily means above which a day is reported, by parameter name.
EXCEEDANCE_LIMITS = {"pm25": 15.0, "pm10": 45.0, "co": 4.0}


def pollutant_exceedance_days(spark: SparkSession, lake_dir: str,
                              limits: dict[str, float] | None = None) -> DataFrame:
    """Days on which a city's mean of a pollutant, each reading counted once, is above its limit.

    Means are compared after rounding to 6 decimals; units aren't converted.
    """
    limit = F.lit(None).cast("double")
    for name, most in (EXCEEDANCE_LIMITS if limits is None else limits).items():
        limit = F.when(F.col("parameter") == name, F.lit(float(most))).otherwise(limit)
    return (reading_level_daily_summary(spark, lake_dir).withColumn("limit_value", limit)
            .where(F.round("avg_value", 6) > F.col("limit_value"))
            .select("event_date", "city", "parameter", "avg_value", "limit_value", "readings"))


def late_arrivals_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per event day, rows logged on a later day and the longest delay."""
    return daily.late_arrivals_by_day(processed_rows(spark, lake_dir, DEFAULT_AS_OF))


def quarantine_candidates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Records that yield no processed measurement, with the reason."""
    return messages.rejected_records(raw_log(spark, lake_dir))


def cap_rows(spark: SparkSession, lake_dir: str, max_rows: int = 500) -> DataFrame:
    """At most ``max_rows`` rows of the daily totals, with no marker of the cut."""
    from aerolake.operators.sqltools import cap_rows as cap
    totals = curated_daily_totals(spark, lake_dir).select(
        "event_date", "city", "parameter", "unit", "avg_value", "sample_count")
    return cap(totals, max_rows)


def export_rows_json(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Daily totals rendered as JSON objects, keyed by their group columns."""
    from aerolake.operators.sqltools import rows_as_json
    totals = curated_daily_totals(spark, lake_dir)
    return rows_as_json(totals, key_columns=["event_date", "city", "parameter", "unit"])


# ---------------------------------------------------------------------------
# Expected rows as DuckDB SQL (over the landed tables registered as views under
# their own names).  It states independently what the jobs above return and
# is compared with them in the test suite.  Times are rendered as naive UTC.
# ---------------------------------------------------------------------------

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
_UNZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


def _iso_sql(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_ZONED}') THEN try_cast({x} AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({x}, '{_UNZONED}') THEN try_cast({x} || '+00:00' AS TIMESTAMPTZ) "
            f"WHEN regexp_full_match({x}, '{_DATE_ONLY}') "
            f"THEN try_cast({x} || ' 00:00:00+00:00' AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC'")


def _num_sql(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN {_NUMBER_TYPES} "
            f"THEN json_extract({j}, '{path}')::DOUBLE END")


# Every measurement entry of every record that is a JSON object (one null
# row for an empty list), with envelope fields, parsed times and validity.
FLATTENED_CTE_SQL = f"""
rec AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset,
         "timestamp" AS kafka_timestamp,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS payload
  FROM records
), obj AS (
  SELECT *, payload::JSON AS j FROM rec
  WHERE (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
), arr AS (
  SELECT *, CASE WHEN json_type(j, '$.result.measurements') = 'ARRAY'
                 THEN json_extract(j, '$.result.measurements[*]') END AS m
  FROM obj
), ent AS (
  SELECT a.*, u.e, u.pos FROM arr a, LATERAL (
    SELECT unnest(a.m) AS e, generate_subscripts(a.m, 1) - 1 AS pos
  ) u
  UNION ALL
  SELECT a.*, NULL::JSON AS e, NULL::BIGINT AS pos FROM arr a
  WHERE a.m IS NULL OR len(a.m) = 0
), flat AS (
  SELECT kafka_partition, kafka_offset, kafka_timestamp, pos::INTEGER AS pos,
    json_extract_string(j, '$.fetched_at') AS fetched_at_text,
    json_extract_string(j, '$.country') AS source_country,
    json_extract_string(j, '$.result.country') AS country,
    json_extract_string(j, '$.result.city') AS city,
    json_extract_string(j, '$.result.location') AS location,
    {_num_sql('j', '$.result.coordinates.latitude')} AS latitude,
    {_num_sql('j', '$.result.coordinates.longitude')} AS longitude,
    json_extract_string(e, '$.parameter') AS parameter,
    {_num_sql('e', '$.value')} AS value,
    json_extract_string(e, '$.unit') AS unit,
    json_extract_string(e, '$.lastUpdated') AS last_updated
  FROM ent
), timed AS (
  SELECT *, {_iso_sql('fetched_at_text')} AS fetched_at,
            {_iso_sql('last_updated')} AS measurement_time
  FROM flat
)"""

# Processed measurements: valid entries, content id, first entry per id.
PROCESSED_CTE_SQL = FLATTENED_CTE_SQL + """, valid AS (
  SELECT *,
    sha256(concat_ws('||', coalesce(city, ''), coalesce(location, ''),
      coalesce(parameter, ''), value::VARCHAR,
      coalesce(strftime(measurement_time, '%Y-%m-%d %H:%M:%S'), ''),
      kafka_partition::VARCHAR, kafka_offset::VARCHAR)) AS event_id,
    CAST(coalesce(measurement_time, fetched_at, TIMESTAMP '2026-04-01 00:00:00') AS DATE)
      AS event_date
  FROM timed WHERE parameter IS NOT NULL AND value IS NOT NULL
), processed AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY pos) = 1
)"""

PROCESSED_MEASUREMENTS_SQL = "WITH " + PROCESSED_CTE_SQL + """
SELECT event_id, fetched_at, source_country, country, city, location, latitude, longitude,
       parameter, value, unit, measurement_time,
       kafka_timestamp AT TIME ZONE 'UTC' AS kafka_timestamp, kafka_partition, kafka_offset,
       TIMESTAMP '2026-04-01 00:00:00' AS ingested_at, event_date
FROM processed"""

CURATED_DAILY_TOTALS_SQL = "WITH " + PROCESSED_CTE_SQL + """
SELECT event_date, city, parameter, unit, avg(value) AS avg_value, max(value) AS max_value,
       min(value) AS min_value, count(*) AS sample_count,
       max(measurement_time) AS last_measurement_time
FROM processed GROUP BY ALL"""

DAILY_TOTAL_REVISIONS_SQL = "WITH " + PROCESSED_CTE_SQL + """, known AS (
  SELECT event_date, city, parameter, unit, value, kafka_timestamp::DATE AS seen FROM processed),
dates AS (
  SELECT event_date, city, parameter, unit, seen AS known_on, count(*) AS new_rows FROM known GROUP BY ALL),
totals AS (
  SELECT d.*, avg(k.value) AS avg_value, max(k.value) AS max_value, min(k.value) AS min_value, count(*) AS sample_count
  FROM dates d JOIN known k ON k.event_date = d.event_date AND k.city IS NOT DISTINCT FROM d.city
    AND k.parameter = d.parameter AND k.unit IS NOT DISTINCT FROM d.unit AND k.seen <= d.known_on
  GROUP BY ALL)
SELECT event_date, city, parameter, unit, known_on, (row_number() OVER w)::INTEGER AS revision, new_rows,
       avg_value, max_value, min_value, sample_count, lag(avg_value) OVER w AS previous_avg
FROM totals WINDOW w AS (PARTITION BY event_date, city, parameter, unit ORDER BY known_on)"""

PARSE_MESSAGES_SQL = "WITH " + FLATTENED_CTE_SQL.split("), arr AS (")[0] + """)
SELECT kafka_partition AS "partition", kafka_offset AS "offset",
  json_extract_string(j, '$.source') AS source,
  json_extract_string(j, '$.country') AS source_country,
  json_extract_string(j, '$.fetched_at') AS fetched_at_text,
  json_extract_string(j, '$.result.location') AS location,
  json_extract_string(j, '$.result.city') AS city,
  json_extract_string(j, '$.result.country') AS country,
  CASE WHEN json_type(j, '$.result.measurements') = 'ARRAY'
       THEN json_array_length(j, '$.result.measurements') ELSE 0 END::INTEGER AS n_measurements
FROM obj"""

KEEP_VALID_MEASUREMENTS_SQL = "WITH " + FLATTENED_CTE_SQL + """
SELECT parameter, count(*) FILTER (WHERE parameter IS NOT NULL AND value IS NOT NULL) AS kept,
       count(*) FILTER (WHERE parameter IS NULL OR value IS NULL) AS dropped
FROM timed GROUP BY parameter"""

PARSE_EVENT_TIMES_SQL = "WITH " + FLATTENED_CTE_SQL + """
SELECT kafka_partition AS "partition", kafka_offset AS "offset", pos, fetched_at,
       measurement_time
FROM timed"""

CITY_DAILY_POLLUTANT_WIDE_SQL = "WITH " + PROCESSED_CTE_SQL + """, cur AS (
  SELECT event_date, city, parameter, unit, avg(value) AS avg_value, count(*) AS n
  FROM processed GROUP BY ALL
)
SELECT event_date, city,
  sum(avg_value * n) FILTER (WHERE parameter = 'pm25') / sum(n) FILTER (WHERE parameter = 'pm25') AS pm25_avg,
  coalesce(sum(n) FILTER (WHERE parameter = 'pm25'), 0) AS pm25_count,
  sum(avg_value * n) FILTER (WHERE parameter = 'pm10') / sum(n) FILTER (WHERE parameter = 'pm10') AS pm10_avg,
  coalesce(sum(n) FILTER (WHERE parameter = 'pm10'), 0) AS pm10_count,
  sum(avg_value * n) FILTER (WHERE parameter = 'co') / sum(n) FILTER (WHERE parameter = 'co') AS co_avg,
  coalesce(sum(n) FILTER (WHERE parameter = 'co'), 0) AS co_count
FROM cur GROUP BY event_date, city"""

READINGS_CTE_SQL = PROCESSED_CTE_SQL + """, readings AS (
  SELECT * FROM processed WHERE measurement_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, location, parameter, measurement_time
                             ORDER BY kafka_partition, kafka_offset, pos) = 1
)"""

READING_LEVEL_DAILY_SUMMARY_SQL = "WITH " + READINGS_CTE_SQL + """
SELECT event_date, city, parameter, avg(value) AS avg_value, max(value) AS max_value,
       min(value) AS min_value, count(*) AS readings,
       max(measurement_time) AS last_measurement_time
FROM readings GROUP BY ALL"""

# Windows looked up hour by hour among the readings themselves.
CITY_TRAILING_DAY_MEANS_SQL = "WITH " + READINGS_CTE_SQL + """, hours AS (
  SELECT DISTINCT city, parameter, date_trunc('hour', measurement_time) + to_hours(n::INTEGER) AS hour_end
  FROM readings, range(25) r(n)
)
SELECT h.city, h.parameter, hour_end, avg(value) AS avg_value, count(*) AS readings,
  count(DISTINCT floor((epoch_us(hour_end) - epoch_us(measurement_time)) / 3600000000))::INTEGER AS hours_covered
FROM hours h JOIN readings r ON h.city IS NOT DISTINCT FROM r.city AND h.parameter = r.parameter
 AND measurement_time > hour_end - INTERVAL 24 HOUR AND measurement_time <= hour_end
GROUP BY ALL"""

_EDGES = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
MONTHLY_CITY_RANKING_SQL = "WITH " + READINGS_CTE_SQL + f""", usable AS (
  SELECT date_trunc('month', measurement_time)::DATE AS month, parameter,
    lower(regexp_replace(city, '{_EDGES}', '', 'g')) AS city,
    CASE parameter || ' ' || translate(lower(regexp_replace(unit, '{_EDGES}', '', 'g')), 'µμ³', 'uu3')
      WHEN 'pm25 ug/m3' THEN value WHEN 'pm10 ug/m3' THEN value WHEN 'co ppm' THEN value WHEN 'co ppb' THEN value / 1000 END AS v
  FROM readings WHERE parameter IN ('pm25', 'pm10', 'co')
), means AS (
  SELECT month, parameter, city, avg(v) AS avg_value, count(v) AS readings, count(*) - count(v) AS skipped
  FROM usable WHERE city <> '' GROUP BY ALL HAVING count(v) > 0
)
SELECT month, parameter, city,
  1 + (SELECT count(*) FROM means o WHERE o.month = m.month AND o.parameter = m.parameter
       AND round(o.avg_value, 6) > round(m.avg_value, 6))::INTEGER AS rank, avg_value, readings, skipped
FROM means m"""

# Every hour of a station's span, less the covered ones, in unbroken runs.
HOURS_TO_REFETCH_SQL = "WITH " + READINGS_CTE_SQL + """, covered AS (
  SELECT DISTINCT city, location, parameter, to_timestamp(ceil(epoch_us(measurement_time) / 3600000000) * 3600) AT TIME ZONE 'UTC' AS hour
  FROM readings
), spans AS (
  SELECT city, location, parameter, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour
  FROM (SELECT city, location, parameter, min(hour) AS first, max(hour) AS last FROM covered GROUP BY ALL)
), missing AS (
  SELECT *, hour - to_hours(row_number() OVER (PARTITION BY city, location, parameter ORDER BY hour)) AS run
  FROM (SELECT * FROM spans EXCEPT SELECT * FROM covered)
)
SELECT city, location, parameter, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours
FROM missing GROUP BY city, location, parameter, run"""

POLLUTANT_EXCEEDANCE_DAYS_SQL = f"""
SELECT event_date, city, parameter, avg_value, limit_value, readings
FROM ({READING_LEVEL_DAILY_SUMMARY_SQL})
JOIN (VALUES ('pm25', 15.0::DOUBLE), ('pm10', 45.0), ('co', 4.0)) l(parameter, limit_value) USING (parameter)
WHERE round(avg_value, 6) > limit_value"""

LATE_ARRIVALS_BY_DAY_SQL = "WITH " + PROCESSED_CTE_SQL + """
SELECT event_date, count(*) AS total_rows,
  count(*) FILTER (WHERE CAST(kafka_timestamp AT TIME ZONE 'UTC' AS DATE) > event_date) AS late_rows,
  max(floor(epoch_us(kafka_timestamp AT TIME ZONE 'UTC') / 1e6
            - epoch_us(measurement_time) / 1e6))::BIGINT AS max_delay_s
FROM processed GROUP BY event_date"""

HOT_STATION_SHARE_SQL = "WITH " + FLATTENED_CTE_SQL.split("), arr AS (")[0] + """), per AS (
  SELECT CAST(kafka_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
         json_extract_string(j, '$.result.location') AS location, count(*) AS messages
  FROM obj GROUP BY ALL
)
SELECT day, location, messages, messages / sum(messages) OVER (PARTITION BY day) AS share
FROM per"""

REPUBLISHED_MESSAGES_SQL = """
WITH g AS (
  SELECT value, count(*) AS copies, min(("partition", "offset")) AS first
  FROM records WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
)
SELECT first[1] AS first_partition, first[2] AS first_offset, copies,
  CASE WHEN (CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT'
       THEN json_extract_string(decode(value), '$.result.location') END AS location
FROM g"""

DEDUP_MEASUREMENTS_SQL = "WITH " + PROCESSED_CTE_SQL.split(", processed AS (")[0] + """
SELECT event_id, min(kafka_partition) AS "partition", min(kafka_offset) AS "offset",
       count(*) AS copies, min(pos) AS kept_pos
FROM valid GROUP BY event_id HAVING count(*) > 1"""

QUARANTINE_REJECTED_RECORDS_SQL = """
WITH rec AS (
  SELECT "partition", "offset", CASE WHEN value IS NOT NULL THEN decode(value) END AS payload
  FROM records
), typed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT' AS is_obj
  FROM rec
), m AS (
  SELECT *, CASE WHEN is_obj AND json_type(payload, '$.result.measurements') = 'ARRAY'
                 THEN json_extract(payload, '$.result.measurements[*]') END AS arr
  FROM typed
), v AS (
  SELECT *, (SELECT count(*) FROM (SELECT unnest(arr) AS e) x
             WHERE json_extract_string(e, '$.parameter') IS NOT NULL
               AND json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))
            AS n_valid
  FROM m
)
SELECT "partition", "offset",
  CASE WHEN NOT coalesce(is_obj, false) THEN 'not_object'
       WHEN arr IS NULL OR len(arr) = 0 THEN 'no_measurements'
       ELSE 'no_valid_measurement' END AS reason,
  payload
FROM v WHERE NOT coalesce(is_obj, false) OR arr IS NULL OR len(arr) = 0 OR n_valid = 0"""
