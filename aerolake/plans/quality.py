"""Data-quality jobs: unit spellings, sentinel hours and station silences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import messages, quality, stations
from aerolake.plans.common import DEFAULT_AS_OF, processed_rows, raw_log
from aerolake.sources.tables import read_table


def unit_spellings_by_parameter(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every unit spelling per parameter in the processed measurements."""
    return quality.unit_spellings(processed_rows(spark, lake_dir, DEFAULT_AS_OF))


def sentinel_hours_by_poll(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per poll, hours without a usable value or period end."""
    return quality.sentinel_hours_by_poll(
        stations.scan_sensor_hours(read_table(spark, lake_dir, "sensor_hours")))


def station_uptime_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per station and day, the share of its polls that produced a snapshot."""
    from aerolake.plans.stations import station_snapshots
    return quality.station_uptime_by_day(read_table(spark, lake_dir, "locations"),
                                         station_snapshots(spark, lake_dir))


def station_silence_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per station and day, the longest gap between its messages."""
    return quality.station_silence_by_day(messages.parse_messages(raw_log(spark, lake_dir)))


# ---------------------------------------------------------------------------
# Expected rows as DuckDB SQL (over the landed tables registered as views under
# their own names), compared with the jobs above in the test suite.
# ---------------------------------------------------------------------------

def _unit_spellings_sql() -> str:
    from aerolake.plans.measurements import PROCESSED_CTE_SQL
    return "WITH " + PROCESSED_CTE_SQL + """
SELECT parameter, unit, count(*) AS rows, count(DISTINCT city) AS approx_cities,
       min(event_date) AS first_day, max(event_date) AS last_day
FROM processed GROUP BY ALL"""


UNIT_SPELLINGS_BY_PARAMETER_SQL = _unit_spellings_sql()

SENTINEL_HOURS_BY_POLL_SQL = r"""
SELECT poll_id, count(*) AS hours, count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE value = -999.0) AS sentinel_values,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(period.datetimeTo.utc,
      '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?')
      AND try_cast(period.datetimeTo.utc AS TIMESTAMPTZ) IS NOT NULL, false))
    AS unreadable_period,
  count(DISTINCT sensor_id) AS sensors
FROM sensor_hours GROUP BY poll_id"""

STATION_SILENCE_BY_DAY_SQL = """
WITH m AS (
  SELECT json_extract_string(decode(value), '$.result.location') AS location,
         "timestamp" AT TIME ZONE 'UTC' AS ts
  FROM records
  WHERE value IS NOT NULL
    AND (CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT'
), g AS (
  SELECT *, CAST(ts AS DATE) AS day,
    (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY location, CAST(ts AS DATE)
                                           ORDER BY ts))) / 1000000.0 AS gap_s
  FROM m
)
SELECT day, location, count(*) AS messages, max(gap_s) AS longest_gap_s
FROM g GROUP BY ALL"""


def _station_uptime_sql() -> str:
    from aerolake.plans.stations import SENSORS_CTE_SQL
    return "WITH " + SENSORS_CTE_SQL + """
SELECT CAST(l.fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, l.name,
       count(DISTINCT l.poll_id) AS polls,
       count(DISTINCT CASE WHEN s.poll_id IS NOT NULL THEN l.poll_id END) AS answered,
       count(DISTINCT CASE WHEN s.poll_id IS NOT NULL THEN l.poll_id END)
         / count(DISTINCT l.poll_id) AS uptime
FROM locations l LEFT JOIN snapshots s USING (poll_id, loc_pos)
GROUP BY ALL"""


STATION_UPTIME_BY_DAY_SQL = _station_uptime_sql()
