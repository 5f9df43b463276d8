"""Station, sensor and city-lookup jobs against DuckDB statements of their expected rows on the sf0.01 lake."""

from __future__ import annotations

import pytest

from aerolake.plans import stations as s
from tests.conftest import assert_same_rows

CASES = [
    ("scan_locations", s.scan_locations, s.SCAN_LOCATIONS_SQL),
    ("coerce_sensor_id", s.coerce_sensor_id, s.COERCE_SENSOR_ID_SQL),
    ("unnest_sensors", s.unnest_sensors, s.UNNEST_SENSORS_SQL),
    ("keep_pollutants", s.keep_pollutants, s.KEEP_POLLUTANTS_SQL),
    ("latest_sensor_hour", s.latest_sensor_hour, s.LATEST_SENSOR_HOUR_SQL),
    ("attach_sensor_readings", s.attach_sensor_readings, s.ATTACH_SENSOR_READINGS_SQL),
    ("first_working_sensor", s.first_working_sensor, s.FIRST_WORKING_SENSOR_SQL),
    ("last_listed_sensor", s.last_listed_sensor, s.LAST_LISTED_SENSOR_SQL),
    ("station_latest_wide", s.station_latest_wide, s.STATION_LATEST_WIDE_SQL),
    ("sensor_choice_disagreement", s.sensor_choice_disagreement,
     s.SENSOR_CHOICE_DISAGREEMENT_SQL),
    ("ingest_station_snapshots", s.ingest_station_snapshots, s.INGEST_STATION_SNAPSHOTS_SQL),
    ("poll_pollutant_averages", s.poll_pollutant_averages, s.POLL_POLLUTANT_AVERAGES_SQL),
    ("snapshot_coverage_by_poll", s.snapshot_coverage_by_poll, s.SNAPSHOT_COVERAGE_BY_POLL_SQL),
    ("describe_stations", s.describe_stations, s.DESCRIBE_STATIONS_SQL),
    ("filter_locations_by_country", s.filter_locations_by_country,
     s.FILTER_LOCATIONS_BY_COUNTRY_SQL),
    ("filter_locations_by_city", s.filter_locations_by_city, s.FILTER_LOCATIONS_BY_CITY_SQL),
    ("limit_locations", s.limit_locations, s.LIMIT_LOCATIONS_SQL),
    ("rank_city_candidates", s.rank_city_candidates, s.RANK_CITY_CANDIDATES_SQL),
    ("latest_by_city", s.latest_by_city, s.LATEST_BY_CITY_SQL),
    ("city_requests_answered", s.city_requests_answered, s.CITY_REQUESTS_ANSWERED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, lake_small, name, job, sql):
    assert_same_rows(job(spark, lake_small), lake_small, sql)
