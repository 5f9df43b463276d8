"""Message-log jobs against DuckDB statements of their expected rows on the sf0.01 lake."""

from __future__ import annotations

import pytest

from aerolake.plans import measurements as m
from tests.conftest import assert_same_rows

CASES = [
    ("parse_messages", m.parse_messages, m.PARSE_MESSAGES_SQL),
    ("keep_valid_measurements", m.keep_valid_measurements, m.KEEP_VALID_MEASUREMENTS_SQL),
    ("parse_event_times", m.parse_event_times, m.PARSE_EVENT_TIMES_SQL),
    ("processed_measurements", m.processed_measurements, m.PROCESSED_MEASUREMENTS_SQL),
    ("curated_daily_totals", m.curated_daily_totals, m.CURATED_DAILY_TOTALS_SQL),
    ("daily_total_revisions", m.daily_total_revisions, m.DAILY_TOTAL_REVISIONS_SQL),
    ("city_daily_pollutant_wide", m.city_daily_pollutant_wide, m.CITY_DAILY_POLLUTANT_WIDE_SQL),
    ("reading_level_daily_summary", m.reading_level_daily_summary,
     m.READING_LEVEL_DAILY_SUMMARY_SQL),
    ("city_trailing_day_means", m.city_trailing_day_means, m.CITY_TRAILING_DAY_MEANS_SQL),
    ("hours_to_refetch", m.hours_to_refetch, m.HOURS_TO_REFETCH_SQL),
    ("monthly_city_ranking", m.monthly_city_ranking, m.MONTHLY_CITY_RANKING_SQL),
    ("pollutant_exceedance_days", m.pollutant_exceedance_days, m.POLLUTANT_EXCEEDANCE_DAYS_SQL),
    ("late_arrivals_by_day", m.late_arrivals_by_day, m.LATE_ARRIVALS_BY_DAY_SQL),
    ("hot_station_share", m.hot_station_share, m.HOT_STATION_SHARE_SQL),
    ("republished_messages", m.republished_messages, m.REPUBLISHED_MESSAGES_SQL),
    ("dedup_measurements", m.dedup_measurements, m.DEDUP_MEASUREMENTS_SQL),
    ("quarantine_candidates", m.quarantine_candidates, m.QUARANTINE_REJECTED_RECORDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, lake_small, name, job, sql):
    assert_same_rows(job(spark, lake_small), lake_small, sql)
