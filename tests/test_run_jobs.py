"""Run-log and call-log jobs against DuckDB statements of their expected rows on the sf0.01 lake."""

from __future__ import annotations

import pytest

from aerolake.plans import runs as r
from tests.conftest import assert_same_rows

CASES = [
    ("run_outcomes", r.run_outcomes, r.RUN_OUTCOMES_SQL),
    ("run_counters", r.run_counters, r.RUN_COUNTERS_SQL),
    ("duration_histogram", r.duration_histogram, r.DURATION_HISTOGRAM_SQL),
    ("failure_streaks", r.failure_streaks, r.FAILURE_STREAKS_SQL),
    ("last_success_time", r.last_success_time, r.LAST_SUCCESS_TIME_SQL),
    ("counter_series", r.counter_series, r.COUNTER_SERIES_SQL),
    ("ingestion_health", r.ingestion_health, r.INGESTION_HEALTH_SQL),
    ("staleness_band", r.staleness_band, r.STALENESS_BAND_SQL),
    ("daily_run_report", r.daily_run_report, r.DAILY_RUN_REPORT_SQL),
    ("call_usage_rollup", r.call_usage_rollup, r.CALL_USAGE_ROLLUP_SQL),
    ("tool_latency_by_day", r.tool_latency_by_day, r.TOOL_LATENCY_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, lake_small, name, job, sql):
    assert_same_rows(job(spark, lake_small), lake_small, sql)
