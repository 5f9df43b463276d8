"""Metric-series and alert jobs against DuckDB statements of their expected rows on the sf0.01 lake."""

from __future__ import annotations

import pytest

from aerolake.plans import series as s
from tests.conftest import assert_same_rows

CASES = [
    ("series_in_range", s.series_in_range, s.SERIES_IN_RANGE_SQL),
    ("last_not_null", s.last_not_null, s.LAST_NOT_NULL_SQL),
    ("series_value_at", s.series_value_at, s.SERIES_VALUE_AT_SQL),
    ("max_across_series", s.max_across_series, s.MAX_ACROSS_SERIES_SQL),
    ("counter_rate", s.counter_rate, s.COUNTER_RATE_SQL),
    ("alert_conditions", s.alert_conditions, s.ALERT_CONDITIONS_SQL),
    ("alert_states", s.alert_states, s.ALERT_STATES_SQL),
    ("alert_firing_episodes", s.alert_firing_episodes, s.ALERT_FIRING_EPISODES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, lake_small, name, job, sql):
    assert_same_rows(job(spark, lake_small), lake_small, sql)
