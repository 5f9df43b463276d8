"""Data-quality jobs against DuckDB statements of their expected rows on the sf0.01 lake."""

from __future__ import annotations

import pytest

from aerolake.plans import quality as q
from tests.conftest import assert_same_rows

CASES = [
    ("unit_spellings_by_parameter", q.unit_spellings_by_parameter,
     q.UNIT_SPELLINGS_BY_PARAMETER_SQL),
    ("sentinel_hours_by_poll", q.sentinel_hours_by_poll, q.SENTINEL_HOURS_BY_POLL_SQL),
    ("station_silence_by_day", q.station_silence_by_day, q.STATION_SILENCE_BY_DAY_SQL),
    ("station_uptime_by_day", q.station_uptime_by_day, q.STATION_UPTIME_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, lake_small, name, job, sql):
    assert_same_rows(job(spark, lake_small), lake_small, sql)
