"""Job-listing, storage and status jobs against DuckDB statements of their expected rows.

The status evaluation needs lag samples close to listing times, which the
sf0.1 lake has and the smaller ones do not.
"""

from __future__ import annotations

import pytest

from aerolake.plans import status as s
from tests.conftest import assert_same_rows, data_dir

CASES = [
    ("all_jobs", s.all_jobs, s.ALL_JOBS_SQL),
    ("parse_job_time", s.parse_job_time, s.PARSE_JOB_TIME_SQL),
    ("latest_job", s.latest_job, s.LATEST_JOB_SQL),
    ("job_age", s.job_age, s.JOB_AGE_SQL),
    ("first_capacity_reading", s.first_capacity_reading, s.FIRST_CAPACITY_READING_SQL),
    ("storage_usage", s.storage_usage, s.STORAGE_USAGE_SQL),
    ("join_status_inputs", s.join_status_inputs, s.JOIN_STATUS_INPUTS_SQL),
    ("ingest_status_verdict", s.ingest_status_verdict, s.INGEST_STATUS_VERDICT_SQL),
    ("status_degraded_hours", s.status_degraded_hours, s.STATUS_DEGRADED_HOURS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_statement(spark, name, job, sql):
    lake = data_dir("sf0.1")
    assert_same_rows(job(spark, lake), lake, sql)
