"""Physical-plan checks: pruning, pushdown, no per-row Python, no unbounded windows."""

from __future__ import annotations

import pytest

from aerolake.plans import measurements, runs, series, stations, status


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    ("curated_daily_totals", measurements.curated_daily_totals),
    ("reading_level_daily_summary", measurements.reading_level_daily_summary),
    ("ingest_station_snapshots", stations.ingest_station_snapshots),
    ("latest_by_city", stations.latest_by_city),
    ("failure_streaks", runs.failure_streaks),
    ("carry_forward_gauges", runs.carry_forward_gauges),
    ("counter_rate", series.counter_rate),
    ("alert_states", series.alert_states),
    ("join_status_inputs", status.join_status_inputs),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_row_udf_cartesian_or_global_window(spark, lake_tiny, name, job):
    plan = _plan(job(spark, lake_tiny))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    # A single-partition exchange may only feed a global aggregate (one row
    # per task after the partial step), never a window or a sort.
    assert plan.count("Exchange SinglePartition") <= plan.count(
        "HashAggregate(keys=[], functions=[partial_")
    assert "Window [" not in plan or ", [], [" not in plan


def test_log_scan_reads_only_needed_columns(spark, lake_tiny):
    df = measurements.curated_daily_totals(spark, lake_tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Daily totals need neither the log position nor the log time: the scan
    # reads the payload column alone.
    assert "ReadSchema: struct<value:binary>" in plan
    assert "PushedFilters: [IsNotNull(value)]" in plan


def test_message_decoding_needs_no_shuffle(spark, lake_tiny):
    df = measurements.processed_measurements(spark, lake_tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
