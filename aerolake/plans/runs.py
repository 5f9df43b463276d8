"""Jobs over ingestion run logs and tool-call logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import runs
from aerolake.session import apply_job_conf
from aerolake.sources.tables import read_table

# Evaluation time of the staleness report: just after the landed runs.
DEFAULT_STATUS_AS_OF = "2026-03-30 00:00:00"


def run_outcomes(spark: SparkSession, lake_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return runs.run_outcomes(read_table(spark, lake_dir, "polls"),
                             read_table(spark, lake_dir, "deliveries"))


def run_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    return runs.run_state(run_outcomes(spark, lake_dir))


def run_counters(spark: SparkSession, lake_dir: str) -> DataFrame:
    return runs.run_counters(run_outcomes(spark, lake_dir))


def duration_histogram(spark: SparkSession, lake_dir: str) -> DataFrame:
    return runs.duration_histogram(run_outcomes(spark, lake_dir))


def failure_streaks(spark: SparkSession, lake_dir: str) -> DataFrame:
    return runs.failure_streaks(run_state(spark, lake_dir))


def last_success_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    return runs.last_success_time(run_state(spark, lake_dir))


def counter_series(spark: SparkSession, lake_dir: str) -> DataFrame:
    return runs.counter_series(run_state(spark, lake_dir))


def ingestion_health(spark: SparkSession, lake_dir: str, interval_s: float = 900) -> DataFrame:
    return runs.ingestion_health(run_state(spark, lake_dir), interval_s)


def staleness_band(spark: SparkSession, lake_dir: str,
                   as_of: str = DEFAULT_STATUS_AS_OF) -> DataFrame:
    return runs.staleness_band(run_state(spark, lake_dir), as_of)


def daily_run_report(spark: SparkSession, lake_dir: str) -> DataFrame:
    return runs.daily_run_report(run_state(spark, lake_dir))


def call_usage_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return runs.call_usage_rollup(read_table(spark, lake_dir, "calls"))


def tool_latency_by_day(spark: SparkSession, lake_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return runs.tool_latency_by_day(read_table(spark, lake_dir, "calls"))


def carry_forward_gauges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pollutant gauges after each poll, carrying absent pollutants forward."""
    from aerolake.plans.stations import poll_pollutant_averages
    apply_job_conf(spark)
    polls = read_table(spark, lake_dir, "polls").dropDuplicates(["run_id"])
    avgs = poll_pollutant_averages(spark, lake_dir)
    return runs.carry_forward_gauges(polls, avgs)


# ---------------------------------------------------------------------------
# Expected rows as DuckDB SQL (over the landed tables registered as views under
# their own names), compared with the jobs above in the test suite.
# ---------------------------------------------------------------------------

RUN_OUTCOMES_CTE_SQL = """
p AS (SELECT DISTINCT * FROM polls),
d AS (SELECT DISTINCT * FROM deliveries),
per_run AS (
  SELECT run_id, count(*) AS records, count(*) FILTER (WHERE delivered) AS published,
         count(*) FILTER (WHERE NOT delivered) AS publish_failures,
         sum(failed_attempts) AS publish_errors
  FROM d GROUP BY run_id
),
ro AS (
  SELECT p.run_id, pipeline_id, epoch, finished_at AT TIME ZONE 'UTC' AS finished_at,
         duration_s, fetch_ok, fetch_errors,
         coalesce(records, 0) AS records, coalesce(published, 0) AS published,
         coalesce(publish_failures, 0) AS publish_failures,
         coalesce(publish_errors, 0) AS publish_errors,
         fetch_ok AND coalesce(records, 0) > 0 AND coalesce(publish_failures, 0) = 0 AS success
  FROM p LEFT JOIN per_run USING (run_id)
)"""

RUN_STATE_CTE_SQL = RUN_OUTCOMES_CTE_SQL + """,
grp AS (
  SELECT *, sum(CASE WHEN success THEN 1 ELSE 0 END) OVER w AS island,
         sum(1) OVER w AS runs_total,
         sum(CASE WHEN success THEN 0 ELSE 1 END) OVER w AS run_errors_total,
         sum(fetch_errors) OVER w AS fetch_errors_total,
         sum(published) OVER w AS published_total,
         sum(publish_errors) OVER w AS publish_errors_total,
         coalesce(max(CASE WHEN success THEN floor(epoch_us(finished_at) / 1000000) END)
                  OVER w, 0)::BIGINT AS last_success_s
  FROM ro
  WINDOW w AS (PARTITION BY pipeline_id, epoch ORDER BY finished_at, run_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
state AS (
  SELECT *, sum(CASE WHEN success THEN 0 ELSE 1 END) OVER (
              PARTITION BY pipeline_id, epoch, island ORDER BY finished_at, run_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM grp
)"""

RUN_OUTCOMES_SQL = "WITH " + RUN_OUTCOMES_CTE_SQL + "\nSELECT * FROM ro"

RUN_COUNTERS_SQL = "WITH " + RUN_OUTCOMES_CTE_SQL + """
SELECT pipeline_id, epoch, count(*) AS runs, count(*) FILTER (WHERE NOT success) AS run_errors,
       sum(fetch_errors) AS fetch_errors, sum(published) AS published,
       sum(publish_errors) AS publish_errors
FROM ro GROUP BY pipeline_id, epoch"""

DURATION_HISTOGRAM_SQL = "WITH " + RUN_OUTCOMES_CTE_SQL + """,
b AS (SELECT * FROM (VALUES ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5), ('1', 1.0),
        ('2.5', 2.5), ('5', 5.0), ('10', 10.0), ('30', 30.0), ('+Inf', 'inf'::DOUBLE))
        AS t(le, bound)),
g AS (SELECT pipeline_id, epoch, sum(duration_s) AS sum_s, count(*) AS count
      FROM ro WHERE duration_s IS NOT NULL GROUP BY ALL)
SELECT g.pipeline_id, g.epoch, b.le,
  (SELECT count(*) FROM ro WHERE ro.pipeline_id = g.pipeline_id AND ro.epoch = g.epoch
     AND ro.duration_s IS NOT NULL AND ro.duration_s <= b.bound) AS bucket_count,
  g.sum_s, g.count
FROM g CROSS JOIN b"""

FAILURE_STREAKS_SQL = "WITH " + RUN_STATE_CTE_SQL + """
SELECT run_id, pipeline_id, epoch, finished_at, success, streak FROM state"""

LAST_SUCCESS_TIME_SQL = "WITH " + RUN_STATE_CTE_SQL + """
SELECT run_id, pipeline_id, epoch, last_success_s FROM state"""

COUNTER_SERIES_SQL = "WITH " + RUN_STATE_CTE_SQL + """
SELECT run_id, metric, 'instance="ingest-' || pipeline_id || '"' AS series, finished_at AS ts,
       value::DOUBLE AS value
FROM state UNPIVOT (value FOR metric IN (runs_total, run_errors_total, fetch_errors_total,
                                         published_total, publish_errors_total))"""

INGESTION_HEALTH_SQL = "WITH " + RUN_STATE_CTE_SQL + """
SELECT run_id, pipeline_id,
  CASE WHEN last_success_s = 0 THEN 'starting'
       WHEN floor(epoch_us(finished_at) / 1000000) - last_success_s > 1800 OR streak > 0
       THEN 'degraded' ELSE 'ok' END AS health
FROM state"""

STALENESS_BAND_SQL = "WITH " + RUN_STATE_CTE_SQL + """,
latest AS (
  SELECT * FROM state WHERE finished_at <= TIMESTAMP '2026-03-30 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY pipeline_id ORDER BY finished_at DESC, run_id DESC) = 1
)
SELECT pipeline_id, epoch, last_success_s,
  (epoch(TIMESTAMP '2026-03-30 00:00:00')::BIGINT - last_success_s) AS age_s,
  CASE WHEN epoch(TIMESTAMP '2026-03-30 00:00:00') - last_success_s < 1800 THEN 'green'
       WHEN epoch(TIMESTAMP '2026-03-30 00:00:00') - last_success_s < 5400 THEN 'orange'
       ELSE 'red' END AS band
FROM latest"""

DAILY_RUN_REPORT_SQL = "WITH " + RUN_STATE_CTE_SQL + """
SELECT pipeline_id, CAST(finished_at AS DATE) AS day, count(*) AS runs,
  count(*) FILTER (WHERE NOT success) AS failed, sum(published) AS published,
  sum(publish_errors) AS publish_errors, max(streak) AS max_streak,
  avg(duration_s) AS avg_duration_s
FROM state GROUP BY ALL"""

CALL_USAGE_ROLLUP_SQL = """
SELECT tool, false AS is_total, count(*) AS calls, count(*) FILTER (WHERE is_error) AS errors,
       coalesce(sum(duration_ms), 0.0) AS duration_ms_sum
FROM calls GROUP BY tool
UNION ALL
SELECT NULL, true, count(*), count(*) FILTER (WHERE is_error),
       coalesce(sum(duration_ms), 0.0)
FROM calls"""

TOOL_LATENCY_BY_DAY_SQL = """
SELECT CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS day, tool, count(*) AS calls,
       count(*) FILTER (WHERE is_error) AS errors,
       count(*) FILTER (WHERE is_error) / count(*) AS error_ratio,
       avg(duration_ms) AS avg_duration_ms
FROM calls GROUP BY ALL"""
