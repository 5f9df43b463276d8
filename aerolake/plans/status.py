"""Jobs over job listings, storage reports and the lag metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import status
from aerolake.session import apply_job_conf
from aerolake.sources.tables import read_table


def _jobs(spark: SparkSession, lake_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return status.all_jobs(read_table(spark, lake_dir, "jobs"))


def all_jobs(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _jobs(spark, lake_dir).drop("listed_at")


def parse_job_time(spark: SparkSession, lake_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return status.parse_job_times(read_table(spark, lake_dir, "jobs"))


def latest_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return status.latest_job(_jobs(spark, lake_dir))


def job_age(spark: SparkSession, lake_dir: str) -> DataFrame:
    return status.job_age(_jobs(spark, lake_dir)).drop("listed_at")


def first_capacity_reading(spark: SparkSession, lake_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return status.first_capacity_reading(read_table(spark, lake_dir, "capacity"))


def storage_usage(spark: SparkSession, lake_dir: str) -> DataFrame:
    return status.storage_usage(first_capacity_reading(spark, lake_dir)).drop("ts")


def join_status_inputs(spark: SparkSession, lake_dir: str) -> DataFrame:
    return status.join_status_inputs(_jobs(spark, lake_dir),
                                     read_table(spark, lake_dir, "capacity"),
                                     read_table(spark, lake_dir, "samples"))


def ingest_status_verdict(spark: SparkSession, lake_dir: str) -> DataFrame:
    return status.status_verdict(join_status_inputs(spark, lake_dir)).drop(
        "by_lag", "by_storage", "by_job")


def status_degraded_hours(spark: SparkSession, lake_dir: str) -> DataFrame:
    return status.status_degraded_hours(status.status_verdict(join_status_inputs(spark, lake_dir)))


# ---------------------------------------------------------------------------
# Expected rows as DuckDB SQL (over the landed tables registered as views under
# their own names), compared with the jobs above in the test suite.
# ---------------------------------------------------------------------------

ALL_JOBS_SQL = """
SELECT listing_id, pipeline_id,
  (CASE list WHEN 'active' THEN 0 WHEN 'completed' THEN 1 END)::INTEGER AS list_rank,
  job_pos, name, starttime
FROM jobs"""

_JOB_TIME_SQL = r"""
(CASE
  WHEN regexp_full_match(trim(starttime), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    THEN make_timestamp(round(trim(starttime)::DOUBLE * 1000)::BIGINT)
  WHEN regexp_full_match(trim(starttime), '"[0-9]+"')
       AND try_cast(trim(both '"' from trim(starttime)) AS DECIMAL(38, 0)) > 0
    THEN make_timestamp(try_cast(trim(both '"' from trim(starttime)) AS BIGINT) * 1000)
  WHEN regexp_full_match(trim(starttime),
         '"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"')
    THEN try_cast(trim(both '"' from trim(starttime)) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
  WHEN regexp_full_match(trim(starttime),
         '"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?(GMT|Z)"')
    THEN try_cast(regexp_replace(trim(both '"' from trim(starttime)), 'GMT$', 'Z')
                  AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
END)"""

PARSE_JOB_TIME_SQL = f"SELECT job_pos, {_JOB_TIME_SQL} AS started_at FROM jobs"

JOBS_CTE_SQL = f"""
j AS (
  SELECT *, (CASE list WHEN 'active' THEN 0 WHEN 'completed' THEN 1 END) AS list_rank,
         {_JOB_TIME_SQL} AS started_at
  FROM jobs
), latest AS (
  SELECT listing_id, pipeline_id, job_pos, name, started_at FROM j
  WHERE name <> '' AND started_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id
                             ORDER BY started_at DESC, list_rank, job_pos) = 1
), listings AS (
  SELECT listing_id, first(pipeline_id) AS pipeline_id,
         max(listed_at) AT TIME ZONE 'UTC' AS listed_at
  FROM jobs GROUP BY listing_id
), ages AS (
  SELECT l.listing_id, l.pipeline_id, l.listed_at,
    CASE WHEN t.started_at IS NULL THEN 9999.0
         ELSE (epoch_us(l.listed_at) - epoch_us(t.started_at)) / 60000000.0 END AS age_min,
    CASE WHEN t.started_at IS NULL THEN 'unknown'
         ELSE t.name || ' (' || round_even((epoch_us(l.listed_at) - epoch_us(t.started_at))
                                / 60000000.0, 0)::BIGINT || 'm ago)' END AS label
  FROM listings l LEFT JOIN latest t USING (listing_id)
), firsts AS (
  SELECT report_id, pipeline_id, ts AT TIME ZONE 'UTC' AS ts, bean_pos, name, total, used
  FROM capacity WHERE total > 0
  QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY bean_pos) = 1
), usage AS (
  SELECT report_id, pipeline_id, ts, used / total AS ratio,
    CASE WHEN used IS NOT NULL THEN printf('%.1fGB/%.1fGB', used / 1073741824.0,
                                           total / 1073741824.0) END AS label
  FROM firsts
), lag_series AS (
  SELECT l.listed_at, s.series, arg_max(s.value, s.ts) AS v
  FROM (SELECT DISTINCT listed_at FROM ages) l
  JOIN samples s ON s.metric = 'consecutive_failures' AND lower(s.value::VARCHAR) <> 'nan'
    AND s.ts AT TIME ZONE 'UTC' <= l.listed_at
    AND s.ts AT TIME ZONE 'UTC' > l.listed_at - INTERVAL 300 SECOND
  GROUP BY ALL
), lag AS (SELECT listed_at, max(v) AS lag FROM lag_series GROUP BY listed_at),
store AS (
  SELECT a.listing_id, u.ratio, u.label FROM ages a JOIN usage u
    ON u.pipeline_id = a.pipeline_id AND u.ts <= a.listed_at
  QUALIFY row_number() OVER (PARTITION BY a.listing_id ORDER BY u.ts DESC, u.report_id DESC) = 1
), inputs AS (
  SELECT a.listing_id, a.pipeline_id, a.listed_at AS eval_ts, g.lag, s.ratio,
         s.label AS storage_label, a.age_min, a.label AS job_label
  FROM ages a JOIN lag g USING (listed_at) JOIN store s USING (listing_id)
), verdicts AS (
  SELECT *, coalesce(lag > 500, false) AS by_lag, coalesce(ratio > 0.9, false) AS by_storage,
         coalesce(age_min > 180, false) AS by_job
  FROM inputs
)"""

LATEST_JOB_SQL = "WITH " + JOBS_CTE_SQL + "\nSELECT * FROM latest"

JOB_AGE_SQL = "WITH " + JOBS_CTE_SQL + "\nSELECT listing_id, pipeline_id, age_min, label FROM ages"

FIRST_CAPACITY_READING_SQL = "WITH " + JOBS_CTE_SQL + "\nSELECT * FROM firsts"

STORAGE_USAGE_SQL = "WITH " + JOBS_CTE_SQL + """
SELECT report_id, pipeline_id, ratio, label FROM usage"""

JOIN_STATUS_INPUTS_SQL = "WITH " + JOBS_CTE_SQL + "\nSELECT * FROM inputs"

INGEST_STATUS_VERDICT_SQL = "WITH " + JOBS_CTE_SQL + """
SELECT listing_id, pipeline_id, eval_ts, trunc(lag)::BIGINT AS lag_reported, storage_label,
  job_label, CASE WHEN by_lag OR by_storage OR by_job THEN 'degraded' ELSE 'healthy' END AS status
FROM verdicts"""

STATUS_DEGRADED_HOURS_SQL = "WITH " + JOBS_CTE_SQL + """
SELECT pipeline_id, CAST(eval_ts AS DATE) AS day, count(*) AS evaluations,
  count(*) FILTER (WHERE by_lag OR by_storage OR by_job) AS degraded,
  count(*) FILTER (WHERE by_lag) AS by_lag, count(*) FILTER (WHERE by_storage) AS by_storage,
  count(*) FILTER (WHERE by_job) AS by_job
FROM verdicts GROUP BY ALL"""
