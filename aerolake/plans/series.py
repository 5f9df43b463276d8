"""Jobs over scraped metric samples and alert rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators import series
from aerolake.session import apply_job_conf, checkpoint_root
from aerolake.sources.tables import read_table

# Dashboard time of the range panels: the end of the landed span.
DEFAULT_DASHBOARD_AS_OF = "2026-03-29 12:00:00"
DEFAULT_METRIC = "consecutive_failures"
DEFAULT_COUNTER = "publish_errors_total"


def _samples(spark: SparkSession, lake_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, lake_dir, "samples")


def series_in_range(spark: SparkSession, lake_dir: str,
                    as_of: str = DEFAULT_DASHBOARD_AS_OF) -> DataFrame:
    return series.series_in_range(_samples(spark, lake_dir), as_of)


def last_not_null(spark: SparkSession, lake_dir: str,
                  as_of: str = DEFAULT_DASHBOARD_AS_OF) -> DataFrame:
    return series.last_not_null(_samples(spark, lake_dir), as_of)


def _metric_grid(samples: DataFrame, metric: str, step_s: int):
    bounds = series.grid_bounds(samples, step_s)
    keys = series.series_keys(samples, metric)
    return series.evaluation_grid(keys, bounds, step_s), bounds


def series_value_at(spark: SparkSession, lake_dir: str, metric: str = DEFAULT_METRIC,
                    step_s: int = 60, lookback_s: int = 300) -> DataFrame:
    s = _samples(spark, lake_dir)
    grid, bounds = _metric_grid(s, metric, step_s)
    return series.series_value_at(s, grid, bounds, step_s, lookback_s).select(
        "metric", "series", "eval_ts", "value")


def max_across_series(spark: SparkSession, lake_dir: str,
                      metric: str = DEFAULT_METRIC) -> DataFrame:
    return series.max_across_series(series_value_at(spark, lake_dir, metric))


def counter_rate(spark: SparkSession, lake_dir: str, metric: str = DEFAULT_COUNTER,
                 range_s: int = 900, step_s: int = 60) -> DataFrame:
    s = _samples(spark, lake_dir)
    grid, bounds = _metric_grid(s, metric, step_s)
    return series.counter_rate(s, metric, grid, bounds, range_s, step_s).select(
        "metric", "series", "eval_ts", "rate")


def _conditions(spark, lake_dir, step_s=60, materialize=False):
    s = _samples(spark, lake_dir)
    rules = read_table(spark, lake_dir, "rules")
    cond = series.alert_conditions(s, rules, series.grid_bounds(s, step_s), step_s)
    if materialize:
        # States read the condition grid twice (true runs and the rest);
        # checkpointing it to the shared folder computes it once.
        checkpoint_root(spark)
        cond = cond.checkpoint(eager=True)
    return cond


def alert_conditions(spark: SparkSession, lake_dir: str, step_s: int = 60) -> DataFrame:
    return _conditions(spark, lake_dir, step_s).select(
        "alert", "series", "eval_ts", "cond", "severity", "service")


def alert_states(spark: SparkSession, lake_dir: str, step_s: int = 60) -> DataFrame:
    return series.alert_states(_conditions(spark, lake_dir, step_s, True), step_s).drop(
        "run_start", "k")


def alert_firing_episodes(spark: SparkSession, lake_dir: str, step_s: int = 60) -> DataFrame:
    return series.alert_firing_episodes(_conditions(spark, lake_dir, step_s), step_s)


# ---------------------------------------------------------------------------
# Expected rows as DuckDB SQL (over the landed tables registered as views under
# their own names), compared with the jobs above in the test suite.  It uses
# as-of joins on the full grid, a different route from the jobs.
# ---------------------------------------------------------------------------

SERIES_CTE_SQL = """
bounds AS (
  SELECT date_trunc('minute', min(ts AT TIME ZONE 'UTC')) AS start_ts,
         max(ts AT TIME ZONE 'UTC') AS end_ts
  FROM samples
), clean AS (
  SELECT DISTINCT metric, series, ts AT TIME ZONE 'UTC' AS ts, value
  FROM samples WHERE lower(value::VARCHAR) <> 'nan'
), steps AS (
  SELECT start_ts, range AS k FROM bounds,
    range(0, floor((epoch_us(end_ts) - epoch_us(start_ts)) / 60000000)::BIGINT + 1)
), deltas AS (
  SELECT *, CASE WHEN prev IS NULL THEN 0 WHEN value < prev THEN value ELSE value - prev END
              AS delta
  FROM (SELECT *, lag(value) OVER (PARTITION BY metric, series ORDER BY ts) AS prev
        FROM clean)
), cum AS (
  SELECT metric, series, ts, sum(delta) OVER (PARTITION BY metric, series ORDER BY ts
                                              ROWS UNBOUNDED PRECEDING) AS c
  FROM deltas
)"""


def _grid_sql(metric_filter: str) -> str:
    return f"""
keys AS (SELECT DISTINCT metric, series FROM samples WHERE {metric_filter}),
grid AS (
  SELECT keys.metric, keys.series, steps.k, steps.start_ts + to_microseconds(steps.k * 60000000)
    AS eval_ts
  FROM keys, steps
), valued AS (
  SELECT g.*, CASE WHEN c.ts > g.eval_ts - INTERVAL 300 SECOND THEN c.value END AS value
  FROM grid g ASOF LEFT JOIN clean c
    ON g.metric = c.metric AND g.series = c.series AND g.eval_ts >= c.ts
)"""


SERIES_VALUE_AT_SQL = ("WITH " + SERIES_CTE_SQL + "," + _grid_sql("metric = 'consecutive_failures'")
                       + "\nSELECT metric, series, eval_ts, value FROM valued")

MAX_ACROSS_SERIES_SQL = ("WITH " + SERIES_CTE_SQL + ","
                         + _grid_sql("metric = 'consecutive_failures'")
                         + "\nSELECT eval_ts, max(value) AS value FROM valued GROUP BY eval_ts")

COUNTER_RATE_SQL = "WITH " + SERIES_CTE_SQL + "," + _grid_sql(
    "metric = 'publish_errors_total'") + """,
now_c AS (
  SELECT g.*, c.c AS c_now FROM grid g ASOF LEFT JOIN cum c
    ON g.metric = c.metric AND g.series = c.series AND g.eval_ts >= c.ts
), both_c AS (
  SELECT n.*, c.c AS c_then FROM (SELECT *, eval_ts - INTERVAL 900 SECOND AS t0 FROM now_c) n
  ASOF LEFT JOIN cum c ON n.metric = c.metric AND n.series = c.series AND n.t0 >= c.ts
)
SELECT metric, series, eval_ts, (coalesce(c_now, 0) - coalesce(c_then, 0)) / 900.0 AS rate
FROM both_c"""

ALERTS_CTE_SQL = SERIES_CTE_SQL + """,
keys AS (SELECT DISTINCT s.metric, s.series, r.* EXCLUDE (metric)
         FROM samples s JOIN rules r USING (metric)),
grid AS (
  SELECT keys.*, steps.k,
         steps.start_ts + to_microseconds(steps.k * 60000000) AS eval_ts
  FROM keys, steps
), valued AS (
  SELECT g.*, CASE WHEN c.ts > g.eval_ts - INTERVAL 300 SECOND THEN c.value END AS value
  FROM grid g ASOF LEFT JOIN clean c
    ON g.metric = c.metric AND g.series = c.series AND g.eval_ts >= c.ts
), now_c AS (
  SELECT v.*, c.c AS c_now FROM valued v ASOF LEFT JOIN cum c
    ON v.metric = c.metric AND v.series = c.series AND v.eval_ts >= c.ts
), both_c AS (
  SELECT n.*, c.c AS c_then
  FROM (SELECT *, eval_ts - to_seconds(coalesce(range_s, 0)) AS t0 FROM now_c) n
  ASOF LEFT JOIN cum c ON n.metric = c.metric AND n.series = c.series AND n.t0 >= c.ts
), xs AS (
  SELECT *, CASE kind WHEN 'age' THEN epoch_us(eval_ts) / 1000000.0 - value
                      WHEN 'gauge' THEN value
                      WHEN 'rate' THEN CASE WHEN range_s > 0 THEN
                        (coalesce(c_now, 0) - coalesce(c_then, 0)) / range_s END END AS x
  FROM both_c
), conds AS (
  SELECT *, coalesce(CASE op WHEN '>' THEN x > threshold WHEN '>=' THEN x >= threshold
                             WHEN '<' THEN x < threshold WHEN '<=' THEN x <= threshold
                             WHEN '==' THEN x = threshold END, false) AS cond
  FROM xs
), states AS (
  SELECT *, CASE WHEN NOT cond THEN 'inactive'
    WHEN (k - coalesce(max(CASE WHEN NOT cond THEN k END) OVER w + 1, 0)) * 60 >= hold_s
      THEN 'firing' ELSE 'pending' END AS state
  FROM conds
  WINDOW w AS (PARTITION BY alert, series ORDER BY k ROWS UNBOUNDED PRECEDING)
)"""

ALERT_CONDITIONS_SQL = "WITH " + ALERTS_CTE_SQL + """
SELECT alert, series, eval_ts, cond, severity, service FROM conds"""

ALERT_STATES_SQL = "WITH " + ALERTS_CTE_SQL + """
SELECT alert, series, eval_ts, state, severity, service FROM states"""

ALERT_FIRING_EPISODES_SQL = "WITH " + ALERTS_CTE_SQL + """,
f AS (
  SELECT *, k - row_number() OVER (PARTITION BY alert, series ORDER BY k) AS grp
  FROM states WHERE state = 'firing'
)
SELECT alert, series, min(eval_ts) AS first_firing, max(eval_ts) AS last_firing,
       count(*) AS evaluations, first(severity) AS severity
FROM f GROUP BY alert, series, grp"""

SERIES_IN_RANGE_SQL = """
SELECT DISTINCT metric, series, ts AT TIME ZONE 'UTC' AS ts, value FROM samples
WHERE metric IN ('pm25_avg', 'pm10_avg', 'co_avg') AND lower(value::VARCHAR) <> 'nan'
  AND ts AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-03-29 12:00:00' - INTERVAL 86400 SECOND
                               AND TIMESTAMP '2026-03-29 12:00:00'"""

LAST_NOT_NULL_SQL = """
SELECT metric, series, max(ts AT TIME ZONE 'UTC') AS ts, arg_max(value, ts) AS value
FROM samples
WHERE lower(value::VARCHAR) <> 'nan'
  AND ts AT TIME ZONE 'UTC' BETWEEN TIMESTAMP '2026-03-29 12:00:00' - INTERVAL 86400 SECOND
                               AND TIMESTAMP '2026-03-29 12:00:00'
GROUP BY metric, series"""
