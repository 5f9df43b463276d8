"""Ingestion run health: outcomes, counters, histogram, streaks and health words.

Runs are ordered by ``(finished_at, run_id)`` within ``(pipeline_id, epoch)``;
an epoch is one process lifetime and all state restarts from zero with it.
Order-dependent values are prefix scans (see :mod:`aerolake.operators.scans`)
cut into day segments, so no single pipeline lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.times import epoch_seconds
from aerolake.operators.scans import day_segment, running

RUN_KEYS = ["pipeline_id", "epoch"]
DURATION_BOUNDS = ("0.1", "0.25", "0.5", "1", "2.5", "5", "10", "30", "+Inf")
COUNTER_METRICS = ("runs_total", "run_errors_total", "fetch_errors_total", "published_total",
                   "publish_errors_total")


def run_order() -> list[Column]:
    return [F.col("finished_at"), F.col("run_id")]


def run_outcomes(polls: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per run: records tried, published, failed, publish errors and success.

    Identical repeated rows count once.  A run succeeds only when its fetch
    worked, it tried at least one record and none finally failed to publish.
    """
    runs = polls.dropDuplicates(["run_id"])
    # One shuffle on run_id serves both the de-duplication of repeated
    # delivery rows and the per-run aggregation.
    d = deliveries.repartition("run_id").dropDuplicates(["run_id", "record_pos"])
    per_run = d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("delivered").alias("published"),
        F.count_if(~F.col("delivered")).alias("publish_failures"),
        F.sum("failed_attempts").cast("long").alias("publish_errors"),
    )
    j = runs.join(per_run, "run_id", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    failures = F.coalesce(F.col("publish_failures"), F.lit(0)).cast("long")
    return j.select(
        "run_id", "pipeline_id", "epoch", "finished_at", "duration_s", "fetch_ok",
        "fetch_errors",
        records.alias("records"),
        F.coalesce(F.col("published"), F.lit(0)).cast("long").alias("published"),
        failures.alias("publish_failures"),
        F.coalesce(F.col("publish_errors"), F.lit(0)).cast("long").alias("publish_errors"),
        (F.coalesce(F.col("fetch_ok"), F.lit(False)) & (records > 0) & (failures == 0))
        .alias("success"),
    )


def run_counters(runs: DataFrame) -> DataFrame:
    """Totals of runs, failed runs, fetch errors, published records and publish errors."""
    return runs.groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.col("success")).alias("run_errors"),
        F.sum("fetch_errors").cast("long").alias("fetch_errors"),
        F.sum("published").cast("long").alias("published"),
        F.sum("publish_errors").cast("long").alias("publish_errors"),
    )


def duration_histogram(runs: DataFrame, bounds=DURATION_BOUNDS) -> DataFrame:
    """Cumulative duration buckets with sum and count per process lifetime.

    One ``count_if`` per bound in a single aggregation, then unpivoted; empty
    buckets appear with 0 and failed runs count.
    """
    r = runs.where(F.col("duration_s").isNotNull())
    aggs = []
    for i, b in enumerate(bounds):
        cond = F.lit(True) if b == "+Inf" else F.col("duration_s") <= F.lit(float(b))
        aggs.append(F.count_if(cond).alias(f"b{i}"))
    agg = r.groupBy(*RUN_KEYS).agg(*aggs, F.sum("duration_s").alias("sum_s"),
                                   F.count(F.lit(1)).alias("count"))
    stack = F.explode(F.array(*[
        F.struct(F.lit(b).alias("le"), F.col(f"b{i}").alias("bucket_count"))
        for i, b in enumerate(bounds)]))
    return agg.select(*RUN_KEYS, stack.alias("x"), "sum_s", "count").select(
        *RUN_KEYS, "x.le", "x.bucket_count", "sum_s", "count")


def run_state(runs: DataFrame) -> DataFrame:
    """Runs with the state after each run: counters, failure streak and last success.

    The streak is the number of failures since the last success:
    ``F(run) - F(last success)`` where ``F`` counts failures so far.  Both
    terms are prefix scans (a running sum, then a running max of ``F`` at
    successes), so the streak needs no per-pipeline sequential loop.
    """
    fail = F.when(~F.col("success"), 1).otherwise(0)
    s1 = running(
        runs, RUN_KEYS, run_order(), day_segment(F.col("finished_at")),
        sums={
            "_f": fail.cast("long"),
            "runs_total": F.lit(1).cast("long"),
            "run_errors_total": fail.cast("long"),
            "fetch_errors_total": F.col("fetch_errors").cast("long"),
            "published_total": F.col("published").cast("long"),
            "publish_errors_total": F.col("publish_errors").cast("long"),
        },
        maxes={"_last_ok_us": F.when(F.col("success"), F.unix_micros("finished_at"))},
        materialize=True,
    )
    s2 = running(s1, RUN_KEYS, run_order(), day_segment(F.col("finished_at")),
                 maxes={"_f_at_ok": F.when(F.col("success"), F.col("_f"))}, materialize=True)
    return s2.withColumn("streak", (F.col("_f") - F.coalesce(F.col("_f_at_ok"), F.lit(0)))
                         .cast("long")).withColumn(
        "last_success_s",
        F.coalesce(F.floor(F.col("_last_ok_us") / 1_000_000), F.lit(0)).cast("long"),
    ).drop("_f", "_f_at_ok", "_last_ok_us")


def failure_streaks(state: DataFrame) -> DataFrame:
    return state.select("run_id", "pipeline_id", "epoch", "finished_at", "success", "streak")


def last_success_time(state: DataFrame) -> DataFrame:
    return state.select("run_id", "pipeline_id", "epoch", "last_success_s")


def counter_series(state: DataFrame, metrics=COUNTER_METRICS) -> DataFrame:
    """The counters after every run as long-format samples."""
    series = F.concat(F.lit('instance="ingest-'), F.col("pipeline_id").cast("string"), F.lit('"'))
    stack = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in metrics]))
    return state.select("run_id", series.alias("series"), F.col("finished_at").alias("ts"),
                        stack.alias("x")).select(
        "run_id", "x.metric", "series", "ts", "x.value")


def ingestion_health(state: DataFrame, interval_s: float = 900) -> DataFrame:
    """Health word after each run: starting, degraded or ok."""
    limit = max(2 * interval_s, 120)
    age = epoch_seconds(F.col("finished_at")) - F.col("last_success_s")
    health = (
        F.when(F.col("last_success_s") == 0, F.lit("starting"))
        .when((age > F.lit(limit)) | (F.col("streak") > 0), F.lit("degraded"))
        .otherwise(F.lit("ok"))
    )
    return state.select("run_id", "pipeline_id", health.alias("health"))


def staleness_band(state: DataFrame, as_of) -> DataFrame:
    """Seconds since each pipeline's last success at ``as_of``, banded.

    The pipeline's current epoch is that of its latest run at or before
    ``as_of``; a pipeline that never succeeded has a huge age.
    """
    from aerolake.operators.messages import as_of_literal
    t = as_of_literal(as_of)
    latest = state.where(F.col("finished_at") <= t).groupBy("pipeline_id").agg(
        F.max_by(F.struct("epoch", "last_success_s"),
                 F.struct("finished_at", "run_id")).alias("r"))
    age = epoch_seconds(t) - F.col("r.last_success_s")
    band = (F.when(age < 1800, F.lit("green")).when(age < 5400, F.lit("orange"))
            .otherwise(F.lit("red")))
    return latest.select("pipeline_id", F.col("r.epoch").alias("epoch"),
                         F.col("r.last_success_s").alias("last_success_s"),
                         age.cast("long").alias("age_s"), band.alias("band"))


def daily_run_report(state: DataFrame) -> DataFrame:
    """Per pipeline and day: runs, failures, published, errors, longest streak, mean duration."""
    return state.groupBy("pipeline_id", F.to_date("finished_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.col("success")).alias("failed"),
        F.sum("published").cast("long").alias("published"),
        F.sum("publish_errors").cast("long").alias("publish_errors"),
        F.max("streak").cast("long").alias("max_streak"),
        F.avg("duration_s").alias("avg_duration_s"),
    )


def call_usage_rollup(calls: DataFrame) -> DataFrame:
    """Calls, errors and total milliseconds by tool and over all tools."""
    r = calls.rollup("tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("is_error").alias("errors"),
        F.coalesce(F.sum("duration_ms"), F.lit(0.0)).alias("duration_ms_sum"),
        F.grouping("tool").alias("g"),
    )
    return r.select("tool", (F.col("g") == 1).alias("is_total"), "calls", "errors",
                    "duration_ms_sum")


def tool_latency_by_day(calls: DataFrame) -> DataFrame:
    """Daily calls, error share and mean duration per tool."""
    return calls.groupBy(F.to_date("called_at").alias("day"), "tool").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if("is_error").alias("errors"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    ).select("day", "tool", "calls", "errors",
             (F.col("errors") / F.col("calls")).alias("error_ratio"), "avg_duration_ms")


def carry_forward_gauges(polls: DataFrame, averages: DataFrame) -> DataFrame:
    """Pollutant gauges after each poll; an absent pollutant keeps its previous mean.

    Gauges start at 0.0 in each epoch; the update time is the poll's finish
    time and always advances.
    """
    j = polls.join(averages.withColumnRenamed("poll_id", "run_id"), "run_id")
    lasts = {p: F.col(f"{p}_avg") for p in ("pm25", "pm10", "co")}
    s = running(j, RUN_KEYS, run_order(), day_segment(F.col("finished_at")), lasts=lasts,
                materialize=True)
    return s.select("pipeline_id", "epoch", "run_id",
                    *[F.coalesce(F.col(p), F.lit(0.0)).alias(p) for p in lasts],
                    F.col("finished_at").alias("updated_at"))
