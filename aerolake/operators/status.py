"""Status verdicts from job listings, storage reports and the lag metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.labels import age_label, storage_label
from aerolake.functions.times import parse_job_time
from aerolake.operators.scans import asof_last

LAG_LIMIT = 500
STORAGE_LIMIT = 0.9
JOB_AGE_LIMIT_MIN = 180
NO_JOB_AGE_MIN = 9999.0


def all_jobs(jobs: DataFrame) -> DataFrame:
    """Active then completed jobs per listing, duplicates kept, with ``list_rank``."""
    rank = F.when(F.col("list") == "active", 0).when(F.col("list") == "completed", 1)
    return jobs.select("listing_id", "pipeline_id", rank.cast("int").alias("list_rank"),
                       "job_pos", "name", "starttime", "listed_at")


def parse_job_times(jobs: DataFrame) -> DataFrame:
    return jobs.select("job_pos", parse_job_time(F.col("starttime")).alias("started_at"))


def latest_job(listed: DataFrame) -> DataFrame:
    """Per listing, the job with the latest start; ties to active, then smaller position."""
    j = listed.withColumn("started_at", parse_job_time(F.col("starttime")))
    ok = j.where(F.col("name").isNotNull() & (F.col("name") != "")
                 & F.col("started_at").isNotNull())
    order = F.struct(F.unix_micros("started_at"), F.negative("list_rank"), F.negative("job_pos"))
    return ok.groupBy("listing_id").agg(
        F.max_by(F.struct("pipeline_id", "job_pos", "name", "started_at"), order).alias("r")
    ).select("listing_id", "r.pipeline_id", "r.job_pos", "r.name", "r.started_at")


def job_age(listed: DataFrame) -> DataFrame:
    """Minutes since each listing's latest job started, with its label."""
    listings = listed.groupBy("listing_id").agg(
        F.first("pipeline_id").alias("pipeline_id"), F.max("listed_at").alias("listed_at"))
    latest = latest_job(listed).select("listing_id", "name", "started_at")
    j = listings.join(latest, "listing_id", "left")
    minutes = (F.unix_micros("listed_at") - F.unix_micros("started_at")) / F.lit(60_000_000.0)
    has = F.col("started_at").isNotNull()
    return j.select(
        "listing_id", "pipeline_id", "listed_at",
        F.when(has, minutes).otherwise(F.lit(NO_JOB_AGE_MIN)).alias("age_min"),
        F.when(has, age_label(F.col("name"), minutes)).otherwise(F.lit("unknown")).alias("label"),
    )


def first_capacity_reading(capacity: DataFrame) -> DataFrame:
    """Per report, its first listed entry with positive total capacity."""
    cols = ["report_id", "pipeline_id", "ts", "bean_pos", "name", "total", "used"]
    return capacity.where(F.col("total") > 0).groupBy("report_id").agg(
        F.min_by(F.struct(*cols), F.col("bean_pos")).alias("r")
    ).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def storage_usage(first: DataFrame) -> DataFrame:
    """Used-to-total ratio and a ``U.UGB/T.TGB`` label per chosen entry."""
    return first.select("report_id", "pipeline_id", "ts",
                        F.try_divide(F.col("used"), F.col("total")).alias("ratio"),
                        storage_label(F.col("used"), F.col("total")).alias("label"))


def _power_blocks(start: str, end: str, levels: int) -> Column:
    """The span ``[start, end)`` of whole numbers as few aligned blocks of power-of-two length.

    A block is ``(level, number)`` and covers ``number * 2^level`` up to the next
    block's start.  At each level at most one block is needed at either end.
    """
    first = f"shiftright({start} + shiftleft(1L, level) - 1, level)"
    stop = f"shiftright({end}, level)"
    return F.expr(f"""filter(flatten(transform(sequence(0, {levels}), level -> array(
        if({first} < {stop} and {first} % 2 != 0, struct(level, {first} as number), null),
        if({first} < {stop} and {stop} % 2 != 0, struct(level, {stop} - 1 as number), null)))), b -> b is not null)""")


def lag_at(samples: DataFrame, times: DataFrame, time_col: str,
           metric: str = "consecutive_failures", lookback_s: int = 300) -> DataFrame:
    """Largest value over all series of ``metric`` at each time, from samples in the lookback.

    Each series contributes its latest sample in ``(t - lookback, t]``; of samples
    at one instant, the largest.  A sample is valid until its series' next one, or
    for the lookback.  Valid spans are cut into power-of-two blocks of
    microseconds that keep only their largest value, and a time looks up the one
    block of each level that it lies in, so times and samples never meet in pairs.
    """
    span = lookback_s * 1_000_000
    levels = span.bit_length() - 1
    s = samples.where((F.col("metric") == metric) & ~F.isnan("value")).groupBy(
        "series", F.unix_micros("ts").alias("_at")).agg(F.max("value").alias("value"))
    s = s.withColumn("_b", F.floor(F.col("_at") / F.lit(span)))
    # The next sample is in the same lookback-sized stretch of time, or the first of the next one, or too late to matter.
    following = s.groupBy("series", (F.col("_b") - 1).alias("_b")).agg(F.min("_at").alias("_first"))
    ahead = F.lead("_at").over(Window.partitionBy("series", "_b").orderBy("_at"))
    s = s.withColumn("_ahead", ahead).join(following, ["series", "_b"], "left").withColumn(
        "_end", F.least(F.coalesce("_ahead", "_first"), F.col("_at") + span))
    blocks = s.select("value", F.explode(_power_blocks("_at", "_end", levels)).alias("_block")).groupBy("_block").agg(
        F.max("value").alias("value"))
    t = times.select(time_col).distinct().withColumn("_at", F.unix_micros(time_col)).select(
        time_col, F.explode(F.expr(
            f"transform(sequence(0, {levels}), level -> struct(level, shiftright(_at, level) as number))")).alias("_block"))
    return t.join(blocks, "_block").groupBy(time_col).agg(F.max("value").alias("lag"))


def join_status_inputs(listed: DataFrame, capacity: DataFrame, samples: DataFrame,
                       metric: str = "consecutive_failures") -> DataFrame:
    """Lag, storage use and job age per listing at its listing time.

    A listing without a lag value or a storage report gives no row; one
    without a job does.
    """
    ages = job_age(listed)
    lag = lag_at(samples, ages, "listed_at", metric)
    usage = storage_usage(first_capacity_reading(capacity))
    with_store = asof_last(ages, usage, ["pipeline_id"], "listed_at", "ts",
                           ["ratio", "label"], tiebreak=[F.col("report_id")], name="store")
    j = with_store.join(lag, "listed_at", "inner").where(F.col("store").isNotNull())
    return j.select("listing_id", "pipeline_id", F.col("listed_at").alias("eval_ts"), "lag",
                    F.col("store.ratio").alias("ratio"),
                    F.col("store.label").alias("storage_label"),
                    "age_min", F.col("label").alias("job_label"))


def status_verdict(inputs: DataFrame) -> DataFrame:
    """``degraded`` when lag, storage ratio or job age exceeds its limit, else ``healthy``."""
    by_lag = F.coalesce(F.col("lag") > LAG_LIMIT, F.lit(False))
    by_storage = F.coalesce(F.col("ratio") > STORAGE_LIMIT, F.lit(False))
    by_job = F.coalesce(F.col("age_min") > JOB_AGE_LIMIT_MIN, F.lit(False))
    status = F.when(by_lag | by_storage | by_job, F.lit("degraded")).otherwise(F.lit("healthy"))
    return inputs.select(
        "listing_id", "pipeline_id", "eval_ts",
        F.col("lag").cast("long").alias("lag_reported"),
        "storage_label", "job_label", status.alias("status"),
        by_lag.alias("by_lag"), by_storage.alias("by_storage"), by_job.alias("by_job"))


def status_degraded_hours(verdicts: DataFrame) -> DataFrame:
    """Per pipeline and day: evaluations, degraded ones and the conditions behind them."""
    return verdicts.groupBy("pipeline_id", F.to_date("eval_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("evaluations"),
        F.count_if(F.col("status") == "degraded").alias("degraded"),
        F.count_if("by_lag").alias("by_lag"),
        F.count_if("by_storage").alias("by_storage"),
        F.count_if("by_job").alias("by_job"),
    )
