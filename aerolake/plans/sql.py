"""The read-only SQL service over the zone tables."""

from __future__ import annotations

import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.text import has_text
from aerolake.operators import sqltools
from aerolake.session import apply_job_conf, work_dir
from aerolake.sources.tables import read_table

MAX_ROWS = 500
# Statement texts held by the driver at a time.
GROUP = 256
RUN = "text_id long, elapsed_ms double, error string, timed_out boolean"
TIME_LIMIT_S = 15.0


def read_only_sql_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Whether each submitted statement may run, and its kind."""
    apply_job_conf(spark)
    return sqltools.read_only_check(read_table(spark, lake_dir, "statements"))


def _run_one(spark: SparkSession, text_id: int, text: str, folder: str, max_rows: int,
             timeout_s: float) -> tuple[int, float, str | None, bool]:
    """Write one statement's capped rows to its own folder; gives elapsed milliseconds, any error and whether time ran out."""
    tag, done, late = f"statement-{uuid.uuid4().hex}", threading.Event(), threading.Event()

    def watch() -> None:
        # A statement may start further jobs after one was cancelled.
        left = timeout_s
        while not done.wait(left):
            late.set()
            spark.sparkContext.cancelJobsWithTag(tag)
            left = 0.5

    spark.sparkContext.addJobTag(tag)
    threading.Thread(target=watch, daemon=True).start()
    started, error = time.perf_counter(), None
    try:
        result = sqltools.cap_rows(spark.sql(text), max_rows)
        sqltools.rows_as_json(result).select(
            F.monotonically_increasing_id().alias("row_seq"), "json").write.parquet(f"{folder}/text_id={text_id}")
    except Exception as exc:  # a bad statement is reported with its whole error, the others still run
        error = str(exc)
    finally:
        done.set()
        spark.sparkContext.removeJobTag(tag)
    return text_id, (time.perf_counter() - started) * 1000.0, error, error is not None and late.is_set()


def run_statements(spark: SparkSession, statements: DataFrame, results_path: str,
                   max_rows: int = MAX_ROWS, parallelism: int = 8, timeout_s: float = 600.0,
                   read_only: bool = True) -> DataFrame:
    """Run each distinct accepted statement once and keep at most ``max_rows`` rows.

    Every statement is its own Spark job, cancelled after ``timeout_s``
    seconds, and writes to a folder of its own.  Statement texts reach the
    driver ``GROUP`` at a time, results never do.  ``read_only=False`` turns the
    check off and runs all texts.  Returns one row per statement run, with its
    kind, elapsed milliseconds, error, whether it was cancelled, and result rows as JSON text.
    """
    checked = statements.select(
        "statement_id", F.xxhash64("sql_text").alias("text_id"), "sql_text",
        sqltools.statement_kind(F.col("sql_text")).alias("kind"))
    checked = checked.where(F.col("kind") != "rejected" if read_only else has_text(F.col("sql_text")))
    rows, runs = f"{results_path}/rows", f"{results_path}/runs"
    # An empty folder each, so that both can be read when no statement gives a row.
    spark.createDataFrame([], "row_seq long, json string").write.parquet(f"{rows}/text_id=0")
    spark.createDataFrame([], RUN).write.parquet(runs)
    texts = checked.select("text_id", "sql_text").dropDuplicates(["text_id"]).toLocalIterator()
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        while group := list(islice(texts, GROUP)):
            done = list(pool.map(
                lambda x: _run_one(spark, x.text_id, x.sql_text, rows, max_rows, timeout_s), group))
            spark.createDataFrame(done, RUN).coalesce(1).write.mode("append").parquet(runs)
    per_text = spark.read.schema("row_seq long, json string, text_id long").parquet(rows).groupBy("text_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.transform(F.array_sort(F.collect_list(F.struct("row_seq", "json"))),
                    lambda x: x.getField("json")).alias("rows"))
    return (checked.join(spark.read.schema(RUN).parquet(runs), "text_id").join(per_text, "text_id", "left")
            .select("statement_id", "kind", "elapsed_ms", "error", "timed_out",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"), "rows"))


def query_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Build the zone tables, then run every accepted statement against them."""
    from aerolake.plans.zones import build_zones
    apply_job_conf(spark)
    build_zones(spark, lake_dir)
    statements = read_table(spark, lake_dir, "statements")
    return run_statements(spark, statements, work_dir(spark, "sql-results")).drop("timed_out")


def outcomes(statements: DataFrame, runs: DataFrame) -> DataFrame:
    """What became of each statement: ``ok``, ``failed``, ``timed_out``, or ``rejected`` if it wasn't run."""
    status = (F.when(F.col("timed_out").isNull(), "rejected").when(F.col("timed_out"), "timed_out")
              .when(F.col("error").isNotNull(), "failed").otherwise("ok"))
    answered = (status == "ok") & (F.col("kind") == "query")
    return statements.select("statement_id").join(runs, "statement_id", "left").select(
        "statement_id", status.alias("status"), F.when(answered, F.col("row_count")).alias("returned_rows"), "elapsed_ms", "error")


def statement_outcomes(spark: SparkSession, lake_dir: str, read_only: bool = True, time_limit_s: float = TIME_LIMIT_S,
                       max_rows: int = MAX_ROWS) -> DataFrame:
    """Run all submitted statements within a time limit and log what became of each."""
    from aerolake.plans.zones import build_zones
    apply_job_conf(spark)
    build_zones(spark, lake_dir)
    statements = read_table(spark, lake_dir, "statements")
    runs = run_statements(spark, statements, work_dir(spark, "sql-outcomes"), max_rows, timeout_s=time_limit_s, read_only=read_only)
    return outcomes(statements, runs)


def sql_answer_rows_json(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Accepted statements' result rows as JSON, one row per result row, capped at 500."""
    from aerolake.plans.zones import build_zones
    apply_job_conf(spark)
    build_zones(spark, lake_dir)
    statements = read_table(spark, lake_dir, "statements")
    out = run_statements(spark, statements, work_dir(spark, "sql-answers"))
    return out.select("statement_id", "kind", F.posexplode_outer("rows").alias("row_pos", "json"))
