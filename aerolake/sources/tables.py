"""Read the landed tables of one lake folder.

Every reader selects the columns it names, so the Parquet scan only reads
those (column pruning reaches ``ReadSchema``) and later filters push down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.sources.schemas import LANDED

TABLE_COLUMNS = {
    "records": ["key", "value", "topic", "partition", "offset", "timestamp"],
    "locations": ["poll_id", "fetched_at", "country_id", "loc_pos", "name", "locality",
                  "timezone", "country", "coordinates", "sensors"],
    "sensor_hours": ["poll_id", "sensor_id", "hour_pos", "value", "period"],
    "polls": ["run_id", "pipeline_id", "epoch", "finished_at", "duration_s", "fetch_ok",
              "fetch_errors"],
    "deliveries": ["run_id", "pipeline_id", "epoch", "record_pos", "failed_attempts",
                   "delivered"],
    "samples": ["metric", "series", "ts", "value"],
    "calls": ["call_id", "called_at", "tool", "duration_ms", "is_error"],
    "capacity": ["report_id", "pipeline_id", "ts", "bean_pos", "name", "total", "used"],
    "jobs": ["listing_id", "pipeline_id", "listed_at", "list", "job_pos", "name",
             "starttime"],
    "requests": ["request_id", "requested_at", "country_id", "city"],
    "statements": ["statement_id", "submitted_at", "sql_text"],
    "rules": ["alert", "kind", "metric", "range_s", "op", "threshold", "hold_s", "severity",
              "service"],
}


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """One landed table with its documented columns.

    Also pins the session settings the jobs' results depend on (UTC clock,
    dynamic partition overwrite), whatever session the caller brings.
    """
    from aerolake.session import apply_job_conf, read_in_small_parts
    apply_job_conf(spark)
    if name == "records":
        read_in_small_parts(spark)
    reader = spark.read.schema(LANDED[name]) if name in LANDED else spark.read
    df = reader.parquet(table_path(lake_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df
