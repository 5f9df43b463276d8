"""Shared inputs of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.operators.messages import PROCESSED_COLUMNS, processed_with_pos, records_as_raw
from aerolake.session import apply_job_conf
from aerolake.sources.tables import read_table

# Processing time stamped on zone rows by the batch jobs: a fixed instant
# after the landed data, so reruns give identical rows.
DEFAULT_AS_OF = "2026-04-01 00:00:00"


def raw_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The message log with raw-zone column names."""
    apply_job_conf(spark)
    return records_as_raw(read_table(spark, lake_dir, "records"))


def processed_rows(spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_AS_OF,
                   with_pos: bool = False) -> DataFrame:
    df = processed_with_pos(raw_log(spark, lake_dir), as_of)
    return df if with_pos else df.select(*PROCESSED_COLUMNS)
