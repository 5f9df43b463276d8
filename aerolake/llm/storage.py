"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Later steps then start from files, so a lost executor never sends them
    back to the beginning, and every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
