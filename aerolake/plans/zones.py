"""Jobs that write the zones and read them back, or reprocess a day."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import daily, messages
from aerolake.plans.common import DEFAULT_AS_OF, raw_log
from aerolake.session import apply_job_conf, work_dir
from aerolake.sources import zones
from aerolake.sources.tables import read_table

DEFAULT_DATABASE = "zones"
DEFAULT_TABLE = "daily_city"
# Business date rebuilt by the reprocessing job when none is given.
DEFAULT_REPROCESS_DATE = "2026-02-15"


def raw_zone_capture(spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_AS_OF,
                     raw_path: str | None = None) -> DataFrame:
    """Land every record in the raw zone and read it back."""
    apply_job_conf(spark)
    path = raw_path or work_dir(spark, "raw")
    raw = messages.capture_raw(read_table(spark, lake_dir, "records"), as_of)
    zones.write_raw_zone(raw, path, batch_id=0)
    return zones.read_zone(spark, path).select(*zones.RAW_COLUMNS)


def processed_measurements(spark: SparkSession, lake_dir: str, as_of: str = DEFAULT_AS_OF,
                           processed_path: str | None = None) -> DataFrame:
    """Write the processed zone for the whole log and read it back."""
    path = processed_path or work_dir(spark, "processed")
    processed = messages.processed_measurements(raw_log(spark, lake_dir), as_of).drop("event_id")
    zones.write_processed_zone(processed, path, batch_id=0)
    return zones.read_zone(spark, path).select(*messages.PROCESSED_COLUMNS)


def quarantine_rejected_records(spark: SparkSession, lake_dir: str,
                                path: str | None = None) -> DataFrame:
    """Write records that yield no measurement to their own table and read it back."""
    target = path or work_dir(spark, "rejects")
    rejects = messages.rejected_records(raw_log(spark, lake_dir))
    rejects.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def build_zones(spark: SparkSession, lake_dir: str, root: str | None = None,
                as_of: str = DEFAULT_AS_OF, database: str = DEFAULT_DATABASE,
                table: str = DEFAULT_TABLE) -> dict:
    """Write raw, processed and curated zones from the whole log as one batch.

    Returns the zone paths.  The processed rows are written once and the
    curated summary is computed from the written zone, not recomputed from
    the log.
    """
    apply_job_conf(spark)
    root = root or work_dir(spark, "zones")
    paths = {"raw": f"{root}/raw", "processed": f"{root}/processed",
             "curated": f"{root}/curated"}
    records = read_table(spark, lake_dir, "records")
    raw = messages.capture_raw(records, as_of)
    zones.write_raw_zone(raw, paths["raw"], 0)
    processed = messages.processed_measurements(messages.records_as_raw(records), as_of).drop("event_id")
    zones.write_processed_zone(processed, paths["processed"], 0)
    written = zones.read_zone(spark, paths["processed"]).where(F.col("batch_id") == 0)
    curated = daily.stamp_snapshot(daily.daily_city_summary(written), as_of)
    zones.write_curated_zone(curated, paths["curated"], 0)
    zones.register_curated_table(spark, database, table, paths["curated"])
    return paths


def register_curated_table(spark: SparkSession, lake_dir: str,
                           database: str = DEFAULT_DATABASE,
                           table: str = DEFAULT_TABLE) -> DataFrame:
    """Build the zones, register the curated table and merge what it shows."""
    build_zones(spark, lake_dir, database=database, table=table)
    return daily.merge_curated_snapshots(spark.table(f"`{database}`.`{table}`"))


def reprocess_date(spark: SparkSession, lake_dir: str, day: str = DEFAULT_REPROCESS_DATE,
                   as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Rebuild one business date from the raw zone, replacing only that date.

    The raw zone is read as a batch; measurements whose event day is ``day``
    (wherever in the log they arrived) replace that day's partition of the
    reprocessed measurements and of the daily totals, both partitioned by
    ``event_date``.  Running it again gives the same rows.
    """
    apply_job_conf(spark)
    root = root or work_dir(spark, "reprocess")
    raw_path = f"{root}/raw"
    zones.write_raw_zone(messages.capture_raw(read_table(spark, lake_dir, "records"), as_of),
                         raw_path, 0)
    return reprocess_from_raw(spark, raw_path, f"{root}/processed_by_day",
                              f"{root}/daily_totals", day, as_of)


def reprocess_from_raw(spark: SparkSession, raw_path: str, processed_path: str,
                       totals_path: str, day: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recompute one event day from a raw zone and overwrite only that day."""
    apply_job_conf(spark)
    raw = zones.read_zone(spark, raw_path).select(
        "kafka_timestamp", "kafka_partition", "kafka_offset", "payload")
    d = F.lit(day).cast("date")
    processed = messages.processed_measurements(raw.where(_may_concern(F.col("payload"), day, as_of)), as_of).where(F.col("event_date") == d)
    rebuilt = _replace_day(processed, processed_path, day)
    totals = _replace_day(daily.daily_city_summary(rebuilt), totals_path, day)
    return totals.select("event_date", "city", "parameter", "unit", *daily.CURATED_MEASURES)


def _may_concern(payload: Column, day: str, as_of: str) -> Column:
    """False only for messages that can't hold a measurement of ``day``, told without decoding them.

    Offsets from UTC are below a day, so a time of that day names it or a day beside it.  Texts
    with escapes may spell a date in another way, and without any time the processing time counts.
    """
    middle = date.fromisoformat(day)
    near = [(middle + timedelta(days=n)).isoformat() for n in (-1, 0, 1)]
    named = reduce(or_, [payload.contains(text) for text in [*near, "\\"]])
    return named | (F.to_date(messages.as_of_literal(as_of)) == F.lit(day).cast("date"))


def _replace_day(rows: DataFrame, path: str, day: str) -> DataFrame:
    """Overwrite one day's folder of a table partitioned by ``event_date`` and read it back.

    Writing to the day's own folder replaces it even when there are no rows.
    """
    folder = f"{path}/event_date={day}"
    rows = rows.drop("event_date")
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder).withColumn("event_date", F.lit(day).cast("date"))


# ---------------------------------------------------------------------------
# Expected rows as DuckDB SQL (over the landed tables registered as views under
# their own names), compared with the jobs above in the test suite.
# ---------------------------------------------------------------------------

RAW_ZONE_CAPTURE_SQL = """
SELECT "timestamp" AT TIME ZONE 'UTC' AS kafka_timestamp, "partition" AS kafka_partition,
       "offset" AS kafka_offset, CASE WHEN key IS NOT NULL THEN decode(key) END AS kafka_key,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS payload,
       TIMESTAMP '2026-04-01 00:00:00' AS ingested_at
FROM records"""


def _totals_for_day_sql() -> str:
    from aerolake.plans.measurements import CURATED_DAILY_TOTALS_SQL
    return (f"SELECT * FROM ({CURATED_DAILY_TOTALS_SQL}) t "
            f"WHERE event_date = DATE '{DEFAULT_REPROCESS_DATE}'")


REPROCESS_DATE_SQL = _totals_for_day_sql()
