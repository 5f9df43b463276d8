"""Each station's newest value per pollutant, kept current as messages arrive.

The stored table has a row per station and pollutant, however long the log is.
Every batch writes the next table from the last one and its own rows, then adds
one line to a log; readers take the last table in that log.  The newer of two
readings wins wherever they arrive, so neither the cut into batches nor their order
matters, and a batch that is done again gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import messages

KEYS = ["city", "location", "parameter"]
# What decides between readings of one key, most important first; the unit only goes along.
ORDER = ["measurement_time", "kafka_timestamp", "kafka_partition", "kafka_offset", "value", "unit"]
LATEST = """city STRING, location STRING, parameter STRING, measurement_time TIMESTAMP, kafka_timestamp TIMESTAMP,
    kafka_partition INT, kafka_offset BIGINT, value DOUBLE, unit STRING"""


def newest(readings: DataFrame) -> DataFrame:
    """The newest reading of every station and pollutant; readings without a time don't count."""
    return readings.where(F.col("measurement_time").isNotNull()).groupBy(*KEYS).agg(
        F.max(F.struct(*ORDER)).alias("r")).select(*KEYS, "r.*")


def read_latest(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """The stored table as of the last finished batch, or of the last one before a given batch."""
    try:
        done = spark.read.schema("batch_id BIGINT").parquet(f"{store}/log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LATEST)
    last = (done if before is None else done.where(F.col("batch_id") < before)).agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], LATEST)
    return spark.read.schema(LATEST).parquet(f"{store}/tables/{last}")


def update_latest(batch: DataFrame, batch_id: int, store: str) -> None:
    """Bring the stored table up to date with one batch of log records."""
    spark = batch.sparkSession
    # The processing time isn't kept; any will do.
    new = newest(messages.processed_measurements(messages.records_as_raw(batch), "1970-01-01"))
    known = read_latest(spark, store, before=batch_id)
    newest(known.unionByName(new)).write.mode("overwrite").parquet(f"{store}/tables/{batch_id}")
    spark.createDataFrame([(batch_id,)], "batch_id BIGINT").coalesce(1).write.mode("append").parquet(f"{store}/log")


def keep_latest(stream: DataFrame, checkpoint: str, store: str) -> None:
    """Work through the log records that arrived since the checkpoint, then stop."""
    query = (stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(lambda batch, batch_id: update_latest(batch, batch_id, store)).start())
    query.awaitTermination()
