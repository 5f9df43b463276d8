"""The message log: publish records and read them, as a batch or a stream.

The log is a Kafka topic in production.  The same columns can live in a
folder of Parquet files (a file sink), which is what this module writes and
reads when no broker is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.schemas import LOG_RECORD


def append_records(records: DataFrame, target: str, topic: str = "air-quality",
                   extra: list[str] | None = None, kafka_options: dict | None = None) -> None:
    """Append keyless records (``key``, ``value``) to a topic or a log folder.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and friends) the
    records go to the broker; otherwise they are appended as Parquet with
    the log's columns plus any ``extra`` lineage columns.
    """
    if kafka_options:
        (records.select("key", "value").write.format("kafka").options(**kafka_options)
         .option("topic", topic).save())
        return
    cols = [F.col("key").cast("binary"), F.col("value").cast("binary"),
            F.lit(topic).alias("topic"), *[F.col(c) for c in (extra or [])]]
    records.select(*cols).write.mode("append").parquet(target)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A log folder as a batch DataFrame."""
    return spark.read.parquet(path)


def read_message_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1,
                        kafka_options: dict | None = None, topic: str | None = None,
                        starting_offsets: str = "earliest",
                        max_offsets_per_trigger: int | None = None,
                        fail_on_data_loss: bool = True) -> DataFrame:
    """Subscribe to the log as a stream of records, in bounded batches.

    From a broker: starts at ``starting_offsets`` (earliest by default, so the
    first run does not skip what is already in the topic), at most
    ``max_offsets_per_trigger`` offsets per batch (all that are there if not
    given).  Offsets that expired before they were read stop the stream; with
    ``fail_on_data_loss=False`` they are skipped and logged.
    From a folder of log files: the fixed record schema, at most
    ``max_files_per_trigger`` files per batch.
    """
    if kafka_options:
        limit = {} if max_offsets_per_trigger is None else {"maxOffsetsPerTrigger": str(max_offsets_per_trigger)}
        return (spark.readStream.format("kafka").options(**kafka_options, **limit)
                .option("subscribe", topic).option("startingOffsets", starting_offsets)
                .option("failOnDataLoss", str(fail_on_data_loss).lower()).load())
    return (spark.readStream.schema(LOG_RECORD)
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(source))
