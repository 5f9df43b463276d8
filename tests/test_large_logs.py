"""What keeps large logs fast: many small tasks, and no decoding of messages that can't matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerolake.operators import messages
from aerolake.plans import zones as plans


def _payload(*times: str, fetched: str = "2026-02-20T00:00:00Z") -> str:
    entries = ",".join(f'{{"parameter":"co","value":{i}.5,"unit":"ppm","lastUpdated":"{t}"}}' for i, t in enumerate(times))
    return f'{{"fetched_at":"{fetched}","result":{{"city":"A","location":"S","measurements":[{entries}]}}}}'


def _raw(spark, payloads: list[str]):
    rows = [(i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "kafka_offset bigint, payload string").select(
        F.lit("2026-02-20 00:00:00").cast("timestamp").alias("kafka_timestamp"), F.lit(0).alias("kafka_partition"),
        "kafka_offset", "payload")


def test_a_day_is_rebuilt_without_decoding_other_days(spark, tmp_path):
    payloads = [_payload("2026-02-15T10:00:00Z"), _payload("2026-02-16T01:00:00+02:00"), _payload("2026-02-14T23:30:00-01:00"),
                _payload("2026-02-1\\u0035T10:00:00Z"), _payload("bad", fetched="2026-02-15T00:00:00Z"), _payload("2026-02-18T10:00:00Z")]
    raw = _raw(spark, payloads)
    kept = raw.where(plans._may_concern(F.col("payload"), "2026-02-15", "2026-04-01"))
    assert {r[0] for r in kept.select("kafka_offset").collect()} == {0, 1, 2, 3, 4}
    on_day = messages.processed_measurements(raw, "2026-04-01").where("event_date = DATE '2026-02-15'")
    assert {r[0] for r in on_day.select("kafka_offset").collect()} == {0, 1, 2, 3, 4}


def test_equal_times_in_other_spellings_are_one_measurement(spark):
    same = _payload("2026-02-15T10:00:00Z", "2026-02-15T12:00:00+02:00").replace("1.5", "0.5")
    zero = _payload("bad", "bad").replace("0.5", "0.0").replace("1.5", "-0.0")
    rows = messages.processed_measurements(_raw(spark, [same, zero]), "2026-04-01").groupBy("kafka_offset").count().collect()
    assert dict(map(tuple, rows)) == {0: 1, 1: 2}
