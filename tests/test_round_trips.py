"""Jobs without a DuckDB statement, checked by exact round trips and independent routes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from aerolake.operators import daily
from aerolake.plans import measurements, sql, stations, zones
from aerolake.sources.schemas import MESSAGE


def test_published_records_parse_back_to_envelopes(spark, lake_tiny):
    published = stations.publish_messages(spark, lake_tiny, source="svc", country="TH")
    env = stations.wrap_envelopes(spark, lake_tiny, source="svc", country="TH")
    assert published.where("key IS NOT NULL").count() == 0
    parsed = published.select("poll_id", "loc_pos",
                              F.from_json(F.col("value").cast("string"), MESSAGE).alias("d"))
    back = parsed.select(
        "poll_id", "loc_pos", "d.source", "d.country", "d.fetched_at",
        F.col("d.result.location").alias("result_location"),
        F.col("d.result.city").alias("result_city"),
        F.col("d.result.country").alias("result_country"),
        F.col("d.result.coordinates.latitude").alias("result_latitude"),
        F.col("d.result.coordinates.longitude").alias("result_longitude"),
        F.col("d.result.measurements").alias("result_measurements"))
    assert back.count() == env.count() > 0
    assert back.exceptAll(env).count() == 0


def test_station_totals_equal_direct_aggregation(spark, lake_tiny):
    got = stations.station_responses_to_daily_totals(spark, lake_tiny)
    snaps = stations.ingest_station_snapshots(spark, lake_tiny)
    m = snaps.select("city", "fetched_at", F.explode("measurements").alias("m"))
    t = F.when(F.col("m.lastUpdated").rlike(r"^\d{4}-\d{2}-\d{2}"),
               F.try_to_timestamp(F.col("m.lastUpdated")))
    direct = m.select(F.to_date(F.coalesce(t, F.col("fetched_at"))).alias("event_date"), "city",
                      F.col("m.parameter").alias("parameter"), F.col("m.unit").alias("unit"),
                      F.col("m.value").alias("value"),
                      t.alias("measurement_time")).where("value IS NOT NULL")
    want = daily.daily_city_summary(direct)

    def rows(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                       for r in df.collect()), key=repr)
    assert rows(got) == rows(want)
    assert {r.parameter for r in got.select("parameter").distinct().collect()} <= {
        "pm25", "pm10", "co"}


def test_exported_json_parses_back(spark, lake_tiny):
    exported = measurements.export_rows_json(spark, lake_tiny).collect()
    totals = {(str(r.event_date), r.city, r.parameter, r.unit): r
              for r in measurements.curated_daily_totals(spark, lake_tiny).collect()}
    assert len(exported) == len(totals)
    for row in exported:
        obj = json.loads(row.json)
        assert set(obj) == {"event_date", "city", "parameter", "unit", "avg_value", "max_value",
                            "min_value", "sample_count", "last_measurement_time"}
        src = totals[(str(row.event_date), row.city, row.parameter, row.unit)]
        assert obj["event_date"] == str(src.event_date)
        assert obj["sample_count"] == src.sample_count
        assert abs(obj["avg_value"] - src.avg_value) < 1e-9
        if src.last_measurement_time is None:
            assert obj["last_measurement_time"] is None


def test_registered_table_merges_to_totals(spark, lake_tiny):
    merged = zones.register_curated_table(spark, lake_tiny, database="zones_check",
                                          table="daily_city")
    totals = measurements.curated_daily_totals(spark, lake_tiny)
    assert merged.count() == totals.count()
    diff = merged.select("event_date", "city", "parameter", "unit", "sample_count").exceptAll(
        totals.select("event_date", "city", "parameter", "unit", "sample_count"))
    assert diff.count() == 0
    again = zones.register_curated_table(spark, lake_tiny, database="zones_check",
                                         table="daily_city")
    assert again.count() == totals.count()


def test_reprocess_is_repeatable_and_day_only(spark, lake_tiny):
    day = "2026-02-15"
    def rows(df):
        return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                       for r in df.collect()), key=repr)
    first = zones.reprocess_date(spark, lake_tiny, day=day)
    again = zones.reprocess_date(spark, lake_tiny, day=day)
    totals = measurements.curated_daily_totals(spark, lake_tiny).where(
        F.col("event_date") == F.lit(day).cast("date"))
    assert rows(first) == rows(totals) == rows(again)
    assert {str(r.event_date) for r in first.collect()} <= {day}


def test_raw_zone_keeps_every_record(spark, lake_tiny):
    raw = zones.raw_zone_capture(spark, lake_tiny)
    records = spark.read.parquet(f"{lake_tiny}/records.parquet")
    assert raw.count() == records.count()
    assert raw.select("kafka_partition", "kafka_offset").distinct().count() == records.count()


def test_query_tables_runs_only_accepted_statements(spark, lake_tiny):
    out = sql.query_tables(spark, lake_tiny)
    checked = sql.read_only_sql_check(spark, lake_tiny)
    accepted = checked.where("accepted").count()
    assert out.count() == accepted
    assert out.where("row_count > 500").count() == 0
    answered = out.where("error IS NULL AND kind = 'query'").count()
    assert answered > 0
