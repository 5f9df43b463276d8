"""Rules of the lookup, SQL and reprocessing services on small inputs made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from aerolake.functions.ids import ingest_sensor_id
from aerolake.functions.text import double_text
from aerolake.functions.times import parse_iso_utc, parse_job_time
from aerolake.operators.lookup import latest_by_city, rank_city_candidates
from aerolake.operators.sqltools import statement_kind
from aerolake.plans import stations
from aerolake.plans.sql import outcomes, run_statements
from aerolake.plans.zones import reprocess_from_raw


def test_lookups_stay_in_the_country(spark):
    places = spark.sql("""SELECT 1L poll_id, TIMESTAMP '2026-01-05' fetched_at, country_id, loc_pos, name,
        CAST(NULL AS STRING) locality, CAST(NULL AS STRING) timezone
        FROM VALUES (7, 0, 'Harbor'), (8, 1, 'Harbor'), (8, 2, 'Hill'), (7, 3, 'Mill') t(country_id, loc_pos, name)""")
    asks = spark.sql("""SELECT *, TIMESTAMP '2026-01-06' requested_at
        FROM VALUES (1L, 8, 'harbor'), (2L, 7, 'hill') t(request_id, country_id, city)""")
    wide = places.select("poll_id", "loc_pos", F.lit(1.0).alias("pm25"), F.lit(1.0).alias("pm10"),
                         F.lit(1.0).alias("co"), F.lit("2026").alias("updated_at"))
    ranked = {(r.request_id, r["rank"], r.loc_pos, r.matched) for r in rank_city_candidates(asks, places).collect()}
    assert ranked == {(1, 1, 1, True), (1, 2, 2, False), (2, 1, 0, False), (2, 2, 3, False)}
    answers = {(r.request_id, r.loc_pos, r.matched) for r in latest_by_city(asks, places, wide).collect()}
    assert answers == {(1, 1, True), (2, 0, False)}


KINDS = [
    ("FROM t INSERT OVERWRITE TABLE x SELECT *", "rejected"),
    ("-- it's a note\nSELECT 'a'", "query"),
    ("SELECT 1 -- don't\n; DROP TABLE x -- can't", "rejected"),
    ("WITH a AS (SELECT 1 AS update) SELECT * FROM a", "query"),
    ("WITH a(x) AS (SELECT (1)), b AS (SELECT 2) INSERT INTO t SELECT * FROM a", "rejected"),
    ("WITH a AS (SELECT 1) DELETE FROM t", "rejected"),
    ("WITH a AS (SELECT 1) (SELECT * FROM a)", "query"),
    ("(SELECT ';' ) UNION ALL (SELECT \"--\");", "query"),
    ("WITH a AS (" + "(" * 60 + "SELECT 1" + ")" * 60 + ") SELECT * FROM a", "query"),
    ("/* a /* don't */ b */ SELECT '/* x'", "query"), ("SELECT " + "(1)+" * 20_000 + "1", "query"),
    ("/* x */ show tables", "show"), ("DESC t", "describe"), ("EXPLAIN SELECT 1", "explain"),
    ("SELECT '" + "a" * 50_000 + "'", "query"), ("DROP TABLE x", "rejected"), ("  ", "rejected"), (None, "rejected"),
]


def test_statement_kinds(spark):
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(KINDS)], "i int, t string")
    found = {r.i: r.k for r in rows.select("i", statement_kind(F.col("t")).alias("k")).collect()}
    assert [found[i] for i in range(len(KINDS))] == [k for _, k in KINDS]


def test_parallel_statements_keep_every_row(spark, tmp_path):
    texts = [(i, f"SELECT id, {i} AS n FROM range({i})") for i in range(40)] + [(40, "SELECT * FROM not_there")]
    rows = run_statements(spark, spark.createDataFrame(texts, "statement_id long, sql_text string"), str(tmp_path / "r"))
    found = {r.statement_id: r for r in rows.collect()}
    for i in range(40):
        assert found[i].error is None and found[i].row_count == i
        assert [json.loads(x) for x in found[i].rows or []] == [{"id": k, "n": i} for k in range(i)]
    assert "not_there" in found[40].error and found[40].row_count == 0


def test_reprocessing_replaces_a_day_that_became_empty(spark, tmp_path):
    def raw(days):
        text = [json.dumps({"result": {"city": "A", "measurements": [
            {"parameter": "co", "value": 1.0, "lastUpdated": f"{d}T01:00:00Z"}]}}) for d in days]
        path = str(tmp_path / f"raw{len(days)}")
        spark.createDataFrame([(0, i, t) for i, t in enumerate(text)], "kafka_partition int, kafka_offset long, payload string"
                              ).withColumn("kafka_timestamp", F.lit("2026-01-09").cast("timestamp")).write.parquet(path)
        return path

    both, one = raw(["2026-01-05", "2026-01-06"]), raw(["2026-01-06"])
    run = lambda path, day: reprocess_from_raw(spark, path, str(tmp_path / "p"), str(tmp_path / "t"), day).count()
    assert [run(both, "2026-01-05"), run(both, "2026-01-06"), run(both, "2026-01-07")] == [1, 1, 0]
    assert run(one, "2026-01-05") == 0
    kept = spark.read.parquet(str(tmp_path / "t"))
    assert [str(r.event_date) for r in kept.collect()] == ["2026-01-06"]


def test_ingestion_publishes_and_updates_gauges(spark, lake_tiny, tmp_path):
    out = str(tmp_path / "out")
    found = stations.ingest_station_snapshots(spark, lake_tiny, out_dir=out)
    log = spark.read.parquet(f"{out}/log")
    assert log.count() == found.count() > 0 and log.where("key IS NOT NULL").count() == 0
    assert spark.read.parquet(f"{out}/gauges").count() == found.select("poll_id").distinct().count()


@pytest.mark.parametrize("function, text, expected", [
    (lambda c: double_text(c.cast("double")), "1e30", "1" + "0" * 30 + ".0"),
    (lambda c: double_text(c.cast("double")), "-1.25e-40", "-0." + "0" * 39 + "125"),
    (lambda c: double_text(c.cast("double")), "123456789.5", "123456789.5"),
    (lambda c: double_text(c.cast("double")), "0.012", "0.012"),
    (ingest_sensor_id, "9007199254740993", 9007199254740993),
    (ingest_sensor_id, "123.0", 123), (ingest_sensor_id, '"123"', None), (ingest_sensor_id, "1" * 40, None),
    (parse_job_time, "1e30", None), (parse_job_time, '"' + "9" * 29 + '"', None),
    (parse_iso_utc, "2026-01-05\n", None),
])
def test_odd_values(spark, function, text, expected):
    assert spark.createDataFrame([(text,)], "c string").select(function(F.col("c"))).first()[0] == expected


def test_statement_outcomes(spark, tmp_path):
    slow = "SELECT count(*) FROM range(3000000) a JOIN range(3000000) b ON a.id % 7 = b.id % 7 AND a.id + b.id < 0"
    texts = ["SELECT * FROM range(9)", "SELECT * FROM not_there", slow, "SHOW TABLES", "DROP TABLE not_there", " ", None]
    want = ["ok", "failed", "timed_out", "ok", "rejected", "rejected", "rejected"]
    statements = spark.createDataFrame(list(enumerate(texts)), "statement_id long, sql_text string")
    for read_only in (True, False):
        runs = run_statements(spark, statements, str(tmp_path / str(read_only)), 5, timeout_s=8, read_only=read_only)
        rows = {r.statement_id: r for r in outcomes(statements, runs).collect()}
        # With the check off, the DROP is tried and fails.
        assert [rows[i].status for i in range(7)] == (want if read_only else [*want[:4], "failed", *want[5:]])
        assert [rows[i].returned_rows for i in range(7)] == [5, *[None] * 6]
        assert "not_there" in rows[1].error and rows[2].error and rows[0].error is None
