"""Hand-built inputs for the semantic edge cases of each job family.

Every table here is made up for the test: stations, messages, runs and
samples are invented to exercise one rule each (repeated entries, bad JSON,
empty times, sensor choice, streaks, counter resets, alert holds, SQL checks).
"""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from aerolake.operators import daily, lookup, messages, runs, series, sqltools, stations, status

T = "2026-03-14T01:00:00Z"
UTC = dt.timezone.utc


def _records(spark, payloads):
    rows = [Row(key=None, value=None if p is None else p.encode("utf-8"), topic="t",
                partition=0, offset=i, timestamp=dt.datetime(2026, 3, 14, 2, 0, tzinfo=UTC))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp")


def _msg(location, measurements, city="Bangkok"):
    return json.dumps({"source": "s", "country": "TH", "fetched_at": "2026-03-14T01:05:00Z",
                       "result": {"location": location, "city": city, "country": "TH",
                                  "coordinates": {"latitude": 13.7, "longitude": 100.5},
                                  "measurements": measurements}})


def _m(parameter, value, when=T, unit="ug/m3"):
    return {"parameter": parameter, "value": value, "unit": unit, "lastUpdated": when}


def _transform_log(spark):
    payloads = [
        _msg("A", [_m("pm25", 10.0), _m("pm25", 10.0), _m("pm10", 40.0)]),
        _msg("A", [_m("pm25", 10.0)]),
        _msg("B", [_m("pm25", 40.0, when=""), _m("co", None)]),
        _msg("B", []),
        "{bad",
        None,
        _msg("B", [_m("pm25", 7.0, when="2026-03-14T01:00:00+07:00")]),
        # a quoted number is not a value; the other entry survives
        _msg("C", [_m("pm25", "12.5"), _m("pm10", 1.0)]),
    ]
    return messages.records_as_raw(_records(spark, payloads))


def test_transform_rows_ids_and_dedup(spark):
    raw = _transform_log(spark)
    processed = messages.processed_measurements(raw, "2026-03-14 03:00:00")
    rows = processed.collect()
    assert len([r for r in rows if r.location in ("A", "B")]) == 5
    first = [r for r in rows if r.kafka_offset == 0 and r.parameter == "pm25"]
    assert len(first) == 1
    assert first[0].event_id == (
        "e02097afd6e302af867699fe16537d5159540d6b7eb3a555ce2afc9b374da104")
    c_rows = [r for r in rows if r.location == "C"]
    assert [(r.parameter, r.value) for r in c_rows] == [("pm10", 1.0)]
    # the '' time falls back to the fetch day; the +07:00 time is the day before
    days = sorted({(r.location, r.parameter, str(r.event_date)) for r in rows})
    assert ("B", "pm25", "2026-03-13") in days and ("B", "pm25", "2026-03-14") in days


def test_fields_of_another_type_are_null_alone(spark):
    # Deliberately wrong types, made up for the test.
    good = _m("pm25", 10.0)
    wrong = json.loads(_msg({"name": "A"}, [good, 7, "x", None, _m(5, "1.5", unit=3)], city=5))
    wrong["source"], wrong["result"]["coordinates"]["latitude"] = ["s"], "13.7"
    payloads = [json.dumps(wrong), _msg("B", [_m("pm25", 1.0), [good]]), _msg("B }], [{", [good]),
                json.dumps({"country": "TH", "result": {"city": "C", "measurements": {"0": good}}}), _msg("D", []) + ",7]x"]
    raw = messages.records_as_raw(_records(spark, payloads))
    parsed = [tuple(r) for r in messages.parse_messages(raw).select(
        "offset", "source", "source_country", "location", "city", "n_measurements").orderBy("offset").collect()]
    assert parsed == [(0, None, "TH", None, None, 5), (1, "s", "TH", "B", "Bangkok", 2),
                      (2, "s", "TH", "B }], [{", "Bangkok", 1), (3, None, "TH", None, "C", 0)]
    entries = [tuple(r) for r in messages.flatten_measurements(raw).where("offset < 2").select(
        "offset", "pos", "latitude", "longitude", "parameter", "value", "unit").orderBy("offset", "pos").collect()]
    none = (None, None, None)
    assert entries == [(0, 0, None, 100.5, "pm25", 10.0, "ug/m3"), *[(0, i, None, 100.5, *none) for i in (1, 2, 3, 4)],
                       (1, 0, 13.7, 100.5, "pm25", 1.0, "ug/m3"), (1, 1, 13.7, 100.5, *none)]


def test_curated_split_merges_to_whole(spark):
    raw = _transform_log(spark).where("kafka_offset <= 6")
    whole = daily.daily_city_summary(messages.processed_measurements(raw, "2026-03-14"))
    got = {(str(r.event_date), r.parameter): (r.avg_value, r.sample_count)
           for r in whole.collect()}
    assert got[("2026-03-14", "pm25")] == (20.0, 3)
    assert got[("2026-03-13", "pm25")] == (7.0, 1)
    assert got[("2026-03-14", "pm10")] == (40.0, 1)
    parts = []
    for lo, hi in ((0, 1), (2, 6)):
        part = raw.where(f"kafka_offset between {lo} and {hi}")
        parts.append(daily.daily_city_summary(messages.processed_measurements(part, "2026-03-14")))
    merged = daily.merge_curated_snapshots(parts[0].unionByName(parts[1]))
    m = {(str(r.event_date), r.parameter): (r.avg_value, r.sample_count) for r in merged.collect()}
    assert m == got


def test_rejected_records_reasons(spark):
    raw = _transform_log(spark)
    reasons = {r.offset: r.reason for r in messages.rejected_records(raw).collect()}
    assert reasons == {3: "no_measurements", 4: "not_object", 5: "not_object"}


def test_only_whole_json_objects_are_messages(spark):
    good = _msg("A", [_m("pm25", 10.0), _m("pm10", "NaN")])
    # Deliberately damaged messages, made up for the test.
    bad = [good + " xyz", good + "}", good + good, good + "," + good, _msg("A", [_m("pm25", float("nan"))]), "[" + good + "]"]
    raw = messages.capture_raw(_records(spark, [good, f" {good}\n", *bad]), T)
    assert sorted(r.offset for r in messages.parse_messages(raw).collect()) == [0, 1]
    found = messages.processed_measurements(raw).collect()
    assert sorted((r.kafka_offset, r.parameter, r.value) for r in found) == [(0, "pm25", 10.0), (1, "pm25", 10.0)]
    rejected = messages.rejected_records(raw).collect()
    assert sorted((r.offset, r.reason) for r in rejected) == [(i, "not_object") for i in range(2, 8)]


def _stations(spark):
    sensors_north = [{"id": "1", "parameter": {"name": "pm25", "units": "ug"}},
                     {"id": "2", "parameter": {"name": " PM25 ", "units": "ug"}},
                     {"id": "3", "parameter": {"name": "pm25", "units": "ug"}},
                     {"id": "4", "parameter": {"name": "o3", "units": "ppm"}}]
    sensors_coast = [{"id": "5", "parameter": {"name": "pm10", "units": "ug"}},
                     {"id": "6", "parameter": {"name": "pm10", "units": "ug"}},
                     {"id": "7", "parameter": {"name": "co", "units": "ppm"}}]
    schema = ("poll_id bigint, fetched_at timestamp, country_id int, loc_pos int, name string, "
              "locality string, timezone string, country struct<code:string>, "
              "coordinates struct<latitude:double,longitude:double>, "
              "sensors array<struct<id:string,parameter:struct<name:string,units:string>>>")
    fetched = dt.datetime(2026, 3, 14, 1, 0, 30, 500000, tzinfo=UTC)
    locs = spark.createDataFrame([
        (1, fetched, 7, 0, "North", "Chiang Mai", "Asia/Bangkok", {"code": "TH"}, None,
         sensors_north),
        (1, fetched, 7, 1, "Coast", "  ", "UTC", {"code": ""}, {"latitude": 1.0,
                                                                 "longitude": 2.0},
         sensors_coast),
    ], schema)
    hour = "2026-03-14T01:00:00Z"
    hours = spark.createDataFrame([
        (1, 2, 0, 11.0, {"datetimeTo": {"utc": hour}}),
        (1, 3, 0, 12.0, {"datetimeTo": {"utc": hour}}),
        (1, 4, 0, 5.0, {"datetimeTo": {"utc": hour}}),
        (1, 5, 0, 30.0, {"datetimeTo": {"utc": hour}}),
        (1, 7, 0, 0.4, {"datetimeTo": {"utc": hour}}),
        (1, 7, 1, 0.9, {"datetimeTo": {"utc": "2026-03-13T01:00:00Z"}}),
        (1, 1, 0, None, {"datetimeTo": {"utc": hour}}),
    ], "poll_id bigint, sensor_id bigint, hour_pos int, value double, "
       "period struct<datetimeTo:struct<utc:string>>")
    return locs, hours


def test_snapshots_and_sensor_choice(spark):
    locs, hours = _stations(spark)
    snaps = {r.location: r for r in stations.station_snapshots(locs, hours, default_country="XX")
             .collect()}
    assert [(m.parameter, m.value) for m in snaps["North"].measurements] == [("pm25", 11.0)]
    assert snaps["Coast"].city == "Coast" and snaps["Coast"].country == "XX"
    assert [(m.parameter, m.value) for m in snaps["Coast"].measurements] == [
        ("pm10", 30.0), ("co", 0.4)]
    assert snaps["North"].fetched_at == dt.datetime(2026, 3, 14, 1, 0, 30)
    kept = stations.filter_locations_by_city(locs, "bangkok").collect()
    assert [r.name for r in kept] == ["North"]


def test_city_lookup_fallbacks(spark):
    locs, hours = _stations(spark)
    latest = stations.latest_sensor_hour(stations.scan_sensor_hours(hours))
    last = stations.last_listed_sensor(
        stations.keep_pollutants(stations.unnest_sensors(locs, "lookup")), latest)
    wide = stations.station_latest_wide(last)
    reqs = spark.createDataFrame([
        (1, dt.datetime(2026, 3, 14, 2, tzinfo=UTC), 7, "coast"),
        (2, dt.datetime(2026, 3, 14, 2, tzinfo=UTC), 7, "nowhere"),
        (3, dt.datetime(2026, 3, 14, 2, tzinfo=UTC), 7, "   "),
        (4, dt.datetime(2026, 3, 13, 2, tzinfo=UTC), 7, "coast"),
    ], "request_id bigint, requested_at timestamp, country_id int, city string")
    ans = {r.request_id: r for r in lookup.latest_by_city(reqs, locs, wide).collect()}
    assert set(ans) == {1, 2}
    assert ans[1].location == "Coast" and ans[1].co == 0.4 and ans[1].pm10 is None
    assert ans[1].matched
    assert ans[2].location == "North" and ans[2].pm25 == 12.0 and not ans[2].matched


def _runs(spark, outcomes, durations):
    base = dt.datetime(2026, 3, 14, tzinfo=UTC)
    rows = [(i, 1, 1, base + dt.timedelta(minutes=15 * i), d, ok, 0, 1, 1 if ok else 0,
             0 if ok else 1, 0, ok)
            for i, (ok, d) in enumerate(zip(outcomes, durations))]
    return spark.createDataFrame(rows, "run_id bigint, pipeline_id int, epoch int, "
                                       "finished_at timestamp, duration_s double, fetch_ok "
                                       "boolean, fetch_errors int, records bigint, published "
                                       "bigint, publish_failures bigint, publish_errors bigint, "
                                       "success boolean")


def test_streaks_health_and_histogram(spark):
    r = _runs(spark, [False, True, False, False, False, True], [0.1, 0.3, 2.5, 30.0, 31.0, 0.05])
    state = runs.run_state(r).orderBy("run_id").collect()
    assert [s.streak for s in state] == [1, 0, 1, 2, 3, 0]
    health = [h.health for h in runs.ingestion_health(runs.run_state(r)).orderBy("run_id")
              .collect()]
    assert health == ["starting", "ok", "degraded", "degraded", "degraded", "ok"]
    hist = runs.duration_histogram(r).collect()
    order = list(runs.DURATION_BOUNDS)
    counts = [b.bucket_count for b in sorted(hist, key=lambda b: order.index(b.le))]
    assert counts == [2, 2, 3, 3, 4, 4, 4, 5, 6]
    assert abs(hist[0].sum_s - 63.95) < 1e-9


def test_run_outcomes_dedup_and_empty_fetch(spark):
    t0 = dt.datetime(2026, 3, 14, tzinfo=UTC)
    polls = spark.createDataFrame([
        (1, 0, 0, t0, 1.0, True, 0), (1, 0, 0, t0, 1.0, True, 0),  # logged twice
        (2, 0, 0, t0, 1.0, True, 2),  # fetched nothing
        (3, 0, 0, t0, 1.0, False, 3),
    ], "run_id bigint, pipeline_id int, epoch int, finished_at timestamp, duration_s double, "
       "fetch_ok boolean, fetch_errors int")
    deliveries = spark.createDataFrame([
        (1, 0, 0, 0, 0, True), (1, 0, 0, 0, 0, True), (1, 0, 0, 1, 2, False),
    ], "run_id bigint, pipeline_id int, epoch int, record_pos int, failed_attempts int, "
       "delivered boolean")
    out = {r.run_id: r for r in runs.run_outcomes(polls, deliveries).collect()}
    assert (out[1].records, out[1].published, out[1].publish_failures,
            out[1].publish_errors, out[1].success) == (2, 1, 1, 2, False)
    assert out[2].records == 0 and not out[2].success
    assert not out[3].success


def test_gauges_carry_forward(spark):
    t0 = dt.datetime(2026, 3, 14, tzinfo=UTC)
    polls = spark.createDataFrame(
        [(i, 0, 0, t0 + dt.timedelta(minutes=i), 1.0, True, 0) for i in range(3)],
        "run_id bigint, pipeline_id int, epoch int, finished_at timestamp, duration_s double, "
        "fetch_ok boolean, fetch_errors int")
    avgs = spark.createDataFrame([(0, 15.0, None, None), (1, None, 40.0, None),
                                  (2, 30.0, None, None)],
                                 "poll_id bigint, pm25_avg double, pm10_avg double, "
                                 "co_avg double")
    g = runs.carry_forward_gauges(polls, avgs).orderBy("run_id").collect()
    assert [(r.pm25, r.pm10, r.co) for r in g] == [(15.0, 0.0, 0.0), (15.0, 40.0, 0.0),
                                                   (30.0, 40.0, 0.0)]


def test_counter_rate_with_reset(spark):
    base = dt.datetime(2026, 3, 14, tzinfo=UTC)
    samples = spark.createDataFrame(
        [("c", "s", base + dt.timedelta(seconds=t), v)
         for t, v in [(0, 0.0), (300, 30.0), (600, 60.0), (900, 10.0), (900, 10.0)]],
        "metric string, series string, ts timestamp, value double")
    bounds = series.bounds_frame(spark, "2026-03-14 00:00:00", "2026-03-14 00:15:00")
    grid = series.evaluation_grid(series.series_keys(samples), bounds, 300)
    rates = {r.eval_ts: r.rate for r in series.counter_rate(samples, "c", grid, bounds, 900, 300)
             .collect()}
    assert abs(rates[dt.datetime(2026, 3, 14, 0, 15)] - 70 / 900) < 1e-12


def test_alert_hold(spark):
    truth = [True] * 7 + [False, True]
    cond = spark.createDataFrame(
        [("a", "s", dt.datetime(2026, 3, 14, 0, i, tzinfo=UTC), c, "w", "svc", 300, i)
         for i, c in enumerate(truth)],
        "alert string, series string, eval_ts timestamp, cond boolean, severity string, "
        "service string, hold_s int, k bigint")
    states = [r.state for r in series.alert_states(cond, 60).orderBy("eval_ts").collect()]
    assert states == ["pending"] * 5 + ["firing"] * 2 + ["inactive", "pending"]
    ep = series.alert_firing_episodes(cond, 60).collect()
    assert len(ep) == 1 and ep[0].evaluations == 2


def test_read_only_check(spark):
    accept = ["SELECT 1", "WITH c AS (SELECT 1 AS x) SELECT * FROM c", "SHOW DATABASES",
              "DESCRIBE t", "EXPLAIN SELECT 1", "-- note\nSELECT 1", "(SELECT 7)",
              "select ';' as semi"]
    reject = ["", "   \n\t", None, "DROP TABLE t", "WITH c AS (SELECT 1) INSERT INTO t SELECT 1",
              "SELECT 1; DROP TABLE t", "INSERT INTO t VALUES (1)"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(accept + reject)],
                               "statement_id bigint, sql_text string")
    got = {r.statement_id: r.accepted for r in sqltools.read_only_check(df).collect()}
    assert all(got[i] for i in range(len(accept)))
    assert not any(got[i] for i in range(len(accept), len(accept) + len(reject)))
    assert sqltools.cap_rows(spark.range(501), 500).count() == 500


def test_status_parsing_and_labels(spark):
    tokens = ["1773450000000", '"1773450000000"', '"2026-03-14T01:00:00Z"',
              '"2026-03-14T08:00:00+07:00"', '"2026-03-14T01:00:00.000GMT"', '"2026-03-14"',
              '"junk"', "null", None]
    jobs = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)],
                                 "job_pos bigint, starttime string")
    got = {r.job_pos: r.started_at for r in status.parse_job_times(jobs).collect()}
    same = dt.datetime(2026, 3, 14, 1, 0)
    assert [got[i] for i in range(5)] == [same] * 5
    assert all(got[i] is None for i in range(5, len(tokens)))
    gib = float(1 << 30)
    cap = spark.createDataFrame([(1, 0, dt.datetime(2026, 3, 14), 0, "a", 0.0, 1.0),
                                 (1, 0, dt.datetime(2026, 3, 14), 1, "b", 100 * gib,
                                  0.25 * gib)],
                                "report_id bigint, pipeline_id int, ts timestamp, bean_pos int, "
                                "name string, total double, used double")
    usage = status.storage_usage(status.first_capacity_reading(cap)).collect()
    assert usage[0].label == "0.2GB/100.0GB"


def test_status_thresholds(spark):
    rows = [(1, 0, dt.datetime(2026, 3, 14), 500.0, 0.9, "x", 180.0, "j"),
            (2, 0, dt.datetime(2026, 3, 14), 501.0, 0.9, "x", 180.0, "j"),
            (3, 0, dt.datetime(2026, 3, 14), 500.0, 0.91, "x", 180.0, "j"),
            (4, 0, dt.datetime(2026, 3, 14), 500.0, 0.9, "x", 180.5, "j"),
            (5, 0, dt.datetime(2026, 3, 14), 500.9, None, None, 9999.0, "unknown")]
    df = spark.createDataFrame(rows, "listing_id bigint, pipeline_id int, eval_ts timestamp, "
                                     "lag double, ratio double, storage_label string, "
                                     "age_min double, job_label string")
    v = {r.listing_id: r for r in status.status_verdict(df).collect()}
    assert v[1].status == "healthy"
    assert all(v[i].status == "degraded" for i in (2, 3, 4, 5))
    assert v[5].lag_reported == 500


def test_double_text_matches_shortest_repr(spark):
    from aerolake.functions.text import double_text
    vals = [2e23, 10.0, 62.7, 0.012, 1e7, 1e-4, -999.0, 12345678.9, 3.14159e-7, 0.0, -0.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.s for r in df.select(double_text(F.col("v")).alias("s")).collect()]
    assert got == ["200000000000000000000000.0", "10.0", "62.7", "0.012", "10000000.0", "0.0001", "-999.0", "12345678.9",
                   "0.000000314159", "0.0", "-0.0"]


def test_sensor_id_tokens(spark):
    from aerolake.functions.ids import coerce_number, ingest_sensor_id, lookup_sensor_id
    # raw JSON tokens as a landed response would carry them (made up here)
    tokens = ["123", "123.0", '"123"', "null", "true", '""', '"s-123"', "12.5", "-7", "1e3"]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    got = df.select("token", ingest_sensor_id(F.col("token")).alias("i"),
                    lookup_sensor_id(F.col("token")).alias("l"),
                    coerce_number(F.col("token")).alias("n")).collect()
    by = {r.token: (r.i, r.l, r.n) for r in got}
    assert by["123"] == (123, 123, 123.0)
    assert by["123.0"] == (123, 123, 123.0)
    assert by['"123"'] == (None, 123, None)
    for junk in ("null", "true", '""', '"s-123"'):
        assert by[junk] == (None, None, None)
    assert by["12.5"] == (None, None, 12.5)
    assert by["-7"] == (-7, -7, -7.0)
    assert by["1e3"] == (1000, 1000, 1000.0)


def test_lag_takes_the_largest_fresh_sample(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 3, 14, tzinfo=UTC)

    def at(us):
        return base + dt.timedelta(microseconds=us)

    seen = [("lag", f"s{rng.randrange(4)}", rng.randrange(0, 3_600_000_000, 7_000_001), float(rng.randrange(900)))
            for _ in range(160)]
    seen += [seen[0], ("other", "s0", 5, 9999.0), ("lag", "s0", 50_000_000, float("nan"))]
    times = [rng.randrange(4_200_000_000) for _ in range(120)] + [s[2] for s in seen[:40]] + [s[2] + 300_000_000 for s in seen[:40]]
    want = {}
    for t in times:
        fresh = {}
        for metric, name, ts, value in seen:
            if metric == "lag" and value == value and t - 300_000_000 < ts <= t:
                fresh[name] = max(fresh.get(name, (ts, value)), (ts, value))
        if fresh:
            want[at(t).replace(tzinfo=None)] = max(v for _, v in fresh.values())
    samples = spark.createDataFrame([(m, s, at(ts), v) for m, s, ts, v in seen],
                                    "metric string, series string, ts timestamp, value double")
    asked = spark.createDataFrame([(at(t),) for t in times], "listed_at timestamp")
    got = status.lag_at(samples, asked, "listed_at", "lag").collect()
    assert {r.listed_at: r.lag for r in got} == want and len(got) == len(want)


def test_messages_are_decoded_in_one_pass(spark, capsys):
    from aerolake.operators.messages import decode_payload
    # Messages made up for the test; the second has a number where a text belongs.
    texts = ['{"source":"a","result":{"city":"X","measurements":[]}}', '{"source":"a","result":{"city":7,"measurements":[]}}', "no object"]
    decoded = decode_payload(spark.createDataFrame([(t,) for t in texts], "payload string"))
    decoded.explain()
    assert "Union" not in capsys.readouterr().out
    rows = {r["payload"]: (r["is_object"], r["doc"] and r["doc"]["result"] and r["doc"]["result"]["city"]) for r in decoded.collect()}
    assert rows == {texts[0]: (True, "X"), texts[1]: (True, None), texts[2]: (False, None)}


def test_plain_messages_are_told_by_one_pattern(spark):
    # Made-up messages; the broken ones differ from a plain one in one place.
    entry = '{"parameter":"pm25","value":-3.5e1,"unit":"µg/m³","lastUpdated":null}'
    plain = ('{"source":"a","country":null,"fetched_at":"2026-01-05T00:00:02Z","result":{"location":"L","city":"ก","country":"X",'
             f'"coordinates":{{"latitude":0.5,"longitude":-1}},"measurements":[{entry},{entry}]}}}}')
    broken = [plain + "x", plain[:-1], plain.replace("}]", "},]"), plain.replace("-3.5e1", "03"), plain.replace("-3.5e1", '"3"'),
              plain.replace('"L"', "5"), plain.replace('"L"', '"L\n"'), plain.replace('"L",', '"L"'), plain.replace('"L"', '"\\q"'),
              plain.replace("},{", "}{"), plain + plain, plain + "\n", "[" + plain + "]", "{}"]
    texts = [plain, plain.replace(f"{entry},{entry}", ""), plain.replace(entry, ",".join([entry] * 3000)), *broken]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, payload string")
    assert [r[0] for r in df.where(F.col("payload").rlike(messages._PLAIN)).select("i").orderBy("i").collect()] == [0, 1, 2]
    raw = df.where("i < 4").selectExpr("timestamp'2026-01-05' kafka_timestamp", "0 kafka_partition", "cast(i as long) kafka_offset", "payload")
    rows = messages.processed_measurements(raw, "2026-04-01").groupBy("kafka_offset").count().collect()
    assert {r[0]: r[1] for r in rows} == {0: 1, 2: 1}
    plan = messages.processed_measurements(raw, "2026-04-01")._jdf.queryExecution().optimizedPlan().toString()
    assert not any("json_array_length" in line for line in plan.splitlines() if line.strip(" :+-").startswith("Filter"))
