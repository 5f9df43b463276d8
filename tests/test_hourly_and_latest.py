"""Trailing means, missing hours and the table of newest readings on small made-up readings."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest

from aerolake.operators import hourly
from aerolake.plans.measurements import processed_measurements
from aerolake.sources.tables import read_table
from aerolake.streaming import latest_stream

READINGS = "city string, location string, parameter string, measurement_time timestamp, value double"
START = datetime(2026, 1, 5, 5)


@pytest.fixture(scope="module")
def readings():
    rng = random.Random(6)
    return [(rng.choice(["a", None]), rng.choice("xyz"), "pm25", START + timedelta(minutes=rng.choice([20, 60]) * rng.randrange(90)),
             rng.random()) for _ in range(150)]


def test_trailing_means(spark, readings):
    found = {(r["city"], r["hour_end"]): r for r in hourly.trailing_means(spark.createDataFrame(readings, READINGS)).collect()}
    hours = [START + timedelta(hours=i) for i in range(-1, 130)]
    want = {}
    for city in ("a", None):
        for h in hours:
            own = [(t, v) for c, _, _, t, v in readings if c == city and h - timedelta(hours=24) < t <= h]
            if own:
                want[city, h] = own
    assert found.keys() == want.keys()
    for (city, h), own in want.items():
        row = found[city, h]
        assert row["readings"] == len(own) and row["avg_value"] == pytest.approx(sum(v for _, v in own) / len(own))
        assert row["hours_covered"] == len({(h - t) // timedelta(hours=1) for t, _ in own})


def test_one_reading_counts_for_a_day(spark):
    rows = hourly.trailing_means(spark.createDataFrame([("a", "x", "co", START, 2.0)], READINGS)).orderBy("hour_end").collect()
    assert [r["hour_end"] for r in rows] == [START + timedelta(hours=i) for i in range(24)]
    assert {(r["readings"], r["hours_covered"], r["avg_value"]) for r in rows} == {(1, 1, 2.0)}


def test_missing_hours(spark, readings):
    found = hourly.missing_hours(spark.createDataFrame(readings, READINGS)).collect()
    want = set()
    for key in {r[:3] for r in readings}:
        covered = {-((START - t) // timedelta(hours=1)) for *k, t, _ in readings if tuple(k) == key}
        gap = None
        for h in range(min(covered), max(covered) + 1):
            if h in covered:
                if gap is not None:
                    want.add((*key, START + timedelta(hours=gap), START + timedelta(hours=h - 1), h - gap))
                gap = None
            elif gap is None:
                gap = h
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 5


def test_latest_readings_for_any_cut_and_order(spark, lake_tiny, tmp_path):
    records = read_table(spark, lake_tiny, "records")
    late = {"result": {"city": "c", "location": "l", "measurements": [
        {"parameter": "co", "value": v, "unit": "ppm", "lastUpdated": t} for v, t in ((1.0, "2026-01-01T05:00:00Z"), (9.0, None))]}}
    extra = spark.createDataFrame([(None, json.dumps(late).encode(), "t", 99, 1, START)], records.schema)
    records = records.union(extra).cache()
    tables = []
    for name, batches in (("whole", [records]), ("cut", [records.where(f"offset % 3 = {i}") for i in (2, 0, 1)])):
        store = f"{tmp_path}/{name}"
        for i, batch in enumerate(batches):
            latest_stream.update_latest(batch, i, store)
        latest_stream.update_latest(batches[-1], len(batches) - 1, store)
        tables.append({tuple(r) for r in latest_stream.read_latest(spark, store).collect()})
    assert tables[0] == tables[1]

    best = {}
    for r in processed_measurements(spark, lake_tiny).where("measurement_time IS NOT NULL").collect():
        row = tuple(r[c] for c in latest_stream.ORDER)
        key = tuple(r[c] for c in latest_stream.KEYS)
        best[key] = max(best.get(key, row), row, key=lambda x: x[:5])
    best["c", "l", "co"] = (datetime(2026, 1, 1, 5), START, 99, 1, 1.0, "ppm")
    assert tables[0] == {(*k, *v) for k, v in best.items()}
