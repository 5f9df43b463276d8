"""Alert states kept by a stream equal those computed from all samples at once."""

import random
from datetime import datetime, timedelta

import pytest

from aerolake.operators import series
from aerolake.session import work_dir
from aerolake.streaming.alert_stream import maintain_alert_states, read_alert_states

SAMPLE = "metric string, series string, ts timestamp, value double"
RULES = [  # alert, kind, metric, range_s, op, threshold, hold_s, severity, service
    ("high", "gauge", "level", None, ">", 5.0, 300, "warning", "a"),
    ("stale", "age", "seen", None, ">=", 120.0, 0, "warning", "a"),
    ("errors", "rate", "errors", 600, ">", 0.0, 3600, "critical", "b"),
    ("silent", "rate", "errors", 7200, "==", 0.0, 90000, "critical", "b"),
]


def made_up_samples(rng: random.Random) -> list[tuple]:
    start = datetime(2026, 3, 1, 7, 30)
    rows = []
    for name in ("x", "y"):
        count = 0.0
        for minute in sorted(rng.sample(range(4 * 1440), 500)):
            ts = start + timedelta(minutes=minute, seconds=rng.choice([0, 20]))
            count = 0.1 if rng.random() < 0.05 else count + rng.choice([0.0, 0.0, 0.1, 3.0])
            rows += [("errors", name, ts, count), ("level", name, ts, rng.choice([1.0, 9.0, 9.0, float("nan")])),
                     ("seen", name, ts, ts.timestamp() - rng.choice([0, 60, 200]))]
    # A stretch without samples, as after an outage.
    gap = start + timedelta(days=1, hours=20)
    return [r for r in rows if not gap < r[2] < gap + timedelta(hours=30)]


@pytest.mark.parametrize("late", [0.0, 0.2])
def test_stream_equals_batch(spark, late):
    rng = random.Random(5)
    rows = made_up_samples(rng)
    rows.sort(key=lambda r: r[2] + timedelta(days=rng.random() * 3 if rng.random() < late else 0))
    samples = spark.createDataFrame(rows, SAMPLE)
    rules = spark.createDataFrame(RULES, "alert string, kind string, metric string, range_s long, op string, "
                                         "threshold double, hold_s long, severity string, service string")
    bounds = series.grid_bounds(samples)
    root = work_dir(spark, "alert-test")
    third = -(-len(rows) // 3)
    # The query is started anew for each part; one part comes a second time.
    for part in (0, 1, 1, 2):
        spark.createDataFrame(rows[part * third:(part + 1) * third], SAMPLE).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(SAMPLE).parquet(f"{root}/in")
        maintain_alert_states(spark, stream, rules, bounds, f"{root}/checkpoint", f"{root}/states")
    got = {tuple(r) for r in read_alert_states(spark, f"{root}/states").collect()}
    conditions = series.alert_conditions(samples, rules, bounds)
    want = [tuple(r) for r in series.alert_states(conditions).select("alert", "series", "eval_ts", "state").collect()]
    assert {s for *_, s in want} == {"inactive", "pending", "firing"}
    assert len(got) == len(want)
    assert got == set(want)
