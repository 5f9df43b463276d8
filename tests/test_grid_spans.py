"""Time grids made from spans, and zone rows that get their ids late."""

from __future__ import annotations

from datetime import datetime, timedelta

from aerolake.operators import series


def test_spans_fill_the_grid_once(spark):
    start = datetime(2026, 1, 5)
    samples = spark.createDataFrame(
        [("m", "a", start, 1.0), ("m", "a", start + timedelta(minutes=2), 2.0), ("m", "a", start + timedelta(days=1, minutes=3), 3.0)],
        "metric string, series string, ts timestamp, value double")
    bounds = series.grid_bounds(samples)
    filled = series.fill_grid(series.value_spans(samples, bounds), series.series_keys(samples), bounds)
    assert filled.count() < 10
    values = {r["k"]: r["value"] for r in series.grid_points(filled).collect()}
    assert sorted(values) == list(range(1444))
    assert {k: v for k, v in values.items() if v is not None} == {0: 1.0, 1: 1.0, **dict.fromkeys(range(2, 7), 2.0), 1443: 3.0}
