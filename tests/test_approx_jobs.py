"""Sketch-based jobs stay within their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from aerolake.plans import measurements


def test_quantiles_rank_within_one_percent(spark, lake_small):
    approx = measurements.approx_daily_value_quantiles(spark, lake_small).collect()
    values = defaultdict(list)
    for r in measurements.processed_measurements(spark, lake_small).select(
            "event_date", "city", "parameter", "value").collect():
        values[(r.event_date, r.city, r.parameter)].append(r.value)
    assert len(approx) == len(values) > 0
    for row in approx:
        vals = sorted(values[(row.event_date, row.city, row.parameter)])
        n = len(vals)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (row, got)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_distinct_stations_within_five_percent(spark, lake_small):
    approx = measurements.approx_stations_per_city_day(spark, lake_small).collect()
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in measurements.processed_measurements(spark, lake_small).select(
            "event_date", "city", "location").collect():
        rows[(r.event_date, r.city)] += 1
        if r.location is not None:
            exact[(r.event_date, r.city)].add(r.location)
    assert len(approx) == len(rows)
    for row in approx:
        key = (row.event_date, row.city)
        want = len(exact[key])
        assert row.rows == rows[key]
        if want <= 1:
            assert row.approx_stations == want
        else:
            assert abs(row.approx_stations - want) <= round(0.05 * want)
