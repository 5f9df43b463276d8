"""Stored day summaries against exact counts and ranks."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

from aerolake.operators.profiles import day_profiles, period_profiles


def test_periods_from_batches_of_summaries(spark):
    rng = random.Random(3)
    rows = [(date(2026, 1, 20) + timedelta(days=rng.randrange(30)), rng.choice(["Bonn", "bonn", None]), "pm25",
             f"s{rng.randrange(3000)}", float(rng.randrange(4000))) for _ in range(40000)]
    rows += [(date(2026, 1, 31), "Ulm", "co", None, 1.5), (date(2026, 2, 1), "Ulm", "co", "", 2.5),
             (date(2026, 2, 2), "Ulm", None, "", -1.0), (date(2026, 2, 2), "Ulm", None, "a", 4.0)]
    schema = "event_date date, city string, parameter string, location string, value double"
    cuts = [0, 7, 15000, 15001, len(rows)]
    batches = [day_profiles(spark.createDataFrame(rows[a:b], schema)) for a, b in zip(cuts, cuts[1:])]
    stored = batches[0].union(batches[1]).union(batches[2]).union(batches[3])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in period_profiles(stored).collect()}

    groups = defaultdict(list)
    for day, city, parameter, location, value in rows:
        groups[day.replace(day=1), city, parameter].append((location, value))
    assert set(got) == set(groups)
    for key, members in groups.items():
        n, stations, p50, p95 = got[key]
        exact = len({name for name, _ in members if name is not None})
        assert n == len(members)
        assert abs(stations - exact) <= round(0.05 * exact)
        values = sorted(v for _, v in members)
        for q, value in ((0.5, p50), (0.95, p95)):
            rank = math.ceil(q * n)
            assert value in values
            assert bisect_left(values, value) + 1 - 0.01 * n <= rank <= bisect_right(values, value) + 0.01 * n


def test_no_rows(spark):
    schema = "event_date date, city string, parameter string, location string, value double"
    assert period_profiles(day_profiles(spark.createDataFrame([], schema))).collect() == []
