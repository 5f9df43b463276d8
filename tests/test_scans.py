"""Day-segmented scans against brute-force Python on made-up rows spanning several days."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from aerolake.operators.scans import asof_last, consecutive_index, day_segment, running

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = BASE + dt.timedelta(minutes=rng.randrange(0, 5 * 24 * 60))
        value = None if rng.random() < 0.2 else float(rng.randrange(0, 50))
        rows.append((rng.choice(["a", "b", "c"]), ts, i, value))
    return rows


def test_running_matches_brute_force(spark):
    rows = _rows(7, 400)
    df = spark.createDataFrame(rows, "key string, ts timestamp, id long, v double")
    out = running(df, ["key"], [F.col("ts"), F.col("id")], day_segment(F.col("ts")),
                  sums={"s": F.coalesce(F.col("v"), F.lit(0.0))}, maxes={"m": F.col("v")},
                  lasts={"last": F.col("v")}).collect()
    got = {r.id: (r.s, r.m, r.last) for r in out}
    for key in "abc":
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        total, top, last = 0.0, None, None
        for _, _, rid, v in seq:
            if v is not None:
                total += v
                top = v if top is None else max(top, v)
                last = v
            assert got[rid] == (total, top, last), rid


def test_asof_matches_brute_force(spark):
    rng = random.Random(11)
    right = [(rng.choice(["a", "b"]), BASE + dt.timedelta(minutes=rng.randrange(0, 4 * 1440)),
              i, float(i)) for i in range(200)]
    left = [(rng.choice(["a", "b", "z"]),
             BASE + dt.timedelta(minutes=rng.randrange(-60, 4 * 1440 + 60)), i)
            for i in range(150)]
    rdf = spark.createDataFrame(right, "key string, rts timestamp, rid long, payload double")
    ldf = spark.createDataFrame(left, "key string, lts timestamp, lid long")
    got = {r.lid: (None if r.asof is None else r.asof.rid)
           for r in asof_last(ldf, rdf, ["key"], "lts", "rts", ["rid"],
                              tiebreak=[F.col("rid")]).collect()}
    for key, lts, lid in left:
        cands = [(rts, rid) for k, rts, rid, _ in right if k == key and rts <= lts]
        want = max(cands)[1] if cands else None
        assert got[lid] == want, lid


def test_consecutive_index_is_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(0, 50), rng.randrange(0, 1000)) for _ in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    out = consecutive_index(df, [F.col("a"), F.col("b")], "idx").collect()
    ordered = sorted(out, key=lambda r: r.idx)
    assert [r.idx for r in ordered] == list(range(len(rows)))
    keys = [(r.a, r.b) for r in ordered]
    assert keys == sorted(keys)
