"""Shared fixtures: a local Spark session, the lake folders and a DuckDB checker."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from aerolake.session import build_session

TABLES = ["records", "locations", "sensor_hours", "polls", "deliveries", "samples", "calls",
          "capacity", "jobs", "requests", "statements", "rules"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aerolake-tests-")
    session = build_session("local[4]", shuffle_partitions=8, driver_memory="8g",
                            extra={"spark.checkpoint.dir": f"{scratch}/ckpt",
                                   "spark.local.dir": f"{scratch}/local",
                                   "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    yield session


@pytest.fixture(scope="session")
def lake_small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def lake_tiny():
    return data_dir("sf0.001")


def duck(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(lake_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_duck(lake_dir: str, sql: str) -> list[tuple]:
    con = duck(lake_dir)
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()),
                  key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, lake_dir: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(lake_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert len(got) > 0
    bad = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
