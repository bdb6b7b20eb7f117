"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = (
    "traffic_counts",
    "detectors",
    "posted_limits",
    "incident_reports",
    "road_ways",
    "air_quality",
    "places",
)


class Rows:
    """Column names and rows as plain Python values."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duckdb_rows(folder: str, sql: str) -> Rows:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(rec: tuple) -> tuple:
    key = []
    for v in rec:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 5):+.5e}"))
        else:
            key.append((2, str(v)))
    return tuple(key)


def assert_same_rows(actual: Rows, expected: Rows, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Rows equal as multisets; floats equal within ``rel`` relative or ``abs_tol`` absolute."""
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    cols = actual.columns
    a = sorted((tuple(_norm(v) for v in r) for r in actual.rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.rows), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert (va is None) == (ve is None), (c, ra, re_)
                if va is not None:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)
