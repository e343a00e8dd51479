"""Shared test helpers: tolerant row comparison and reference SQL execution."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def _key(row):
    return repr(tuple(float(f"{v:.4g}") if isinstance(v, float) and math.isfinite(v) else v for v in row))


def rows_of(records):
    return sorted((tuple(_plain(x) for x in r) for r in records), key=_key)


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9)
    return a == b


def same_rows(got, expected) -> bool:
    if len(got) != len(expected):
        return False
    return all(len(g) == len(e) and all(same_value(x, y) for x, y in zip(g, e)) for g, e in zip(got, expected))


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("track_rows", "track_refresh", "export_text"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def assert_same(df, con, sql):
    rel = con.execute(sql)
    names = [c[0] for c in rel.description]
    assert df.columns == names
    got, expected = rows_of(df.collect()), rows_of(rel.fetchall())
    assert len(got) == len(expected)
    assert same_rows(got, expected), [(g, e) for g, e in zip(got, expected) if g != e][:3]
