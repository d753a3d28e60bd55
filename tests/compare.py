"""Compare a Spark result with an SQL statement run in DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("employees", "timesheets", "run_requests")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    coarse = tuple(
        (0, round(v, 1)) if isinstance(v, float) else (1, "") if v is None else (2, str(v)) for v in row
    )
    fine = tuple(round(v, 6) if isinstance(v, float) else 0 for v in row)
    return coarse, fine


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    """Spark rows equal DuckDB rows as multisets (column order as in ``df``).

    Numbers are compared as floats with a tight tolerance, so a decimal on
    one side and a double on the other agree.
    """
    cols, expected = duck(data_dir, sql)
    assert cols == df.columns, (cols, df.columns)
    got = rows_of(df)
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(a, b) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
