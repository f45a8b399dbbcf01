"""Compare a Spark result with expected-result SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW = ("shooting_incidents", "stop_reports", "force_incidents", "force_subjects", "sentiment_lexicon")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_sql(folder: str, sql: str):
    con = duck(folder)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_df(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return repr(tuple(round(v, 6) if isinstance(v, float) else v for v in row))


def assert_same(df, folder: str, sql: str, ordered: bool = False):
    """Same columns, and the same multiset (or sequence, if ``ordered``) of rows.

    Floating-point values may differ in the last bits (sums in another order).
    """
    names, expected = rows_of_sql(folder, sql)
    cols, actual = rows_of_df(df)
    assert list(cols) == list(names), (cols, names)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    bad = [(a, e) for a, e in zip(actual, expected) if not _close(a, e)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
