"""Result comparison helpers: run reference SQL in DuckDB and compare multisets of rows.

Rows are compared as Python values, so NULL and NaN stay distinct.
"""

import datetime as dt
import math

import duckdb

TABLES = ("raw_bars", "vendor_series", "company_metadata", "symbol_universe", "bar_revisions")


def duck_rows(folder: str, sql: str):
    """Column names and rows of ``sql`` run in DuckDB over the folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_rows(df):
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        elif isinstance(v, (int, bool)):
            key.append((1, f"{float(v):.6e}"))
        else:
            key.append((2, repr(v)))
    return key


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-12, key=None):
    """Assert two (columns, rows) results hold the same multiset of rows.

    ``key`` names columns that order rows uniquely; otherwise rows are sorted
    on all values (doubles rounded for the sort only).
    """
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, (a_cols, e_cols)
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    a_rows = [tuple(_norm(v) for v in r) for r in a_rows]
    e_rows = [tuple(_norm(v) for v in r) for r in e_rows]
    if key:
        idx = [a_cols.index(k) for k in key]
        a_rows = sorted(a_rows, key=lambda r: _sort_key([r[i] for i in idx]))
        e_rows = sorted(e_rows, key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a_rows = sorted(a_rows, key=_sort_key)
        e_rows = sorted(e_rows, key=_sort_key)
    bad = []
    for a, e in zip(a_rows, e_rows):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, e)):
            bad.append((a, e))
            if len(bad) >= 3:
                break
    assert not bad, "rows differ:\n" + "\n".join(f"  got  {a}\n  want {e}" for a, e in bad)
