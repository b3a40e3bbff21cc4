"""Compare a Spark result with the same report written in DuckDB SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

PROJECT_TABLES = ["posts", "vote_rows", "site_users", "wiki_pages", "inspections", "cuisine_codes",
                  "violation_codes", "businesses", "reviews", "weather_obs", "loans", "captions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, dict)):
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]
    key = lambda r: tuple((x is None, round(x, 6) if isinstance(x, float) else (str(x) if x is not None else "")) for x in r)
    return sorted(rows, key=key)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (c, a, b)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), (c, a, b)
            else:
                if hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                    assert str(x)[:19] == str(y)[:19], (c, a, b)
                else:
                    assert x == y, (c, a, b)


def assert_matches_sql(df, sql: str, data_dir: str, **kw):
    got = df.toPandas()
    want = duck(data_dir).execute(sql).df()
    assert_frames_match(got, want, **kw)
    return got
