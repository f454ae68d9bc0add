"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "flight_activity",
    "loyalty_history",
    "customer_summary",
    "monthly_trends",
    "loyalty_card_performance",
    "calendar",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    con = duck(tables_dir)
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        for gv, ev, c in zip(g, e, cols):
            if isinstance(gv, float) and isinstance(ev, (float, int)):
                assert math.isclose(gv, ev, rel_tol=rel, abs_tol=1e-9), (c, g, e)
            else:
                assert gv == ev, (c, g, e)
