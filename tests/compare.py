"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from spendscope.plans import analysis, books, dimensions, mart, pipelines, reports
from spendscope.streaming import jobs

QUERY_MODULES = [reports, dimensions, pipelines, mart, books, analysis, jobs]

SOURCE_TABLES = [
    "marketing_channels",
    "marketing_campaigns",
    "ad_groups",
    "ads",
    "audiences",
    "ad_audience_mapping",
    "creative_assets",
    "ad_metrics_daily",
]


def query_and_sql(name: str):
    """A query function and the SQL statement named after it in the same module."""
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn, getattr(module, name.upper() + "_SQL", None)
    raise LookupError(name)


def queries_with_sql() -> list[str]:
    """Names of the public query functions that have a SQL statement beside them."""
    names = set()
    for module in QUERY_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                if isinstance(getattr(module, name.upper() + "_SQL", None), str):
                    names.add(name)
    return sorted(names)


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("num", float(v))
    if v is None:
        return ("", None)
    return ("s", str(v))


def _key(row):
    return tuple((t, "" if x is None else x) if t != "num" else (t, round(x, 6)) for t, x in row)


def _close(a, b, rel: float) -> bool:
    (ta, xa), (tb, xb) = a, b
    if ta != tb:
        return False
    if ta == "num":
        return math.isclose(xa, xb, rel_tol=rel, abs_tol=1e-9)
    return xa == xb


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Assert equal column names and equal rows as multisets, floats within ``rel``."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    s_norm = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    d_norm = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    for a, b in zip(s_norm, d_norm):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row differs:\n spark  {a}\n duckdb {b}"
