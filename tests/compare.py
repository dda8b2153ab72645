"""Helpers to compare a Spark result with a DuckDB reference query, order-insensitively."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("loan_records", "loan_files", "naics_titles")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-12) -> int:
    """Compare a Spark DataFrame with a DuckDB query over the raw tables; return row count."""
    got_cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()])
    res = duck(tables_dir).execute(sql)
    exp_cols = [d[0] for d in res.description]
    exp = rows_of(res.fetchall())
    assert got_cols == exp_cols, (got_cols, exp_cols)
    assert len(got) == len(exp), f"rows: spark {len(got)} vs duckdb {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, rel), f"row differs:\n spark  {g}\n duckdb {e}"
    return len(got)
