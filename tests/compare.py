"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from rigsight.sources.tables import RAW_TABLES, table_path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (
            isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
            and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row, idx):
    return tuple((row[i] is None, row[i] if row[i] is not None else 0) for i in idx)


def assert_same(spark_df, tables_dir: str, sql: str, key: list[str], rel=1e-9, abs_tol=1e-9):
    """Rows of ``spark_df`` equal the statement's rows, matched on ``key``."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dcols, drows = run_sql(tables_dir, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    want = [tuple(_norm(v) for v in r) for r in drows]
    idx = [cols.index(k) for k in key]
    got.sort(key=lambda r: _sort_key(r, idx))
    want.sort(key=lambda r: _sort_key(r, idx))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    keys_got = [tuple(r[i] for i in idx) for r in got]
    assert len(set(keys_got)) == len(keys_got), "key repeats in the Spark result"
    for g, w in zip(got, want):
        assert _close(g, w, rel, abs_tol), f"\nspark {g}\nsql   {w}"
    return len(got)
