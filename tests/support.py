"""Helpers shared by the tests: DuckDB runs and row-set comparison."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TRIP_TABLES = ("trip_records", "trip_reexport", "trip_corrections", "zones", "zone_updates")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TRIP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.5e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, float_cols_loose: bool = True) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    cols = spark_df.columns
    got = [tuple(_canon(v) for v in r) for r in spark_df.collect()]
    ocols, want = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in ocols] == [c.lower() for c in cols], (ocols, cols)
    want = [tuple(_canon(v) for v in r) for r in want]
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
