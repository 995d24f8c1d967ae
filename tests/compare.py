"""Row-set comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from fleetledger.sources.schemas import TABLE_NAMES
from fleetledger.sources.tables import table_path


def duckdb_over(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(location, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def diff_rows(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the reference rows (empty when equal)."""
    cols = spark_df.columns
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    problems = []
    if [c.lower() for c in ref_cols] != [c.lower() for c in cols]:
        missing = [c for c in cols if c not in ref_cols]
        if missing:
            return [f"columns differ: spark={cols} reference={ref_cols}"]
    idx = [ref_cols.index(c) for c in cols]
    ref_rows = sorted((tuple(_norm(r[i]) for i in idx) for r in ref.fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    if len(ref_rows) != len(got):
        problems.append(f"row count spark={len(got)} reference={len(ref_rows)}")
    for a, b in zip(got, ref_rows):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark={a}\n      ref  ={b}")
            if len(problems) >= limit:
                break
    return problems


def diff_tables(found, wanted, limit: int = 5) -> list:
    """Rows that only one of two DataFrames has, over the columns of ``found``; repeats count."""
    wanted = wanted.select(*found.columns)
    return found.exceptAll(wanted).take(limit) + wanted.exceptAll(found).take(limit)
