"""Run a job in Spark and its reference SQL in DuckDB, and compare the results."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

RAW_TABLES = ("store_sales", "store_customer", "item", "store", "date_dim", "lineitem", "part", "supplier")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time() else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def _key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6f}") for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_df, con, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query, as messages."""
    problems = []
    rel = con.sql(sql)
    if list(spark_df.columns) != list(rel.columns):
        problems.append(f"columns differ: {spark_df.columns} vs {rel.columns}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i} differs: {a} vs {b}")
            if len(problems) > 3:
                break
    return problems
