"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("employees", "sale_records", "employee_changes", "reporting_lines", "sales_quotas")


# DuckDB result types and the Spark types a report must return for them.
SPARK_TYPE_OF = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                 "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean"}


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [(d[0], SPARK_TYPE_OF.get(str(d[1]), str(d[1]))) for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.12e}")
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalise(rows, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, data_dir: str, sql: str, digits: int = 6):
    """Check names and types, then return (spark_only, oracle_only) multisets after
    rounding floats to ``digits``."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.dtypes == cols, f"columns or types differ: {df.dtypes} vs {cols}"
    got = normalise(spark_rows(df), digits)
    want = normalise(expected, digits)
    return got - want, want - got
