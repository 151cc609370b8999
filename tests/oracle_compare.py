"""Helpers comparing a Spark query's rows with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

TABLES = ("wallet_txn_lines", "landing_files", "branch_directory")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def normalised(rows, cols):
    return Counter(tuple(_norm(r[c] if not isinstance(r, tuple) else r[i]) for i, c in enumerate(cols)) for r in rows)


def compare(spark_df, tables_dir: str, sql: str):
    """Return (missing_in_spark, extra_in_spark, spark_count, duck_count)."""
    cols, drows = duckdb_rows(tables_dir, sql)
    srows = spark_df.select(*cols).collect()
    a = Counter(tuple(_norm(r[c]) for c in cols) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    return b - a, a - b, len(srows), len(drows)
