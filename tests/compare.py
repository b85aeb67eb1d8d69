"""Comparing a Spark result with a DuckDB statement of the same question."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("policies", "endorsements", "payments", "agents", "payment_deliveries")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows under the same column names."""
    cols, drows = duckdb_rows(data_dir, sql)
    srows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} duckdb {cols}"
    a, b = normalized(srows), normalized(drows)
    if a == b:
        return True, f"{len(a)} rows equal"
    only_s = [r for r in a if r not in set(b)][:5]
    only_d = [r for r in b if r not in set(a)][:5]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {only_s}; only duckdb {only_d}"
