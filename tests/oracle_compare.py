"""Compare a Spark job with its DuckDB reference statement, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("letter_manifest", "letter_files", "experiment_grid")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """Return (equal, message) for the Spark rows and the DuckDB rows."""
    s_rows = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    d_rows = Counter(tuple(_norm(v) for v in r) for r in duckdb_rows(tables_dir, sql))
    if s_rows == d_rows:
        return True, f"{sum(s_rows.values())} rows equal"
    only_s = list((s_rows - d_rows).elements())[:3]
    only_d = list((d_rows - s_rows).elements())[:3]
    return False, (f"spark {sum(s_rows.values())} rows, duckdb {sum(d_rows.values())} rows; "
                   f"only spark: {str(only_s)[:600]}; only duckdb: {str(only_d)[:600]}")
