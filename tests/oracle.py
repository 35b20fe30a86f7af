"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["card_txns", "later_txns", "score_events", "txn_csv_lines", "whatif_requests"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def close(a, b) -> bool:
    """Equal, allowing float noise and one unit in the last shown decimal (up to 4 places)."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        tol = max(1e-9 * max(1.0, abs(a)), 1e-9)
        text = repr(b)
        places = len(text.split(".")[1]) if "." in text and "e" not in text else 9
        if places <= 4:
            tol = max(tol, 1.01 * 10 ** (-places))
        return abs(a - b) <= tol
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(spark_df, con, sql: str) -> str | None:
    """None when equal as multisets of rows, else a short description."""
    srows = [tuple(r) for r in spark_df.collect()]
    q = con.execute(sql)
    dcols = [c[0] for c in q.description]
    drows = [tuple(r) for r in q.fetchall()]
    if spark_df.columns != dcols:
        return f"columns differ: {spark_df.columns} vs {dcols}"
    if len(srows) != len(drows):
        return f"row counts differ: {len(srows)} vs {len(drows)}"
    for a, b in zip(sorted(srows, key=_key), sorted(drows, key=_key)):
        if not all(close(x, y) for x, y in zip(a, b)):
            return f"rows differ: {a} vs {b}"
    return None
