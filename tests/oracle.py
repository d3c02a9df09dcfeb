"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os
import glob

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, con, sql: str, float_tol: float = 1e-6) -> tuple[bool, str]:
    """True when both sides hold the same rows (order ignored, floats rounded)."""
    left = rows_of(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    right = rows_of(rel.fetchall())
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in rel.columns]:
        return False, f"columns differ: {spark_df.columns} vs {rel.columns}"
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    for a, b in zip(left, right):
        if a != b:
            close = all(x == y or (isinstance(x, float) and isinstance(y, float)
                                   and abs(x - y) <= float_tol * max(1.0, abs(y))) for x, y in zip(a, b))
            if not close:
                return False, f"first difference: {a} vs {b}"
    return True, "equal"
