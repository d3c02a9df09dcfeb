"""Broadcast only what has a proven size bound.

A side is broadcast when a known upper bound on its row count is within
``max_rows``; otherwise it is left to the planner, which shuffles both sides
(and adaptive execution may still convert the join at run time). The bound
usually comes from the source table the side is derived from: a filtered or
deduplicated dimension never has more rows than its source, and a Parquet row
count is answered from file footers without scanning data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 200 bytes per dimension row: 1M rows stay well inside executor memory.
BROADCAST_MAX_ROWS = 1_000_000
# Rows that one task sorts or groups in memory, at most about.
TASK_ROWS = 250_000


def row_bound(df: DataFrame) -> int:
    """Row count of a source table, used as an upper bound for what derives from it."""
    return df.count()


def partitions_for(rows: int, per_task: int = TASK_ROWS) -> int:
    """Partitions that keep a task at about ``per_task`` rows, however many there are."""
    return max(1, -(-rows // per_task))


def tightened(df: DataFrame, bound: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> int | None:
    """``bound`` when it already allows a broadcast; otherwise the row count
    of ``df`` itself. Meant for small derived tables (one row per key) whose
    source, a stacked snapshot history, can be far larger than they are."""
    if bound is not None and bound <= max_rows:
        return bound
    return df.count()


def broadcast_within(df: DataFrame, bound: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``bound`` is known and at most ``max_rows``."""
    if bound is not None and bound <= max_rows:
        return F.broadcast(df)
    return df
