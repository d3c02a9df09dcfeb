"""Latest row per key.

Implemented as a grouped maximum of a struct whose first fields are the
ordering values, not as ``row_number`` over a window: the aggregate is
combined map-side, so a key holding a large share of the rows never lands
whole in one task, and ties are broken deterministically by the remaining
struct fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def latest_per_key(df: DataFrame, keys: list, order: list, payload: list | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row with the greatest ``order`` values.

    ``keys`` are column names; ``order`` items are column names, SQL
    expressions or Columns; ``payload`` lists the output columns (names)
    carried from the chosen row (default: all non-key columns). NULL key parts
    form their own group. Ties on ``order`` go to the greatest payload, so the
    choice is repeatable.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    order_names = []
    for i, o in enumerate(order):
        if isinstance(o, str) and o in df.columns:
            order_names.append(o)
        else:
            name = f"__o{i}"
            df = df.withColumn(name, F.expr(o) if isinstance(o, str) else o)
            order_names.append(name)
    packed = "named_struct(" + ", ".join(
        f"'__o{i}', {_q(o)}" for i, o in enumerate(order_names)) + (", " if payload else "") + ", ".join(
        f"'{p}', {_q(p)}" for p in payload) + ")"
    best = df.groupBy(*keys).agg(F.expr(f"max({packed})").alias("__best"))
    return best.selectExpr(*[_q(k) for k in keys], *[f"__best.{_q(p)} AS {_q(p)}" for p in payload])


def desc_first(c: str | Column) -> Column:
    """Helper for ``order`` when the smallest value must win a tie: negate it."""
    return -(F.col(c) if isinstance(c, str) else c)
