"""Effective-dated (interval) joins.

A dimension row is valid from its start date to its stop date, both ends
included; a NULL stop date means still open. A fact matches every dimension
row with an equal key whose interval contains the fact's date. Overlapping
intervals match several rows and multiply the fact; that is the intended
meaning and is never deduplicated away.

The join is an equi-join on the key with the interval as a residual
condition, so Spark can hash on the key (broadcast or shuffle) and test the
range per candidate instead of comparing all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.operators.sizing import BROADCAST_MAX_ROWS, broadcast_within


@dataclass(frozen=True)
class DatedLink:
    """One step of a chain: fact column ``fact_key`` matches ``dim_key`` of
    ``dim`` between ``start`` and ``stop``; ``carry`` maps dimension columns to
    the names they get on the fact side."""

    dim: DataFrame
    fact_key: str
    dim_key: str
    start: str
    stop: str
    carry: dict
    how: str = "left"
    bound: int | None = None


def valid_on(day: Column, start: Column, stop: Column) -> Column:
    """``start <= day`` and (``stop`` open or ``day <= stop``)."""
    return (day >= start) & (stop.isNull() | (day <= stop))


def effective_join(facts: DataFrame, link: DatedLink, date_col: str,
                   max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``facts`` to one dated dimension; carried columns are added (or
    replaced) on the fact side. ``how`` is ``left`` or ``inner``."""
    replaced = [c for c in link.carry.values() if c in facts.columns and c != link.fact_key]
    if replaced:
        facts = facts.drop(*replaced)
    dim = link.dim.selectExpr(
        f"`{link.dim_key}` AS __dim_key", f"`{link.start}` AS __dim_start", f"`{link.stop}` AS __dim_stop",
        *[f"`{src}` AS `{dst}`" for src, dst in link.carry.items()])
    dim = broadcast_within(dim, link.bound, max_rows)
    cond = F.expr(f"`{link.fact_key}` = __dim_key AND `{date_col}` >= __dim_start "
                  f"AND (__dim_stop IS NULL OR `{date_col}` <= __dim_stop)")
    return facts.join(dim, cond, link.how).drop("__dim_key", "__dim_start", "__dim_stop")


def effective_chain(facts: DataFrame, links: list[DatedLink], date_col: str) -> DataFrame:
    """Fold ``effective_join`` over a chain of dimensions (key -> line of
    business -> report group -> super group)."""
    for link in links:
        facts = effective_join(facts, link, date_col)
    return facts
