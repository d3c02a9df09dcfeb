"""Date text parsing without failing on bad values.

Spark runs with ANSI mode on, where ``to_date`` raises on text that does not
match; every parse here goes through ``try_to_date`` so bad or impossible
dates (``31/02/2026``, ``''``) become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "dd/MM/yyyy"
COMPACT = "yyyyMMdd"
ISO = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str) -> Column:
    """Date from text in one pattern, NULL when it does not read."""
    return F.try_to_date(_col(c), fmt)


def yyyymmdd(c: str | Column) -> Column:
    """Date from compact ``yyyyMMdd`` text."""
    return parse_date(c, COMPACT)


def parse_date_any(c: str | Column, formats: tuple[str, ...] = (COMPACT, ISO)) -> Column:
    """Date from text in the first of ``formats`` that reads it."""
    return F.coalesce(*[parse_date(c, f) for f in formats])
