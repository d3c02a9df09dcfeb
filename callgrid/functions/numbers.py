"""Reading numbers from delivered text.

Delivered measures are text and may hold thousands separators, currency
signs, ``N/A`` or blanks. Casts are gated by a pattern instead of relying on
``cast`` alone, since Spark's cast also accepts forms such as ``1d``,
``Infinity`` or ``NaN`` that are not numbers to a business user.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole-text decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent; no blanks.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# What remains of a safe-cast value must be a plain signed decimal.
PLAIN_SIGNED = r"^-?\d+(\.\d+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: str | Column) -> Column:
    """True when the whole text is a decimal number (NULL is false)."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def read_number(c: str | Column) -> Column:
    """Double from text with surrounding blanks allowed, NULL otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def safe_numeric(c: str | Column, target: str = "double") -> Column:
    """Loader cast: drop every character but digits, ``.`` and ``-``; the rest
    must read as ``-?digits(.digits)?`` or the value is NULL.

    ``'$1,500.50'`` gives 1500.5, ``'1,024.5'`` 1024.5, ``'N/A'``, ``''`` and
    ``'--3'`` NULL.
    """
    kept = F.regexp_replace(_col(c).cast("string"), r"[^0-9.\-]", "")
    return F.when(kept.rlike(PLAIN_SIGNED), kept.cast(target))


def decimal_comma_number(c: str | Column, fill: float = 0.0) -> Column:
    """Number written with a decimal comma (``12,5``); failures become ``fill``."""
    swapped = F.regexp_replace(_col(c), ",", ".")
    return F.coalesce(read_number(swapped), F.lit(float(fill)))
