"""Local time and half-hour slot labels.

Source timestamps are UTC; the contact centre reports in local time, a fixed
six hours behind. A slot label is the hour without zero padding followed by
``:00`` for minutes 0-29 and ``:30`` for minutes 30-59 (``9:00``, ``13:30``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: str | Column, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Timestamp shifted back by ``offset_hours`` hours."""
    return _col(ts) - F.expr(f"INTERVAL {int(offset_hours)} HOURS")


def half_hour_label(ts: str | Column) -> Column:
    """``H:00`` / ``H:30`` label of the half hour a timestamp falls in."""
    t = _col(ts)
    return F.concat(F.hour(t).cast("string"), F.when(F.minute(t) < 30, F.lit(":00")).otherwise(F.lit(":30")))


def period_hhmm(period: str | Column) -> Column:
    """Normalise a period label (``9:30`` or ``09:30``) to zero-padded ``HH:mm``.

    Text that is not a time of day gives NULL.
    """
    parsed = F.try_to_timestamp(F.trim(_col(period)), F.lit("H:mm"))
    return F.date_format(parsed, "HH:mm")
