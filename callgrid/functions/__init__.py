"""Column expressions shared by the jobs."""

from callgrid.functions.dates import parse_date, parse_date_any, yyyymmdd
from callgrid.functions.numbers import (
    DECIMAL_PATTERN,
    decimal_comma_number,
    is_decimal,
    read_number,
    safe_numeric,
)
from callgrid.functions.slots import half_hour_label, local_time, period_hhmm

__all__ = [
    "DECIMAL_PATTERN", "decimal_comma_number", "half_hour_label",
    "is_decimal", "local_time", "parse_date", "parse_date_any", "period_hhmm", "read_number",
    "safe_numeric", "yyyymmdd",
]
