"""Conform a frame to a target schema before it replaces a table.

Source columns are matched to target columns by the lower-cased last dotted
segment of their names, cast to the target type in target order; a target
column without a source fails the load, extra source columns are dropped.
Numeric targets (float, double, decimal) go through the loader's safe cast,
date targets through a parse of the text in the given format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, DoubleType, FloatType, StructType, TimestampType

from callgrid.functions.dates import parse_date
from callgrid.functions.numbers import safe_numeric


class MissingColumn(ValueError):
    """A target column has no matching source column."""


def _segment(name: str) -> str:
    return name.split(".")[-1].lower()


def conform(df: DataFrame, target: StructType, date_formats: dict | None = None) -> DataFrame:
    """``df`` reshaped to ``target``: names, order and types."""
    date_formats = {k.lower(): v for k, v in (date_formats or {}).items()}
    by_segment = {}
    for name in df.columns:
        by_segment.setdefault(_segment(name), name)
    missing = [f.name for f in target.fields if _segment(f.name) not in by_segment]
    if missing:
        raise MissingColumn("target columns without a source column: " + ", ".join(missing))
    out = []
    for f in target.fields:
        src = F.col(f"`{by_segment[_segment(f.name)]}`")
        t = f.dataType
        source_type = df.schema[by_segment[_segment(f.name)]].dataType
        if isinstance(t, (FloatType, DoubleType, DecimalType)):
            expr = safe_numeric(src, t.simpleString())
        elif isinstance(t, DateType) and source_type.simpleString() == "string":
            fmt = date_formats.get(_segment(f.name))
            expr = parse_date(src, fmt) if fmt else src.try_cast(t)
        elif isinstance(t, TimestampType) and source_type.simpleString() == "string":
            expr = src.try_cast(t)
        else:
            expr = src.try_cast(t) if source_type != t else src
        out.append(expr.alias(f.name))
    return df.select(*out)
