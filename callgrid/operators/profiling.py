"""Profiling and conversion of delivered text columns.

All checks over a table's text columns are computed in one aggregate pass
(one job, map-side combined) and returned as one row per column. Rewriting a
table with the decided conversions reads back only that small report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.functions.numbers import DECIMAL_PATTERN, read_number

CURRENCY_SIGNS = r"[$€]"


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def _parses(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def _rule_value(name: str, rule: str) -> Column:
    c = F.col(name)
    if rule == "a":
        return c
    if rule == "b":
        return F.regexp_replace(F.trim(c), CURRENCY_SIGNS, "")
    if rule == "c":
        return F.trim(F.regexp_replace(c, CURRENCY_SIGNS, ""))
    raise ValueError(f"unknown detection rule {rule!r}; use 'a', 'b' or 'c'")


def _per_column(df: DataFrame, exprs: dict) -> DataFrame:
    """Evaluate named per-column count expressions in one pass and unpivot to
    one row per column (``column_name`` plus the named figures)."""
    cols = string_columns(df)
    if not cols:
        fields = ", ".join(f"{k} long" for k in exprs)
        return df.sparkSession.createDataFrame([], f"column_name string, rows long, {fields}")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        for k, make in exprs.items():
            aggs.append(F.count_if(make(c)).cast("long").alias(f"{k}__{c}"))
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{k}__{c}`").alias(k) for k in exprs])
               for c in cols]
    return one.select(F.col("__rows").alias("rows"), F.explode(F.array(*structs)).alias("s")).select(
        "s.column_name", "rows", *[f"s.{k}" for k in exprs])


def numeric_detection(df: DataFrame, rule: str = "c") -> DataFrame:
    """Per text column: rows, values that parse under ``rule`` and the decision.

    a: raw text, converted when failures (NULL included) are under 10 % of rows;
    b: trimmed then ``$``/``€`` removed, converted when any value parses;
    c: ``$``/``€`` removed then trimmed, converted when more than 80 % parse.
    """
    report = _per_column(df, {"parsed": lambda c: _parses(_rule_value(c, rule))})
    rows, parsed = F.col("rows"), F.col("parsed")
    decide = {"a": (rows - parsed) < rows * 0.1, "b": parsed >= 1, "c": parsed > rows * 0.8}[rule]
    return report.select("column_name", "rows", "parsed", decide.alias("converted"))


def apply_numeric_detection(df: DataFrame, report: DataFrame, rule: str = "c") -> DataFrame:
    """Rewrite ``df`` with the converted columns as double (failures NULL)."""
    chosen = {r.column_name for r in report.filter("converted").select("column_name").collect()}
    out = []
    for f in df.schema.fields:
        if f.name in chosen:
            v = _rule_value(f.name, rule)
            out.append(F.when(_parses(v), v.cast("double")).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def unparsable_columns(df: DataFrame) -> DataFrame:
    """Text columns with at least one NULL or non-numeric raw value, and how many."""
    report = _per_column(df, {"bad": lambda c: ~_parses(F.col(c))})
    return report.filter(F.col("bad") > 0).select("column_name", "bad")


def all_or_nothing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per named column: non-empty values that do not parse; converted when none."""
    aggs = [F.count_if(F.col(c).isNotNull() & (F.col(c) != "") & ~_parses(F.col(c))).cast("long").alias(c)
            for c in columns]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("failed")) for c in columns]
    return (one.select(F.explode(F.array(*structs)).alias("s"))
            .select("s.column_name", "s.failed", (F.col("s.failed") == 0).alias("converted")))


def apply_all_or_nothing(df: DataFrame, report: DataFrame) -> DataFrame:
    """Converted columns as double (empty text NULL), the others left as text."""
    chosen = {r.column_name for r in report.filter("converted").select("column_name").collect()}
    return df.select(*[F.when(_parses(F.col(f.name)), F.col(f.name).cast("double")).alias(f.name)
                       if f.name in chosen else F.col(f.name) for f in df.schema.fields])


def model_ready(df: DataFrame, value: str, factors: list[str]) -> DataFrame:
    """Rows for a test: value as double (infinite -> NULL), rows with a NULL in
    the value or a factor dropped."""
    v = F.col(value).cast("string").try_cast("double")
    v = F.when(F.isnan(v) | (F.abs(v) == float("inf")), None).otherwise(v)
    return df.select(v.alias(value), *factors).na.drop(subset=[value, *factors])


def model_clean_report(df: DataFrame, value: str, factors: list[str]) -> DataFrame:
    """rows_in, rows_out and NULL cells among the used columns before dropping."""
    v = F.col(value).cast("string").try_cast("double")
    v = F.when(F.isnan(v) | (F.abs(v) == float("inf")), None).otherwise(v)
    used = [v.alias(value), *[F.col(f) for f in factors]]
    coerced = df.select(*used)
    nulls = sum((F.col(c).isNull().cast("long") for c in [value, *factors]), F.lit(0).cast("long"))
    complete = F.lit(True)
    for c in [value, *factors]:
        complete = complete & F.col(c).isNotNull()
    return coerced.agg(F.count(F.lit(1)).alias("rows_in"), F.count_if(complete).cast("long").alias("rows_out"),
                       F.sum(nulls).cast("long").alias("null_cells")).select(
        "rows_in", "rows_out", F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"))


def threshold_flags(df: DataFrame, keys: list[str], metrics: list[str],
                    high: float = 400.0, low: float = 200.0) -> DataFrame:
    """One row per input row and metric: the metric read as a number and a
    flag, ``high`` above ``high``, ``low`` below ``low``, else NULL."""
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), read_number(m).alias("value"))
                                for m in metrics])).alias("p")
    long = df.select(*keys, pairs).select(*keys, "p.metric", "p.value")
    flag = F.when(F.col("value") > high, "high").when(F.col("value") < low, "low")
    return long.withColumn("flag", flag)
