"""Input and output checks: latest dates, per-table checks, verdicts, control figures.

Each check is one aggregate job over a union of the tables' date columns,
never one ``count()`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OK, ERROR = "Ok", "Error"
NO_RECORDS = "No records available"


def dated_union(dated: dict) -> DataFrame:
    """``{table_name: (frame, date expression)}`` -> (table_name, order, d) rows."""
    parts = []
    for i, (name, (df, expr)) in enumerate(dated.items(), start=1):
        parts.append(df.select(F.lit(name).alias("table_name"), F.lit(i).alias("check_number"),
                               expr.alias("d")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_dates(dated: dict, overall: str = "all") -> DataFrame:
    """Max non-NULL date per table plus one overall row (a rollup, one pass)."""
    u = dated_union(dated)
    per = u.groupBy("table_name", "check_number").agg(F.max("d").alias("max_date"))
    total = u.agg(F.max("d").alias("max_date")).select(
        F.lit(overall).alias("table_name"), F.lit(len(dated) + 1).alias("check_number"), "max_date")
    names = u.sparkSession.createDataFrame([(n, i) for i, n in enumerate(dated, start=1)],
                                           "table_name string, check_number int")
    per = names.join(per, ["table_name", "check_number"], "left")
    return per.unionByName(total).select("table_name", "max_date")


def table_checks(dated: dict, cut) -> DataFrame:
    """Per table (numbered in order): rows with date >= cut, Ok/Error and comment."""
    u = dated_union(dated)
    counts = u.groupBy("table_name", "check_number").agg(
        F.count_if(F.col("d") >= F.lit(cut).cast("date")).cast("long").alias("records"))
    names = u.sparkSession.createDataFrame([(n, i) for i, n in enumerate(dated, start=1)],
                                           "table_name string, check_number int")
    full = names.join(counts, ["table_name", "check_number"], "left").fillna(0, subset=["records"])
    ok = F.col("records") > 0
    return full.select("check_number", "table_name", "records",
                       F.when(ok, OK).otherwise(ERROR).alias("status"),
                       F.when(ok, "-").otherwise(NO_RECORDS).alias("comment"))


def input_verdict(tables: dict, cut) -> DataFrame:
    """``{table_name: (frame, [date expressions])}``: per table, whether any /
    all of its date columns have a non-NULL value on or after ``cut``."""
    parts = []
    for name, (df, exprs) in tables.items():
        c = F.lit(cut).cast("date")
        flags = [F.coalesce(F.bool_or(e >= c), F.lit(False)) for e in exprs]
        anyf = flags[0]
        allf = flags[0]
        for f in flags[1:]:
            anyf = anyf | f
            allf = allf & f
        parts.append(df.agg(anyf.alias("any_ok"), allf.alias("all_ok")).select(
            F.lit(name).alias("table_name"), "any_ok", "all_ok"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("verdict", F.when(F.col("any_ok"), "Completed").otherwise("Warning"))


def partition_controls(history: DataFrame, date_col: str = "fecha",
                       partition_col: str = "partition_month") -> DataFrame:
    """Per partition: earliest and latest date, non-NULL dates and all rows."""
    return history.groupBy(partition_col).agg(
        F.min(date_col).alias(f"min_{date_col}"), F.max(date_col).alias(f"max_{date_col}"),
        F.count(date_col).cast("long").alias("filled"), F.count(F.lit(1)).cast("long").alias("rows"))


def default_cut(dated: dict):
    """First day of the month of the latest date over the tables (a small
    one-row aggregate read back to the driver)."""
    u = dated_union(dated)
    row = u.agg(F.trunc(F.max("d"), "month").alias("cut")).first()
    return row.cut
