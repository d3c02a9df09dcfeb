"""Input checks and delivered-text profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from callgrid.functions.dates import COMPACT, ISO, parse_date_any, yyyymmdd
from callgrid.functions.numbers import decimal_comma_number
from callgrid.operators import profiling, quality
from callgrid.sinks.catalog import fresh_database
from callgrid.sinks.conform import conform
from callgrid.sinks.writers import staged_replace
from callgrid.sources.tables import Tables

FORECAST_MEASURES = ["fcstcontactsreceived", "fcstaht", "fcstreq", "schedopen"]


def business_dates(t: Tables) -> dict:
    """The daily tables and their business date, in check order."""
    return {
        "account_daily": (t["account_daily"], F.col("fecha")),
        "agent_info": (t["agent_info"], yyyymmdd("date")),
        "adherence_summary": (t["adherence_summary"], yyyymmdd("date")),
        "forecast_periods": (t["forecast_periods"], yyyymmdd("date")),
    }


def latest_date_across(spark: SparkSession, folder: str) -> DataFrame:
    """Latest business date per daily table and overall."""
    return quality.latest_dates(business_dates(Tables(spark, folder)))


def input_table_checks(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """Per-table check from ``cut`` on (default: first day of the latest month)."""
    dated = business_dates(Tables(spark, folder))
    if cut is None:
        cut = quality.default_cut(dated)
    return quality.table_checks(dated, cut)


def input_verdict(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """Verdict per table over all its date columns (default cut as above)."""
    t = Tables(spark, folder)
    if cut is None:
        cut = quality.default_cut(business_dates(t))
    def either(c):
        return parse_date_any(c, (COMPACT, ISO))

    tables = {
        "account_daily": (t["account_daily"], [F.col("fecha")]),
        "agent_info": (t["agent_info"], [either("date"), either("process_date")]),
        "adherence_summary": (t["adherence_summary"], [either("date"), either("process_date")]),
        "forecast_periods": (t["forecast_periods"], [either("date"), either("process_date")]),
    }
    return quality.input_verdict(tables, cut)


def numeric_autodetect(spark: SparkSession, folder: str, table: str = "forecast_periods",
                       rule: str = "c", target: str | None = None) -> DataFrame:
    """Which text columns hold numbers under detection rule a, b or c.

    The table with those columns as double is written to the table ``target``
    (in a new database by default).
    """
    rows = Tables(spark, folder)[table]
    report = _decided(profiling.numeric_detection(rows, rule))
    staged_replace(profiling.apply_numeric_detection(rows, report, rule), target or f"{fresh_database(spark, 'numeric')}.{table}")
    return report


def _decided(report: DataFrame) -> DataFrame:
    """The report (one row per column) as fixed rows, so that writing by it does not compute it again."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def unparsable_text_columns(spark: SparkSession, folder: str, table: str = "forecast_periods") -> DataFrame:
    """Text columns with at least one value that is not a number."""
    return profiling.unparsable_columns(Tables(spark, folder)[table])


def all_or_nothing_cast(spark: SparkSession, folder: str, table: str = "forecast_periods",
                        columns: list[str] | None = None, target: str | None = None) -> DataFrame:
    """Per named column: failed conversions and whether the column converts.

    The table with the converted columns as double is written to the table
    ``target`` (in a new database by default).
    """
    rows = Tables(spark, folder)[table]
    report = _decided(profiling.all_or_nothing(rows, columns or FORECAST_MEASURES))
    staged_replace(profiling.apply_all_or_nothing(rows, report), target or f"{fresh_database(spark, 'cast')}.{table}")
    return report


def model_clean_report(spark: SparkSession, folder: str, value: str = "totalact",
                       factors: list[str] | None = None) -> DataFrame:
    """Rows in, rows kept and NULL cells when preparing rows for a test."""
    return profiling.model_clean_report(Tables(spark, folder)["adherence_summary"], value,
                                        factors or ["attribute", "muid"])


def decimal_comma_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast measures read with decimal commas, failures as 0.0."""
    f = Tables(spark, folder)["forecast_periods"]
    return f.select("date", "period", "ctid", "process_date",
                    *[decimal_comma_number(m).alias(m) for m in FORECAST_MEASURES])


def threshold_flags(spark: SparkSession, folder: str, table: str = "forecast_periods",
                    keys: list[str] | None = None, metrics: list[str] | None = None) -> DataFrame:
    """High/low flag per row and metric."""
    return profiling.threshold_flags(Tables(spark, folder)[table], keys or ["date", "period", "ctid", "process_date"],
                                     metrics or FORECAST_MEASURES)


# Typed target of the conformed forecast table.
FORECAST_TARGET = StructType([
    StructField("date_fcst", DateType()), StructField("period", StringType()),
    StructField("ctid", IntegerType()), StructField("ctname", StringType()),
    StructField("fcstcontactsreceived", DoubleType()), StructField("fcstaht", DoubleType()),
    StructField("fcstreq", DoubleType()), StructField("schedopen", DoubleType()),
    StructField("process_date", StringType()),
])


def forecast_conformed(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast rows shaped to ``FORECAST_TARGET`` (source ``date`` feeds ``date_fcst``)."""
    f = Tables(spark, folder)["forecast_periods"].withColumnRenamed("date", "date_fcst")
    return conform(f, FORECAST_TARGET, {"date_fcst": COMPACT})



# Reference SQL (DuckDB dialect, tables as views under their names).
_DATES = """
  SELECT 'account_daily' AS table_name, 1 AS check_number, fecha AS d FROM account_daily
  UNION ALL SELECT 'agent_info', 2, CAST(try_strptime(date, '%Y%m%d') AS DATE) FROM agent_info
  UNION ALL SELECT 'adherence_summary', 3, CAST(try_strptime(date, '%Y%m%d') AS DATE) FROM adherence_summary
  UNION ALL SELECT 'forecast_periods', 4, CAST(try_strptime(date, '%Y%m%d') AS DATE) FROM forecast_periods"""

LATEST_DATE_ACROSS_SQL = f"""
WITH u AS ({_DATES})
SELECT table_name, max(d) AS max_date FROM u GROUP BY table_name
UNION ALL SELECT 'all', max(d) FROM u
"""

INPUT_TABLE_CHECKS_SQL = f"""
WITH u AS ({_DATES}), cut AS (SELECT date_trunc('month', max(d)) AS c FROM u),
n AS (SELECT check_number, table_name, count(*) FILTER (WHERE d >= (SELECT c FROM cut)) AS records
      FROM u GROUP BY check_number, table_name)
SELECT CAST(check_number AS INTEGER) AS check_number, table_name, records,
       CASE WHEN records > 0 THEN 'Ok' ELSE 'Error' END AS status,
       CASE WHEN records > 0 THEN '-' ELSE 'No records available' END AS comment
FROM n
"""

_EITHER = ("coalesce(CAST(try_strptime({c}, '%Y%m%d') AS DATE), "
           "CAST(try_strptime({c}, '%Y-%m-%d') AS DATE))")

INPUT_VERDICT_SQL = f"""
WITH cut AS (SELECT date_trunc('month', max(d)) AS c FROM ({_DATES})),
v AS (
  SELECT 'account_daily' AS table_name,
         coalesce(bool_or(fecha >= (SELECT c FROM cut)), false) AS any_ok,
         coalesce(bool_or(fecha >= (SELECT c FROM cut)), false) AS all_ok
  FROM account_daily
  UNION ALL
  SELECT t, coalesce(bool_or(a), false) OR coalesce(bool_or(b), false),
         coalesce(bool_or(a), false) AND coalesce(bool_or(b), false) FROM (
    SELECT 'agent_info' AS t, {_EITHER.format(c="date")} >= (SELECT c FROM cut) AS a,
           {_EITHER.format(c="process_date")} >= (SELECT c FROM cut) AS b FROM agent_info
    UNION ALL
    SELECT 'adherence_summary', {_EITHER.format(c="date")} >= (SELECT c FROM cut),
           {_EITHER.format(c="process_date")} >= (SELECT c FROM cut) FROM adherence_summary
    UNION ALL
    SELECT 'forecast_periods', {_EITHER.format(c="date")} >= (SELECT c FROM cut),
           {_EITHER.format(c="process_date")} >= (SELECT c FROM cut) FROM forecast_periods) GROUP BY t)
SELECT table_name, any_ok, all_ok, CASE WHEN any_ok THEN 'Completed' ELSE 'Warning' END AS verdict FROM v
"""

_FORECAST_TEXT = ("date", "period", "ctname", "fcstcontactsreceived", "fcstaht", "fcstreq", "schedopen",
                  "process_date")
_PARSES = "coalesce(regexp_full_match({v}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'), false)"

_RULE_C = "trim(regexp_replace({c}, '[$€]', '', 'g'))"

_RULE_C_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_PARSES.format(v=_RULE_C.format(c=c))}) AS parsed FROM forecast_periods"
    for c in _FORECAST_TEXT)
NUMERIC_AUTODETECT_SQL = (f"SELECT column_name, rows, parsed, parsed > rows * 0.8 AS converted FROM (\n"
                          f"{_RULE_C_COUNTS})")

UNPARSABLE_TEXT_COLUMNS_SQL = "SELECT column_name, bad FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT {_PARSES.format(v=c)}) AS bad FROM forecast_periods"
    for c in _FORECAST_TEXT) + ") WHERE bad > 0"

ALL_OR_NOTHING_CAST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' "
    f"AND NOT {_PARSES.format(v=c)}) AS failed, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND NOT {_PARSES.format(v=c)}) = 0 AS converted "
    "FROM forecast_periods" for c in FORECAST_MEASURES)

MODEL_CLEAN_REPORT_SQL = """
WITH v AS (SELECT CAST(totalact AS DOUBLE) AS totalact, attribute, muid FROM adherence_summary)
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE totalact IS NOT NULL AND attribute IS NOT NULL AND muid IS NOT NULL) AS rows_out,
       CAST(coalesce(sum(CAST(totalact IS NULL AS BIGINT) + CAST(attribute IS NULL AS BIGINT)
                         + CAST(muid IS NULL AS BIGINT)), 0) AS BIGINT) AS null_cells
FROM v
"""

_READ = "CASE WHEN {p} THEN CAST(trim({v}) AS DOUBLE) END"

DECIMAL_COMMA_FILL_SQL = "SELECT date, period, ctid, process_date, " + ", ".join(
    "coalesce(" + _READ.format(p=_PARSES.format(v=f"trim(replace({c}, ',', '.'))"), v=f"replace({c}, ',', '.')")
    + f", 0.0) AS {c}" for c in FORECAST_MEASURES) + " FROM forecast_periods"

THRESHOLD_FLAGS_SQL = "\nUNION ALL\n".join(
    f"SELECT date, period, ctid, process_date, '{c}' AS metric, v AS value, "
    "CASE WHEN v > 400 THEN 'high' WHEN v < 200 THEN 'low' END AS flag FROM (SELECT *, "
    + _READ.format(p=_PARSES.format(v=f"trim({c})"), v=c) + " AS v FROM forecast_periods)"
    for c in FORECAST_MEASURES)

_SAFE = ("CASE WHEN regexp_full_match(regexp_replace({c}, '[^0-9.\\-]', '', 'g'), '-?\\d+(\\.\\d+)?') "
         "THEN CAST(regexp_replace({c}, '[^0-9.\\-]', '', 'g') AS DOUBLE) END")

FORECAST_CONFORMED_SQL = ("SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date_fcst, period, ctid, ctname, "
                          + ", ".join(f"{_SAFE.format(c=c)} AS {c}" for c in FORECAST_MEASURES)
                          + ", process_date FROM forecast_periods")
