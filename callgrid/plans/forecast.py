"""Latest forecast per date, forecast group and period, with its report and
super group; groups without a valid hierarchy match on the date vanish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.dates import yyyymmdd
from callgrid.functions.numbers import read_number
from callgrid.functions.slots import period_hhmm
from callgrid.operators.effective import DatedLink, effective_chain
from callgrid.operators.latest import latest_per_key
from callgrid.plans import reference_sql as rsql
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.sources.tables import Tables

FORECAST_MEASURES = ("fcstcontactsreceived", "fcstaht", "fcstreq", "schedopen")


def latest_forecast(forecast: DataFrame) -> DataFrame:
    """Newest snapshot row per (date, ctid, normalised period), measures as float."""
    rows = forecast.select(
        yyyymmdd("date").alias("date_nice_active_fcst"), "ctid",
        period_hhmm("period").alias("period_nice_active_fcst"), "process_date",
        *[read_number(m).cast("float").alias(m) for m in FORECAST_MEASURES])
    return latest_per_key(rows, ["date_nice_active_fcst", "ctid", "period_nice_active_fcst"],
                          ["process_date"], list(FORECAST_MEASURES))


def forecast_table(forecast: DataFrame, dims: HierarchyDims) -> DataFrame:
    """The daily forecast table."""
    chain = [
        DatedLink(dims["forecast_report_groups"], "ctid", "fcstgrpid", "fcst_group_code_startdate",
                  "fcst_group_code_stopdate", {"reportnamemasterid": "reportnamemasterid", "reportname": "reportname"},
                  how="inner", bound=dims.bound_for("forecast_report_groups")),
        DatedLink(dims["super_groups"], "reportnamemasterid", "reportnamemasterid", "startdate_sg",
                  "stopdate_sg", {"supergroupname": "supergroupname"}, how="inner",
                  bound=dims.bound_for("super_groups")),
    ]
    enriched = effective_chain(latest_forecast(forecast), chain, "date_nice_active_fcst")
    return enriched.select(
        "period_nice_active_fcst", "date_nice_active_fcst", "supergroupname", "reportname",
        *FORECAST_MEASURES, F.month("date_nice_active_fcst").alias("month"))


def forecast_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The daily forecast table built from the tables in ``folder`` (all snapshots)."""
    t = Tables(spark, folder)
    return forecast_table(t["forecast_periods"], HierarchyDims.from_tables(t))


_NUM = ("CAST(CASE WHEN regexp_full_match(trim({c}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        "THEN CAST(trim({c}) AS DOUBLE) END AS FLOAT)")

# Reference SQL (DuckDB dialect, tables as views under their names).
FORECAST_SLOTS_SQL = f"""
WITH {rsql.dims_sql("forecast_report_groups", "super_groups")},
f AS (
  SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS d, ctid,
         strftime(try_strptime(trim(period), '%H:%M'), '%H:%M') AS p, process_date,
         {_NUM.format(c="fcstcontactsreceived")} AS fcstcontactsreceived, {_NUM.format(c="fcstaht")} AS fcstaht,
         {_NUM.format(c="fcstreq")} AS fcstreq, {_NUM.format(c="schedopen")} AS schedopen
  FROM forecast_periods),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, ctid, p ORDER BY process_date DESC,
      fcstcontactsreceived DESC NULLS LAST, fcstaht DESC NULLS LAST, fcstreq DESC NULLS LAST,
      schedopen DESC NULLS LAST) AS rn FROM f) WHERE rn = 1)
SELECT l.p AS period_nice_active_fcst, l.d AS date_nice_active_fcst, sg.supergroupname, fr.reportname,
       l.fcstcontactsreceived, l.fcstaht, l.fcstreq, l.schedopen, CAST(month(l.d) AS INTEGER) AS month
FROM l
JOIN forecast_report_groups fr ON l.ctid = fr.fcstgrpid
     AND {rsql.valid_on("l.d", "fr.fcst_group_code_startdate", "fr.fcst_group_code_stopdate")}
JOIN super_groups sg ON fr.reportnamemasterid = sg.reportnamemasterid
     AND {rsql.valid_on("l.d", "sg.startdate_sg", "sg.stopdate_sg")}
"""
