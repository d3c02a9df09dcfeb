"""Forecast against what happened, per half hour and report group.

Facts are first summed per (date, slot, source key), which leaves few rows,
and only then matched to report groups. A source key that reaches the same
report group over several hierarchy rows counts there once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.dates import yyyymmdd
from callgrid.functions.numbers import read_number
from callgrid.functions.slots import LOCAL_OFFSET_HOURS, half_hour_label, period_hhmm
from callgrid.functions.text import default_label
from callgrid.operators.effective import DatedLink, effective_chain
from callgrid.plans import reference_sql as rsql
from callgrid.plans.agent_time import slotted
from callgrid.plans.agents import agent_key, unit_by_date
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.plans.inbound import service_chain
from callgrid.sources.tables import Tables

SLOT = ["record_date", "interval_hour"]
CELL = [*SLOT, "reportname"]


def per_report_group(totals: DataFrame, key: str, links: list[DatedLink], figures: list[str]) -> DataFrame:
    """Totals per (date, slot, ``key``) summed per report group of the key on that date."""
    matched = effective_chain(totals, links, "record_date").select(
        *SLOT, key, default_label("reportname").alias("reportname"), *figures).distinct()
    return matched.groupBy(*CELL).agg(*[F.sum(f).alias(f) for f in figures])


def forecast_by_group(forecast: DataFrame, dims: HierarchyDims, measures: list[str]) -> DataFrame:
    """Forecast measures per slot and report group, from each period's newest snapshot.

    Several rows of that snapshot give the largest value of each measure.
    Rows with an unreadable date or period, or without a report group, are left out.
    """
    period = period_hhmm("period")
    rows = forecast.select(yyyymmdd("date").alias("record_date"), "ctid", period.alias("period"), "process_date",
                           *[read_number(m).alias(m) for m in measures]).dropna(subset=["record_date", "period"])
    newest = rows.groupBy("record_date", "ctid", "period").agg(
        *[F.max(F.struct("process_date", m))[m].alias(m) for m in measures])
    slots = (newest.withColumn("interval_hour", half_hour_label(F.to_timestamp("period", "HH:mm")))
             .groupBy(*SLOT, "ctid").agg(*[F.sum(m).alias(m) for m in measures]))
    link = DatedLink(dims["forecast_report_groups"], "ctid", "fcstgrpid", "fcst_group_code_startdate",
                     "fcst_group_code_stopdate", {"reportname": "reportname"}, how="inner",
                     bound=dims.bound_for("forecast_report_groups"))
    return per_report_group(slots, "ctid", [link], measures)


def _side_by_side(actual: DataFrame, planned: DataFrame, counts: list[str], measures: list[str]) -> DataFrame:
    """Both sides per slot and report group: counts are 0 and measures NULL where a side has no row."""
    both = actual.unionByName(planned, allowMissingColumns=True)
    return both.groupBy(*CELL).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
                                   *[F.sum(m).alias(m) for m in measures])


def offered_calls(calls: DataFrame, dims: HierarchyDims, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Offered and abandoned calls per slot and report group. Repeated calls count once."""
    kept = slotted(calls.filter(F.col("callstartdt") != F.col("callenddt")), "callstartdt", offset_hours)
    totals = (kept.select(*SLOT, "service_id", "seqnum", F.col("user_id").isNull().alias("lost")).distinct()
              .groupBy(*SLOT, "service_id")
              .agg(F.count(F.lit(1)).alias("offered"), F.count_if("lost").alias("abandoned")))
    # The last link adds the super group, which these reports do not show.
    return per_report_group(totals, "service_id", service_chain(dims)[:2], ["offered", "abandoned"])


def forecast_report(calls: DataFrame, forecast: DataFrame, dims: HierarchyDims,
                    offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Offered and abandoned calls beside the forecast, with the deviation. Repeated calls count once."""
    actual = offered_calls(calls, dims, offset_hours)
    planned = forecast_by_group(forecast, dims, ["fcstcontactsreceived"]).withColumnRenamed(
        "fcstcontactsreceived", "forecast")
    deviation = F.col("offered") - F.col("forecast")
    return _side_by_side(actual, planned, ["offered", "abandoned"], ["forecast"]).select(
        "*", deviation.alias("deviation"), F.try_divide(100.0 * deviation, "forecast").alias("deviation_pct"))


def staffing(activity: DataFrame, info: DataFrame, forecast: DataFrame, dims: HierarchyDims,
             offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Agents required and scheduled beside the distinct agents logged in."""
    active = activity.filter((F.col("service_id") == 0) & (F.col("totallogintime") > 0))
    agents = slotted(active, "begintimeperioddt", offset_hours).select(
        *SLOT, agent_key("user_id").alias("externalid")).distinct()
    units = unit_by_date(info).select("record_date", "externalid", "muid")
    totals = (agents.join(units, ["record_date", "externalid"], "left")
              .groupBy(*SLOT, "muid").agg(F.count(F.lit(1)).alias("logged_in")))
    link = DatedLink(dims["mu_report_groups"], "muid", "mu_id", "nicemu_startdate", "nicemu_stopdate",
                     {"reportname": "reportname"}, bound=dims.bound_for("mu_report_groups"))
    actual = per_report_group(totals, "muid", [link], ["logged_in"])
    planned = forecast_by_group(forecast, dims, ["fcstreq", "schedopen"]).withColumnsRenamed(
        {"fcstreq": "required", "schedopen": "scheduled"})
    return _side_by_side(actual, planned, ["logged_in"], ["required", "scheduled"]).select(
        *CELL, "required", "scheduled", "logged_in", (F.col("logged_in") - F.col("required")).alias("gap"))


def interval_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast against inbound calls per half hour and report group."""
    t = Tables(spark, folder)
    return forecast_report(t["acd_calls"], t["forecast_periods"], HierarchyDims.from_tables(t))


def staffing_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Required and scheduled agents against agents logged in, per half hour and report group."""
    t = Tables(spark, folder)
    return staffing(t["agent_activity"], t["agent_info"], t["forecast_periods"], HierarchyDims.from_tables(t))


def _forecast_sql(measures: dict) -> str:
    """Forecast per slot and report group as SQL; ``measures`` maps names to source columns."""
    number = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
              "THEN CAST(trim({c}) AS DOUBLE) END")
    read = ", ".join(f"{number.format(c=c)} AS {m}" for m, c in measures.items())
    newest = ", ".join(f"max({m}) AS {m}" for m in measures)
    total = ", ".join(f"sum({m}) AS {m}" for m in measures)
    return f"""
  SELECT d, s, reportname, {total} FROM (
    SELECT DISTINCT f.*, {rsql.label("g.reportname")} AS reportname FROM (
      SELECT d, ctid, t, {rsql.slot_sql("t")} AS s, {newest} FROM (
        SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS d, ctid, try_strptime(trim(period), '%H:%M') AS t,
               process_date, {read} FROM forecast_periods)
      WHERE d IS NOT NULL AND t IS NOT NULL
        AND (d, ctid, t, process_date) IN (
          SELECT (CAST(try_strptime(date, '%Y%m%d') AS DATE), ctid, try_strptime(trim(period), '%H:%M'),
                  max(process_date)) FROM forecast_periods
          GROUP BY CAST(try_strptime(date, '%Y%m%d') AS DATE), ctid, try_strptime(trim(period), '%H:%M'))
      GROUP BY d, ctid, t) f
    JOIN forecast_report_groups g ON f.ctid = g.fcstgrpid
      AND {rsql.valid_on("f.d", "g.fcst_group_code_startdate", "g.fcst_group_code_stopdate")})
  GROUP BY d, s, reportname"""


# Reference SQL (DuckDB dialect, tables as views under their names).
INTERVAL_FORECAST_REPORT_SQL = f"""
WITH {rsql.dims_sql("lob_services_ib", "lob_report_groups_ib", "forecast_report_groups")},
c AS (SELECT seqnum, service_id, user_id, callstartdt - INTERVAL 6 HOUR AS t FROM acd_calls
      WHERE callstartdt <> callenddt),
a AS (
  SELECT CAST(t AS DATE) AS d, {rsql.slot_sql("t")} AS s, {rsql.label("g.reportname")} AS reportname,
         count(DISTINCT seqnum) AS offered, count(DISTINCT seqnum) FILTER (WHERE user_id IS NULL) AS abandoned
  FROM c LEFT JOIN lob_services_ib l ON c.service_id = l.serviceid
       AND {rsql.valid_on("CAST(t AS DATE)", "l.startdate_serviceid", "l.stopdate_serviceid")}
  LEFT JOIN lob_report_groups_ib g ON l.lobmasterid = g.lobmasterid
       AND {rsql.valid_on("CAST(t AS DATE)", "g.lobtorgstartdate", "g.lobtorgstopdate")}
  GROUP BY ALL),
p AS ({_forecast_sql({"forecast": "fcstcontactsreceived"})})
SELECT d AS record_date, s AS interval_hour, reportname, coalesce(offered, 0) AS offered,
       coalesce(abandoned, 0) AS abandoned, forecast, coalesce(offered, 0) - forecast AS deviation,
       100.0 * (coalesce(offered, 0) - forecast) / nullif(forecast, 0) AS deviation_pct
FROM a FULL JOIN p USING (d, s, reportname)
"""

STAFFING_GAP_SQL = f"""
WITH {rsql.dims_sql("mu_report_groups", "forecast_report_groups")},
u AS (
  SELECT id, d, muid FROM (
    SELECT lower(trim(externalid)) AS id, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS d, muid,
           row_number() OVER (PARTITION BY lower(trim(externalid)), try_strptime(date, '%Y%m%d')
                              ORDER BY process_date DESC, muid) AS rn FROM agent_info) WHERE rn = 1),
c AS (SELECT lower(trim(user_id)) AS id, begintimeperioddt - INTERVAL 6 HOUR AS t FROM agent_activity
      WHERE service_id = 0 AND totallogintime > 0),
a AS (
  SELECT CAST(t AS DATE) AS d, {rsql.slot_sql("t")} AS s, {rsql.label("g.reportname")} AS reportname,
         count(DISTINCT c.id) AS logged_in
  FROM c LEFT JOIN u ON c.id = u.id AND CAST(t AS DATE) = u.d
  LEFT JOIN mu_report_groups g ON u.muid = g.mu_id
       AND {rsql.valid_on("CAST(t AS DATE)", "g.nicemu_startdate", "g.nicemu_stopdate")}
  GROUP BY ALL),
p AS ({_forecast_sql({"required": "fcstreq", "scheduled": "schedopen"})})
SELECT d AS record_date, s AS interval_hour, reportname, required, scheduled, coalesce(logged_in, 0) AS logged_in,
       coalesce(logged_in, 0) - required AS gap
FROM a FULL JOIN p USING (d, s, reportname)
"""
