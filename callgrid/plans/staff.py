"""Agent state totals per half hour and agent for all-service rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.slots import LOCAL_OFFSET_HOURS
from callgrid.functions.text import default_label
from callgrid.operators.effective import DatedLink, effective_chain
from callgrid.plans.agent_time import agent_time, slotted
from callgrid.plans.agents import unit_by_date
from callgrid.plans import reference_sql as rsql
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.sources.tables import Tables

STATE_TOTALS = ("totallogintime", "totalidletime", "totalnotreadytime", "totalgaptime",
                "totalparkidletime", "totalparktime")


def staff_table(activity: DataFrame, intervals: DataFrame, info: DataFrame, dims: HierarchyDims,
                offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """The daily staff table."""
    rows = (activity.filter(F.col("service_id") == 0)
            .select("begintimeperioddt", F.lower("user_id").alias("user_id"), "service_id", *STATE_TOTALS))
    rows = slotted(rows, "begintimeperioddt", offset_hours)
    totals = rows.groupBy("interval_hour", "record_date", "user_id", "service_id").agg(
        *[F.sum(c).alias(c) for c in STATE_TOTALS])
    agents = agent_time(intervals, with_call=False, offset_hours=offset_hours)
    units = unit_by_date(info, trim=False).select(
        F.col("record_date"), F.col("externalid").alias("user_id"), "muid")
    joined = (totals.join(agents, ["record_date", "interval_hour", "user_id"], "left")
              .join(units, ["record_date", "user_id"], "left"))
    chain = [
        DatedLink(dims["mu_report_groups"], "muid", "mu_id", "nicemu_startdate", "nicemu_stopdate",
                  {"reportnamemasterid": "reportnamemasterid", "reportname": "reportname"},
                  bound=dims.bound_for("mu_report_groups")),
        DatedLink(dims["super_groups"], "reportnamemasterid", "reportnamemasterid", "startdate_sg",
                  "stopdate_sg", {"supergroupname": "supergroupname"}, bound=dims.bound_for("super_groups")),
    ]
    enriched = effective_chain(joined, chain, "record_date")
    out = enriched.select(
        "interval_hour", "record_date",
        default_label("supergroupname").alias("supergroupname"),
        default_label("reportname").alias("reportname"),
        "user_id", "service_id",
        *[F.col(c).cast("int").alias(c) for c in STATE_TOTALS],
        F.col("agenttime").cast("int").alias("agenttime"),
        *[F.col(m).cast("long").alias(m) for m in ("previewtime", "activetime", "wraptime", "holdtime")],
        F.month("record_date").alias("month"))
    return out.na.fill(0)


def staff_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The daily staff table built from the tables in ``folder`` (all snapshots)."""
    t = Tables(spark, folder)
    return staff_table(t["agent_activity"], t["agent_intervals"], t["agent_info"],
                       HierarchyDims.from_tables(t))


# Reference SQL (DuckDB dialect, tables as views under their names).
STAFF_ACTIVITY_SQL = f"""
WITH {rsql.dims_sql("mu_report_groups", "super_groups")},
a AS (
  SELECT {rsql.slot_sql("begintimeperioddt - INTERVAL 6 HOUR")} AS interval_hour,
         CAST(begintimeperioddt - INTERVAL 6 HOUR AS DATE) AS record_date, lower(user_id) AS user_id, service_id,
         sum(totallogintime) AS totallogintime, sum(totalidletime) AS totalidletime,
         sum(totalnotreadytime) AS totalnotreadytime, sum(totalgaptime) AS totalgaptime,
         sum(totalparkidletime) AS totalparkidletime, sum(totalparktime) AS totalparktime
  FROM agent_activity WHERE service_id = 0 GROUP BY 1, 2, 3, 4),
ag AS ({rsql.agent_time_sql(False)}),
u AS (
  SELECT externalid, record_date, muid FROM (
    SELECT lower(externalid) AS externalid, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS record_date, muid,
           row_number() OVER (PARTITION BY lower(externalid), CAST(try_strptime(date, '%Y%m%d') AS DATE)
                              ORDER BY process_date DESC, muid ASC) AS rn
    FROM agent_info WHERE try_strptime(date, '%Y%m%d') IS NOT NULL) WHERE rn = 1)
SELECT a.interval_hour, a.record_date, {rsql.label("sg.supergroupname")} AS supergroupname,
       {rsql.label("mr.reportname")} AS reportname, a.user_id, a.service_id,
       CAST(coalesce(a.totallogintime, 0) AS INTEGER) AS totallogintime,
       CAST(coalesce(a.totalidletime, 0) AS INTEGER) AS totalidletime,
       CAST(coalesce(a.totalnotreadytime, 0) AS INTEGER) AS totalnotreadytime,
       CAST(coalesce(a.totalgaptime, 0) AS INTEGER) AS totalgaptime,
       CAST(coalesce(a.totalparkidletime, 0) AS INTEGER) AS totalparkidletime,
       CAST(coalesce(a.totalparktime, 0) AS INTEGER) AS totalparktime,
       CAST(coalesce(ag.agenttime, 0) AS INTEGER) AS agenttime,
       CAST(coalesce(ag.previewtime, 0) AS BIGINT) AS previewtime, CAST(coalesce(ag.activetime, 0) AS BIGINT) AS activetime,
       CAST(coalesce(ag.wraptime, 0) AS BIGINT) AS wraptime, CAST(coalesce(ag.holdtime, 0) AS BIGINT) AS holdtime,
       CAST(month(a.record_date) AS INTEGER) AS month
FROM a
LEFT JOIN ag ON a.record_date = ag.record_date AND a.interval_hour = ag.interval_hour AND a.user_id = ag.user_id
LEFT JOIN u ON a.record_date = u.record_date AND a.user_id = u.externalid
LEFT JOIN mu_report_groups mr ON u.muid = mr.mu_id
            AND {rsql.valid_on("a.record_date", "mr.nicemu_startdate", "mr.nicemu_stopdate")}
LEFT JOIN super_groups sg ON mr.reportnamemasterid = sg.reportnamemasterid
            AND {rsql.valid_on("a.record_date", "sg.startdate_sg", "sg.stopdate_sg")}
"""
