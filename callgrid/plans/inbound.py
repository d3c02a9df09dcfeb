"""Inbound calls per call row in local half-hour slots.

Calls are enriched with their queue and agent times, the agent handling
time of the same call and slot, and the report and super group that the
service belonged to on the call's date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.slots import LOCAL_OFFSET_HOURS
from callgrid.functions.text import default_label
from callgrid.operators.effective import DatedLink, effective_chain
from callgrid.operators.sizing import broadcast_within
from callgrid.plans.agent_time import AGENT_MEASURES, agent_time, slotted
from callgrid.plans import reference_sql as rsql
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.sources.tables import Tables

INBOUND_COLUMNS = (
    "interval_hour", "record_date", "supergroupname", "reportname", "service_id", "user_id",
    "calltypeid", "callactionid", "queuetime", "agentime_calc", "agenttime", "previewtime",
    "activetime", "wraptime", "holdtime", "month",
)


def real_time(c: str) -> Column:
    """The timestamp, or NULL for the 1900 sentinel (and earlier)."""
    return F.when(F.year(c) > 1900, F.col(c))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds (fractional), 0 when either end is NULL."""
    diff = (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / 1e6
    return F.when(start.isNull() | end.isNull(), F.lit(0.0)).otherwise(diff)


def service_chain(dims: HierarchyDims) -> list[DatedLink]:
    """service id -> line of business -> report group -> super group (left joins)."""
    return [
        DatedLink(dims["lob_services_ib"], "service_id", "serviceid", "startdate_serviceid",
                  "stopdate_serviceid", {"lobmasterid": "lobmasterid"}, bound=dims.bound_for("lob_services_ib")),
        DatedLink(dims["lob_report_groups_ib"], "lobmasterid", "lobmasterid", "lobtorgstartdate",
                  "lobtorgstopdate", {"reportnamemasterid": "reportnamemasterid", "reportname": "reportname"},
                  bound=dims.bound_for("lob_report_groups_ib")),
        DatedLink(dims["super_groups"], "reportnamemasterid", "reportnamemasterid", "startdate_sg",
                  "stopdate_sg", {"supergroupname": "supergroupname"}, bound=dims.bound_for("super_groups")),
    ]


def inbound_calls(calls: DataFrame, intervals: DataFrame, dims: HierarchyDims,
                  offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """The daily inbound table (one row per kept call row and hierarchy match)."""
    base = (calls.filter(F.col("callstartdt") != F.col("callenddt"))
            .select("seqnum", "service_id", F.lower("user_id").alias("user_id"), "calltypeid",
                    "callactionid", "callstartdt",
                    real_time("queuestartdt").alias("queuestartdt"),
                    real_time("queueenddt").alias("queueenddt"),
                    real_time("conncleardt").alias("conncleardt")))
    base = slotted(base, "callstartdt", offset_hours).select(
        "interval_hour", "record_date", "service_id", "seqnum", "user_id", "calltypeid", "callactionid",
        seconds_between(F.col("queuestartdt"), F.col("queueenddt")).alias("queuetime"),
        seconds_between(F.col("queueenddt"), F.col("conncleardt")).alias("agentime_calc"))
    agents = agent_time(intervals, with_call=True, offset_hours=offset_hours)
    joined = base.join(agents, ["record_date", "interval_hour", "seqnum", "user_id"], "left")
    joined = joined.na.fill(0, subset=list(AGENT_MEASURES))
    enriched = effective_chain(joined, service_chain(dims), "record_date")
    return enriched.select(
        "interval_hour", "record_date",
        default_label("supergroupname").alias("supergroupname"),
        default_label("reportname").alias("reportname"),
        "service_id", "user_id", "calltypeid", "callactionid", "queuetime", "agentime_calc",
        *[F.col(m).cast("long").alias(m) for m in AGENT_MEASURES],
        F.month("record_date").alias("month"))


def inbound_half_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound table built from the tables in ``folder`` (all hierarchy snapshots)."""
    t = Tables(spark, folder)
    return inbound_calls(t["acd_calls"], t["agent_intervals"], HierarchyDims.from_tables(t))


def inbound_slot_totals(contacts: DataFrame, intervals: DataFrame, dims: HierarchyDims,
                        offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Second inbound view: contact totals per (date, slot, list) full-outer
    joined to the agent time of the same slot, then the list's line of
    business, report group and super group on the date.

    Agent time is summed per slot before the join, so each contact group
    meets one slot row (no pairing of contacts with individual interactions).
    """
    base = slotted(contacts.select("time_of_contact", "contact_list_name", "response_status",
                                   "total_number_of_records"), "time_of_contact", offset_hours)
    totals = base.groupBy("record_date", "interval_hour", "contact_list_name").agg(
        F.sum("total_number_of_records").alias("total_number_of_records"),
        F.count_if(F.col("response_status") != "").alias("records_with_response_status"))
    agents = agent_time(intervals, with_call=False, offset_hours=offset_hours).groupBy(
        "record_date", "interval_hour").agg(*[F.sum(m).alias(m) for m in AGENT_MEASURES])
    joined = totals.join(agents, ["record_date", "interval_hour"], "full_outer")
    lists = dims["lob_lists"].select(F.col("listname").alias("__listname"), "lobmasterid").distinct()
    joined = joined.join(broadcast_within(lists, dims.bound_for("lob_lists")),
                         F.col("contact_list_name") == F.col("__listname"),
                         "left").drop("__listname")
    chain = [
        DatedLink(dims["lob_report_groups_list"], "lobmasterid", "lobmasterid", "lobtorgstartdate",
                  "lobtorgstopdate", {"reportnamemasterid": "reportnamemasterid", "reportname": "reportname"},
                  bound=dims.bound_for("lob_report_groups_list")),
        DatedLink(dims["super_groups"], "reportnamemasterid", "reportnamemasterid", "startdate_sg",
                  "stopdate_sg", {"supergroupname": "supergroupname"}, bound=dims.bound_for("super_groups")),
    ]
    enriched = effective_chain(joined, chain, "record_date")
    out = enriched.select(
        "interval_hour", "record_date",
        default_label("supergroupname").alias("supergroupname"),
        default_label("reportname").alias("reportname"),
        F.coalesce("contact_list_name", F.lit("")).alias("contact_list_name"),
        F.coalesce(F.col("total_number_of_records"), F.lit(0)).cast("long").alias("total_number_of_records"),
        F.coalesce(F.col("records_with_response_status"), F.lit(0)).cast("long")
         .alias("records_with_response_status"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in AGENT_MEASURES],
        F.month("record_date").alias("month"))
    return out


def inbound_outer_slots(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inbound_slot_totals(t["contact_events"], t["agent_intervals"], HierarchyDims.from_tables(t))


# Reference SQL (DuckDB dialect, tables as views under their names).
INBOUND_HALF_HOUR_SQL = f"""
WITH {rsql.dims_sql("lob_services_ib", "lob_report_groups_ib", "super_groups")},
calls AS (
  SELECT seqnum, service_id, lower(user_id) AS user_id, calltypeid, callactionid,
         callstartdt - INTERVAL 6 HOUR AS t,
         CASE WHEN year(queuestartdt) > 1900 THEN queuestartdt END AS qs,
         CASE WHEN year(queueenddt) > 1900 THEN queueenddt END AS qe,
         CASE WHEN year(conncleardt) > 1900 THEN conncleardt END AS cc
  FROM acd_calls WHERE callstartdt <> callenddt),
base AS (
  SELECT {rsql.slot_sql("t")} AS interval_hour, CAST(t AS DATE) AS record_date, service_id, seqnum, user_id,
         calltypeid, callactionid,
         CASE WHEN qs IS NULL OR qe IS NULL THEN 0.0 ELSE (epoch_us(qe) - epoch_us(qs)) / 1e6 END AS queuetime,
         CASE WHEN qe IS NULL OR cc IS NULL THEN 0.0 ELSE (epoch_us(cc) - epoch_us(qe)) / 1e6 END AS agentime_calc
  FROM calls),
ag AS ({rsql.agent_time_sql(True)})
SELECT b.interval_hour, b.record_date, {rsql.label("sg.supergroupname")} AS supergroupname,
       {rsql.label("rg.reportname")} AS reportname, b.service_id, b.user_id, b.calltypeid, b.callactionid,
       b.queuetime, b.agentime_calc,
       CAST(coalesce(ag.agenttime, 0) AS BIGINT) AS agenttime, CAST(coalesce(ag.previewtime, 0) AS BIGINT) AS previewtime,
       CAST(coalesce(ag.activetime, 0) AS BIGINT) AS activetime, CAST(coalesce(ag.wraptime, 0) AS BIGINT) AS wraptime,
       CAST(coalesce(ag.holdtime, 0) AS BIGINT) AS holdtime, CAST(month(b.record_date) AS INTEGER) AS month
FROM base b
LEFT JOIN ag ON b.record_date = ag.record_date AND b.interval_hour = ag.interval_hour AND b.seqnum = ag.seqnum
            AND b.user_id = ag.user_id
LEFT JOIN lob_services_ib s ON b.service_id = s.serviceid
            AND {rsql.valid_on("b.record_date", "s.startdate_serviceid", "s.stopdate_serviceid")}
LEFT JOIN lob_report_groups_ib rg ON s.lobmasterid = rg.lobmasterid
            AND {rsql.valid_on("b.record_date", "rg.lobtorgstartdate", "rg.lobtorgstopdate")}
LEFT JOIN super_groups sg ON rg.reportnamemasterid = sg.reportnamemasterid
            AND {rsql.valid_on("b.record_date", "sg.startdate_sg", "sg.stopdate_sg")}
"""
