"""Where agents' work and their planned places don't meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.dates import yyyymmdd
from callgrid.functions.slots import LOCAL_OFFSET_HOURS, local_time
from callgrid.plans.agents import agent_key
from callgrid.sources.tables import Tables


def list_coverage(placements: DataFrame, contacts: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Agents placed on every dialer list and day against the agents who worked it.

    Both sides become counts per (date, list, agent) before they meet, so
    repeated placements and busy lists are combined before any shuffle.
    """
    placed = placements.select(yyyymmdd("date").alias("record_date"), F.upper(F.trim("listname")).alias("listname"),
                               agent_key("loginid").alias("agent"), F.lit(0).alias("made"), F.lit(True).alias("placed"))
    worked = contacts.dropDuplicates(["seqnum"]).select(
        F.to_date(local_time("time_of_contact", offset_hours)).alias("record_date"), F.upper(F.trim("contact_list_name")).alias("listname"),
        agent_key("agent_login_name").alias("agent"), F.lit(1).alias("made"), F.lit(False).alias("placed"))
    per_agent = (placed.dropna(subset=["record_date", "listname"]).union(worked)
                 .groupBy("record_date", "listname", "agent").agg(F.sum("made").alias("made"), F.bool_or("placed").alias("placed")))
    known, worked_it = F.col("agent").isNotNull(), F.col("made") > 0
    counts = per_agent.groupBy("record_date", "listname").agg(
        F.count_if("placed").alias("placed"), F.count_if(known & worked_it).alias("worked"),
        F.count_if(known & worked_it & F.col("placed")).alias("placed_worked"), F.sum("made").alias("contacts"),
        F.coalesce(F.sum(F.when(known & ~F.col("placed"), F.col("made"))), F.lit(0)).alias("unplaced_contacts"),
        F.coalesce(F.sum(F.when(~known, F.col("made"))), F.lit(0)).alias("no_agent_contacts"))
    return counts.withColumn("coverage_pct", F.try_divide(100.0 * F.col("placed_worked"), "placed"))


def time_findings(intervals: DataFrame, calls: DataFrame, contacts: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Agent time per month, source and the reason why it doesn't reach the daily tables (``matched`` where it does).

    Calls and contacts become one table with a row per call id, in which a call
    comes before a contact. Agent time is summed per call id, agent, half hour
    and month before it is matched.
    """
    half_hour = lambda c: F.floor(F.unix_micros(F.col(c).cast("timestamp")) / 1_800_000_000)
    inbound = calls.select("seqnum", F.lit(0).alias("later"), F.lit("inbound").alias("source"), F.col("user_id").alias("agent"),
                           half_hour("callstartdt").alias("slot"), F.coalesce(F.col("callenddt") == F.col("callstartdt"), F.lit(True)).alias("dropped"))
    outbound = contacts.select("seqnum", F.lit(1).alias("later"), F.lit("outbound").alias("source"), F.col("agent_login_name").alias("agent"),
                               half_hour("time_of_contact").alias("slot"), F.lit(False).alias("dropped"))
    interactions = inbound.union(outbound).groupBy("seqnum").agg(F.min(F.struct("later", "source", "agent", "slot", "dropped")).alias("own"))
    worked = (intervals.filter("agenttime > 0")
              .groupBy("seqnum", "user_id", half_hour("interactionstartdt").alias("at"),
                       F.date_format(local_time("interactionstartdt", offset_hours), "yyyy-MM").alias("month"))
              .agg(F.count(F.lit(1)).alias("intervals"), F.sum("agenttime").alias("agent_seconds")))
    own = F.col("own.agent")
    finding = (F.when(F.col("own").isNull(), "no interaction").when(F.col("own.dropped"), "dropped call").when(own.isNull(), "no agent")
               .when(F.lower(F.trim(own)) != F.lower(F.trim("user_id")), "other agent").when(F.lower(own) != F.lower("user_id"), "padded id")
               .when(F.col("own.slot") != F.col("at"), "other slot").otherwise("matched"))
    return (worked.join(interactions, "seqnum", "left")
            .groupBy("month", F.coalesce(F.col("own.source"), F.lit("none")).alias("source"), finding.alias("finding"))
            .agg(F.sum("intervals").alias("intervals"), F.sum("agent_seconds").alias("agent_seconds")))


def dialer_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Daily coverage of the dialer lists in ``folder``."""
    t = Tables(spark, folder)
    return list_coverage(t["agent_dialer_lists"], t["contact_events"])


def agent_time_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How much agent time reaches the daily tables, and why the rest doesn't."""
    t = Tables(spark, folder)
    return time_findings(t["agent_intervals"], t["acd_calls"], t["contact_events"])


# Reference SQL (DuckDB dialect, tables as views under their names).
DIALER_LIST_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS d, upper(trim(listname)) AS l, lower(trim(loginid)) AS a
           FROM agent_dialer_lists WHERE listname IS NOT NULL AND try_strptime(date, '%Y%m%d') IS NOT NULL),
c AS (SELECT DISTINCT seqnum, CAST(time_of_contact - INTERVAL 6 HOUR AS DATE) AS d, upper(trim(contact_list_name)) AS l,
             lower(trim(agent_login_name)) AS a FROM contact_events),
x AS (SELECT c.*, p.a IS NOT NULL AS placed FROM c LEFT JOIN p ON c.d = p.d AND c.l = p.l AND c.a = p.a),
n AS (SELECT d, l, count(DISTINCT a) AS worked, count(DISTINCT a) FILTER (WHERE placed) AS both_, count(*) AS contacts,
             count(*) FILTER (WHERE a IS NOT NULL AND NOT placed) AS others, count(*) FILTER (WHERE a IS NULL) AS nobody FROM x GROUP BY d, l),
m AS (SELECT d, l, count(*) AS placed FROM p GROUP BY d, l)
SELECT d AS record_date, l AS listname, coalesce(placed, 0) AS placed, coalesce(worked, 0) AS worked, coalesce(both_, 0) AS placed_worked,
       coalesce(contacts, 0) AS contacts, coalesce(others, 0) AS unplaced_contacts, coalesce(nobody, 0) AS no_agent_contacts,
       100.0 * coalesce(both_, 0) / placed AS coverage_pct
FROM m FULL JOIN n USING (d, l)
"""

AGENT_TIME_RECONCILIATION_SQL = """
WITH c AS (SELECT DISTINCT seqnum, user_id, callstartdt, callenddt FROM acd_calls),
o AS (SELECT DISTINCT seqnum, agent_login_name, time_of_contact FROM contact_events),
x AS (SELECT i.*, CASE WHEN c.seqnum IS NOT NULL THEN 'inbound' WHEN o.seqnum IS NOT NULL THEN 'outbound' ELSE 'none' END AS source,
             c.seqnum IS NOT NULL AND (callenddt IS NULL OR callenddt = callstartdt) AS dropped,
             CASE WHEN c.seqnum IS NOT NULL THEN c.user_id ELSE agent_login_name END AS own,
             CASE WHEN c.seqnum IS NOT NULL THEN callstartdt ELSE time_of_contact END AS began
      FROM agent_intervals i LEFT JOIN c ON i.seqnum = c.seqnum LEFT JOIN o ON i.seqnum = o.seqnum WHERE agenttime > 0)
SELECT strftime(interactionstartdt - INTERVAL 6 HOUR, '%Y-%m') AS month, source,
       CASE WHEN source = 'none' THEN 'no interaction' WHEN dropped THEN 'dropped call' WHEN own IS NULL THEN 'no agent'
            WHEN lower(trim(own)) <> lower(trim(user_id)) THEN 'other agent' WHEN lower(own) <> lower(user_id) THEN 'padded id'
            WHEN time_bucket(INTERVAL 30 MINUTE, began) <> time_bucket(INTERVAL 30 MINUTE, interactionstartdt) THEN 'other slot'
            ELSE 'matched' END AS finding,
       count(*) AS intervals, CAST(sum(agenttime) AS BIGINT) AS agent_seconds
FROM x GROUP BY ALL
"""
