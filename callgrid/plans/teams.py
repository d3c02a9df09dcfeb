"""Agents' teams over time, and monthly results per team with subtotals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.functions.dates import ISO, parse_date, yyyymmdd
from callgrid.functions.slots import LOCAL_OFFSET_HOURS, local_time
from callgrid.functions.text import default_label
from callgrid.operators.effective import DatedLink, effective_join
from callgrid.plans.agents import DIRECTORY_FIELDS, agent_key
from callgrid.plans.surveys import survey_scores
from callgrid.sources.tables import Tables

#: Team levels from the widest to the narrowest.
TEAM = ("campaignname", "lobname", "reportname", "supervisorname")


def placement_history(directory: DataFrame) -> DataFrame:
    """Unbroken placements of every agent with their first and last day.

    Each snapshot gives an agent one placement: of several, the first by its
    columns in order, NULL last. It lasts until the day before the agent's next
    snapshot with another one. Snapshots without the agent change nothing.
    """
    fields = [F.trim(c) for c in DIRECTORY_FIELDS]
    rows = directory.select(agent_key().alias("externalid"), parse_date("process_date", ISO).alias("start_date"),
                            F.struct(*[x for c, f in zip(DIRECTORY_FIELDS, fields) for x in (f.isNull().alias(f"no_{c}"), f.alias(c))]).alias("place"))
    # One row per agent and snapshot, so the windows only order an agent's snapshots.
    placed = rows.dropna(subset=["externalid", "start_date"]).groupBy("externalid", "start_date").agg(F.min("place").alias("place"))
    snapshots = Window.partitionBy("externalid").orderBy("start_date")
    changes = placed.withColumn("before", F.lag("place").over(snapshots)).filter(~F.col("place").eqNullSafe(F.col("before")))
    return changes.select("externalid", "start_date", F.date_sub(F.lead("start_date").over(snapshots), 1).alias("stop_date"),
                          *[F.col(f"place.{c}").alias(c) for c in DIRECTORY_FIELDS])


def team_results(directory: DataFrame, activity: DataFrame, intervals: DataFrame, adherence: DataFrame, surveys: DataFrame,
                 offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Monthly figures per team and for every wider level.

    Figures are summed per agent and month first. An agent's month goes to the
    team of its last day. Ratios are taken from sums, never from other ratios.
    """
    def month(ts):
        return F.date_format(local_time(ts, offset_hours), "yyyy-MM").alias("month")

    own = ["externalid", "month"]
    logins = (activity.filter("service_id = 0").select(agent_key("user_id").alias("externalid"), month("begintimeperioddt"), "totallogintime")
              .groupBy(*own).agg(F.sum("totallogintime").alias("login_seconds")))
    handled = (intervals.filter("agenttime > 0").select(agent_key("user_id").alias("externalid"), month("interactionstartdt"), "seqnum", "agenttime")
               .groupBy(*own, "seqnum").agg(F.sum("agenttime").alias("agenttime"))
               .groupBy(*own).agg(F.count(F.lit(1)).alias("interactions"), F.sum("agenttime").alias("agenttime")))
    days = adherence.withColumns({"externalid": agent_key(), "day": yyyymmdd("date")}).dropna(subset=["day"]).distinct()
    newest = days.groupBy("externalid", "day").agg(F.max("process_date").alias("process_date"))
    kept = (days.filter("attribute = 'Adherence' AND totalact IS NOT NULL").join(newest, ["externalid", "day", "process_date"])
            .groupBy("externalid", F.date_format("day", "yyyy-MM").alias("month"))
            .agg(F.sum("totalact").alias("totalact"), F.sum("totalsched").alias("totalsched")))
    answers = survey_scores(surveys, offset_hours).select(*own, F.col("totalencuestas").alias("surveys"), "promotor", "pasivo", "detractor")
    figures = ["login_seconds", "interactions", "agenttime", "totalact", "totalsched", "surveys", "promotor", "pasivo", "detractor"]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (logins, handled, kept, answers))
    per_agent = together.groupBy(*own).agg(*[F.sum(f).alias(f) for f in figures]).withColumn("last_day", F.last_day(F.to_date("month", "yyyy-MM")))
    link = DatedLink(placement_history(directory), "externalid", "externalid", "start_date", "stop_date", {c: c for c in TEAM})
    placed = effective_join(per_agent, link, "last_day").select("month", *[default_label(c).alias(c) for c in TEAM], *figures)

    levels = [["month", *TEAM[:n]] for n in range(len(TEAM), -1, -1)]
    answered = F.sum("promotor") + F.sum("pasivo") + F.sum("detractor")
    level = F.lit("month")
    for c in TEAM:
        level = F.when(F.grouping(c) == 0, c).otherwise(level)
    return placed.groupingSets([[F.col(c) for c in cols] for cols in levels], "month", *TEAM).agg(
        level.alias("level"), F.count(F.lit(1)).alias("agents"),
        F.coalesce(F.sum("login_seconds"), F.lit(0)).alias("login_seconds"),
        F.coalesce(F.sum("interactions"), F.lit(0)).alias("interactions"),
        F.try_divide(F.sum("agenttime"), F.sum("interactions")).alias("aht"),
        F.try_divide(100.0 * F.sum("totalact"), F.sum("totalsched")).alias("adherence_pct"),
        F.coalesce(F.sum("surveys"), F.lit(0)).alias("surveys"),
        F.try_divide(100.0 * (F.sum("promotor") - F.sum("detractor")), answered).alias("nps")).select(
        "month", "level", *TEAM, "agents", "login_seconds", "interactions", "aht", "adherence_pct", "surveys", "nps")


def agent_placement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Effective-dated teams of all agents from the directory snapshots in ``folder``."""
    return placement_history(Tables(spark, folder)["agent_directory"])


def team_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly scorecard per supervisor, report group, line of business, campaign and in total."""
    t = Tables(spark, folder)
    return team_results(t["agent_directory"], t["agent_activity"], t["agent_intervals"], t["adherence_summary"], t["agent_surveys"])


def _placement_sql() -> str:
    """Placement ranges as SQL."""
    fields = ", ".join(f"trim({c}) AS {c}" for c in DIRECTORY_FIELDS)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in DIRECTORY_FIELDS)
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in DIRECTORY_FIELDS)
    return f"""
SELECT externalid, d AS start_date, CAST(lead(d) OVER (PARTITION BY externalid ORDER BY d) - INTERVAL 1 DAY AS DATE) AS stop_date,
       {", ".join(DIRECTORY_FIELDS)}
FROM (SELECT *, lag(d) OVER w IS NOT NULL AND {same} AS same FROM (
        SELECT *, row_number() OVER (PARTITION BY externalid, d ORDER BY {order}) AS rn FROM (
          SELECT lower(trim(externalid)) AS externalid, CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) AS d, {fields}
          FROM agent_directory) WHERE d IS NOT NULL AND externalid IS NOT NULL)
      WHERE rn = 1 WINDOW w AS (PARTITION BY externalid ORDER BY d))
WHERE NOT same"""


# Reference SQL (DuckDB dialect, tables as views under their names).
AGENT_PLACEMENT_HISTORY_SQL = _placement_sql()

TEAM_SCORECARD_SQL = f"""
WITH h AS ({_placement_sql()}),
a AS (
  SELECT lower(trim(user_id)) AS id, strftime(begintimeperioddt - INTERVAL 6 HOUR, '%Y-%m') AS month,
         totallogintime AS login, NULL AS seqnum, NULL AS handled, NULL AS act, NULL AS sched, NULL AS survey, NULL AS recommend
  FROM agent_activity WHERE service_id = 0
  UNION ALL
  SELECT lower(trim(user_id)), strftime(interactionstartdt - INTERVAL 6 HOUR, '%Y-%m'), NULL, seqnum, agenttime, NULL, NULL, NULL, NULL
  FROM agent_intervals WHERE agenttime > 0
  UNION ALL
  SELECT id, strftime(d, '%Y-%m'), NULL, NULL, NULL, totalact, totalsched, NULL, NULL FROM (
    SELECT *, max(process_date) OVER (PARTITION BY id, d) AS newest FROM (
      SELECT DISTINCT * REPLACE (lower(trim(externalid)) AS externalid), lower(trim(externalid)) AS id,
             CAST(try_strptime(date, '%Y%m%d') AS DATE) AS d FROM adherence_summary))
  WHERE process_date = newest AND attribute = 'Adherence' AND totalact IS NOT NULL AND d IS NOT NULL
  UNION ALL
  SELECT DISTINCT lower(trim(externalid)), strftime(answered_at - INTERVAL 6 HOUR, '%Y-%m'), NULL, NULL, NULL, NULL, NULL, survey_id, recommend
  FROM agent_surveys WHERE externalid IS NOT NULL),
p AS (SELECT a.*, {", ".join(f"CASE WHEN h.{c} IS NULL OR h.{c} = '' THEN 'Sin Asignar' ELSE h.{c} END AS {c}" for c in TEAM)}
      FROM a LEFT JOIN h ON a.id = h.externalid AND last_day(strptime(a.month, '%Y-%m')) >= h.start_date
           AND (h.stop_date IS NULL OR last_day(strptime(a.month, '%Y-%m')) <= h.stop_date))
SELECT month, CASE WHEN grouping(supervisorname) = 0 THEN 'supervisorname' WHEN grouping(reportname) = 0 THEN 'reportname'
                   WHEN grouping(lobname) = 0 THEN 'lobname' WHEN grouping(campaignname) = 0 THEN 'campaignname' ELSE 'month' END AS level,
       campaignname, lobname, reportname, supervisorname, count(DISTINCT id) AS agents,
       CAST(coalesce(sum(login), 0) AS BIGINT) AS login_seconds, count(DISTINCT (id, seqnum)) FILTER (WHERE seqnum IS NOT NULL) AS interactions,
       sum(handled) / nullif(count(DISTINCT (id, seqnum)) FILTER (WHERE seqnum IS NOT NULL), 0) AS aht,
       100.0 * sum(act) / nullif(sum(sched), 0) AS adherence_pct, count(survey) AS surveys,
       100.0 * (count(*) FILTER (WHERE recommend >= 9) - count(*) FILTER (WHERE recommend <= 6)) / nullif(count(recommend), 0) AS nps
FROM p GROUP BY GROUPING SETS ((month, campaignname, lobname, reportname, supervisorname), (month, campaignname, lobname, reportname),
                               (month, campaignname, lobname), (month, campaignname), (month))
"""
