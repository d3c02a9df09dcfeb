"""Agent scorecard: monthly metrics per agent grouped under report headings.

Metrics come from four sources joined on the agent login and month:
adherence (scheduled vs active time), agent state totals (logged-in time),
inbound calls (handle time) and customer surveys. Each heading is a struct
column, the shape of a two-level report header. Every numeric metric also gets a high (> 400) / low (< 200) flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.dates import yyyymmdd
from callgrid.functions.slots import local_time
from callgrid.plans.inbound import seconds_between
from callgrid.plans.surveys import survey_scores
from callgrid.sources.tables import Tables

HIGH, LOW = 400.0, 200.0
SURVEY_METRICS = ("nps", "fcr", "resolucion", "rsat", "ies", "total_encuestas", "promotor", "pasivo", "detractor")
DIALER_METRICS = ("aht", "adherencia", "ad_total", "conexion", "pct_ad_total")
ATTENDANCE_METRICS = ("faltas", "retardos")


def _agent(c: str):
    return F.lower(F.trim(F.col(c)))


def flag(value) -> F.Column:
    """``high`` above 400, ``low`` below 200, else NULL (text that is not a number: NULL)."""
    v = value.cast("string").try_cast("double")
    return F.when(v > HIGH, "high").when(v < LOW, "low")


def scorecard(adherence: DataFrame, activity: DataFrame, calls: DataFrame, surveys: DataFrame) -> DataFrame:
    """One row per (agent, month) with ``dialer``, ``survey`` and
    ``attendance`` metric structs, the rating and the flags.

    An agent appears in every month in which any source has rows for them;
    figures of the other sources are then NULL (attendance: 0).
    """
    adh = adherence.select(_agent("logonid").alias("agent"), yyyymmdd("date").alias("d"),
                           F.trim("attribute").alias("attribute"), "totalact", "totalsched")
    adh = adh.withColumn("month", F.date_format("d", "yyyy-MM"))
    per_day = adh.groupBy("agent", "month", "d").agg(
        F.sum("totalact").alias("act"), F.sum("totalsched").alias("sched"),
        F.sum(F.when(F.col("attribute") == "Adherence", F.col("totalact"))).alias("adh_act"),
        F.sum(F.when(F.col("attribute") == "Adherence", F.col("totalsched"))).alias("adh_sched"))
    a = per_day.groupBy("agent", "month").agg(
        F.try_divide(100.0 * F.sum("adh_act"), F.sum("adh_sched")).alias("adherencia"),
        (F.sum("act") / 3600.0).alias("ad_total"),
        F.try_divide(100.0 * F.sum("act"), F.sum("sched")).alias("pct_ad_total"),
        F.count_if((F.col("sched") > 0) & (F.coalesce(F.col("act"), F.lit(0)) == 0)).cast("long").alias("faltas"),
        F.count_if((F.col("act") > 0) & (F.col("act") < 0.9 * F.col("sched"))).cast("long").alias("retardos"))
    act = activity.select(_agent("user_id").alias("agent"),
                          F.date_format(local_time("begintimeperioddt"), "yyyy-MM").alias("month"),
                          "totallogintime")
    c = act.groupBy("agent", "month").agg((F.sum("totallogintime") / 3600.0).alias("conexion"))
    cl = calls.filter(F.col("user_id").isNotNull() & (F.col("callstartdt") != F.col("callenddt"))).select(
        _agent("user_id").alias("agent"), F.date_format(local_time("callstartdt"), "yyyy-MM").alias("month"),
        seconds_between(F.col("callstartdt"), F.col("callenddt")).alias("handle"))
    h = cl.groupBy("agent", "month").agg(F.avg("handle").alias("aht"))
    s = survey_scores(surveys).withColumnsRenamed({"externalid": "agent", "totalencuestas": "total_encuestas"})
    joined = a
    for other in (c, h, s):
        joined = joined.join(other, ["agent", "month"], "full_outer")
    dialer = F.struct(*[F.col(m).cast("double").alias(m) for m in DIALER_METRICS])
    survey = F.struct(*[F.col(m).cast("double").alias(m) for m in SURVEY_METRICS])
    attendance = F.struct(*[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in ATTENDANCE_METRICS])
    flags = F.struct(*[flag(F.col(m)).alias(m) for m in (*DIALER_METRICS, *SURVEY_METRICS, *ATTENDANCE_METRICS)])
    return joined.select(F.col("agent").alias("agent_id"), "month", dialer.alias("dialer"), survey.alias("survey"),
                         attendance.alias("attendance"), F.col("pct_ad_total").alias("calificacion"),
                         flags.alias("flags"))


def agent_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly agent scorecard from the tables in ``folder``."""
    t = Tables(spark, folder)
    return scorecard(t["adherence_summary"], t["agent_activity"], t["acd_calls"], t["agent_surveys"])
