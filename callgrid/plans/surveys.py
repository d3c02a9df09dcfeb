"""Monthly survey results per agent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.slots import LOCAL_OFFSET_HOURS, local_time
from callgrid.plans.agents import agent_key
from callgrid.sources.tables import Tables


def _percentage(part: Column, whole: Column) -> Column:
    """100 part / whole; NULL when nobody answered."""
    return F.try_divide(100.0 * part, whole)


def survey_scores(surveys: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Promoter score, resolution, satisfaction and ease per agent and local month.

    Rows equal in ``survey_id`` are copies and count once; surveys without an
    agent are left out. A figure without any answer is NULL.
    """
    rows = (surveys.filter(F.col("externalid").isNotNull())
            .dropDuplicates(["survey_id"])
            .select(agent_key().alias("externalid"),
                    F.date_format(local_time("answered_at", offset_hours), "yyyy-MM").alias("month"),
                    "recommend", "first_contact", "resolved", "satisfaction", "ease"))
    counts = rows.groupBy("externalid", "month").agg(
        F.count(F.lit(1)).alias("totalencuestas"),
        F.count_if(F.col("recommend") >= 9).alias("promotor"),
        F.count_if(F.col("recommend").between(7, 8)).alias("pasivo"),
        F.count_if(F.col("recommend") <= 6).alias("detractor"),
        _percentage(F.count_if("first_contact"), F.count("first_contact")).alias("fcr"),
        _percentage(F.count_if("resolved"), F.count("resolved")).alias("resolucion"),
        _percentage(F.count_if(F.col("satisfaction") >= 4), F.count("satisfaction")).alias("rsat"),
        F.avg("ease").alias("ies"))
    answers = F.col("promotor") + F.col("pasivo") + F.col("detractor")
    nps = _percentage(F.col("promotor") - F.col("detractor"), answers)
    return counts.select("externalid", "month", nps.alias("nps"), "fcr", "resolucion", "rsat", "ies",
                         "totalencuestas", "promotor", "pasivo", "detractor")


def agent_survey_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Survey results per agent and month from the answers in ``folder``."""
    return survey_scores(Tables(spark, folder)["agent_surveys"])


# Reference SQL (DuckDB dialect, tables as views under their names).
AGENT_SURVEY_SCORES_SQL = """
WITH s AS (SELECT DISTINCT survey_id, lower(trim(externalid)) AS externalid,
                  strftime(answered_at - INTERVAL 6 HOUR, '%Y-%m') AS month,
                  recommend, first_contact, resolved, satisfaction, ease
           FROM agent_surveys WHERE externalid IS NOT NULL),
c AS (SELECT externalid, month, count(*) AS n, count(*) FILTER (WHERE recommend >= 9) AS p,
             count(*) FILTER (WHERE recommend IN (7, 8)) AS m, count(*) FILTER (WHERE recommend <= 6) AS d,
             100.0 * avg(CAST(first_contact AS INT)) AS fcr, 100.0 * avg(CAST(resolved AS INT)) AS resolucion,
             100.0 * avg(CAST(satisfaction >= 4 AS INT)) AS rsat, avg(ease) AS ies
      FROM s GROUP BY externalid, month)
SELECT externalid, month, CAST(100.0 * (p - d) AS DOUBLE) / nullif(p + m + d, 0) AS nps, fcr, resolucion, rsat, ies,
       n AS totalencuestas, p AS promotor, m AS pasivo, d AS detractor FROM c
"""
