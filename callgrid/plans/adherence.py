"""Latest daily adherence per agent and attribute, in hours, with the
manager id and the unit's report and super group; unmatched units vanish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.dates import yyyymmdd
from callgrid.operators.effective import DatedLink, effective_chain
from callgrid.operators.latest import latest_per_key
from callgrid.plans import reference_sql as rsql
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.sources.tables import Tables


def adherence_table(adherence: DataFrame, dims: HierarchyDims) -> DataFrame:
    """The daily adherence table."""
    rows = adherence.select(
        yyyymmdd("date").alias("date_nice_agent_adh_summary"), "muid", "externalid",
        F.trim("attribute").alias("attribute"), "process_date", "unitmanager",
        F.lower(F.substring("unitmanager", -7, 7)).alias("unitmanagerid"),
        F.lower("logonid").alias("logonid"),
        (F.col("totalact") / 3600).cast("float").alias("total_active"),
        (F.col("totalsched") / 3600).cast("float").alias("total_scheduled"))
    latest = latest_per_key(
        rows, ["date_nice_agent_adh_summary", "muid", "externalid", "attribute"], ["process_date"],
        ["unitmanager", "unitmanagerid", "logonid", "total_active", "total_scheduled"])
    chain = [
        DatedLink(dims["mu_report_groups"], "muid", "mu_id", "nicemu_startdate", "nicemu_stopdate",
                  {"reportnamemasterid": "reportnamemasterid", "reportname": "reportname"},
                  how="inner", bound=dims.bound_for("mu_report_groups")),
        DatedLink(dims["super_groups"], "reportnamemasterid", "reportnamemasterid", "startdate_sg",
                  "stopdate_sg", {"supergroupname": "supergroupname"}, how="inner",
                  bound=dims.bound_for("super_groups")),
    ]
    enriched = effective_chain(latest, chain, "date_nice_agent_adh_summary")
    out = enriched.select(
        "date_nice_agent_adh_summary", "supergroupname", "reportname", "unitmanager", "unitmanagerid",
        "logonid", "attribute", "total_active", "total_scheduled",
        F.month("date_nice_agent_adh_summary").alias("month"))
    return out.na.fill("")


def adherence_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily adherence table built from the tables in ``folder`` (all snapshots)."""
    t = Tables(spark, folder)
    return adherence_table(t["adherence_summary"], HierarchyDims.from_tables(t))


# Reference SQL (DuckDB dialect, tables as views under their names).
ADHERENCE_DAILY_SQL = f"""
WITH {rsql.dims_sql("mu_report_groups", "super_groups")},
a AS (
  SELECT CAST(try_strptime(date, '%Y%m%d') AS DATE) AS d, muid, externalid, trim(attribute) AS attribute,
         process_date, unitmanager, lower(right(unitmanager, 7)) AS unitmanagerid, lower(logonid) AS logonid,
         CAST(totalact / 3600 AS FLOAT) AS total_active, CAST(totalsched / 3600 AS FLOAT) AS total_scheduled
  FROM adherence_summary),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, muid, externalid, attribute ORDER BY process_date DESC,
      unitmanager DESC NULLS LAST, unitmanagerid DESC NULLS LAST, logonid DESC NULLS LAST,
      total_active DESC NULLS LAST, total_scheduled DESC NULLS LAST) AS rn FROM a) WHERE rn = 1)
SELECT l.d AS date_nice_agent_adh_summary, coalesce(sg.supergroupname, '') AS supergroupname,
       coalesce(mr.reportname, '') AS reportname, coalesce(l.unitmanager, '') AS unitmanager,
       coalesce(l.unitmanagerid, '') AS unitmanagerid, coalesce(l.logonid, '') AS logonid,
       coalesce(l.attribute, '') AS attribute, l.total_active, l.total_scheduled, CAST(month(l.d) AS INTEGER) AS month
FROM l
JOIN mu_report_groups mr ON l.muid = mr.mu_id AND {rsql.valid_on("l.d", "mr.nicemu_startdate", "mr.nicemu_stopdate")}
JOIN super_groups sg ON mr.reportnamemasterid = sg.reportnamemasterid
     AND {rsql.valid_on("l.d", "sg.startdate_sg", "sg.stopdate_sg")}
"""
