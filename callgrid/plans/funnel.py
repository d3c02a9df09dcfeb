"""Daily funnel per dialer list, from contacts to promises, against the list's goal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.slots import LOCAL_OFFSET_HOURS
from callgrid.operators.effective import valid_on
from callgrid.operators.sizing import broadcast_within, row_bound, tightened
from callgrid.plans import reference_sql as rsql
from callgrid.plans.agent_time import slotted
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.plans.outbound import CATALOGUE_FLAGS
from callgrid.sources.tables import Tables


def list_funnel(contacts: DataFrame, catalogue: DataFrame, dims: HierarchyDims,
                offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """One row per local date and list: contacts, those reaching each stage, contact rate and goal.

    Repeated contacts count once. A disposition reaches a stage when any of its
    catalogue rows flags it. Of several goals valid on the date, the one updated
    last counts, then the highest.
    """
    flags = catalogue.groupBy(F.trim("disposition").alias("response_status")).agg(
        *[F.coalesce(F.bool_or(F.col(f) == 1), F.lit(False)).cast("long").alias(f) for f in CATALOGUE_FLAGS])
    flags = broadcast_within(flags, tightened(flags, row_bound(catalogue)))
    rows = slotted(contacts, "time_of_contact", offset_hours).select(
        "record_date", "contact_list_name", "seqnum", "response_status", "total_number_of_records").distinct()
    totals = rows.groupBy("record_date", "contact_list_name", "response_status").agg(
        F.count(F.lit(1)).alias("n"), F.max("total_number_of_records").alias("size"))
    daily = totals.join(flags, "response_status", "left").groupBy("record_date", "contact_list_name").agg(
        F.max("size").alias("list_size"), F.sum("n").alias("contacts"),
        *[F.coalesce(F.sum(F.col("n") * F.col(f)), F.lit(0)).alias(f) for f in CATALOGUE_FLAGS])
    daily = daily.withColumn("contact_rate", 100.0 * F.col("direct_contact") / F.col("contacts"))

    goals = broadcast_within(dims["list_goals"], dims.bound_for("list_goals"))
    valid = (F.col("contact_list_name") == F.col("listname_active")) & valid_on(
        F.col("record_date"), F.col("startdate_active"), F.col("stopdate_active"))
    best = F.max(F.struct("updatedate_active", "goalhigh_active", "goallow_active"))
    chosen = daily.join(goals, valid, "left").groupBy(*daily.columns).agg(best.alias("goal")).select(
        *daily.columns, F.col("goal.goallow_active").alias("goallow"), F.col("goal.goalhigh_active").alias("goalhigh"))
    rate, low, high = F.col("contact_rate"), F.col("goallow"), F.col("goalhigh")
    status = F.when(low.isNotNull() & high.isNotNull(),
                    F.when(rate < low, "below").when(rate > high, "above").otherwise("within"))
    return chosen.withColumn("goal_status", status)


def outbound_list_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The daily list funnel built from the tables in ``folder``."""
    t = Tables(spark, folder)
    return list_funnel(t["contact_events"], t["dialer_catalog"], HierarchyDims.from_tables(t))


# Reference SQL (DuckDB dialect, tables as views under their names).
OUTBOUND_LIST_FUNNEL_SQL = f"""
WITH {rsql.dims_sql("list_goals")},
c AS (SELECT DISTINCT CAST(time_of_contact - INTERVAL 6 HOUR AS DATE) AS d, contact_list_name AS l, seqnum,
             response_status AS r, total_number_of_records AS n FROM contact_events),
f AS (SELECT d, l, max(n) AS list_size, count(DISTINCT seqnum) AS contacts,
             {", ".join(f"count(DISTINCT seqnum) FILTER (WHERE r IN (SELECT trim(disposition) FROM dialer_catalog "
                        f"WHERE {x} = 1)) AS {x}" for x in CATALOGUE_FLAGS)}
      FROM c GROUP BY d, l),
g AS (SELECT f.d, f.l, q.goallow_active AS lo, q.goalhigh_active AS hi,
             row_number() OVER (PARTITION BY f.d, f.l ORDER BY updatedate_active DESC NULLS LAST,
                                goalhigh_active DESC NULLS LAST, goallow_active DESC NULLS LAST) AS rn
      FROM f JOIN list_goals q ON f.l = q.listname_active
           AND {rsql.valid_on("f.d", "q.startdate_active", "q.stopdate_active")})
SELECT f.d AS record_date, f.l AS contact_list_name, list_size, contacts, {", ".join(CATALOGUE_FLAGS)},
       CAST(100.0 * direct_contact AS DOUBLE) / contacts AS contact_rate, lo AS goallow, hi AS goalhigh,
       CASE WHEN lo IS NULL OR hi IS NULL THEN NULL WHEN 100.0 * direct_contact / contacts < lo THEN 'below'
            WHEN 100.0 * direct_contact / contacts > hi THEN 'above' ELSE 'within' END AS goal_status
FROM f LEFT JOIN g ON f.d = g.d AND f.l = g.l AND g.rn = 1
"""
