"""Audit of the effective-dated hierarchy: overlapping validity ranges, which
multiply facts, and gaps, in which facts find no match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.plans import reference_sql as rsql
from callgrid.plans.hierarchy import DIMENSIONS, HierarchyDims
from callgrid.sources.tables import Tables

# Audited dimensions and the key that facts join on.
JOIN_KEYS = {
    "super_groups": "reportnamemasterid",
    "lob_report_groups_all": "lobmasterid",
    "lob_services_all": "serviceid",
    "lob_lists": "listname",
    "mu_report_groups": "mu_id",
    "forecast_report_groups": "fcstgrpid",
}


def validity_audit(ranges: DataFrame) -> DataFrame:
    """Overlaps and gaps per key of (dimension, key_value, start, stop) rows.

    Each range adds one on its first day and takes one away on the day after
    its last. Changes are summed per day before they are run through in order,
    so a key's window holds at most one row per calendar day, however many
    ranges it has. A range without a start, or one that ends before it starts,
    is never valid but still counts as a version.
    """
    key = ["dimension", "key_value"]
    valid = F.col("start").isNotNull() & (F.col("stop").isNull() | (F.col("start") <= F.col("stop")))

    def change(day, delta, versions):
        return F.struct(day.alias("day"), F.lit(delta).alias("delta"), F.lit(versions).alias("versions"))

    none = F.lit(None).cast("date")
    changes = F.array(change(none, 0, 1), change(F.when(valid, F.col("start")), 1, 0),
                      change(F.when(valid, F.date_add("stop", 1)), -1, 0))
    days = (ranges.filter("key_value IS NOT NULL").select(*key, F.explode(changes).alias("c")).select(*key, "c.*")
            .filter("day IS NOT NULL OR versions = 1")
            .groupBy(*key, "day").agg(F.sum("delta").alias("delta"), F.sum("versions").alias("versions")))
    by_day = Window.partitionBy(*key).orderBy(F.col("day").asc_nulls_first())
    days = days.select(*key, "day", "versions", F.sum("delta").over(by_day).alias("valid"),
                       F.lead("day").over(by_day).isNotNull().alias("more"))
    return days.groupBy(*key).agg(
        F.sum("versions").alias("versions"), F.max("valid").alias("max_valid"),
        F.min(F.when(F.col("valid") > 1, F.col("day"))).alias("first_overlap"),
        F.min(F.when((F.col("valid") == 0) & F.col("more"), F.col("day"))).alias("first_gap"))


def hierarchy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps and gaps of the dimensions that facts are matched to."""
    dims = HierarchyDims.from_tables(Tables(spark, folder))
    ranges = [dims[name].select(F.lit(f"dim_{name}").alias("dimension"), F.col(key).cast("string").alias("key_value"),
                                F.col(DIMENSIONS[name].start).alias("start"), F.col(DIMENSIONS[name].stop).alias("stop"))
              for name, key in JOIN_KEYS.items()]
    return validity_audit(reduce(DataFrame.unionByName, ranges))


# Reference SQL (DuckDB dialect): validity is tested on every first day of a range and every day after one.
HIERARCHY_AUDIT_SQL = f"""
WITH {rsql.dims_sql(*JOIN_KEYS)},
r AS ({" UNION ALL ".join(
    f"SELECT 'dim_{n}' AS dimension, CAST({k} AS VARCHAR) AS key_value, {DIMENSIONS[n].start} AS a, "
    f"{DIMENSIONS[n].stop} AS b FROM {n} WHERE {k} IS NOT NULL" for n, k in JOIN_KEYS.items())}),
d AS (SELECT dimension, key_value, a AS day FROM r WHERE a IS NOT NULL
      UNION SELECT dimension, key_value, CAST(b + INTERVAL 1 DAY AS DATE) FROM r WHERE b IS NOT NULL),
v AS (SELECT d.dimension, d.key_value, day, count(r.a) AS n
      FROM d LEFT JOIN r ON d.dimension = r.dimension AND d.key_value = r.key_value
           AND {rsql.valid_on("day", "r.a", "r.b")} GROUP BY ALL),
e AS (SELECT dimension, key_value, min(day) FILTER (WHERE n > 0) AS first_valid,
             max(day) FILTER (WHERE n > 0) AS last_valid FROM v GROUP BY ALL),
k AS (SELECT dimension, key_value, count(*) AS versions FROM r GROUP BY ALL)
SELECT k.dimension, k.key_value, any_value(k.versions) AS versions, coalesce(max(v.n), 0) AS max_valid,
       min(v.day) FILTER (WHERE v.n > 1) AS first_overlap,
       min(v.day) FILTER (WHERE v.n = 0 AND v.day > first_valid AND v.day < last_valid) AS first_gap
FROM k LEFT JOIN v USING (dimension, key_value) LEFT JOIN e USING (dimension, key_value)
GROUP BY k.dimension, k.key_value
"""
