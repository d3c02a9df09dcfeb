"""One effective-dated table from inbound service to super group.

Facts that match three dated dimensions one by one can match this table once.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.operators.effective import effective_chain
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.plans.inbound import service_chain
from callgrid.sources.tables import Tables

PATH = ["serviceid", "lobmasterid", "reportnamemasterid", "reportname", "supergroupmasterid", "supergroupname"]


def service_paths(dims: HierarchyDims) -> DataFrame:
    """Unbroken ranges of dates on which each service has each path to a super group.

    Paths can only change where a row of one of the dimensions begins or has
    ended. The chain is matched once per service and such date, and ranges of
    the same path that touch are joined. All of this has the size of the dimensions.
    """
    services, groups, tops = links = service_chain(dims)

    def changes(link, rows):
        """Dates at which ``rows`` of a dimension begin or have ended, with the service they belong to."""
        return rows.select("serviceid", F.explode(F.array(F.col(link.start), F.date_add(link.stop, 1))).alias("record_date"))

    reached = services.dim.select("serviceid", services.start, services.stop, "lobmasterid")
    dates = [changes(services, reached)]
    for link in (groups, tops):
        onward = [c for c in ("reportnamemasterid",) if c != link.dim_key]
        reached = reached.select("serviceid", link.dim_key).distinct().join(link.dim.select(link.dim_key, link.start, link.stop, *onward), link.dim_key)
        dates.append(changes(link, reached))
    points = reduce(DataFrame.union, dates).dropna().distinct()
    after = Window.partitionBy("serviceid").orderBy("record_date")
    spans = points.withColumn("until", F.date_sub(F.lead("record_date").over(after), 1)).withColumnRenamed("serviceid", "service_id")
    links[0] = replace(services, how="inner")
    links[2] = replace(tops, carry={**tops.carry, "supergroupmasterid": "supergroupmasterid"})
    held = effective_chain(spans, links, "record_date").withColumnRenamed("service_id", "serviceid").select(*PATH, "record_date", "until").distinct()
    same = Window.partitionBy(*PATH).orderBy("record_date")
    touching = F.coalesce(F.date_add(F.lag("until").over(same), 1) == F.col("record_date"), F.lit(False))
    runs = held.withColumn("begins", (~touching).cast("int")).withColumn("run", F.sum("begins").over(same))
    return runs.groupBy(*PATH, "run").agg(F.min("record_date").alias("start_date"), F.max_by("until", "record_date").alias("stop_date")).drop("run")


def service_hierarchy_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Dated paths of all inbound services of the hierarchy in ``folder``."""
    return service_paths(HierarchyDims.from_tables(Tables(spark, folder)))
