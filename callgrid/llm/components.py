"""Connected components of a graph given as links between numbers.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014): each step links nodes to the
smallest neighbour, so paths shorten by a factor every round and the links end
as stars around each component's smallest node. Each round is written to the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.llm.staging import staged


def _towards_smallest(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """(a, b) links to (node, component): every linked node but the smallest of
    its component, with that smallest node. Nodes without links don't appear."""
    links = staged(_towards_smallest(links), "links")
    before, after = None, _state(links)
    while after != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("link")).select("link.*")
        links = staged(_towards_smallest(small), "links")
        before, after = after, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
