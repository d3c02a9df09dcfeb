"""A live board of outbound campaigns, kept up to date as contacts and agent times arrive.

Two streams write what the board needs of their rows, each micro-batch into a
``batch_id`` partition of its own. A batch that runs again after a failure or a
restart replaces its partition, so it counts once. The board joins both sides
when it is read: either may arrive first, any time apart, and copies of a
contact count once however far apart they come. No state is kept in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callgrid.functions.slots import LOCAL_OFFSET_HOURS, local_time
from callgrid.operators.sizing import broadcast_within, row_bound, tightened
from callgrid.session import fresh_location
from callgrid.sinks.writers import path_exists
from callgrid.sources.tables import Tables

CONTACTS = "seqnum long, record_date date, contact_list_name string, response_status string, batch_id long"
AGENT_TIME = "seqnum long, agent_seconds long, batch_id long"


def contact_rows(contacts: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """What the board needs of a batch of contacts."""
    return contacts.select("seqnum", F.to_date(local_time("time_of_contact", offset_hours)).alias("record_date"),
                           "contact_list_name", "response_status").distinct()


def agent_sums(intervals: DataFrame) -> DataFrame:
    """Agent time of a batch per contact."""
    return intervals.filter("agenttime > 0").groupBy("seqnum").agg(F.sum("agenttime").alias("agent_seconds"))


def start_stream(rows: DataFrame, shape: Callable[[DataFrame], DataFrame], target: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start writing ``shape`` of every batch to ``target``; with ``available_now``
    the stream processes what is there and stops."""
    def load(batch: DataFrame, batch_id: int) -> None:
        (shape(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    writer = rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows written so far; none before the first batch."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_board(contacts: DataFrame, agents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Contacts, promises and agent time per date and list, from the rows that both streams have written."""
    once = contacts.groupBy("seqnum").agg(F.min(F.struct("record_date", "contact_list_name", "response_status")).alias("c")).select("seqnum", "c.*")
    promises = catalogue.filter("promise = 1").select(F.trim("disposition").alias("response_status"), F.lit(1).alias("promise")).distinct()
    worked = agents.groupBy("seqnum").agg(F.sum("agent_seconds").alias("agent_seconds"))
    rows = (once.join(broadcast_within(promises, tightened(promises, row_bound(catalogue))), "response_status", "left")
            .join(worked, "seqnum", "left"))
    totals = rows.groupBy("record_date", "contact_list_name").agg(
        F.count(F.lit(1)).alias("contacts"), F.count("promise").alias("promises"), F.count("agent_seconds").alias("handled"),
        F.coalesce(F.sum("agent_seconds"), F.lit(0)).alias("agent_seconds"))
    return totals.withColumn("promises_per_hour", F.try_divide(F.col("promises"), F.col("agent_seconds") / 3600.0))


def live_campaign_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board once every contact and agent time in ``folder`` has been read as a stream."""
    tables, target = Tables(spark, folder), fresh_location(spark, "campaign-board")
    running = []
    for name, shape in (("contact_events", contact_rows), ("agent_intervals", agent_sums)):
        # Streams take a plain path for a folder; as a pattern it may also be a single file.
        path = tables.path(name).replace(name, f"{{{name}}}")
        stream = spark.readStream.schema(tables[name].schema).parquet(path)
        running.append(start_stream(stream, shape, f"{target}/{name}", f"{target}/{name}-checkpoint"))
    for query in running:
        query.awaitTermination()
    return read_board(_written(spark, f"{target}/contact_events", CONTACTS), _written(spark, f"{target}/agent_intervals", AGENT_TIME),
                      tables["dialer_catalog"])


# Reference SQL (DuckDB dialect): the same board from the finished tables.
LIVE_CAMPAIGN_BOARD_SQL = """
WITH c AS (SELECT DISTINCT seqnum, CAST(time_of_contact - INTERVAL 6 HOUR AS DATE) AS d, contact_list_name AS l, response_status AS r
           FROM contact_events),
a AS (SELECT seqnum, sum(agenttime) AS s FROM agent_intervals WHERE agenttime > 0 GROUP BY seqnum),
b AS (SELECT d, l, count(*) AS n, count(*) FILTER (WHERE r IN (SELECT trim(disposition) FROM dialer_catalog WHERE promise = 1)) AS p,
             count(s) AS h, CAST(coalesce(sum(s), 0) AS BIGINT) AS s FROM c LEFT JOIN a USING (seqnum) GROUP BY d, l)
SELECT d AS record_date, l AS contact_list_name, n AS contacts, p AS promises, h AS handled, s AS agent_seconds,
       p / nullif(s / 3600.0, 0) AS promises_per_hour FROM b
"""
