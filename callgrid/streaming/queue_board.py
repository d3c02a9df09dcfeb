"""A live board of inbound queues, kept up to date as call files arrive.

The stream drops copies of calls it has already seen, however far apart they
arrive, and turns every micro-batch into sums per date, half hour and service.
A batch owns one ``batch_id`` partition of the target and replaces it, so a
batch that runs again after a failure or a restart counts once. The board adds
the sums up, which makes it independent of how the calls were batched.

The seen call ids are streaming state and grow with the calls. For long-running
boards set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB
provider, which keeps that state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callgrid.functions.slots import LOCAL_OFFSET_HOURS
from callgrid.plans.agent_time import slotted
from callgrid.plans.inbound import real_time
from callgrid.session import fresh_location
from callgrid.sources.tables import Tables

CELL = ["record_date", "interval_hour", "service_id"]
SUMS = ("record_date date, interval_hour string, service_id int, calls long, abandoned long, queued long, "
        "waited long, longest long, batch_id long")


def queue_sums(calls: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Calls, abandoned and queued calls and their waiting time in microseconds per cell."""
    wait = F.unix_micros(real_time("queueenddt").cast("timestamp")) - F.unix_micros(
        real_time("queuestartdt").cast("timestamp"))
    return slotted(calls, "callstartdt", offset_hours).withColumn("wait", wait).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("user_id").isNull()).alias("abandoned"),
        F.count("wait").alias("queued"), F.sum("wait").alias("waited"), F.max("wait").alias("longest"))


def start_queue_board(calls: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start adding a stream of calls to the sums in ``target``; with
    ``available_now`` it processes what is there and stops."""
    def load(batch: DataFrame, batch_id: int) -> None:
        (queue_sums(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(target))

    used = calls.select("seqnum", "service_id", "user_id", "callstartdt", "queuestartdt", "queueenddt")
    writer = used.dropDuplicates(["seqnum"]).writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_board(spark: SparkSession, target: str) -> DataFrame:
    """The board as of the batches written so far."""
    sums = spark.read.schema(SUMS).parquet(target)
    return sums.groupBy(*CELL).agg(
        F.sum("calls").alias("calls"), F.sum("abandoned").alias("abandoned"), F.sum("queued").alias("queued"),
        F.try_divide(F.sum("waited") / 1e6, F.sum("queued")).alias("mean_wait"),
        (F.max("longest") / 1e6).alias("max_wait"))


def live_queue_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board once every call in ``folder`` has been read as a stream."""
    tables = Tables(spark, folder)
    # Streams take a plain path for a folder; as a pattern it may also be a single file.
    path = tables.path("acd_calls").replace("acd_calls", "{acd_calls}")
    calls = spark.readStream.schema(tables["acd_calls"].schema).parquet(path)
    target = fresh_location(spark, "queue-board")
    start_queue_board(calls, target, f"{target}-checkpoint").awaitTermination()
    return read_board(spark, target)


# Reference SQL (DuckDB dialect): the same board from the finished table.
LIVE_QUEUE_BOARD_SQL = """
WITH c AS (SELECT DISTINCT seqnum, service_id, user_id, callstartdt - INTERVAL 6 HOUR AS t,
                  CASE WHEN year(queuestartdt) > 1900 AND year(queueenddt) > 1900
                       THEN (epoch_us(queueenddt) - epoch_us(queuestartdt)) / 1e6 END AS w FROM acd_calls)
SELECT CAST(t AS DATE) AS record_date,
       CAST(hour(t) AS VARCHAR) || CASE WHEN minute(t) < 30 THEN ':00' ELSE ':30' END AS interval_hour,
       service_id, count(*) AS calls, count(*) FILTER (WHERE user_id IS NULL) AS abandoned, count(w) AS queued,
       avg(w) AS mean_wait, max(w) AS max_wait
FROM c GROUP BY ALL
"""
