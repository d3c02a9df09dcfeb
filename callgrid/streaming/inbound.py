"""The inbound half-hour table kept up to date as call files arrive.

New Parquet files in the call folder are picked up by a file stream; every
micro-batch runs the batch inbound job over its calls, against the current
agent-interval and hierarchy tables, and writes the rows to the target. The
checkpoint location (below the shared folder) records which files were done,
so a restarted stream neither skips nor repeats a file. A call's agent time
is matched when its interval rows are already in the interval table at the
time its file is processed.

Each micro-batch owns one ``batch_id`` partition of the target and replaces
it (dynamic partition overwrite), so a batch that is run again after a lost
executor or a restart rewrites its own rows instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from callgrid.plans.hierarchy import HierarchyDims
from callgrid.plans.inbound import inbound_calls
from callgrid.sources.tables import Tables

BATCH_COLUMN = "batch_id"


def write_batch(calls: DataFrame, batch_id: int, tables_folder: str, target: str) -> None:
    """Inbound rows of one batch of calls, replacing that batch's partition of ``target``."""
    spark = calls.sparkSession
    t = Tables(spark, tables_folder)
    rows = inbound_calls(calls, t["agent_intervals"], HierarchyDims.from_tables(t))
    (rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(target))


def start_inbound_stream(spark: SparkSession, calls_folder: str, tables_folder: str, target: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int = 100) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    schema = Tables(spark, tables_folder)["acd_calls"].schema
    calls = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(calls_folder))

    def load(batch, batch_id):
        write_batch(batch, batch_id, tables_folder, target)

    writer = calls.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
