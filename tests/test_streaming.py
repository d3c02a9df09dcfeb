"""The streamed inbound table equals the batch job over the same call files,
and a micro-batch that runs again replaces its rows instead of doubling them."""

import datetime as dt
import os

from pyspark.sql import functions as F

from callgrid.plans.inbound import inbound_half_hour
from callgrid.streaming import campaign_board
from callgrid.streaming.inbound import BATCH_COLUMN, start_inbound_stream, write_batch
from oracle import rows_of


def test_stream_equals_batch(spark, sf0001, scratch):
    calls = os.path.join(scratch, "calls")
    spark.read.parquet(os.path.join(sf0001, "acd_calls.parquet")).repartition(3).write.parquet(calls)
    target = os.path.join(scratch, "inbound")
    q = start_inbound_stream(spark, calls, sf0001, target, os.path.join(scratch, "ckpt"),
                             max_files_per_trigger=1)
    q.awaitTermination(300)
    written = spark.read.parquet(target)
    assert written.select(BATCH_COLUMN).distinct().count() == 3
    streamed = rows_of(tuple(r) for r in written.drop(BATCH_COLUMN).collect())
    batch = rows_of(tuple(r) for r in inbound_half_hour(spark, sf0001).collect())
    assert streamed == batch


def test_batch_rerun_is_idempotent(spark, sf0001, scratch):
    calls = spark.read.parquet(os.path.join(sf0001, "acd_calls.parquet"))
    even = F.xxhash64("seqnum") % 2 == 0
    first, second = calls.filter(even), calls.filter(~even)
    target = os.path.join(scratch, "inbound")
    write_batch(first, 0, sf0001, target)
    write_batch(second, 1, sf0001, target)
    write_batch(second, 1, sf0001, target)  # the same batch again, as after a restart
    written = spark.read.parquet(target)
    streamed = rows_of(tuple(r) for r in written.drop(BATCH_COLUMN).collect())
    batch = rows_of(tuple(r) for r in inbound_half_hour(spark, sf0001).collect())
    assert streamed == batch


def test_campaign_board_resumes_and_takes_either_side_first(spark, scratch):
    contacts = "seqnum long, time_of_contact timestamp_ntz, contact_list_name string, response_status string"
    at = dt.datetime(2026, 3, 2, 3)
    catalogue = spark.createDataFrame([(" PROMESA ", 1), ("BUZON", 0)], "disposition string, promise int")

    def arrive(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{scratch}/{name}")

    def board():
        for name, schema, shape in (("contacts", contacts, campaign_board.contact_rows), ("times", "seqnum long, agenttime long", campaign_board.agent_sums)):
            stream = spark.readStream.schema(schema).parquet(f"{scratch}/{name}")
            campaign_board.start_stream(stream, shape, f"{scratch}/{name}-kept", f"{scratch}/{name}-checkpoint").awaitTermination()
        kept = (spark.read.parquet(f"{scratch}/{name}-kept") for name in ("contacts", "times"))
        return [tuple(r) for r in campaign_board.read_board(*kept, catalogue).collect()]

    arrive("times", [(1, 1800), (1, 1800), (9, 50), (2, 0)], "seqnum long, agenttime long")
    arrive("contacts", [(2, at, "L1", "BUZON"), (2, at, "L1", "BUZON")], contacts)
    assert board() == board() == [(dt.date(2026, 3, 1), "L1", 1, 0, 0, 0, None)]
    arrive("contacts", [(1, at, "L1", "PROMESA"), (2, at, "L1", "BUZON")], contacts)
    assert board() == [(dt.date(2026, 3, 1), "L1", 2, 1, 1, 3600, 1.0)]
    arrive("times", [(2, 3600)], "seqnum long, agenttime long")
    assert board() == [(dt.date(2026, 3, 1), "L1", 2, 1, 2, 7200, 0.5)]
