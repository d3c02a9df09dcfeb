"""Jobs on small rows made up for the tests: live board, hierarchy audit, hot values, written tables."""

import datetime as dt

import numpy as np
from callgrid.plans import checks, history
from callgrid.plans.hierarchy_audit import validity_audit
from callgrid.plans.surveys import survey_scores
from callgrid.sinks import fresh_database
from callgrid.streaming.queue_board import read_board, start_queue_board

CALLS = ("seqnum long, service_id int, user_id string, callstartdt timestamp_ntz, queuestartdt timestamp_ntz, "
         "queueenddt timestamp_ntz")


def _calls(spark, *rows):
    start = dt.datetime(2026, 3, 1, 15, 10)
    return spark.createDataFrame(
        [(n, 7001, user, start, start, start + dt.timedelta(seconds=wait)) for n, user, wait in rows], CALLS)


def test_board_resumes_without_loss_or_repeats(spark, scratch):
    incoming, target, checkpoint = (f"{scratch}/{n}" for n in ("calls", "board", "checkpoint"))

    def run():
        calls = spark.readStream.schema(CALLS).parquet(incoming)
        start_queue_board(calls, target, checkpoint).awaitTermination()
        return [tuple(r) for r in read_board(spark, target).collect()]

    _calls(spark, (1, "a", 10), (2, None, 20), (2, None, 20)).write.mode("append").parquet(incoming)
    day = dt.date(2026, 3, 1)
    assert run() == [(day, "9:00", 7001, 2, 1, 2, 15.0, 20.0)]
    assert run() == [(day, "9:00", 7001, 2, 1, 2, 15.0, 20.0)]
    _calls(spark, (1, "a", 10), (3, "b", 60)).write.mode("append").parquet(incoming)
    assert run() == [(day, "9:00", 7001, 3, 1, 3, 30.0, 60.0)]


def test_overlaps_and_gaps(spark):
    def d(day):
        return dt.date(2026, 1, day)

    ranges = {"touching": [(d(1), d(5)), (d(6), None)], "gap": [(d(1), d(2)), (d(5), d(6))],
              "overlap": [(d(1), d(5)), (d(3), None), (d(5), d(5))], "never": [(None, d(3)), (d(9), d(2))]}
    rows = [("dim", k, a, b) for k, pairs in ranges.items() for a, b in pairs] + [("dim", None, d(1), None)]
    got = validity_audit(spark.createDataFrame(rows, "dimension string, key_value string, start date, stop date"))
    assert {r.key_value: tuple(r)[2:] for r in got.collect()} == {
        "touching": (2, 1, None, None), "gap": (2, 1, None, d(3)), "overlap": (3, 3, d(3), None),
        "never": (2, 0, None, None)}


def test_survey_figures_without_answers_are_null(spark):
    at = dt.datetime(2026, 2, 1, 3)
    rows = [(1, " AB1 ", at, 10, True), (1, " AB1 ", at, 10, True), (2, "ab1", at, 3, None), (3, "x", at, None, None),
            (4, None, at, 9, True)]
    df = spark.createDataFrame(rows, "survey_id long, externalid string, answered_at timestamp_ntz, recommend int, "
                                     "first_contact boolean").selectExpr(
        "*", "CAST(NULL AS BOOLEAN) AS resolved", "CAST(NULL AS INT) AS satisfaction", "CAST(NULL AS INT) AS ease")
    got = {r.externalid: r for r in survey_scores(df).collect()}
    assert set(got) == {"ab1", "x"} and got["ab1"].month == "2026-01"
    assert (got["ab1"].nps, got["ab1"].fcr, got["ab1"].totalencuestas) == (0.0, 100.0, 2)
    assert (got["x"].nps, got["x"].fcr, got["x"].ies, got["x"].totalencuestas) == (None, None, None, 1)


def test_conversions_are_written(spark, sf0001):
    database = fresh_database(spark, "conversions")
    report = checks.numeric_autodetect(spark, sf0001, target=f"{database}.detected")
    converted = {r.column_name for r in report.collect() if r.converted}
    written = spark.table(f"{database}.detected")
    assert converted and {f.name for f in written.schema if f.dataType.simpleString() == "double"} == converted
    report = checks.all_or_nothing_cast(spark, sf0001, columns=["process_date", "date"], target=f"{database}.cast_texts")
    assert {r.column_name: r.converted for r in report.collect()} == {"process_date": False, "date": True}
    assert dict(spark.table(f"{database}.cast_texts").dtypes)["date"] == "double"


def test_history_keeps_control_figures(spark, sf0001, scratch):
    loaded = history.monthly_history_load(spark, sf0001, f"{scratch}/history")
    controls = spark.read.parquet(f"{scratch}/history-controls")
    assert controls.count() == loaded.select("partition_month").distinct().count() > 0
