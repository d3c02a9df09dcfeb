"""Profiling rewrites, input gate and cleaning before tests (values made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callgrid.operators import profiling
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.plans.inbound import inbound_calls
from callgrid.sources.tables import MissingInputs, Tables, input_gate, require_inputs


@pytest.fixture()
def delivered(spark):
    rows = [("$1,500.50", " 12 ", "7", "x"), ("€20", "13", "8", "y"), ("N/A", "14", None, "z"),
            ("30", "1e2", "", "w"), (None, "15", "9.5", "v")]
    return spark.createDataFrame(rows, "price string, qty string, score string, name string")


def test_detection_rules_and_rewrite(spark, delivered):
    def decide(rule):
        return {r.column_name: (r.parsed, r.converted) for r in profiling.numeric_detection(delivered, rule).collect()}
    assert decide("a") == {"price": (1, False), "qty": (4, False), "score": (3, False), "name": (0, False)}
    assert decide("b")["price"] == (2, True) and decide("b")["name"] == (0, False)
    assert decide("c") == {"price": (2, False), "qty": (5, True), "score": (3, False), "name": (0, False)}
    report = profiling.numeric_detection(delivered, "c")
    out = profiling.apply_numeric_detection(delivered, report, "c")
    assert dict(out.dtypes) == {"price": "string", "qty": "double", "score": "string", "name": "string"}
    assert [r.qty for r in out.collect()] == [12.0, 13.0, 14.0, 100.0, 15.0]


def test_unparsable_and_all_or_nothing(spark, delivered):
    bad = {r.column_name: r.bad for r in profiling.unparsable_columns(delivered).collect()}
    assert bad == {"price": 4, "qty": 1, "score": 2, "name": 5}
    report = profiling.all_or_nothing(delivered, ["qty", "score"])
    assert {r.column_name: (r.failed, r.converted) for r in report.collect()} == {"qty": (1, False),
                                                                                 "score": (0, True)}
    out = profiling.apply_all_or_nothing(delivered, report)
    assert dict(out.dtypes)["score"] == "double" and dict(out.dtypes)["qty"] == "string"
    assert [r.score for r in out.collect()] == [7.0, 8.0, None, None, 9.5]


def test_model_ready_drops_incomplete_and_infinite(spark):
    df = spark.createDataFrame([(1.0, "a", 1), (float("inf"), "a", 1), (None, "b", 2), (3.0, None, 2),
                                (float("nan"), "b", 2), (4.0, "b", None)], "v double, f1 string, f2 int")
    kept = profiling.model_ready(df, "v", ["f1", "f2"])
    assert [tuple(r) for r in kept.collect()] == [(1.0, "a", 1)]
    rep = profiling.model_clean_report(df, "v", ["f1", "f2"]).first()
    assert (rep.rows_in, rep.rows_out, rep.null_cells) == (6, 1, 5)


def test_input_gate(spark, sf0001, scratch):
    folder = os.path.join(scratch, "t")
    os.makedirs(folder)
    spark.read.parquet(os.path.join(sf0001, "agent_info.parquet")).limit(0).write.parquet(
        os.path.join(folder, "agent_info.parquet"))
    t = Tables(spark, folder)
    rows = {r.table_name: r.present for r in input_gate(t, ["agent_info", "acd_calls", "agent_info"]).collect()}
    assert rows == {"agent_info": True, "acd_calls": False}
    with pytest.raises(MissingInputs, match="acd_calls"):
        require_inputs(t, ["agent_info", "acd_calls"])


def test_sentinel_times_and_zero_length_calls(spark):
    t = dt.datetime
    calls = spark.createDataFrame(
        [(1, 7001, "AB1", 1, None, t(2024, 1, 2, 12), t(2024, 1, 2, 12, 5), t(2024, 1, 2, 11, 59),
          t(2024, 1, 2, 12), t(1900, 1, 1)),
         (2, 7001, "ab1", 1, 2, t(2024, 1, 2, 12), t(2024, 1, 2, 12, 5), t(1901, 1, 1), t(2024, 1, 2, 12),
          t(2024, 1, 2, 12, 4)),
         (3, 7001, "ab1", 1, 2, t(2024, 1, 2, 12), t(2024, 1, 2, 12), None, None, None),
         (4, 7001, None, 1, 2, t(2024, 1, 2, 12), None, None, None, None)],
        "seqnum long, service_id int, user_id string, calltypeid int, callactionid int, callstartdt timestamp, "
        "callenddt timestamp, queuestartdt timestamp, queueenddt timestamp, conncleardt timestamp")
    intervals = spark.createDataFrame([(1, "ab1", t(2024, 1, 2, 12, 10), 30, 1, 2, 3, 4)],
                                      "seqnum long, user_id string, interactionstartdt timestamp, agenttime long, "
                                      "previewtime long, activetime long, wraptime long, holdtime long")
    empty = spark.createDataFrame([], "tab string, classification string, process_date string")

    # A hierarchy without rows: no call finds a group.
    h = empty
    for c in ("reportnamemasterid", "reportname", "supergroupmasterid", "supergroupname", "startdate",
              "stopdate", "lobmasterid", "groupname", "lobtorgstartdate", "lobtorgstopdate", "rgstartdate",
              "uip_inst", "uip_inst_serviceid", "serviceid"):
        h = h.withColumn(c, F.lit(None).cast("string"))
    no_dims = HierarchyDims(h, bound=0)

    out = {r.seqnum if hasattr(r, "seqnum") else i: r for i, r in enumerate(
        inbound_calls(calls, intervals, no_dims).collect())}
    got = sorted((r.queuetime, r.agentime_calc, r.agenttime, r.user_id) for r in out.values())
    # Call 3 (start = end) and call 4 (no end) are dropped; 1900 is a sentinel, 1901 a real time.
    since_1901 = (t(2024, 1, 2, 12) - t(1901, 1, 1)).total_seconds()
    assert got == [(60.0, 0.0, 30, "ab1"), (since_1901, 240.0, 0, "ab1")]
    assert all(r.supergroupname == "Sin Asignar" for r in out.values())
