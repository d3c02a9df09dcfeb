"""The agent scorecard on hand-made rows (agents, times and figures made up for the test)."""

import datetime as dt
import os

import pytest

from callgrid.plans.reports import scorecard

T = dt.datetime


def test_scorecard_figures_and_flags(spark):
    adherence = spark.createDataFrame([
        (" AB1 ", "20240102", "Adherence", 3600, 3600),
        (" AB1 ", "20240102", "Conformance", 3600, 3600),
        ("ab1", "20240103", "Adherence", 0, 3600),        # scheduled, nothing active: absence
        ("ab1", "20240104", "Adherence", 1000, 3600),     # active under 90 % of schedule: late
    ], "logonid string, date string, attribute string, totalact long, totalsched long")
    activity = spark.createDataFrame([
        ("AB1", T(2024, 1, 2, 12), 7200),
        ("ab1", T(2024, 2, 1, 3), 3600),                   # 21:00 on 31 January, local time
    ], "user_id string, begintimeperioddt timestamp, totallogintime long")
    calls = spark.createDataFrame([
        ("ab1", T(2024, 1, 2, 12, 0), T(2024, 1, 2, 12, 5)),
        ("ab1", T(2024, 1, 2, 12, 10), T(2024, 1, 2, 12, 10)),   # zero length: not a call
        ("ab1", T(2024, 1, 2, 12, 20), T(2024, 1, 2, 12, 30)),
        ("cd2", T(2024, 2, 10, 15, 0), T(2024, 2, 10, 15, 1)),   # only in the calls
        (None, T(2024, 2, 10, 15, 0), T(2024, 2, 10, 15, 9)),
    ], "user_id string, callstartdt timestamp, callenddt timestamp")
    surveys = spark.createDataFrame([
        (1, " AB1", T(2024, 1, 5, 12, 0), 10, True, True, 5, 4), (2, "ab1", T(2024, 1, 6, 12, 0), 5, False, True, 2, None),
        (3, "ef3", T(2024, 3, 1, 12, 0), 8, None, None, None, None),   # only in the surveys
    ], "survey_id long, externalid string, answered_at timestamp, recommend int, first_contact boolean, resolved boolean, satisfaction int, ease int")
    rows = {(r.agent_id, r.month): r for r in scorecard(adherence, activity, calls, surveys).collect()}
    assert set(rows) == {("ab1", "2024-01"), ("cd2", "2024-02"), ("ef3", "2024-03")}

    ab = rows[("ab1", "2024-01")]
    assert ab.dialer.aht == pytest.approx(450.0)
    assert ab.dialer.adherencia == pytest.approx(100 * 4600 / 10800)
    assert ab.dialer.ad_total == pytest.approx(8200 / 3600)
    assert ab.dialer.conexion == pytest.approx(3.0)
    assert ab.dialer.pct_ad_total == pytest.approx(100 * 8200 / 14400)
    assert ab.calificacion == pytest.approx(100 * 8200 / 14400)
    assert (ab.attendance.faltas, ab.attendance.retardos) == (1, 1)
    assert ab.survey.asDict() == {"nps": 0.0, "fcr": 50.0, "resolucion": 100.0, "rsat": 50.0, "ies": 4.0, "total_encuestas": 2.0,
                                  "promotor": 1.0, "pasivo": 0.0, "detractor": 1.0}
    assert rows[("ef3", "2024-03")].survey.pasivo == 1 and all(v is None for v in rows[("cd2", "2024-02")].survey)
    assert ab.flags.aht == "high" and ab.flags.adherencia == "low" and ab.flags.conexion == "low"

    cd = rows[("cd2", "2024-02")]
    assert cd.dialer.aht == pytest.approx(60.0) and cd.dialer.adherencia is None
    assert (cd.attendance.faltas, cd.attendance.retardos) == (0, 0)
    assert cd.flags.aht == "low" and cd.flags.adherencia is None


def test_step_ledger_rows_states_and_order(spark, scratch):
    from callgrid.operators.ledger import StepLedger

    ledger = StepLedger(spark)
    df = spark.range(37).withColumnRenamed("id", "n")
    with ledger.step("Write numbers") as s:
        s.observe(df).write.mode("overwrite").parquet(os.path.join(scratch, "numbers"))
    with ledger.step("Gate") as s:
        s.set_rows(5)
    with pytest.raises(ValueError):
        with ledger.step("Broken step"):
            raise ValueError("input missing")
    rows = ledger.frame().orderBy("step").collect()
    assert [(r.step, r.description, r.rows, r.state) for r in rows] == [
        (1, "Write numbers", 37, "Completed"), (2, "Gate", 5, "Completed"), (3, "Broken step", None, "Failed")]
    assert rows[2].comment == "ValueError: input missing" and rows[0].comment == "-"
    assert all(r.start <= r.end and r.seconds >= 0 for r in rows)
