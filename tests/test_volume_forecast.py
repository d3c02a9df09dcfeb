"""The call forecast: its rows, its error against repeating past weeks, and what it may learn from."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callgrid.plans.hierarchy import HierarchyDims
from callgrid.plans.volume_forecast import expected_calls, volume_forecast
from callgrid.plans.workforce import CELL, offered_calls
from callgrid.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    return t["acd_calls"], HierarchyDims.from_tables(t)


def by_cell(rows):
    return {(r.record_date, r.interval_hour, r.reportname): r for r in rows}


def test_rows_error_and_independence(tables):
    calls, dims = tables
    past = {k: r.offered for k, r in by_cell(offered_calls(calls, dims).collect()).items()}
    last = max(k[0] for k in past)
    test = last - dt.timedelta(13)
    got = by_cell(volume_forecast(calls, dims).collect())
    groups = {k[2] for k in past if k[0] < test}
    assert set(got) == {(test + dt.timedelta(d), f"{h}:{m}", g) for d in range(28) for h in range(24) for m in ("00", "30") for g in groups}
    assert all(r.predicted >= 0 and r.actual == (past.get(k, 0) if k[0] <= last else None) for k, r in got.items())
    tested = [(r, past.get((k[0] - dt.timedelta(14), *k[1:]), 0)) for k, r in got.items() if k[0] <= last]
    assert sum((r.predicted - r.actual) ** 2 for r, _ in tested) < sum((before - r.actual) ** 2 for r, before in tested)
    # Most calls of the tested weeks removed, others repeated: the test's predictions stay.
    late = F.to_date(F.col("callstartdt") - F.expr("INTERVAL 6 HOURS")) >= F.lit(test)
    fewer = calls.filter(~late | (F.col("seqnum") % 3 == 0) | (F.to_date(F.col("callstartdt") - F.expr("INTERVAL 6 HOURS")) == F.lit(last)))
    again = by_cell(volume_forecast(fewer.unionAll(fewer), dims).collect())
    assert all(again[k].predicted == pytest.approx(r.predicted) for k, r in got.items() if k[0] <= last)
    assert volume_forecast(calls.limit(0), dims).count() == 0


def test_weekdays_and_levels_are_learnt(spark):
    """Made-up calls: none at weekends, and twice as many in the last two weeks."""
    start = dt.date(2026, 3, 2)
    days = [start - dt.timedelta(n) for n in range(1, 57)]
    rows = [(d, "9:00", "a", 0 if d.weekday() > 4 else 200 if (start - d).days <= 14 else 100) for d in days]
    past = spark.createDataFrame(rows, "record_date date, interval_hour string, reportname string, offered long")
    got = {r.record_date.weekday(): r.predicted for r in expected_calls(past, start, days[-1]).filter("interval_hour = '9:00'").collect()}
    assert all(180 < got[d] < 220 for d in range(5)) and got[5] < 10 and got[6] < 10
    assert expected_calls(past, start, days[-1]).select(*CELL).distinct().count() == 14 * 48
