"""Staffing need against the plain formula; hierarchy paths against matching day by day."""

import datetime as dt
import math
import os

import pytest

from callgrid.plans import capacity, hierarchy_timeline
from callgrid.plans.reference_sql import dims_sql, valid_on
from oracle import duck


def plain_need(contacts, aht):
    """Agents, service level and occupancy by the textbook sums."""
    a, n = contacts * aht / 1800, 0
    while True:
        n += 1
        if n > a:
            last = a ** n / math.factorial(n)
            busy = last / (last + (1 - a / n) * sum(a ** k / math.factorial(k) for k in range(n)))
            level = 1 - busy * math.exp(-(n - a) * 20 / aht)
            if level >= 0.8:
                return n, level, a / n


def test_required_agents(spark):
    rows = [("20260301", "9:00", 1, str(c), str(h), "5", "2026-03-01") for c, h in ((10, 300), (0.5, 20), (180, 400.5), (1, 1))]
    rows = [(*r[:2], i, *r[3:]) for i, r in enumerate(rows)]
    rows += [("20260301", "09:00", 0, "999", "999", "9", "2026-02-01"),  # an older snapshot
             ("20260301", "9:30", 0, "0", "300", "1", "2026-03-01"), ("20260301", "10:00", 0, "-4", "300", "1", "2026-03-01"),
             ("20260301", "10:30", 0, "N/A", "300", None, "2026-03-01"), ("bad", "10:30", 0, "1", "1", "1", "2026-03-01")]
    table = spark.createDataFrame(rows, "date string, period string, ctid int, fcstcontactsreceived string, fcstaht string, fcstreq string, process_date string")
    got = {(r.ctid, r.period): r for r in capacity.staffing_need(table).collect()}
    assert len(got) == 7
    for i, r in enumerate(rows[:4]):
        n, level, occupancy = plain_need(float(r[3]), float(r[4]))
        own = got[i, "09:00"]
        assert (own.required, own.gap) == (n, 5 - n) and own.service_level == pytest.approx(level) and own.occupancy == pytest.approx(occupancy)
    assert [tuple(got[0, "09:30"])[i] for i in (6, 7, 8, 9)] == [0, None, None, 1.0]
    assert all(tuple(got[0, p])[6:] == (None,) * 4 for p in ("10:00", "10:30"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_paths_equal_matching_the_dimensions_on_each_day(spark, data_dir, folder):
    con = duck(os.path.join(data_dir, folder))
    con.register("paths", hierarchy_timeline.service_hierarchy_timeline(spark, os.path.join(data_dir, folder)).toArrow())
    days = "SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2027-01-01', INTERVAL 5 DAY)) AS DATE) AS d"
    columns = "d, serviceid, s.lobmasterid, g.reportnamemasterid, g.reportname, supergroupmasterid, supergroupname"
    matched = f"""WITH {dims_sql("lob_services_ib", "lob_report_groups_ib", "super_groups")}, days AS ({days})
        SELECT DISTINCT {columns} FROM days JOIN lob_services_ib s ON {valid_on("d", "startdate_serviceid", "stopdate_serviceid")}
        LEFT JOIN lob_report_groups_ib g ON s.lobmasterid = g.lobmasterid AND {valid_on("d", "lobtorgstartdate", "lobtorgstopdate")}
        LEFT JOIN super_groups t ON g.reportnamemasterid = t.reportnamemasterid AND {valid_on("d", "startdate_sg", "stopdate_sg")}
        WHERE serviceid IS NOT NULL"""
    valid = f"SELECT d, {', '.join(hierarchy_timeline.PATH)} FROM paths JOIN ({days}) ON {valid_on('d', 'start_date', 'stop_date')}"
    expected = con.sql(matched).fetchall()
    assert len(expected) > 100 and sorted(map(repr, con.sql(valid).fetchall())) == sorted(map(repr, expected))
    # Ranges of one path neither overlap nor touch.
    touching = con.sql(f"""SELECT count(*) FROM (SELECT start_date, lag(coalesce(stop_date, DATE '9999-01-01')) OVER (
        PARTITION BY {', '.join(hierarchy_timeline.PATH)} ORDER BY start_date) AS before FROM paths) WHERE start_date <= before + 1""").fetchall()
    assert touching == [(0,)]


def test_a_call_that_ends_as_another_starts_does_not_overlap_it(spark):
    at = lambda day, hour, minute=0: dt.datetime(2026, 3, day, hour, minute)
    rows = [(1, 7, at(1, 12), at(1, 13), None), (2, 7, at(1, 13), at(1, 14), at(1, 13)), (2, 7, at(1, 13), at(1, 14), at(1, 13)),
            (3, 8, at(2, 5), at(2, 7), None), (4, 8, at(1, 20), at(1, 20), None), (5, 8, at(1, 20), None, None)]
    calls = spark.createDataFrame(rows, "seqnum long, service_id int, callstartdt timestamp_ntz, callenddt timestamp_ntz, queuestartdt timestamp_ntz")
    got = {(r.record_date.day, r.service_id): (r.peak, r.peak_at) for r in capacity.concurrent_calls(calls).collect()}
    day = lambda n, hour=0: dt.datetime(2026, 3, n, hour)
    assert got == {(1, 7): (1, day(1, 6)), (1, None): (1, day(1, 6)), (1, 8): (1, day(1, 23)), (2, 8): (1, day(2)), (2, None): (1, day(2))}


def test_partitions_follow_the_number_of_calls(spark, monkeypatch):
    seen, add_up = [], capacity.running_total
    monkeypatch.setattr(capacity, "running_total", lambda df, *args: seen.append((df.rdd.getNumPartitions(), *args[3:])) or add_up(df, *args))
    start = "TIMESTAMP_NTZ '2026-03-01 12:00:00' + make_dt_interval(0, 0, 0, id % 3600)"
    for n in (1000, 600_000):
        calls = spark.range(n).selectExpr("id AS seqnum", "1 AS service_id", f"{start} AS callstartdt", f"{start} + INTERVAL 1 SECOND AS callenddt",
                                          "CAST(NULL AS TIMESTAMP_NTZ) AS queuestartdt")
        assert {r.peak for r in capacity.concurrent_calls(calls).collect()} == {-(-n // 3600)}
    assert seen == [(1, 1), (10, 10)]


def calls_of(spark, rows):
    return spark.createDataFrame(rows, "seqnum long, service_id int, callstartdt timestamp_ntz, callenddt timestamp_ntz, queuestartdt timestamp_ntz")


def test_calls_until_and_over_midnight(spark):
    at = lambda day, hour, minute=0: dt.datetime(2026, 3, day, hour, minute)
    rows = [(1, 7, at(1, 20), at(2, 6), None), (2, 7, at(1, 20), at(2, 6), None),  # both end at midnight, six hours behind
            (3, None, at(1, 21), at(4, 8), None),  # without a service, over three midnights
            (4, 8, at(3, 7), at(3, 9), None), (5, 8, at(3, 8), at(3, 9), None), (6, 8, at(3, 9), at(3, 10), None), (7, 8, at(3, 9), at(3, 10), None)]
    got = {(r.record_date.day, r.service_id): (r.peak, r.peak_at) for r in capacity.concurrent_calls(calls_of(spark, rows)).collect()}
    day = lambda n, hour=0: dt.datetime(2026, 3, n, hour)
    assert got == {(1, 7): (2, day(1, 14)), (1, None): (3, day(1, 15)), (2, None): (1, day(2)), (3, 8): (2, day(3, 2)), (3, None): (3, day(3, 2)),
                   (4, None): (1, day(4))}


def test_starts_and_ends_are_dealt_out_once(spark, monkeypatch):
    plans, add_up = [], capacity.running_total
    monkeypatch.setattr(capacity, "running_total", lambda df, *args: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or add_up(df, *args))
    start = dt.datetime(2026, 3, 1, 12)
    capacity.concurrent_calls(calls_of(spark, [(1, 7, start, start + dt.timedelta(minutes=1), None)]))
    # Only removing copies moves rows before the running total deals them out in order.
    assert plans[0].count("Repartition") == 1 and plans[0].count("Aggregate") == 1
