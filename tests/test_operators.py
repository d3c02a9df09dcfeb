"""Relational operators on hand-made rows (values made up for the tests)."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from callgrid.operators.accounts import bucket_movement, promise_factor, status_changes_to_s3
from callgrid.operators.effective import DatedLink, effective_join
from callgrid.operators.latest import desc_first, latest_per_key
from callgrid.operators.sessions import segments

D = dt.date


def test_effective_join_edges(spark):
    facts = spark.createDataFrame(
        [(1, "k1", D(2024, 1, 10)), (2, "k1", D(2024, 1, 20)), (3, "k1", D(2024, 2, 1)), (4, "k2", D(2024, 3, 1)),
         (5, None, D(2024, 1, 10)), (6, "k3", D(2024, 1, 5))], "id int, k string, d date")
    dim = spark.createDataFrame(
        [("k1", D(2024, 1, 10), D(2024, 1, 20), "a"),   # both ends inclusive
         ("k1", D(2024, 1, 15), None, "b"),             # open, overlaps the first
         ("k2", D(2024, 1, 1), None, "c"),
         (None, D(2024, 1, 1), None, "n"),               # NULL key never matches
         ("k3", D(2024, 1, 6), D(2024, 1, 9), "gap")], "k string, s date, e date, label string")
    link = DatedLink(dim, "k", "k", "s", "e", {"label": "label"}, bound=5)
    got = sorted((r.id, r.label) for r in effective_join(facts, link, "d").collect())
    assert got == [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, None), (6, None)]
    inner = sorted(r.id for r in effective_join(facts, DatedLink(dim, "k", "k", "s", "e", {"label": "label"},
                                                                  how="inner"), "d").collect())
    assert inner == [1, 2, 2, 3, 4]


def test_always_open_dimension_is_plain_equi_join(spark):
    facts = spark.createDataFrame([(i, f"k{i % 3}", D(2024, 1, 1 + i)) for i in range(20)], "id int, k string, d date")
    dim = spark.createDataFrame([(f"k{i}", D(1900, 1, 1), None, i) for i in range(3)], "k string, s date, e date, v int")
    a = effective_join(facts, DatedLink(dim, "k", "k", "s", "e", {"v": "v"}), "d")
    b = facts.join(dim.select("k", "v"), "k", "left")
    assert sorted(map(tuple, a.select("id", "v").collect())) == sorted(map(tuple, b.select("id", "v").collect()))


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", "2024-01-01", 5), ("a", "2024-02-01", 7), ("a", "2024-02-01", 3), (None, "2024-01-01", 1),
         (None, "2024-03-01", 2), ("b", "2024-01-01", None)], "k string, snap string, v int")
    got = {r.k: (r.snap, r.v) for r in latest_per_key(df, ["k"], ["snap"], ["snap", "v"]).collect()}
    assert got == {"a": ("2024-02-01", 7), None: ("2024-03-01", 2), "b": ("2024-01-01", None)}
    smallest = latest_per_key(df.filter("k = 'a'"), ["k"], ["snap", desc_first("v")], ["v"]).first()
    assert smallest.v == 3


def test_promise_factor_every_bucket_pair(spark):
    rows = [("c", "f", D(2024, 1, 1), b, s, p) for b in range(7) for s in list(range(7)) + [None]
            for p in ("cumplida", "Cumplida", None)]
    df = spark.createDataFrame(rows, "contrato string, folio string, fecha date, dpd_bucket int, "
                                     "dpd_bucket_sug int, promesa_cumplida string")

    def rule(b, s, p):
        s = 0 if s is None else s
        if p != "cumplida":
            return 0.0
        if b == s:
            return 1.0
        if s == 0 and b > 0:
            return 2.0
        if 0 < s < b:
            return 1.5
        return 0.0

    for r in promise_factor(df).collect():
        raw = [x for x in rows if x[3] == r.dpd_bucket and (x[4] or 0) == r.dpd_bucket_sug][0]
        assert r.factor == rule(r.dpd_bucket, r.dpd_bucket_sug, r.promesa_cumplida), raw
    moves = bucket_movement(df).collect()
    assert all((m.bucket_class == "ST") == (m.dpd_bucket == m.dpd_bucket_sug) for m in moves)


def test_status_change_uses_previous_date_only(spark):
    rows = [("c1", "f", D(2024, 1, 1), "S1"), ("c1", "f", D(2024, 1, 2), "s3"),   # change
            ("c1", "f", D(2024, 1, 5), "s2"), ("c1", "f", D(2024, 1, 5), "x"),
            ("c1", "f", D(2024, 1, 9), "s3"),                                      # change, later in month
            ("c2", "f", D(2024, 1, 1), "s1"), ("c2", "f", D(2024, 1, 2), None),
            ("c2", "f", D(2024, 1, 3), "s3"),                                      # previous date has no s1/s2
            ("c3", "f", D(2024, 1, 1), "s3")]
    df = spark.createDataFrame(rows, "contrato string, folio string, fecha date, status string")
    got = sorted(map(tuple, status_changes_to_s3(df).collect()))
    assert got == [("c1", "f", 2024, 1, D(2024, 1, 9))]


def test_segments_ties_and_null_timestamps(spark):
    t = dt.datetime
    rows = [("s", t(2024, 1, 1, 10, 0), "otp", "ok"),            # before the first marker: dropped
            ("s", t(2024, 1, 1, 10, 1), "pop", "code 450"),
            ("s", t(2024, 1, 1, 10, 1), "otp", "succes"),        # same time as the marker
            ("s", t(2024, 1, 1, 10, 5), "pop", "450"),
            ("s", None, "aut", "x"),                             # no timestamp: dropped
            ("u", None, "pop", "450"),                           # NULL-time marker counts first
            ("u", t(2024, 1, 1, 9, 0), "otp", "ok")]
    df = spark.createDataFrame(rows, "idsesion string, timestamp timestamp, service string, comments string")
    got = sorted((r.idsesion, r.comments, r.segment_id) for r in segments(df).collect())
    assert got == [("s", "450", 2), ("s", "code 450", 1), ("s", "succes", 1), ("u", "ok", 1)]


def test_weekly_means_keep_empty_weeks(spark):
    from callgrid.operators.accounts import weekly_means
    df = spark.createDataFrame([(D(2024, 1, 1), 2), (D(2024, 1, 7), 4), (D(2024, 1, 22), None)], "fecha date, v int")
    got = [tuple(r) for r in weekly_means(df, "fecha").orderBy("week_end").collect()]
    assert got == [(D(2024, 1, 7), 2, 3.0), (D(2024, 1, 14), 0, None), (D(2024, 1, 21), 0, None),
                   (D(2024, 1, 28), 1, None)]
    assert pd.Timestamp(D(2024, 1, 7)).day_name() == "Sunday"


def test_tightened_bound(spark):
    from callgrid.operators.sizing import tightened

    small = spark.createDataFrame([(i,) for i in range(7)], "k int")
    assert tightened(small, 100, max_rows=1000) == 100      # source bound already allows it
    assert tightened(small, 5000, max_rows=1000) == 7       # counted on its own
    assert tightened(small, None) == 7


def test_text_comes_before_null_among_first_comments_at_one_time(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from callgrid.operators.sessions import _first_comment

    at = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([("otp", at, None), ("otp", at, "ok")], "service string, timestamp timestamp, comments string")
    assert rows.agg(_first_comment("otp", False).alias("c")).first()["c"] == "ok"


def test_required_inputs_compare_without_case(spark, sf0001):
    from callgrid.sources.tables import Tables, input_gate

    gate = input_gate(Tables(spark, sf0001), ["acd_calls", "ACD_CALLS", "absent"])
    assert {r.table_name: r.present for r in gate.collect()} == {"acd_calls": True, "absent": False}


def test_segments_count_on_over_hours_and_days(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    rows = [("s", at(1, 9, 59), "pop", "450"), ("s", at(1, 10), "otp", "a"), ("s", at(1, 10, 30), "pop", "450"), ("s", at(1, 10, 30), "pop", "450"),
            ("s", at(3, 0), "otp", "b"), ("s", at(3, 0), "otp", "b"), ("s", at(3, 0, 1), "pop", "450!"), ("t", at(1, 10), "otp", "no marker"),
            (None, at(1, 10), "pop", "450")]
    df = spark.createDataFrame(rows, "idsesion string, timestamp timestamp, service string, comments string")
    got = sorted((r.timestamp, r.comments, r.segment_id) for r in segments(df).collect())
    assert got == [(at(1, 9, 59), "450", 1), (at(1, 10), "a", 1), (at(1, 10, 30), "450", 3), (at(1, 10, 30), "450", 3),
                   (at(3, 0), "b", 3), (at(3, 0), "b", 3), (at(3, 0, 1), "450!", 4)]


def test_segments_add_up_hours_rather_than_events(spark, monkeypatch):
    from callgrid.operators import sessions
    seen, add_up = [], sessions.running_total
    monkeypatch.setattr(sessions, "running_total", lambda df, *args: seen.append(df.count()) or add_up(df, *args))
    df = spark.range(600).selectExpr("'s' AS idsesion", "TIMESTAMP '2024-01-01 08:00:00' + make_dt_interval(0, 0, 0, id * 12) AS timestamp",
                                     "'pop' AS service", "'450' AS comments")
    assert segments(df).agg(F.max("segment_id")).first()[0] == 600 and seen == [2]
