"""Session pattern rules over app session logs.

A session (``idsesion``) is a short list of events: ``pop`` (push code),
``otp`` (one-time password), ``aut`` (authentication) and sometimes other
services. The rules decide which sessions followed the expected flow and
return their relevant rows.

Per-session figures are grouped aggregates (combined map-side) joined back
to the rows, never windows over whole sessions (only over an hour of one), so a
session holding a large share of the rows is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgrid.operators.ranks import running_total

FLOW_SERVICES = ("pop", "otp", "aut")
PUSH_CODE = "450"
# Comment values accepted by the whole-session rule.
WHOLE_OTP_OK = ("succes", "ok")
WHOLE_AUT_OK = ("fail", "succes", "not_found")
WHOLE_KEPT_COMMENTS = ("fail", "succes", "ok", "not_found")
# Fragments looked for by the segment rule (contains, case-sensitive).
SEGMENT_AUT_OK = ("fail", "succes", "not_found", "authentication finished")
SEGMENT_KEPT_FRAGMENTS = ("fail", "succes", "ok", "not_found", "authentication finished")


def _is(service: str) -> Column:
    return F.coalesce(F.col("service") == service, F.lit(False))


def _contains(c: Column, fragment: str) -> Column:
    return F.coalesce(c.contains(fragment), F.lit(False))


def _contains_any(c: Column, fragments) -> Column:
    out = F.lit(False)
    for f in fragments:
        out = out | _contains(c, f)
    return out


def _foreign() -> Column:
    return F.col("service").isNotNull() & ~F.col("service").isin(*FLOW_SERVICES)


def _first_comment(service: str, non_null_only: bool) -> Column:
    """Comments of the earliest row of ``service`` (ties: smallest text, NULL last)."""
    cond = _is(service)
    if non_null_only:
        cond = cond & F.col("comments").isNotNull()
    return F.min(F.when(cond, F.struct(F.col("timestamp").alias("t"), F.col("comments").isNull().alias("none"), F.col("comments").alias("c"))))["c"]


def _any(cond: Column) -> Column:
    return F.coalesce(F.bool_or(cond), F.lit(False))


def pop_450_flag(logs: DataFrame) -> DataFrame:
    """Every row plus ``has_pop_450``: its session has a pop row with comment exactly 450."""
    flags = logs.groupBy("idsesion").agg(_any(_is("pop") & (F.col("comments") == PUSH_CODE)).alias("has_pop_450"))
    return (logs.join(flags, "idsesion", "left")
            .select("idsesion", "timestamp", "service", "comments",
                    F.coalesce(F.col("has_pop_450"), F.lit(False)).alias("has_pop_450")))


def first_comments(logs: DataFrame) -> DataFrame:
    """Per session: earliest non-NULL comment of pop/otp/aut and event counts."""
    return logs.groupBy("idsesion").agg(
        *[_first_comment(s, True).alias(f"first_{s}") for s in FLOW_SERVICES],
        *[F.count_if(_is(s)).cast("long").alias(f"n_{s}") for s in FLOW_SERVICES],
        F.count_if(_foreign()).cast("long").alias("n_other"),
        F.count(F.lit(1)).cast("long").alias("events"))


def whole_session_pattern(logs: DataFrame) -> DataFrame:
    """Rows of sessions whose whole event set follows the pop-otp-aut pattern."""
    s = logs.groupBy("idsesion").agg(
        _any(_is("pop") & (F.col("comments") == PUSH_CODE)).alias("pop450"),
        _any(_is("otp")).alias("has_otp"),
        _any(_is("aut")).alias("has_aut"),
        _any(_foreign()).alias("foreign"),
        _first_comment("otp", True).alias("otp_c"),
        _first_comment("aut", True).alias("aut_c"))
    otp_c, aut_c = F.col("otp_c"), F.col("aut_c")
    ok = (F.col("pop450") & F.col("has_otp") & ~F.col("foreign")
          & ((F.coalesce(otp_c.isin(*WHOLE_OTP_OK), F.lit(False)) & ~F.col("has_aut"))
             | (F.coalesce(otp_c == "fail", F.lit(False)) & F.col("has_aut")
                & F.coalesce(aut_c.isin(*WHOLE_AUT_OK), F.lit(False)))))
    passing = s.filter(ok).select("idsesion")
    c = F.col("comments")
    relevant = ((_is("pop") & (c == PUSH_CODE))
                | (F.col("service").isin("otp", "aut") & c.isin(*WHOLE_KEPT_COMMENTS)))
    rows = logs.filter(F.coalesce(relevant, F.lit(False)))
    return rows.join(passing, "idsesion", "left_semi").select("idsesion", "timestamp", "service", "comments")


def segments(logs: DataFrame) -> DataFrame:
    """Rows with ``segment_id``: the number of segment markers (pop rows whose
    comment contains 450) at or before the row's timestamp in its session.

    Timestamps order NULL first. Markers are counted row by row only within an
    hour of a session; those of earlier hours come from a running total over
    the session's hours, spread over range partitions, so one session never
    needs one task. Rows before the first marker and rows without timestamp are
    dropped, and sessions without any marker have no part in the running total.
    """
    marker = _is("pop") & _contains(F.col("comments"), PUSH_CODE)
    logs = logs.withColumn("hour", F.date_trunc("hour", "timestamp"))
    # Markers without a timestamp sort first, so they count for every row.
    per_hour = logs.groupBy("idsesion", "hour").agg(F.count_if(marker).alias("m"))
    per_hour = per_hour.join(per_hour.filter("m > 0").select("idsesion"), "idsesion", "left_semi")
    running = running_total(per_hour, ["idsesion"], "hour", "m").filter((F.col("running") > 0) & F.col("hour").isNotNull())
    earlier = running.select("idsesion", "hour", (F.col("running") - F.col("m")).alias("earlier"))
    so_far = F.count_if(marker).over(Window.partitionBy("idsesion", "hour").orderBy("timestamp"))
    timed = logs.filter(F.col("timestamp").isNotNull()).withColumn("so_far", so_far)
    return (timed.join(earlier, ["idsesion", "hour"], "inner")
            .select("idsesion", "timestamp", "service", "comments", (F.col("earlier") + F.col("so_far")).alias("segment_id"))
            .filter(F.col("segment_id") > 0))


def segment_pattern(logs: DataFrame) -> DataFrame:
    """Rows of sessions with at least one valid segment (contains-based rules)."""
    seg = segments(logs)
    s = seg.groupBy("idsesion", "segment_id").agg(
        _any(_is("otp")).alias("has_otp"),
        _any(_is("aut")).alias("has_aut"),
        _any(_foreign()).alias("foreign"),
        _first_comment("otp", False).alias("otp_c"),
        _first_comment("aut", False).alias("aut_c"))
    otp_c, aut_c = F.col("otp_c"), F.col("aut_c")
    oka = _contains_any(aut_c, SEGMENT_AUT_OK)
    valid = ~F.col("foreign") & (
        (F.col("has_otp") & _contains_any(otp_c, ("succes", "ok")) & (~F.col("has_aut") | oka))
        | (_contains(otp_c, "fail") & F.col("has_aut") & oka)
        | (~F.col("has_otp") & ~F.col("has_aut")))
    passing = s.filter(valid).select("idsesion").distinct()
    c = F.col("comments")
    relevant = ((_is("pop") & _contains(c, PUSH_CODE))
                | (F.col("service").isin("otp", "aut") & _contains_any(c, SEGMENT_KEPT_FRAGMENTS)))
    rows = logs.filter(F.coalesce(relevant, F.lit(False)))
    return rows.join(passing, "idsesion", "left_semi").select("idsesion", "timestamp", "service", "comments")
