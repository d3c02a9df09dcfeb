"""Expected inbound calls for the next two weeks, tested on the last two."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.slots import LOCAL_OFFSET_HOURS
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.plans.workforce import CELL, offered_calls
from callgrid.sources.tables import Tables

#: Days forecast at a time, and days of calls a forecast learns from.
AHEAD, LEARNT = 14, 56
#: Weight of the general pattern beside a half hour's own weekday, in days, and of an even level beside a report group's own, in calls.
PATTERN, EVEN = 8.0, 20.0
SLOTS = [f"{hour}:{minute}" for hour in range(24) for minute in ("00", "30")]


def _weekday(day, start):
    """Days from ``start`` to ``day`` without whole weeks: equal for equal weekdays."""
    return F.pmod(F.date_diff(day, start), F.lit(7))


def expected_calls(past: DataFrame, start: dt.date, first: dt.date) -> DataFrame:
    """(record_date, interval_hour, reportname, predicted) for the two weeks from ``start`` on.

    Learns from the calls of the eight weeks before ``start`` (fewer if ``first``,
    the earliest date with calls, is later). A half hour's mean is scaled by the
    weekday's share of its report group, then weighed against the mean of that
    half hour on that weekday, and both follow the group's level of the last two
    weeks. Every report group with a call before ``start`` has all half hours.
    """
    known = past.filter(F.col("record_date") < F.lit(start))
    days = max(1, min(LEARNT, (start - first).days))
    dates = [sum(-back % 7 == weekday for back in range(1, days + 1)) for weekday in range(7)]
    begin, recent = F.lit(start - dt.timedelta(days)), min(AHEAD, days)
    weekday = _weekday("record_date", F.lit(start))
    learnt = F.when(F.col("record_date") >= begin, F.col("offered")).otherwise(0)
    per_weekday = lambda: F.array(*[F.sum(F.when(weekday == d, learnt).otherwise(0)) for d in range(7)])
    late = F.sum(F.when(F.col("record_date") >= F.lit(start - dt.timedelta(recent)), F.col("offered")).otherwise(0))
    groups = known.groupBy("reportname").agg(F.sum(learnt).alias("calls"), per_weekday().alias("by_weekday"), late.alias("late"))
    slots = known.groupBy("reportname", "interval_hour").agg(F.sum(learnt).alias("slot_calls"), per_weekday().alias("slot_by_weekday"))
    ahead = F.sequence(F.lit(start), F.lit(start + dt.timedelta(AHEAD - 1)))
    cells = (groups.withColumn("record_date", F.explode(ahead))
             .withColumn("interval_hour", F.explode(F.array(*map(F.lit, SLOTS))))
             .join(slots, ["reportname", "interval_hour"], "left"))
    seen = F.array(*map(F.lit, dates))[weekday]
    share = (F.col("by_weekday")[weekday] + EVEN) / (F.col("calls") * seen / days + EVEN)
    level = (F.col("late") + EVEN) / (F.col("calls") * recent / days + EVEN)
    pattern = F.col("slot_calls") / days * share
    own = F.coalesce(F.col("slot_by_weekday")[weekday], F.lit(0))
    return cells.select(*CELL, F.coalesce(level * (PATTERN * pattern + own) / (PATTERN + seen), F.lit(0.0)).alias("predicted"))


def volume_forecast(calls: DataFrame, dims: HierarchyDims, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Expected calls per half hour and report group from two weeks before the latest call to two weeks after.

    The first two weeks are a test: they are forecast only from calls before
    them and stand beside the calls that came (``actual``, NULL for dates to
    come). Only report groups with earlier calls appear. No calls give no rows.
    """
    past = offered_calls(calls, dims, offset_hours).select(*CELL, "offered").checkpoint()
    first, last = past.agg(F.min("record_date"), F.max("record_date")).first()
    first, last = first or dt.date(1970, 1, 1), last or dt.date(1970, 1, 1)
    test = last - dt.timedelta(AHEAD - 1)
    tested = expected_calls(past, test, first)
    ahead = expected_calls(past, last + dt.timedelta(1), first)
    known = past.filter(F.col("record_date") < F.lit(test)).select("reportname").distinct()
    cells = tested.unionByName(ahead.join(known, "reportname", "left_semi"))
    actual = F.when(F.col("record_date") <= F.lit(last), F.coalesce("offered", F.lit(0)))
    return cells.join(past, CELL, "left").select(*CELL, actual.cast("long").alias("actual"), "predicted")


def inbound_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound calls to expect in the next two weeks, beside a test on the last two."""
    t = Tables(spark, folder)
    return volume_forecast(t["acd_calls"], HierarchyDims.from_tables(t))
