"""How many lines and agents the centre needs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from callgrid.functions.dates import yyyymmdd
from callgrid.functions.numbers import read_number
from callgrid.functions.slots import LOCAL_OFFSET_HOURS, local_time, period_hhmm
from callgrid.operators.ranks import running_total
from callgrid.operators.sizing import partitions_for, row_bound
from callgrid.plans.inbound import real_time
from callgrid.sources.tables import Tables

NEED = StructType([StructField("required", IntegerType()), StructField("service_level", DoubleType()), StructField("occupancy", DoubleType())])
#: Seconds of a forecast period, and the share of calls to answer within so many seconds.
PERIOD, SHARE, WITHIN = 1800.0, 0.8, 20.0


def concurrent_calls(calls: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Most calls in progress at one instant per day, for each service and over all (``service_id`` NULL).

    A call holds a line from its queueing or start until its end, that instant
    excluded, and counts on every date it touches. The running total of starts
    and ends is spread over range partitions, so the whole centre doesn't need
    one task. The number of partitions follows the calls, so that more of them
    don't need more memory in a task.
    """
    # A call starts and ends for its service and for all of them.
    tasks = partitions_for(4 * row_bound(calls))
    start = local_time(F.least(real_time("queuestartdt"), F.col("callstartdt")), offset_hours)
    held = (calls.select("seqnum", "service_id", start.alias("start"), local_time("callenddt", offset_hours).alias("end"))
            .repartition(tasks, "seqnum").dropDuplicates(["seqnum"]).filter(F.col("end") > F.col("start")))
    days = F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")))
    parts = held.withColumn("day", F.explode(days))
    begin, tomorrow = F.greatest("start", F.col("day").cast("timestamp_ntz")), F.date_add("day", 1).cast("timestamp_ntz")
    # A call that lasts over midnight changes nothing then, but the new day needs a row for it.
    change = lambda at, by: F.named_struct(F.lit("at"), at, F.lit("change"), by)
    changes = F.array(change(begin, F.when(F.col("day") == F.to_date("start"), 1).otherwise(0)), change(F.when(F.col("end") <= tomorrow, F.col("end")), F.lit(-1)))
    # Text keeps the total over all services apart from a service, and joins where NULL would not.
    scope = F.explode(F.array(F.col("service_id").cast("string"), F.lit("all")))
    changed = (parts.select(scope.alias("scope"), changes.alias("changes"))
               .select("scope", F.inline("changes")).filter("at IS NOT NULL"))
    running = running_total(changed, ["scope"], "at", "change", tasks)
    # Ends come before starts of the same instant, so the most calls are reached at a start or midnight.
    top = (running.filter("change >= 0").groupBy(F.to_date("at").alias("record_date"), "scope")
           .agg(F.min(F.struct((-F.col("running")).alias("fewer"), "at")).alias("top")))
    return top.select("record_date", F.col("scope").try_cast("int").alias("service_id"), (-F.col("top.fewer")).alias("peak"), F.col("top.at").alias("peak_at"))


@F.pandas_udf(NEED)
def erlang_c(load: pd.Series, aht: pd.Series) -> pd.DataFrame:
    """Fewest agents that answer enough calls in time, the share they reach and how busy they are.

    ``load`` is the work offered in agents. The chance that all agents are busy
    follows from that of one agent fewer, so each step adds one agent for all
    rows that still need more. A load of 0 needs no agent; NULL gives NULL.
    """
    a, handle = load.to_numpy(float), aht.to_numpy(float)
    required, level = np.where(a == 0, 0.0, np.nan), np.full(len(a), np.nan)
    open_rows, blocked, n = np.flatnonzero(a > 0), np.ones(len(a)), 0
    while len(open_rows):
        n += 1
        own = a[open_rows]
        blocked[open_rows] = own * blocked[open_rows] / (n + own * blocked[open_rows])
        busy = blocked[open_rows] / (1 - own / n * (1 - blocked[open_rows]))
        reached = 1 - busy * np.exp(-np.maximum(n - own, 0) * WITHIN / handle[open_rows])
        done = (n > own) & (reached >= SHARE)
        required[open_rows[done]], level[open_rows[done]] = n, reached[done]
        open_rows = open_rows[~done]
    with np.errstate(divide="ignore", invalid="ignore"):
        busy = np.where(a > 0, a / required, np.nan)
    return pd.DataFrame({"required": pd.array(np.where(np.isnan(required), None, required), "Int32"), "service_level": level, "occupancy": busy})


def staffing_need(forecast: DataFrame) -> DataFrame:
    """Agents needed per forecast group and half hour beside the delivered requirement.

    Each period's newest snapshot counts; several rows of it give the largest
    value of each measure. Unreadable dates and periods are left out. Without a
    usable forecast of calls or handling time the need is NULL.
    """
    measures = {"contacts": "fcstcontactsreceived", "aht": "fcstaht", "planned": "fcstreq"}
    rows = forecast.select(yyyymmdd("date").alias("record_date"), "ctid", period_hhmm("period").alias("period"), "process_date",
                           *[read_number(c).alias(m) for m, c in measures.items()]).dropna(subset=["record_date", "period"])
    newest = rows.groupBy("record_date", "ctid", "period").agg(*[F.max(F.struct("process_date", m))[m].alias(m) for m in measures])
    load = F.when((F.col("contacts") >= 0) & (F.col("aht") >= 0), F.col("contacts") * F.col("aht") / PERIOD)
    need = newest.withColumn("need", erlang_c(load, F.col("aht")))
    plain = lambda c: F.when(~F.isnan(c), F.col(c))
    return need.select("record_date", "ctid", "period", *measures, "need.*").select(
        "record_date", "ctid", "period", *measures, "required", plain("service_level").alias("service_level"), plain("occupancy").alias("occupancy"),
        (F.col("planned") - F.col("required")).alias("gap"))


def peak_concurrent_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Lines needed per day for every service and the whole centre."""
    return concurrent_calls(Tables(spark, folder)["acd_calls"])


def required_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Agents needed to answer 80 % of calls within 20 seconds, per forecast group and half hour."""
    return staffing_need(Tables(spark, folder)["forecast_periods"])


# Reference SQL (DuckDB dialect, tables as views under their names).
PEAK_CONCURRENT_CALLS_SQL = """
WITH c AS (
  SELECT DISTINCT seqnum, service_id, callenddt - INTERVAL 6 HOUR AS e,
         least(CASE WHEN year(queuestartdt) > 1900 THEN queuestartdt END, callstartdt) - INTERVAL 6 HOUR AS s FROM acd_calls),
d AS (SELECT service_id, s, e, CAST(unnest(generate_series(CAST(s AS DATE), CAST(e - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS d
      FROM c WHERE e > s),
b AS (SELECT d, service_id, s, e FROM d UNION ALL SELECT d, NULL, s, e FROM d),
x AS (SELECT d, service_id, greatest(s, CAST(d AS TIMESTAMP)) AS t, 1 AS n FROM b
      UNION ALL SELECT d, service_id, e, -1 FROM b WHERE e < CAST(d AS TIMESTAMP) + INTERVAL 1 DAY),
r AS (SELECT d, service_id, t, sum(sum(n)) OVER (PARTITION BY d, service_id ORDER BY t) AS n FROM x GROUP BY d, service_id, t)
SELECT d AS record_date, service_id, CAST(max(n) AS BIGINT) AS peak, arg_min(t, (-n, t)) AS peak_at FROM r GROUP BY d, service_id
"""
