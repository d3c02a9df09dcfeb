"""Incremental monthly history of the daily account table.

The history table is a Parquet folder partitioned by ``partition_month``
(``yyyy-MM``). A load picks the month to (re)load from the history's latest
business date, copies the daily rows of that month's date range, and
replaces that month's partition only (dynamic partition overwrite), so other
months are never touched and a rerun gives the same history.

The month decision is a few date comparisons on one aggregated value and
runs on the driver; the copy itself is a Spark job.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.operators.quality import partition_controls
from callgrid.session import fresh_location
from callgrid.sinks.writers import partition_values, path_exists, replace_partitions
from callgrid.sources.tables import Tables

PARTITION = "partition_month"
LOAD_DAYS = (7, 15)


def month_key(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}"


def add_months(year: int, month: int, n: int) -> tuple[int, int]:
    k = year * 12 + (month - 1) + n
    return k // 12, k % 12 + 1


def is_month_end(d: dt.date) -> bool:
    return d.day == calendar.monthrange(d.year, d.month)[1]


def as_date(value) -> dt.date | None:
    """Normalise a date, datetime or ``yyyy-MM-dd`` text to a date."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def next_month_to_load(latest: dt.date | None, today: dt.date) -> tuple[int, int]:
    """Month after ``latest`` when it is a month end, else ``latest``'s month;
    with no history, the month two before ``today``."""
    if latest is None:
        return add_months(today.year, today.month, -2)
    if is_month_end(latest):
        return add_months(latest.year, latest.month, 1)
    return latest.year, latest.month


def calendar_ranges(months) -> dict:
    """Full calendar-month ranges ``{yyyy-MM: (first, last)}`` for given months."""
    out = {}
    for m in months:
        y, mo = int(m[:4]), int(m[5:7])
        out[month_key(y, mo)] = (dt.date(y, mo, 1), dt.date(y, mo, calendar.monthrange(y, mo)[1]))
    return out


def ranges_from_pairs(firsts: dict, lasts: dict) -> dict:
    """Ranges from two maps keyed alike (``first0`` / ``last0`` ...): the first
    dates name the month."""
    out = {}
    for key, first in firsts.items():
        suffix = key[len("first"):] if key.startswith("first") else key
        last = lasts.get("last" + suffix)
        if last is None:
            continue
        f, l_ = as_date(first), as_date(last)
        out[month_key(f.year, f.month)] = (f, l_)
    return out


def history_latest(spark: SparkSession, history_path: str, date_col: str = "fecha") -> dt.date | None:
    """The history's latest business date.

    Months follow each other, so it lies in the newest partition that holds any
    date; only that one is read.
    """
    for month in reversed(partition_values(spark, history_path, PARTITION)):
        latest = spark.read.parquet(history_path).filter(F.col(PARTITION) == month).agg(F.max(date_col)).first()[0]
        if latest is not None:
            return as_date(latest)
    return None


def load_month(daily: DataFrame, history_path: str, month: str, first, last,
               date_col: str = "fecha") -> dict:
    """Copy the daily rows in ``[first, last]`` into partition ``month``.

    Returns the month's control figures (min and max date, non-NULL dates and
    rows) read back from the written partition, or ``rows = 0`` when the
    selection was empty and nothing was written.
    """
    spark = daily.sparkSession
    rows = (daily.filter(F.col(date_col).between(F.lit(as_date(first)), F.lit(as_date(last))))
            .withColumn(PARTITION, F.lit(month)))
    status = replace_partitions(rows, history_path, PARTITION)
    if status != "written":
        return {"partition_month": month, "status": status, "rows": 0}
    written = spark.read.parquet(history_path).filter(F.col(PARTITION) == month)
    c = partition_controls(written, date_col, PARTITION).first().asDict()
    c["status"] = status
    return c


def monthly_load(daily: DataFrame, history_path: str, today, ranges: dict, rounds: int = 2,
                 load_days: tuple = LOAD_DAYS, date_col: str = "fecha") -> list[dict]:
    """Up to ``rounds`` incremental month loads; nothing outside the load days."""
    today = as_date(today)
    spark = daily.sparkSession
    done: list[dict] = []
    if not (load_days[0] <= today.day <= load_days[1]):
        return done
    for _ in range(rounds):
        y, m = next_month_to_load(history_latest(spark, history_path, date_col), today)
        if (y, m) >= (today.year, today.month):
            break
        key = month_key(y, m)
        if key not in ranges:
            break
        first, last = ranges[key]
        done.append(load_month(daily, history_path, key, first, last, date_col))
    return done


def backfill(daily: DataFrame, history_path: str, today, ranges: dict, mode: str = "all_missing",
             date_col: str = "fecha") -> list[dict]:
    """Load every month after the history's latest one (that month itself first
    when its latest date is not a month end) and before ``today``'s month that
    has a range; ``missing_last_2`` keeps only the last two of the missing months,
    after that unfinished one."""
    if mode not in ("all_missing", "missing_last_2"):
        raise ValueError("mode must be 'all_missing' or 'missing_last_2'")
    today = as_date(today)
    spark = daily.sparkSession
    latest = history_latest(spark, history_path, date_col)
    y, m = next_month_to_load(latest, today)
    unfinished = latest is not None and (y, m) == (latest.year, latest.month)
    months = []
    while (y, m) < (today.year, today.month):
        if month_key(y, m) in ranges:
            months.append(month_key(y, m))
        y, m = add_months(y, m, 1)
    if mode == "missing_last_2":
        first = months[:1] if unfinished and months[:1] == [month_key(latest.year, latest.month)] else []
        months = first + months[len(first):][-2:]
    return [load_month(daily, history_path, k, *ranges[k], date_col=date_col) for k in months]


def default_run_parameters(daily: DataFrame, date_col: str = "fecha") -> tuple[dt.date, dict]:
    """A run date on the 10th of the month after the latest daily date, and
    calendar ranges for every month present in the daily table."""
    months = [r.m for r in daily.filter(F.col(date_col).isNotNull())
              .select(F.date_format(date_col, "yyyy-MM").alias("m")).distinct().collect()]
    if not months:  # nothing to load
        return dt.date(1970, 1, 10), {}
    latest = max(months)
    y, m = add_months(int(latest[:4]), int(latest[5:7]), 1)
    return dt.date(y, m, 10), calendar_ranges(months)


def monthly_history_load(spark: SparkSession, folder: str, history_path: str | None = None,
                         today=None, ranges: dict | None = None) -> DataFrame:
    """Run the monthly load of ``account_daily`` into ``history_path`` (a new
    folder below the shared folder by default) and return the history.

    The control figures of each loaded month are kept in the table
    ``<history_path>-controls``.
    """
    daily = Tables(spark, folder)["account_daily"]
    if today is None or ranges is None:
        d_today, d_ranges = default_run_parameters(daily)
        today = today or d_today
        ranges = ranges or d_ranges
    history_path = history_path or fresh_location(spark, "account-history")
    loaded = [c[PARTITION] for c in monthly_load(daily, history_path, today, ranges) if c["status"] == "written"]
    history = read_history(spark, history_path, daily)
    if loaded:
        replace_partitions(partition_controls(history.filter(F.col(PARTITION).isin(loaded)), "fecha", PARTITION),
                           f"{history_path.rstrip('/')}-controls", PARTITION)
    return history


def read_history(spark: SparkSession, history_path: str, daily: DataFrame) -> DataFrame:
    """The history table with columns in daily order plus the partition column
    (empty with that schema when nothing was written)."""
    cols = daily.columns + [PARTITION]
    if not path_exists(spark, history_path):
        return daily.limit(0).withColumn(PARTITION, F.lit(None).cast("string")).select(*cols)
    return spark.read.parquet(history_path).select(*cols)
