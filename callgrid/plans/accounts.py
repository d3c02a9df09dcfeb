"""Jobs over the daily collections account table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callgrid.operators import accounts as ops
from callgrid.sources.tables import Tables


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["account_daily"]


def promise_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Promise factor per daily account row (kept promise, bucket vs suggested bucket)."""
    return ops.promise_factor(_accounts(spark, folder))


def bucket_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket delta and roll class (RB / LE / ST) per daily account row."""
    return ops.bucket_movement(_accounts(spark, folder))


def status_change_to_s3(spark: SparkSession, folder: str) -> DataFrame:
    """Last change to status s3 from s1/s2 per contract, folio, year and month."""
    return ops.status_changes_to_s3(_accounts(spark, folder))


def account_last_status_month(spark: SparkSession, folder: str) -> DataFrame:
    """Last daily status row per contract, folio, year and month."""
    return ops.last_status_per_month(_accounts(spark, folder))


def months_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Months (yyyy-MM) present in the daily account table."""
    return ops.months_present(_accounts(spark, folder), "fecha")


def weekly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly means (weeks ending Sunday) of the account measures, empty weeks kept."""
    return ops.weekly_means(_accounts(spark, folder), "fecha")


def bucket_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly moves between delinquency buckets, with their share."""
    return ops.roll_rates(_accounts(spark, folder))


# Reference SQL (DuckDB dialect, tables as views under their names).
PROMISE_FACTOR_SQL = """
SELECT contrato, folio, fecha, dpd_bucket, coalesce(dpd_bucket_sug, 0) AS dpd_bucket_sug, promesa_cumplida,
       CAST(CASE WHEN coalesce(promesa_cumplida = 'cumplida', false) = false THEN 0.0
                 WHEN dpd_bucket = coalesce(dpd_bucket_sug, 0) THEN 1.0
                 WHEN coalesce(dpd_bucket_sug, 0) = 0 AND dpd_bucket > 0 THEN 2.0
                 WHEN coalesce(dpd_bucket_sug, 0) > 0 AND coalesce(dpd_bucket_sug, 0) < dpd_bucket THEN 1.5
                 ELSE 0.0 END AS DOUBLE) AS factor
FROM account_daily
"""

BUCKET_MOVEMENT_SQL = """
SELECT contrato, folio, fecha, dpd_bucket, coalesce(dpd_bucket_sug, 0) AS dpd_bucket_sug,
       CASE WHEN dpd_bucket_sug IS NULL OR dpd_bucket - dpd_bucket_sug = 6 THEN 0.0
            ELSE CAST(dpd_bucket - dpd_bucket_sug AS DOUBLE) END AS bucket_delta,
       CASE WHEN dpd_bucket > coalesce(dpd_bucket_sug, 0) THEN 'RB'
            WHEN dpd_bucket < coalesce(dpd_bucket_sug, 0) THEN 'LE' ELSE 'ST' END AS bucket_class
FROM account_daily
"""

STATUS_CHANGE_TO_S3_SQL = """
WITH days AS (
  SELECT contrato, folio, fecha,
         coalesce(bool_or(lower(status) = 's3'), false) AS to_s3,
         coalesce(bool_or(lower(status) IN ('s1', 's2')), false) AS from_s12
  FROM account_daily GROUP BY contrato, folio, fecha),
prev AS (
  SELECT *, lag(from_s12) OVER (PARTITION BY contrato, folio ORDER BY fecha) AS prev_s12 FROM days)
SELECT contrato, folio, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
       max(fecha) AS fecha_cambio
FROM prev WHERE to_s3 AND coalesce(prev_s12, false)
GROUP BY contrato, folio, year(fecha), month(fecha)
"""

MONTHS_LOADED_SQL = """
SELECT DISTINCT strftime(fecha, '%Y-%m') AS month FROM account_daily WHERE fecha IS NOT NULL
"""

WEEKLY_MEANS_SQL = """
WITH d AS (
  SELECT CAST(fecha + CAST((7 - isodow(fecha)) % 7 AS INTEGER) AS DATE) AS week_end, *
  FROM account_daily WHERE fecha IS NOT NULL),
cal AS (
  SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM d),
w AS (
  SELECT week_end, count(*) AS rows, avg(dpd_bucket) AS dpd_bucket, avg(dpd_bucket_sug) AS dpd_bucket_sug,
         avg(total_promises_number) AS total_promises_number FROM d GROUP BY week_end)
SELECT cal.week_end, CAST(coalesce(w.rows, 0) AS BIGINT) AS rows, w.dpd_bucket, w.dpd_bucket_sug,
       w.total_promises_number
FROM cal LEFT JOIN w ON cal.week_end = w.week_end
"""

BUCKET_ROLL_RATES_SQL = """
WITH m AS (SELECT contrato, folio, date_trunc('month', fecha) AS m,
                  max({'f': fecha, 'b': dpd_bucket}).b AS b
           FROM account_daily GROUP BY ALL),
c AS (SELECT a.m, a.b AS from_bucket, n.b AS to_bucket, count(*) AS accounts
      FROM m a LEFT JOIN m n ON a.contrato = n.contrato AND a.folio = n.folio AND n.m = a.m + INTERVAL 1 MONTH
      WHERE a.m < (SELECT max(m) FROM m) GROUP BY ALL)
SELECT strftime(m, '%Y-%m') AS month, from_bucket, to_bucket, accounts,
       accounts / sum(accounts) OVER (PARTITION BY m, from_bucket) AS share FROM c
"""


def delinquency_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """When each account fell behind, how far, and whether and when it was cured."""
    return ops.delinquency_episodes(Tables(spark, folder)["account_daily"])


DELINQUENCY_EPISODES_SQL = """
WITH d AS (SELECT contrato, folio, fecha, max(dpd_bucket) AS b, coalesce(bool_or(promesa_cumplida = 'cumplida'), false) AS k
           FROM account_daily GROUP BY ALL),
n AS (SELECT *, lead(fecha) OVER w AS next, row_number() OVER w - row_number() OVER (PARTITION BY contrato, folio, b > 0 ORDER BY fecha) AS run
      FROM d WINDOW w AS (PARTITION BY contrato, folio ORDER BY fecha)),
e AS (SELECT contrato, folio, min(fecha) AS s, max(fecha) AS l, max(b) AS p, arg_min(fecha, (-b, fecha)) AS pd, count(*) FILTER (WHERE k) AS kept,
             arg_max(coalesce(next, DATE '9999-01-01'), fecha) AS c FROM n WHERE b > 0 GROUP BY contrato, folio, run)
SELECT contrato, folio, CAST(row_number() OVER (PARTITION BY contrato, folio ORDER BY s) AS INTEGER) AS episode, s AS start_date, l AS last_date,
       p AS peak_bucket, pd AS peak_date, kept AS kept_promises, nullif(c, DATE '9999-01-01') AS cured_date,
       CAST(nullif(c, DATE '9999-01-01') - s AS INTEGER) AS days_to_cure
FROM e
"""
