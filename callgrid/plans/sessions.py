"""Jobs over the app session logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.text import strip_markup
from callgrid.operators import sessions as ops
from callgrid.sources.tables import Tables


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["session_logs"]


def session_pattern_whole(spark: SparkSession, folder: str) -> DataFrame:
    """Relevant rows of sessions whose whole event set follows the pop/otp/aut flow."""
    return ops.whole_session_pattern(_logs(spark, folder))


def session_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Session rows with their segment number (segments start at pop rows containing 450)."""
    return ops.segments(_logs(spark, folder))


def session_pattern_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Relevant rows of sessions with at least one valid segment."""
    return ops.segment_pattern(_logs(spark, folder))


def session_first_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: earliest comment per service and event counts."""
    return ops.first_comments(_logs(spark, folder))


def session_pop_450_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every session row flagged by whether its session has a pop row with comment 450."""
    return ops.pop_450_flag(_logs(spark, folder))


def strip_markup_columns(df: DataFrame) -> DataFrame:
    """Every string column with markup tags removed; other columns unchanged."""
    return df.select(*[strip_markup(f.name).alias(f.name) if f.dataType.simpleString() == "string"
                       else F.col(f.name) for f in df.schema.fields])


def strip_markup_text(spark: SparkSession, folder: str, table: str = "session_logs") -> DataFrame:
    """A table with markup tags removed from every text column."""
    return strip_markup_columns(Tables(spark, folder)[table])


# Reference SQL (DuckDB dialect, tables as views under their names).
SESSION_POP_450_FLAG_SQL = """
SELECT l.idsesion, l.timestamp, l.service, l.comments, coalesce(f.has_pop_450, false) AS has_pop_450
FROM session_logs l LEFT JOIN (
  SELECT idsesion, coalesce(bool_or(coalesce(service = 'pop', false) AND comments = '450'), false) AS has_pop_450
  FROM session_logs GROUP BY idsesion) f ON l.idsesion = f.idsesion
"""

SESSION_FIRST_COMMENTS_SQL = """
SELECT idsesion,
  arg_min(comments, (timestamp IS NOT NULL, timestamp, comments)) FILTER (WHERE service = 'pop' AND comments IS NOT NULL) AS first_pop,
  arg_min(comments, (timestamp IS NOT NULL, timestamp, comments)) FILTER (WHERE service = 'otp' AND comments IS NOT NULL) AS first_otp,
  arg_min(comments, (timestamp IS NOT NULL, timestamp, comments)) FILTER (WHERE service = 'aut' AND comments IS NOT NULL) AS first_aut,
  count(*) FILTER (WHERE service = 'pop') AS n_pop,
  count(*) FILTER (WHERE service = 'otp') AS n_otp,
  count(*) FILTER (WHERE service = 'aut') AS n_aut,
  count(*) FILTER (WHERE service IS NOT NULL AND service NOT IN ('pop', 'otp', 'aut')) AS n_other,
  count(*) AS events
FROM session_logs GROUP BY idsesion
"""

SESSION_SEGMENTS_SQL = """
WITH s AS (
  SELECT *, sum(CASE WHEN service = 'pop' AND contains(comments, '450') THEN 1 ELSE 0 END)
            OVER (PARTITION BY idsesion ORDER BY timestamp NULLS FIRST
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_id
  FROM session_logs)
SELECT idsesion, timestamp, service, comments, CAST(segment_id AS BIGINT) AS segment_id FROM s
WHERE segment_id > 0 AND timestamp IS NOT NULL
"""

SESSION_PATTERN_WHOLE_SQL = """
WITH s AS (
  SELECT idsesion,
    coalesce(bool_or(service = 'pop' AND comments = '450'), false) AS pop450,
    coalesce(bool_or(service = 'otp'), false) AS has_otp,
    coalesce(bool_or(service = 'aut'), false) AS has_aut,
    coalesce(bool_or(service IS NOT NULL AND service NOT IN ('pop', 'otp', 'aut')), false) AS foreign_svc,
    arg_min(comments, (timestamp IS NOT NULL, timestamp, comments)) FILTER (WHERE service = 'otp' AND comments IS NOT NULL) AS otp_c,
    arg_min(comments, (timestamp IS NOT NULL, timestamp, comments)) FILTER (WHERE service = 'aut' AND comments IS NOT NULL) AS aut_c
  FROM session_logs GROUP BY idsesion),
ok AS (
  SELECT idsesion FROM s
  WHERE pop450 AND has_otp AND NOT foreign_svc AND (
        (coalesce(otp_c IN ('succes', 'ok'), false) AND NOT has_aut)
     OR (coalesce(otp_c = 'fail', false) AND has_aut AND coalesce(aut_c IN ('fail', 'succes', 'not_found'), false))))
SELECT l.idsesion, l.timestamp, l.service, l.comments FROM session_logs l
WHERE l.idsesion IN (SELECT idsesion FROM ok)
  AND coalesce((l.service = 'pop' AND l.comments = '450')
       OR (l.service IN ('otp', 'aut') AND l.comments IN ('fail', 'succes', 'ok', 'not_found')), false)
"""

SESSION_PATTERN_SEGMENTS_SQL = """
WITH seg AS (
  SELECT *, sum(CASE WHEN service = 'pop' AND contains(comments, '450') THEN 1 ELSE 0 END)
            OVER (PARTITION BY idsesion ORDER BY timestamp NULLS FIRST
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment_id
  FROM session_logs),
s AS (
  SELECT idsesion, segment_id,
    coalesce(bool_or(service = 'otp'), false) AS has_otp,
    coalesce(bool_or(service = 'aut'), false) AS has_aut,
    coalesce(bool_or(service IS NOT NULL AND service NOT IN ('pop', 'otp', 'aut')), false) AS foreign_svc,
    arg_min_null(comments, (timestamp IS NOT NULL, timestamp, coalesce(comments, ''), comments IS NOT NULL))
      FILTER (WHERE service = 'otp') AS otp_c,
    arg_min_null(comments, (timestamp IS NOT NULL, timestamp, coalesce(comments, ''), comments IS NOT NULL))
      FILTER (WHERE service = 'aut') AS aut_c
  FROM seg WHERE segment_id > 0 AND timestamp IS NOT NULL GROUP BY idsesion, segment_id),
v AS (
  SELECT idsesion FROM s
  WHERE NOT foreign_svc AND (
      (has_otp AND (coalesce(contains(otp_c, 'succes'), false) OR coalesce(contains(otp_c, 'ok'), false))
        AND (NOT has_aut OR coalesce(contains(aut_c, 'fail') OR contains(aut_c, 'succes')
             OR contains(aut_c, 'not_found') OR contains(aut_c, 'authentication finished'), false)))
   OR (coalesce(contains(otp_c, 'fail'), false) AND has_aut
        AND coalesce(contains(aut_c, 'fail') OR contains(aut_c, 'succes')
             OR contains(aut_c, 'not_found') OR contains(aut_c, 'authentication finished'), false))
   OR (NOT has_otp AND NOT has_aut)))
SELECT l.idsesion, l.timestamp, l.service, l.comments FROM session_logs l
WHERE l.idsesion IN (SELECT idsesion FROM v)
  AND coalesce((l.service = 'pop' AND contains(l.comments, '450'))
       OR (l.service IN ('otp', 'aut') AND (contains(l.comments, 'fail') OR contains(l.comments, 'succes')
           OR contains(l.comments, 'ok') OR contains(l.comments, 'not_found')
           OR contains(l.comments, 'authentication finished'))), false)
"""

STRIP_MARKUP_TEXT_SQL = """
SELECT regexp_replace(idsesion, '<[^>]+>', '', 'g') AS idsesion, timestamp,
       regexp_replace(service, '<[^>]+>', '', 'g') AS service,
       regexp_replace(comments, '<[^>]+>', '', 'g') AS comments
FROM session_logs
"""
