"""Pieces shared by the reference SQL of the dialer outputs (DuckDB dialect)."""

from __future__ import annotations

from callgrid.plans.hierarchy import dimension_sql


def slot_sql(t: str) -> str:
    """Half-hour label of a (local) timestamp expression."""
    return f"CAST(hour({t}) AS VARCHAR) || CASE WHEN minute({t}) < 30 THEN ':00' ELSE ':30' END"


def dims_sql(*names: str) -> str:
    """CTE definitions ``<name> AS (...)`` for the named dimensions."""
    return ",\n".join(f"{n} AS ({dimension_sql(n)})" for n in names)


def agent_time_sql(with_call: bool = True) -> str:
    """Agent measure sums per (record_date, interval_hour[, seqnum], user_id)."""
    keys = "record_date, interval_hour, " + ("seqnum, " if with_call else "") + "user_id"
    return f"""SELECT {keys}, sum(agenttime) AS agenttime, sum(previewtime) AS previewtime,
       sum(activetime) AS activetime, sum(wraptime) AS wraptime, sum(holdtime) AS holdtime
FROM (SELECT CAST(interactionstartdt - INTERVAL 6 HOUR AS DATE) AS record_date,
             {slot_sql('interactionstartdt - INTERVAL 6 HOUR')} AS interval_hour,
             seqnum, lower(user_id) AS user_id, agenttime, previewtime, activetime, wraptime, holdtime
      FROM agent_intervals WHERE agenttime > 0)
GROUP BY {keys}"""


def valid_on(day: str, start: str, stop: str) -> str:
    return f"{day} >= {start} AND ({stop} IS NULL OR {day} <= {stop})"


def label(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'Sin Asignar' ELSE {c} END"
