"""Each query with reference SQL equals it on the small tables and on the odd
copy (nulls, repeats, dirty keys)."""

import os

import pytest

from callgrid.plans import (accounts, coverage,
                            hierarchy, hierarchy_audit, inbound)
from oracle import compare, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_con(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duck(folder)


def test_last_status_per_month_is_a_newest_real_row(spark, folder_and_con):
    """Ties on the month's last date may keep any of the tied rows, so the
    result is checked by its keys, its date and its membership in the input."""
    folder, con = folder_and_con
    got = accounts.account_last_status_month(spark, folder)
    ok, msg = compare(got.select("contrato", "folio", "anio", "mes", "fecha"), con, """
        SELECT contrato, folio, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes,
               max(fecha) AS fecha
        FROM account_daily GROUP BY ALL""")
    assert ok, msg
    inputs = {tuple(r) for r in con.sql(
        "SELECT DISTINCT contrato, folio, fecha, status, dpd_bucket, promesa_cumplida FROM account_daily").fetchall()}
    kept = got.select("contrato", "folio", "fecha", "status", "dpd_bucket", "promesa_cumplida").collect()
    assert all(tuple(r) in inputs for r in kept)


def test_second_inbound_view_slot_figures(spark, folder_and_con):
    """Before the hierarchy labels, every row is a (date, slot, list) contact
    total full-outer joined to that slot's summed agent time."""
    folder, con = folder_and_con
    measures = ("agenttime", "previewtime", "activetime", "wraptime", "holdtime")
    got = inbound.inbound_outer_slots(spark, folder).select(
        "record_date", "interval_hour", "contact_list_name", "total_number_of_records",
        "records_with_response_status", *measures).distinct()
    local = "(ts - INTERVAL 6 HOUR)"
    slot = f"CAST(hour({local}) AS VARCHAR) || CASE WHEN minute({local}) < 30 THEN ':00' ELSE ':30' END"
    sums = ", ".join(f"sum({m}) AS {m}" for m in measures)
    outer = ", ".join(f"CAST(coalesce(a.{m}, 0) AS BIGINT) AS {m}" for m in measures)
    ok, msg = compare(got, con, f"""
        WITH c AS (SELECT CAST({local} AS DATE) AS d, {slot} AS s, contact_list_name AS l,
                          total_number_of_records AS n, response_status AS r
                   FROM (SELECT *, time_of_contact AS ts FROM contact_events)),
        t AS (SELECT d, s, l, sum(n) AS n, count(*) FILTER (WHERE r <> '') AS nr FROM c GROUP BY d, s, l),
        a AS (SELECT CAST({local} AS DATE) AS d, {slot} AS s, {sums}
              FROM (SELECT *, interactionstartdt AS ts FROM agent_intervals WHERE agenttime > 0) GROUP BY 1, 2)
        SELECT DISTINCT coalesce(t.d, a.d) AS record_date, coalesce(t.s, a.s) AS interval_hour,
               coalesce(t.l, '') AS contact_list_name, CAST(coalesce(t.n, 0) AS BIGINT) AS total_number_of_records,
               CAST(coalesce(t.nr, 0) AS BIGINT) AS records_with_response_status, {outer}
        FROM t FULL OUTER JOIN a ON t.d = a.d AND t.s = a.s""")
    assert ok, msg
