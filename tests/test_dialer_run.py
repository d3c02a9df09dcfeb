"""The daily run: gate, failure reporting and control figures."""

import os
import shutil

import pytest

from callgrid.plans import dialer_run
from callgrid.sinks.catalog import fresh_database
from callgrid.sources.tables import MissingInputs


def _copy_tables(src, dst, skip=()):
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet") and name[: -len(".parquet")] not in skip:
            path = os.path.join(src, name)
            if os.path.isdir(path):
                shutil.copytree(path, os.path.join(dst, name))
            else:
                shutil.copy(path, os.path.join(dst, name))


def test_run_writes_five_outputs_and_counts(spark, sf0001):
    target = fresh_database(spark, "out")
    report = {r.output_name: r.record_count for r in dialer_run.run_dialer(spark, sf0001, target).collect()}
    assert set(report) == {"Adherence Summary", "Staff", "Forecast", "Inbound", "Outbound"}
    counts = dialer_run.output_control_counts(spark, sf0001)
    assert report == {r.output_name: r.record_count for r in counts.collect()}
    for _, table, _ in dialer_run.DIALER_OUTPUTS:
        assert spark.table(f"{target}.{table}").count() == report[
            [n for n, t, _ in dialer_run.DIALER_OUTPUTS if t == table][0]]


def test_missing_input_stops_before_writing(spark, sf0001, scratch):
    folder = os.path.join(scratch, "tables")
    _copy_tables(sf0001, folder, skip=("agent_info", "contact_events"))
    target = fresh_database(spark, "out")
    with pytest.raises(MissingInputs) as err:
        dialer_run.run_dialer(spark, folder, target)
    assert err.value.missing == ["contact_events", "agent_info"]
    assert spark.catalog.listTables(target) == []


def test_stacked_outputs_have_the_rows_that_the_control_figures_count(spark, sf0001):
    for cut in (None, "2026-04-01"):
        stacked = dialer_run.dialer_run_newest_only(spark, sf0001, cut).groupBy("output_name").count().collect()
        counts = {r.output_name: r.record_count for r in dialer_run.output_control_counts(spark, sf0001, cut).collect()}
        assert {r.output_name: r["count"] for r in stacked} == {k: v for k, v in counts.items() if v}


def test_dimension_bound_falls_back_to_the_dimension_count(spark, sf0001):
    from callgrid.operators.sizing import BROADCAST_MAX_ROWS
    from callgrid.plans.hierarchy import HierarchyDims, dimension

    h = spark.read.parquet(os.path.join(sf0001, "hierarchy_rows.parquet"))
    small = HierarchyDims(h, bound=h.count())
    assert small.bound_for("super_groups") == h.count()
    # A hierarchy whose row count is past the broadcast limit: each dimension
    # is counted on its own.
    long_history = HierarchyDims(h, bound=BROADCAST_MAX_ROWS + 1)
    for name in ("super_groups", "lob_lists", "forecast_report_groups"):
        assert long_history.bound_for(name) == dimension(h, name).count()


def test_one_pass_split_equals_the_single_dimensions(spark, data_dir):
    from pyspark.sql import functions as F

    from callgrid.plans.hierarchy import DIMENSIONS, dimension, stacked_dimensions

    h = spark.read.parquet(os.path.join(data_dir, "odd", "hierarchy_rows.parquet"))
    split = {}
    for r in stacked_dimensions(h).collect():
        split.setdefault(r.dimension, []).append(r.record)
    for name in DIMENSIONS:
        single = dimension(h, name)
        assert sorted(split.get(name, [])) == sorted(r[0] for r in single.select(F.to_json(F.struct(*single.columns))).collect()), name
