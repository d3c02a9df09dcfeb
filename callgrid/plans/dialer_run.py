"""The daily dialer run.

Gate the inputs, restrict the catalogue and hierarchy to their newest
snapshot, sum the agents' time once for all outputs, build the five dialer
outputs, overwrite their tables (each in one step), fail at the end naming every output that was not written,
and report control figures per output.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.operators.ledger import StepLedger
from callgrid.operators.sizing import row_bound
from callgrid.plans.adherence import adherence_table
from callgrid.plans.agent_time import agent_time
from callgrid.plans.forecast import forecast_table
from callgrid.plans.hierarchy import HierarchyDims
from callgrid.plans.inbound import inbound_calls
from callgrid.plans.outbound import outbound_contacts_table
from callgrid.plans.staff import staff_table
from callgrid.session import fresh_location
from callgrid.sinks.catalog import fresh_database
from callgrid.sinks.writers import LoadFailures, count_rows, load_all, rows_from, staged_replace
from callgrid.sources.tables import DIALER_INPUTS, Tables, input_gate, newest_snapshot, require_inputs

# Report name, table name and the date column the control figures filter on.
DIALER_OUTPUTS = (
    ("Adherence Summary", "adherence_daily", "date_nice_agent_adh_summary"),
    ("Staff", "staff_activity", "record_date"),
    ("Forecast", "forecast_slots", "date_nice_active_fcst"),
    ("Inbound", "inbound_half_hour", "record_date"),
    ("Outbound", "outbound_contacts", None),
)


def build_outputs(t: Tables, persist_dims: bool = False,
                  errors: dict | None = None) -> tuple[dict, HierarchyDims]:
    """The five outputs (lazy) from the newest catalogue and hierarchy snapshots.

    With an ``errors`` dict, an output that cannot be built is recorded there
    and given as ``None`` instead of failing the whole run.
    """
    dims = HierarchyDims.from_tables(t, newest_only=True, persist=persist_dims)
    catalogue = t["dialer_catalog"]
    cat_bound = row_bound(catalogue)
    newest_catalogue = newest_snapshot(catalogue)

    @cache
    def agents() -> DataFrame:
        """Agent time per call, written once and read by three outputs."""
        path = fresh_location(t.spark, "agent-time")
        agent_time(t["agent_intervals"]).write.parquet(path)
        return t.spark.read.parquet(path)

    builders = {
        "Adherence Summary": lambda: adherence_table(t["adherence_summary"], dims),
        "Staff": lambda: staff_table(t["agent_activity"], agents(), t["agent_info"], dims),
        "Forecast": lambda: forecast_table(t["forecast_periods"], dims),
        "Inbound": lambda: inbound_calls(t["acd_calls"], agents(), dims),
        "Outbound": lambda: outbound_contacts_table(t["contact_events"], agents(), newest_catalogue,
                                                    dims, cat_bound),
    }
    built = {}
    for name, make in builders.items():
        try:
            built[name] = make()
        except Exception as exc:
            if errors is None:
                raise
            errors[name] = f"{type(exc).__name__}: {exc}"
            built[name] = None
    return built, dims


def control_counts(outputs: dict, cut=None) -> DataFrame:
    """Rows per output (from ``cut`` on where the output has a date column)."""
    dates = {name: d for name, _, d in DIALER_OUTPUTS}
    return count_rows(outputs, dates, cut)


def required_inputs_gate(spark: SparkSession, folder: str, names=DIALER_INPUTS) -> DataFrame:
    """Presence of every input; raises after building the report if any is missing."""
    t = Tables(spark, folder)
    report = input_gate(t, names)
    require_inputs(t, names)
    return report


def output_control_counts(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """Control figures of the five outputs without writing them (one job)."""
    outputs, _ = build_outputs(Tables(spark, folder))
    return control_counts(outputs, cut)


def run_dialer(spark: SparkSession, folder: str, database: str, cut=None,
               ledger: StepLedger | None = None, parallel: bool = True) -> DataFrame:
    """Gate, build, overwrite ``<database>.<table>`` per output, report.

    Control figures are counted on the written tables, so nothing is built
    twice. The five writes are independent jobs and run concurrently unless
    ``parallel`` is false. Raises ``LoadFailures`` after writing the outputs
    that succeeded, naming every failed one; its ``report`` holds the control
    figures of the written outputs.
    With a ``ledger`` every step (gate, each output write) is logged, with
    written row counts taken from an observation on the write itself.
    """
    ledger = ledger or StepLedger(spark)
    t = Tables(spark, folder)
    with ledger.step("Required-input gate") as s:
        s.set_rows(require_inputs(t).count())
    errors: dict = {}
    outputs, dims = build_outputs(t, persist_dims=True, errors=errors)
    tables = {name: table for name, table, _ in DIALER_OUTPUTS}

    def write(name, df):
        with ledger.step(f"Overwrite {tables[name]}") as s:
            staged_replace(s.observe(df), f"{database}.{tables[name]}", "overwrite", keep_when_empty=False)

    failure = None
    try:
        load_all(outputs, write, reasons=errors, parallel=parallel)
    except LoadFailures as exc:
        failure = exc
    finally:
        dims.release()
    written = {}
    for name, table in tables.items():
        if failure is None or name not in failure.failed:
            written[name] = spark.table(f"{database}.{table}")
    report = control_counts(written, cut) if written else None
    if failure is not None:
        failure.report = report
        raise failure
    return report


def dialer_daily_run(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """The run with its tables written to a new database."""
    return run_dialer(spark, folder, fresh_database(spark, "dialer_run"), cut)


def dialer_run_newest_only(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """The run's five outputs stacked by column name, nothing written.

    Keeps the rows that the control figures count: from ``cut`` on, except in
    outputs without a date column. Columns that an output lacks are NULL.
    """
    outputs, _ = build_outputs(Tables(spark, folder))
    dates = {name: d for name, _, d in DIALER_OUTPUTS}
    stacked = None
    for name in ("Inbound", "Outbound", "Staff", "Forecast", "Adherence Summary"):
        kept = rows_from(outputs[name], dates[name], cut).withColumn("output_name", F.lit(name))
        stacked = kept if stacked is None else stacked.unionByName(kept, allowMissingColumns=True)
    leading = ["output_name", "interval_hour", "record_date", "supergroupname", "reportname", "month"]
    return stacked.select(*leading, *[c for c in stacked.columns if c not in leading])


def step_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The step log of one dialer run (tables in a new database)."""
    ledger = StepLedger(spark)
    run_dialer(spark, folder, fresh_database(spark, "dialer_run"), None, ledger)
    return ledger.frame()


def _newest_only(sql: str) -> str:
    """Reference SQL of an output over the newest hierarchy and catalogue snapshots."""
    for table in ("hierarchy_rows", "dialer_catalog"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE process_date = "
                                           f"(SELECT max(process_date) FROM {table}))")
    return sql


def _control_counts_sql() -> str:
    from callgrid.plans.adherence import ADHERENCE_DAILY_SQL
    from callgrid.plans.forecast import FORECAST_SLOTS_SQL
    from callgrid.plans.inbound import INBOUND_HALF_HOUR_SQL
    from callgrid.plans.outbound import OUTBOUND_CONTACTS_SQL
    from callgrid.plans.staff import STAFF_ACTIVITY_SQL

    parts = {"Adherence Summary": ADHERENCE_DAILY_SQL, "Staff": STAFF_ACTIVITY_SQL, "Forecast": FORECAST_SLOTS_SQL,
             "Inbound": INBOUND_HALF_HOUR_SQL, "Outbound": OUTBOUND_CONTACTS_SQL}
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS output_name, count(*) AS record_count FROM ({_newest_only(sql)})"
                                for name, sql in parts.items())


# Reference SQL (DuckDB dialect): control figures of the five outputs, no cut.
OUTPUT_CONTROL_COUNTS_SQL = _control_counts_sql()
DIALER_DAILY_RUN_SQL = OUTPUT_CONTROL_COUNTS_SQL
