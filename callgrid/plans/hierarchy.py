"""Split the hierarchy snapshot table into its effective-dated dimensions.

``hierarchy_rows`` holds every kind of hierarchy in one table: ``tab`` (and
sometimes ``classification``) tells the kind, ``process_date`` the monthly
snapshot. Each dimension keeps, per distinct key, the row of the newest
snapshot carrying that key, so a key dropped from later snapshots keeps its
last known values. Keys are the raw text columns, compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions.dates import DAY_FIRST, ISO, parse_date
from callgrid.functions.numbers import read_number
from callgrid.operators.latest import latest_per_key
from callgrid.operators.sizing import row_bound, tightened
from callgrid.sources.tables import Tables, newest_snapshot


# How a dimension column is built from its source column.
_READERS = {
    "raw": lambda c: F.col(c),
    "date": lambda c: parse_date(c, DAY_FIRST),
    "int": lambda c: F.col(c).try_cast("int"),
    "num": lambda c: read_number(c),
}


def _raw(c: str, out: str | None = None) -> tuple:
    return (out or c, "raw", c)


def _d(c: str, out: str | None = None) -> tuple:
    return (out or c, "date", c)


def _int(c: str, out: str | None = None) -> tuple:
    return (out or c, "int", c)


def _num(c: str, out: str | None = None) -> tuple:
    return (out or c, "num", c)


@dataclass(frozen=True)
class DimSpec:
    tab: str
    classification: str | None
    key: tuple
    columns: tuple  # (output name, reader, source column) in output order
    start: str      # output column holding the valid-from date
    stop: str | None


_LOB_RG = (
    _raw("lobmasterid"), _raw("groupname"),
    _d("lobtorgstartdate"), _d("lobtorgstopdate"),
    _raw("reportnamemasterid"), _raw("reportname"),
    _d("rgstartdate"),
)
_LOB_RG_KEY = ("lobmasterid", "groupname", "lobtorgstartdate", "reportnamemasterid", "reportname")

_LOB_SID = (
    _raw("lobmasterid"), _raw("groupname"),
    _d("startdate", "startdate_serviceid"), _d("stopdate", "stopdate_serviceid"),
    _raw("uip_inst"), _raw("uip_inst_serviceid"),
    _int("serviceid"),
)
_LOB_SID_KEY = ("lobmasterid", "groupname", "startdate", "serviceid")

# The ten dimensions used by the dialer jobs.
DIMENSIONS: dict[str, DimSpec] = {
    "super_groups": DimSpec(
        "Report Groups to Super Groups", None,
        ("reportnamemasterid", "reportname", "supergroupmasterid", "supergroupname", "startdate"),
        (_raw("reportnamemasterid"), _raw("reportname"),
         _raw("supergroupmasterid"), _raw("supergroupname"),
         _d("startdate", "startdate_sg"), _d("stopdate", "stopdate_sg")),
        "startdate_sg", "stopdate_sg"),
    "lob_report_groups_ib": DimSpec("LOB Group - ReportGrp", "IB Service", _LOB_RG_KEY, _LOB_RG,
                                    "lobtorgstartdate", "lobtorgstopdate"),
    "lob_report_groups_list": DimSpec("LOB Group - ReportGrp", "List", _LOB_RG_KEY, _LOB_RG,
                                      "lobtorgstartdate", "lobtorgstopdate"),
    "lob_report_groups_all": DimSpec("LOB Group - ReportGrp", None, _LOB_RG_KEY, _LOB_RG,
                                     "lobtorgstartdate", "lobtorgstopdate"),
    "lob_services_ib": DimSpec("LOBs to Service Ids", "IB Service", _LOB_SID_KEY, _LOB_SID,
                               "startdate_serviceid", "stopdate_serviceid"),
    "lob_services_all": DimSpec("LOBs to Service Ids", None, _LOB_SID_KEY, _LOB_SID,
                                "startdate_serviceid", "stopdate_serviceid"),
    "lob_lists": DimSpec(
        "LOBs to ALMLists", None,
        ("lobmasterid", "groupname", "uip_inst", "listname", "listname_startdate"),
        (_raw("lobmasterid"), _raw("groupname"),
         _raw("uip_inst"), _raw("listname"),
         _d("listname_startdate"), _d("listname_stopdate")),
        "listname_startdate", "listname_stopdate"),
    "list_goals": DimSpec(
        "ALMList Active Goals", None,
        ("listname", "updatedate", "startdate"),
        (_raw("listname", "listname_active"), _d("updatedate", "updatedate_active"),
         _num("goallow", "goallow_active"), _num("goalhigh", "goalhigh_active"),
         _d("startdate", "startdate_active"), _d("stopdate", "stopdate_active")),
        "startdate_active", "stopdate_active"),
    "mu_report_groups": DimSpec(
        "NICEMU-WorkSeg-ReportGrp Config", None,
        ("reportnamemasterid", "reportname", "mu_id", "nicemu", "nicemu_startdate"),
        (_raw("reportnamemasterid"), _raw("reportname"),
         _int("mu_id"), _raw("nicemu"),
         _d("nicemu_startdate"), _d("nicemu_stopdate")),
        "nicemu_startdate", "nicemu_stopdate"),
    "forecast_report_groups": DimSpec(
        "Forecast Group to Report Group", None,
        ("reportnamemasterid", "reportname", "fcstgrpid", "forecast_group_code", "fcst_group_code_startdate"),
        (_raw("reportnamemasterid"), _raw("reportname"),
         _int("fcstgrpid"), _raw("forecast_group_code"),
         _d("fcst_group_code_startdate"),
         _d("fcst_group_code_stopdate")),
        "fcst_group_code_startdate", "fcst_group_code_stopdate"),
}


# The same readers as Spark SQL text: one expression string per column keeps
# plan construction to a handful of calls.
_SPARK_READERS = {
    "raw": "`{c}`",
    "date": "try_to_date(`{c}`, 'dd/MM/yyyy')",
    "int": "try_cast(`{c}` AS INT)",
    "num": ("CASE WHEN trim(`{c}`) RLIKE '^[+-]?(\\\\d+\\\\.?\\\\d*|\\\\.\\\\d+)([eE][+-]?\\\\d+)?$' "
            "THEN CAST(trim(`{c}`) AS DOUBLE) END"),
}


def dimension(hierarchy: DataFrame, name: str) -> DataFrame:
    """One dimension: newest row per raw key, columns as the spec names them."""
    spec = DIMENSIONS[name]
    cond = f"tab = '{spec.tab}'" + (f" AND classification = '{spec.classification}'"
                                    if spec.classification is not None else "")
    out_names = [n for n, _, _ in spec.columns] + ["process_date"]
    shaped = hierarchy.filter(cond).selectExpr(
        *[f"`{k}` AS `__key_{k}`" for k in spec.key],
        *[f"{_SPARK_READERS[r].format(c=src)} AS `{n}`" for n, r, src in spec.columns],
        "try_to_date(process_date, 'yyyy-MM-dd') AS process_date")
    latest = latest_per_key(shaped, [f"__key_{k}" for k in spec.key], ["process_date"], out_names)
    return latest.select(*out_names)


class HierarchyDims:
    """The dimensions of one hierarchy table, built on demand.

    ``bound`` (the hierarchy's row count) caps the size of every dimension;
    ``bound_for`` gives the bound that decides whether a dimension may be
    broadcast into fact joins.
    """

    def __init__(self, hierarchy: DataFrame, bound: int | None = None, persist: bool = False):
        self.hierarchy = hierarchy
        self.bound = bound
        self.persist = persist
        self._cache: dict[str, DataFrame] = {}
        self._bounds: dict[str, int] = {}

    def bound_for(self, name: str) -> int | None:
        """A proven row bound of one dimension.

        The hierarchy's row count when that is within the broadcast limit (no
        job). A long snapshot history can exceed the limit while every
        dimension, one row per key, stays small: then the dimension's own row
        count is taken, a small job over the hierarchy table alone.
        """
        if name not in self._bounds:
            self._bounds[name] = tightened(self[name], self.bound)
        return self._bounds[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            d = dimension(self.hierarchy, name)
            if self.persist:
                d = d.persist()
            self._cache[name] = d
        return self._cache[name]

    def release(self) -> None:
        if self.persist:
            for d in self._cache.values():
                d.unpersist()
        self._cache.clear()

    @classmethod
    def from_tables(cls, tables: Tables, newest_only: bool = False, persist: bool = False) -> "HierarchyDims":
        h = tables.read("hierarchy_rows")
        bound = row_bound(h)
        if newest_only:
            h = newest_snapshot(h)
        return cls(h, bound, persist)


def _tagged_row_sql(name: str) -> str:
    """SQL for one hierarchy row's entry in dimension ``name``: NULL when the
    row is of another kind, else its key, validity interval, snapshot date
    and the dimension row as JSON text."""
    spec = DIMENSIONS[name]
    cond = f"tab = '{spec.tab}'" + (f" AND classification = '{spec.classification}'"
                                    if spec.classification is not None else "")
    shaped = {n: _SPARK_READERS[r].format(c=src) for n, r, src in spec.columns}
    snapshot = "try_to_date(process_date, 'yyyy-MM-dd')"
    fields = ", ".join(f"'{n}', {e}" for n, e in shaped.items())
    stop = shaped[spec.stop] if spec.stop else "CAST(NULL AS DATE)"
    key = ", ".join(f"CAST(`{k}` AS STRING)" for k in spec.key)
    # One field per type, so that comparing the arrays compares the typed columns in order.
    typed = {"raw": "text", "date": "day", "int": "number", "num": "number"}
    order = ", ".join("named_struct(" + ", ".join(f"'{f}', CAST({shaped[n] if typed[r] == f else 'NULL'} AS {t})" for f, t in
                                                  (("text", "STRING"), ("day", "DATE"), ("number", "DOUBLE"))) + ")" for n, r, _ in spec.columns)
    return (f"CASE WHEN {cond} THEN named_struct('dimension', '{name}', 'key', array({key}), "
            f"'process_date', {snapshot}, 'columns', array({order}), 'valid_from', {shaped[spec.start]}, 'valid_to', {stop}, "
            f"'record', to_json(named_struct({fields}, 'process_date', {snapshot}))) END")


def stacked_dimensions(hierarchy: DataFrame) -> DataFrame:
    """All ten dimensions in one table: name, validity interval, snapshot and
    the dimension row as JSON text (the split's full content, for review).

    One pass over the hierarchy: each row becomes an entry of the dimension
    its kind belongs to, and a single newest-per-(dimension, key) aggregate
    keeps every dimension's rows, instead of ten scans and ten shuffles.
    Among rows of the newest snapshot with the same key, the greatest by its
    columns in order is kept, as in the jobs for single dimensions.
    """
    entries = "array(" + ", ".join(_tagged_row_sql(n) for n in DIMENSIONS) + ")"
    rows = hierarchy.select(F.explode(F.expr(entries)).alias("e")).filter("e IS NOT NULL").select("e.*")
    latest = latest_per_key(rows, ["dimension", "key"], ["process_date", "columns"],
                            ["process_date", "valid_from", "valid_to", "record"])
    return latest.select("dimension", "valid_from", "valid_to", "process_date", "record")


def _dim_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return dimension(Tables(spark, folder).read("hierarchy_rows"), name)
    job.__name__ = f"dim_{name}"
    job.__doc__ = f"The ``{name}`` dimension of the hierarchy table in ``folder``."
    return job


dim_super_groups = _dim_job("super_groups")
dim_lob_report_groups_ib = _dim_job("lob_report_groups_ib")
dim_lob_report_groups_list = _dim_job("lob_report_groups_list")
dim_lob_report_groups_all = _dim_job("lob_report_groups_all")
dim_lob_services_ib = _dim_job("lob_services_ib")
dim_lob_services_all = _dim_job("lob_services_all")
dim_lob_lists = _dim_job("lob_lists")
dim_list_goals = _dim_job("list_goals")
dim_mu_report_groups = _dim_job("mu_report_groups")
dim_forecast_report_groups = _dim_job("forecast_report_groups")


def hierarchy_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every dimension of the hierarchy table, stacked with a name tag."""
    return stacked_dimensions(Tables(spark, folder).read("hierarchy_rows"))


# Reference SQL (DuckDB dialect): each dimension as a query over hierarchy_rows.
_SQL_READERS = {
    "raw": "{c}",
    "date": "CAST(try_strptime({c}, '%d/%m/%Y') AS DATE)",
    "int": "TRY_CAST({c} AS INTEGER)",
    "num": ("CASE WHEN regexp_full_match(trim({c}), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            "THEN CAST(trim({c}) AS DOUBLE) END"),
}


def dimension_sql(name: str) -> str:
    """The dimension as SQL: newest row per raw key, ties to the greatest payload."""
    spec = DIMENSIONS[name]
    cols = [(n, _SQL_READERS[r].format(c=src)) for n, r, src in spec.columns]
    where = f"tab = '{spec.tab}'" + (f" AND classification = '{spec.classification}'"
                                     if spec.classification else "")
    keys = ", ".join(f"{k} AS key_{k}" for k in spec.key)
    shaped = ", ".join(f"{e} AS {n}" for n, e in cols)
    order = ", ".join(f"{n} DESC NULLS LAST" for n, _ in cols)
    out = ", ".join([n for n, _ in cols] + ["process_date"])
    part = ", ".join(f"key_{k}" for k in spec.key)
    return (f"SELECT {out} FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
            f"ORDER BY process_date DESC NULLS LAST, {order}) AS rn FROM (SELECT {keys}, {shaped}, "
            f"CAST(try_strptime(process_date, '%Y-%m-%d') AS DATE) AS process_date "
            f"FROM hierarchy_rows WHERE {where})) WHERE rn = 1")


DIM_SUPER_GROUPS_SQL = dimension_sql("super_groups")
DIM_LOB_REPORT_GROUPS_IB_SQL = dimension_sql("lob_report_groups_ib")
DIM_LOB_REPORT_GROUPS_LIST_SQL = dimension_sql("lob_report_groups_list")
DIM_LOB_REPORT_GROUPS_ALL_SQL = dimension_sql("lob_report_groups_all")
DIM_LOB_SERVICES_IB_SQL = dimension_sql("lob_services_ib")
DIM_LOB_SERVICES_ALL_SQL = dimension_sql("lob_services_all")
DIM_LOB_LISTS_SQL = dimension_sql("lob_lists")
DIM_LIST_GOALS_SQL = dimension_sql("list_goals")
DIM_MU_REPORT_GROUPS_SQL = dimension_sql("mu_report_groups")
DIM_FORECAST_REPORT_GROUPS_SQL = dimension_sql("forecast_report_groups")
