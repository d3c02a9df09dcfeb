"""Named tables stored as Parquet below one folder, and the input gate.

A job names its inputs (``acd_calls``, ``hierarchy_rows`` ...); ``Tables``
resolves a name to ``<folder>/<name>.parquet``. Reads are lazy, so filters and
column selections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Inputs of the daily dialer run.
DIALER_INPUTS = (
    "acd_calls", "agent_intervals", "contact_events", "agent_activity", "dialer_catalog",
    "hierarchy_rows", "forecast_periods", "adherence_summary", "agent_info",
)


class Tables:
    """Lazy access to the Parquet tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame (one relation per name and instance,
        so a job reading a table twice lists its files once)."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    __getitem__ = read

    def exists(self, name: str) -> bool:
        """True when the table can be read (an empty table is present)."""
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True


def input_gate(tables: Tables, names=DIALER_INPUTS) -> DataFrame:
    """One row per distinct name, as first given: ``table_name`` and ``present``.
    Names are compared without regard to case.

    Only the catalogue of files is touched (schemas), no data is scanned.
    """
    seen: dict[str, str] = {}
    for n in names:
        seen.setdefault(n.lower(), n)
    rows = [(given, tables.exists(given) or tables.exists(name)) for name, given in seen.items()]
    return tables.spark.createDataFrame(rows, "table_name string, present boolean")


class MissingInputs(RuntimeError):
    """Raised when required input tables are absent."""

    def __init__(self, missing: list[str]):
        super().__init__("missing input tables: " + ", ".join(missing))
        self.missing = missing


def require_inputs(tables: Tables, names=DIALER_INPUTS) -> DataFrame:
    """The gate report; raises ``MissingInputs`` when any table is absent."""
    report = input_gate(tables, names)
    missing = [r.table_name for r in report.collect() if not r.present]
    if missing:
        raise MissingInputs(missing)
    return report


def newest_snapshot(df: DataFrame, snapshot: str = "process_date") -> DataFrame:
    """Rows carrying the table's greatest snapshot value.

    Written as a join to the one-row maximum, so the value never travels
    through the driver and the plan stays a single job; the one-row side is
    broadcast.
    """
    top = df.agg(F.max(snapshot).alias("__newest"))
    return (df.join(F.broadcast(top), F.col(snapshot) == F.col("__newest"), "inner")
              .drop("__newest"))
