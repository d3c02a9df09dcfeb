"""Table writes that never leave a target half-replaced or emptied by mistake.

Targets are catalogue tables over Parquet folders. A load writes its rows aside
and then makes them visible in one step: a replacement switches the table's
location to its new folder, an addition renames its folder into the table's.
Whoever reads the table by name therefore sees all of a load or nothing of it.
An empty input never replaces a target; partition replacement uses dynamic
partition overwrite so untouched partitions stay as they are.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.sinks.catalog import table_details
from callgrid.sinks.conform import conform

#: Lets a table read the folders that additions put into its own.
NESTED = "recursiveFileLookup"


class LoadFailures(RuntimeError):
    """Some outputs of a multi-table load failed; the rest were written."""

    def __init__(self, failed: dict):
        super().__init__("outputs not written: " + ", ".join(failed))
        self.failed = failed
        self.report = None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a folder's outermost partition column in ascending order, from the folder names alone."""
    fs, p = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n.partition("=")[2] for n in names if n.startswith(f"{column}="))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the current call."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", files: int | None = None,
                partition_by: list[str] | None = None) -> None:
    """Plain Parquet write. ``files`` sets the number of output files; the work
    before the write keeps its own number of tasks."""
    if files is not None:
        if not isinstance(files, int) or files < 1:
            raise ValueError("files must be a positive int")
        df = df.repartition(files)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def versions_folder(spark: SparkSession, name: str) -> str:
    """Where the versions of a catalogue table lie: beside the other tables of its database."""
    *database, table = name.split(".")
    place = spark.catalog.getDatabase(database[-1] if database else spark.catalog.currentDatabase()).locationUri
    return f"{place.rstrip('/')}/{table}-versions"


def _shaped(df: DataFrame, name: str) -> DataFrame:
    """``df`` in the columns and types of the existing table ``name``."""
    target = df.sparkSession.table(name).schema
    same = [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in target]
    return df if same else conform(df, target)


def _switch(spark: SparkSession, name: str, folder: str, schema) -> None:
    """Make ``folder`` the table's rows; one change in the catalogue."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=schema, **{NESTED: "true"})


def _add(spark: SparkSession, name: str, folder: str) -> None:
    """Move ``folder``, which lies hidden in the table's location, into sight; one rename."""
    place, hidden = folder.rsplit("/", 1)
    fs, source = _fs(spark, folder)
    _, target = _fs(spark, f"{place}/{hidden.lstrip('_')}")
    if not fs.rename(source, target):
        raise OSError(f"could not add {folder} to {name}")
    spark.catalog.refreshTable(name)
    if table_details(spark, name)["Location"].rstrip("/") != place:
        raise OSError(f"{name} was replaced while rows were added to it; they are in {target} and not in the table")


def staged_replace(df: DataFrame, name: str, mode: str = "overwrite", files: int | None = None,
                   keep_when_empty: bool = True) -> str:
    """Replace (``overwrite``) or extend (``append``) the unpartitioned catalogue table ``name``.

    The rows are written aside first and then published in one step; until
    then, and after a failure at any point, the table has its old rows. A table
    that doesn't exist is created. An existing one keeps its columns and types,
    to which the rows are conformed. An empty input leaves the table untouched
    unless ``keep_when_empty`` is false in overwrite mode.

    Both modes write only the new rows. Earlier versions stay for readers that
    still use them; ``older_versions`` lists them. Additions at the same time
    all stay; of replacements at the same time, the last one does. Returns
    ``'written'`` or ``'skipped-empty'``.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    spark, exists = df.sparkSession, df.sparkSession.catalog.tableExists(name)
    append = mode == "append" and exists
    place = versions_folder(spark, name)
    if exists:
        details = table_details(spark, name)
        if details["Provider"].lower() != "parquet" or any(c.isPartition for c in spark.catalog.listColumns(name)):
            raise ValueError(f"{name} is partitioned or not a Parquet table; load it with insert_into_table")
        if f"{NESTED}=true" not in details.get("Storage Properties", ""):
            spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('{NESTED}' = 'true')")
        df = _shaped(df, name)
        place = details["Location"].rstrip("/") if append else place
    # A leading underscore hides a folder from readers of the one around it.
    folder = f"{place}/{'_' if append else ''}load-{uuid.uuid4().hex[:12]}"
    try:
        write_table(df, folder, "errorifexists", files)
        if (keep_when_empty or append) and spark.read.schema(df.schema).parquet(folder).isEmpty():
            _remove_own(spark, folder)
            return "skipped-empty"
        _add(spark, name, folder) if append else _switch(spark, name, folder, df.schema)
    except Exception:
        _remove_own(spark, folder)
        raise
    return "written"


def older_versions(spark: SparkSession, name: str) -> DataFrame:
    """(path, modified) of the replaced versions of a table, which nothing but readers that began earlier still needs."""
    fs, place = _fs(spark, versions_folder(spark, name))
    current = table_details(spark, name)["Location"].rstrip("/")
    found = [(f.getPath().toString(), f.getModificationTime()) for f in fs.listStatus(place)] if fs.exists(place) else []
    rows = [x for x in found if x[0].rstrip("/") != current]
    return spark.createDataFrame(rows, "path string, at long").select("path", F.timestamp_millis("at").alias("modified"))


def load_conformed(df: DataFrame, name: str, schema, date_formats: dict | None = None,
                   mode: str = "overwrite") -> str:
    """Conform ``df`` to ``schema`` (failing on a missing column), then
    replace or extend the table ``name`` through ``staged_replace``; an empty
    input never replaces it."""
    return staged_replace(conform(df, schema, date_formats), name, mode)


def replace_partitions(df: DataFrame, target: str, partition_col: str) -> str:
    """Replace only the partitions of ``partition_col`` present in ``df``.

    Runs with dynamic partition overwrite, so other partitions survive. An
    empty input writes nothing. ``df`` must not be read from ``target`` in the
    same plan (stage it first).
    """
    if df.isEmpty():
        return "skipped-empty"
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(target))
    return "written"


def load_all(outputs: dict, writer, reasons: dict | None = None, parallel: bool = False) -> None:
    """Write every named output with ``writer(name, df)``; a ``None`` frame or a
    failing write is recorded and the others still run. Raises
    ``LoadFailures`` at the end naming every failed output. With ``parallel``
    the writes are submitted as concurrent Spark jobs from driver threads."""
    failed = {}
    todo = {}
    for name, df in outputs.items():
        if df is None:
            failed[name] = (reasons or {}).get(name, "not built")
        else:
            todo[name] = df

    def run(name):
        try:
            writer(name, todo[name])
            return name, None
        except Exception as exc:
            return name, f"{type(exc).__name__}: {exc}"

    if parallel and len(todo) > 1:
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            results = list(pool.map(run, list(todo)))
    else:
        results = [run(name) for name in todo]
    for name, error in results:
        if error is not None:
            failed[name] = error
    if failed:
        raise LoadFailures({k: failed[k] for k in outputs if k in failed})


def rows_from(df: DataFrame, date_col: str | None, cut) -> DataFrame:
    """Rows dated ``cut`` or later; all rows without a cut or a date column."""
    return df if cut is None or date_col is None else df.filter(F.col(date_col) >= F.lit(cut).cast("date"))


def count_rows(frames: dict, date_cols: dict | None = None, cut=None) -> DataFrame:
    """Control figures: one row per named frame with its row count, counting
    only rows whose date column is ``>= cut`` when both are given. All counts
    run as one union job."""
    date_cols = date_cols or {}
    parts = []
    for name, df in frames.items():
        parts.append(rows_from(df, date_cols.get(name), cut).agg(F.count(F.lit(1)).alias("record_count")).select(
            F.lit(name).alias("output_name"), F.col("record_count").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
