"""Loads into catalogue tables (``schema.name``).

The target's columns and types come from the catalogue: data columns in table
order followed by partition columns, the order ``insertInto`` expects. The
frame is conformed to them (names matched by lower-cased last dotted
segment, safe numeric casts), an empty frame never replaces the table, and
partitioned targets are replaced partition by partition (dynamic overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgrid.session import fresh_location
from callgrid.sinks.conform import conform


class MissingTable(RuntimeError):
    """The target table does not exist."""


def require_table(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        raise MissingTable(f"target table {name} does not exist")


def table_details(spark: SparkSession, name: str) -> dict[str, str]:
    """What the catalogue knows about a table: ``Provider``, ``Location``, ``Storage Properties`` and so on."""
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def fresh_database(spark: SparkSession, name: str) -> str:
    """A new database for one run's tables, kept below the shared folder."""
    place = fresh_location(spark, name)
    database = place.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{place}'")
    return database


def target_layout(spark: SparkSession, name: str) -> tuple[StructType, list[str]]:
    """(schema in insert order, partition column names) of a catalogue table."""
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    by_name = {f.name: f for f in spark.table(name).schema.fields}
    data = [f for n, f in by_name.items() if n not in parts]
    return StructType(data + [by_name[p] for p in parts]), parts


def insert_into_table(df: DataFrame, name: str, overwrite: bool = True, date_formats: dict | None = None) -> str:
    """Replace (``overwrite``) or extend a catalogue table with ``df``.

    Returns ``'skipped-empty'`` without touching the table when ``df`` is empty.
    """
    spark = df.sparkSession
    require_table(spark, name)
    schema, parts = target_layout(spark, name)
    shaped = conform(df, schema, date_formats)
    if shaped.isEmpty():
        return "skipped-empty"
    if overwrite and parts:
        _replace_delivered_partitions(shaped, name, parts)
    else:
        shaped.write.insertInto(name, overwrite=overwrite)
    return "written"


def _replace_delivered_partitions(df: DataFrame, name: str, parts: list[str]) -> None:
    """Write to the table's location, since ``insertInto`` takes the overwrite
    mode from the session only, which parallel loads share."""
    spark = df.sparkSession
    details = table_details(spark, name)
    (df.write.format(details["Provider"]).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).save(details["Location"]))
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def create_or_replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Create the table from ``df``, replacing any table of that name."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` as a temporary view under the last dotted segment of ``name``."""
    df.createOrReplaceTempView(name.split(".")[-1])
    return df


def stamp_column(df: DataFrame, name: str, value) -> DataFrame:
    """Replace any column named ``name`` (case-insensitive) by a literal."""
    same = [c for c in df.columns if c.lower() == name.lower()]
    return df.drop(*same).withColumn(name, F.lit(value))
