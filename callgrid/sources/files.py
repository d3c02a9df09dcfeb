"""Delivered files: delimited intake, file manifest, dated unions, stacking.

Deliveries are text files with a header line. Listing uses Spark's
``binaryFile`` source with the content column pruned, so only file metadata
(path, size, modification time) is read; row counts come from CSV scans
grouped by the hidden ``_metadata.file_path`` column.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from callgrid.functions.text import strip_markup

# File kinds the intake reads; others are reported as unsupported.
DELIMITED_FORMATS = {"csv": ",", "txt": "|", "tsv": "\t"}
NOT_FOUND = "Error: file not found"
UNSUPPORTED = "unsupported file type"
OK = "ok"
# A delivered file name ending in an eight-digit date: <prefix>_<yyyyMMdd>.<ext>
DATED_NAME = r"([^/]+)_(\d{8})\.[A-Za-z]+$"


def read_delimited(spark: SparkSession, path, sep: str = ",", schema: StructType | str | None = None,
                   strip_tags: bool = False) -> DataFrame:
    """Read delimited text with a header; every column text unless ``schema``
    is given. ``strip_tags`` removes markup from every text column."""
    reader = spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    df = reader.csv(path)
    if strip_tags:
        df = df.select(*[strip_markup(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                         else F.col(f.name) for f in df.schema.fields])
    return df


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Path, name, modification time and size of the files below ``folder``."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
               .option("recursiveFileLookup", True).load(folder)
               .select("path", "modificationTime", "length"))
    return listing.select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("name"),
                          F.col("modificationTime").alias("last_modified"),
                          F.round(F.col("length") / (1024 * 1024), 2).alias("size_in_mb"))


def file_manifest(spark: SparkSession, folder: str, expected: list[tuple[str, str]]) -> DataFrame:
    """One row per expected (prefix, format): the newest matching file's path,
    name, modification time, size in MB, row count and a status.

    A file that can't be read has the status ``Error: <reason>`` and no row
    count; the others are counted all the same.
    """
    exp = spark.createDataFrame(expected, "prefix string, format string").distinct()
    files = list_files(spark, folder)
    kind = F.lower(F.regexp_extract("name", r"\.([A-Za-z0-9]+)$", 1))
    matching = files.join(F.broadcast(exp), F.col("name").startswith(F.col("prefix")) & (kind == F.col("format")), "inner")
    newest = matching.groupBy("prefix", "format").agg(
        F.max_by(F.struct("path", "name", "last_modified", "size_in_mb"), F.struct("last_modified", "path")).alias("f"))
    found = {(r.prefix, r.format): r.f for r in newest.collect()}
    counted = {}
    for fmt, sep in DELIMITED_FORMATS.items():
        counted |= _row_counts(spark, sorted({f.path for (_, x), f in found.items() if x == fmt}), sep)
    rows = []
    for prefix, fmt in dict.fromkeys(expected):
        f = found.get((prefix, fmt))
        if f is None:
            rows.append((prefix, fmt, None, None, None, None, None, NOT_FOUND))
        elif fmt not in DELIMITED_FORMATS:
            rows.append((prefix, fmt, *f, None, UNSUPPORTED))
        else:
            count = counted[f.path]
            rows.append((prefix, fmt, *f, count if isinstance(count, int) else None, OK if isinstance(count, int) else count))
    return spark.createDataFrame(rows, "prefix string, format string, path string, name string, last_modified timestamp, "
                                       "size_in_mb double, rows long, status string")


def _row_counts(spark: SparkSession, paths: list[str], sep: str) -> dict[str, int | str]:
    """Rows of each file, or ``Error: <reason>`` where it can't be read.

    All files are counted by one job. If that fails, each half is counted on
    its own, so a few broken files among many cost only a few more jobs.
    """
    if not paths:
        return {}
    try:
        literal = [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]
        lines = spark.read.option("header", True).option("sep", sep).csv(literal)
        counts = lines.groupBy(_plain_path(F.col("_metadata.file_path")).alias("path")).count().collect()
        names = {r.path: r["count"] for r in counts}
        plain = spark.createDataFrame([(p,) for p in paths], "path string").select("path", _plain_path(F.col("path")).alias("plain"))
        return {r.path: names.get(r.plain, 0) for r in plain.collect()}
    except Exception as exc:
        if len(paths) == 1:
            return {paths[0]: f"Error: {str(exc).strip().splitlines()[0][:200]}"}
        middle = len(paths) // 2
        return _row_counts(spark, paths[:middle], sep) | _row_counts(spark, paths[middle:], sep)


def _plain_path(path):
    """A file path without its scheme and with blanks and other characters decoded."""
    decoded = F.when(path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)
    return F.regexp_replace(decoded, r"^\w+:/*", "/")


def intake_verdict(manifest: DataFrame) -> DataFrame:
    """``Warning`` when any expected file is missing, unsupported or failed,
    else ``Completed``; with the number of problem files."""
    bad = F.col("status").startswith("Error") | (F.col("status") == UNSUPPORTED)
    return manifest.agg(F.count(F.lit(1)).alias("files"), F.count_if(bad).alias("problems")).select(
        F.col("files").cast("long"), F.col("problems").cast("long"),
        F.when(F.col("problems") > 0, "Warning").otherwise("Completed").alias("verdict"))


def dated_union(spark: SparkSession, folder: str, sep: str = "|", prefixes: list[str] | None = None,
                require_all: bool = False, pattern: str = "*.txt") -> DataFrame:
    """All delivered files of ``folder`` as one table with ``prefix`` and
    ``file_date`` (the eight digits at the end of the name).

    With ``require_all`` only dates for which every prefix delivered a file
    are kept (an aggregate over the file names, joined back). Write the result
    with ``partitionBy("file_date")`` for one output per date.
    """
    name = F.col("name")
    delivered = (list_files(spark, folder, pattern)
                 .select(F.regexp_extract(name, DATED_NAME, 1).alias("prefix"), F.regexp_extract(name, DATED_NAME, 2).alias("file_date"))
                 .filter("file_date <> ''").distinct())
    found = sorted(r.prefix for r in delivered.select("prefix").distinct().collect())
    prefixes = [p for p in (prefixes or found)]
    out = None
    # Files of one prefix share a header; different headers meet by column name.
    for prefix in [p for p in prefixes if p in found]:
        rows = (spark.read.option("header", True).option("sep", sep).option("pathGlobFilter", f"{prefix}_*{pattern.lstrip('*')}")
                .option("recursiveFileLookup", True).csv(folder))
        path = F.col("_metadata.file_path")
        rows = rows.withColumn("prefix", F.regexp_extract(path, DATED_NAME, 1)).withColumn(
            "file_date", F.regexp_extract(path, DATED_NAME, 2)).filter((F.col("prefix") == prefix) & (F.col("file_date") != ""))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    if out is None:
        return spark.createDataFrame([], "prefix string, file_date string")
    if require_all:
        per_date = delivered.filter(F.col("prefix").isin(prefixes)).groupBy("file_date").count()
        out = out.join(per_date.filter(F.col("count") == len(prefixes)), "file_date", "left_semi")
    return out


def write_per_date(df: DataFrame, target: str, sep: str = "|") -> None:
    """One delimited output per ``file_date`` (a ``file_date=<yyyyMMdd>`` folder
    each, with a header in every part file)."""
    (df.drop("prefix").write.mode("overwrite").option("header", True)
     .option("sep", sep).partitionBy("file_date").csv(target))


def stack_files(spark: SparkSession, paths: list[str], sep: str = ",", tag: str = "__sheet_name") -> DataFrame:
    """Stack files with different headers by column name (missing columns NULL),
    tagging each row with its file's base name."""
    frames = []
    for p in paths:
        f = read_delimited(spark, p, sep)
        frames.append(f.withColumn(tag, F.lit(os.path.splitext(os.path.basename(p.rstrip("/")))[0])))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def local_frame(spark: SparkSession, pdf, schema: StructType | None = None, view: str | None = None) -> DataFrame:
    """A pandas frame as a DataFrame (Arrow transfer): NaN/NaT become NULL,
    an empty frame keeps its schema, values that do not fit a typed schema
    column become NULL (cast in Spark with ``try_cast``). ``view`` registers
    it under the last dotted segment of the name."""
    import pandas as pd
    import pyarrow as pa

    clean = pdf.astype(object).where(pd.notna(pdf), None)
    if schema is None:
        df = spark.createDataFrame(clean) if len(clean) else spark.createDataFrame(
            [], StructType([StructField(c, StringType()) for c in clean.columns]))
    else:
        # pandas turns whole numbers beside a gap into floats; an integer column takes them back.
        whole = [isinstance(f.dataType, IntegralType) for f in schema.fields]
        texts = [pa.array([None if v is None else str(int(v)) if to_int and isinstance(v, float) and v.is_integer() else str(v)
                           for v in clean.iloc[:, i]], pa.string()) for i, to_int in enumerate(whole)]
        df = spark.createDataFrame(pa.table(texts, names=schema.names)).select(
            *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    if view:
        df.createOrReplaceTempView(view.split(".")[-1])
    return df
