"""Writers, schema conforming and the monthly history (rows made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from callgrid.plans import history
from callgrid.sinks import MissingColumn, conform, fresh_database, older_versions, staged_replace
from callgrid.sinks.writers import LoadFailures, load_all, replace_partitions

D = dt.date
TARGET = StructType([StructField("d", DateType()), StructField("amount", DoubleType()),
                     StructField("n", IntegerType()), StructField("name", StringType())])


@pytest.fixture()
def target(spark):
    """Name of a table that doesn't exist yet."""
    return f"{fresh_database(spark, 'loads')}.target"


def values(spark, name):
    return sorted(r[0] for r in spark.table(name).collect())


def test_conform_casts_orders_and_drops(spark):
    df = spark.createDataFrame([("x", "$1,500.50", "20240102", "7", "extra"), ("y", "--3", "bad", "z", "e")],
                               "`src.NAME` string, Amount string, D string, n string, other string")
    out = conform(df, TARGET, {"d": "yyyyMMdd"})
    assert out.columns == ["d", "amount", "n", "name"]
    assert [tuple(r) for r in out.collect()] == [(D(2024, 1, 2), 1500.5, 7, "x"), (None, None, None, "y")]
    again = conform(out, TARGET)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in out.collect()]
    with pytest.raises(MissingColumn):
        conform(df.drop("n"), TARGET)


def test_staged_replace_overwrite_append_and_empty(spark, target):
    old, new = (spark.createDataFrame([(x,) for x in rows], "v int") for rows in ((1, 2), (3, 3)))
    staged_replace(old, target)
    staged_replace(new, target, "overwrite")
    assert values(spark, target) == [3, 3]
    staged_replace(old, target, "append")
    assert values(spark, target) == [1, 2, 3, 3]
    assert staged_replace(new.limit(0), target, "overwrite") == staged_replace(new.limit(0), target, "append") == "skipped-empty"
    assert values(spark, target) == [1, 2, 3, 3]
    assert older_versions(spark, target).count() == 1


def test_staged_replace_failure_keeps_target(spark, target):
    staged_replace(spark.createDataFrame([(1,)], "v int"), target)
    bad = spark.createDataFrame([("x",)], "s string").select(
        F.when(F.col("s") == "x", F.raise_error(F.lit("broken input"))).cast("int").alias("v"))
    for mode in ("overwrite", "append"):
        with pytest.raises(Exception):
            staged_replace(bad, target, mode)
        assert values(spark, target) == [1] and older_versions(spark, target).count() == 0


def test_replace_partitions_leaves_other_months(spark, scratch):
    target = os.path.join(scratch, "h")
    first = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "v int, partition_month string")
    replace_partitions(first, target, "partition_month")
    replace_partitions(spark.createDataFrame([(9, "2024-02")], "v int, partition_month string"), target,
                       "partition_month")
    got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert got == [(1, "2024-01"), (9, "2024-02")]


def test_load_all_reports_every_failure(spark):
    written = []

    def writer(name, df):
        if name == "bad":
            raise ValueError("cannot write")
        written.append(name)

    ok = spark.createDataFrame([(1,)], "v int")
    with pytest.raises(LoadFailures) as err:
        load_all({"a": ok, "bad": ok, "none": None, "b": ok}, writer)
    assert written == ["a", "b"] and set(err.value.failed) == {"bad", "none"}


@pytest.mark.parametrize("latest,today,expected", [
    (None, D(2024, 3, 10), (2024, 1)),
    (D(2024, 1, 31), D(2024, 3, 10), (2024, 2)),
    (D(2024, 1, 15), D(2024, 3, 10), (2024, 1)),
    (D(2023, 12, 31), D(2024, 1, 8), (2024, 1)),
    (D(2024, 2, 29), D(2024, 4, 7), (2024, 3)),
])
def test_month_decision(latest, today, expected):
    assert history.next_month_to_load(latest, today) == expected


def _daily(spark):
    rows = [("c", "f", D(2024, m, d), "s1", 1, None, "cumplida", 1)
            for m, days in ((1, (5, 31)), (2, (1, 29)), (3, (3, 15))) for d in days]
    rows.append(rows[0])
    return spark.createDataFrame(rows, "contrato string, folio string, fecha date, status string, dpd_bucket int, "
                                       "dpd_bucket_sug int, promesa_cumplida string, total_promises_number long")


def test_monthly_load_window_rounds_and_rerun(spark, scratch):
    daily = _daily(spark)
    ranges = history.calendar_ranges(["2024-01", "2024-02", "2024-03"])
    path = os.path.join(scratch, "hist")
    assert history.monthly_load(daily, path, D(2024, 4, 6), ranges) == []  # day 6: nothing happens
    done = history.monthly_load(daily, path, D(2024, 4, 7), ranges)
    assert [c["partition_month"] for c in done] == ["2024-02", "2024-03"]
    assert done[0]["min_fecha"] == D(2024, 2, 1) and done[0]["rows"] == 2
    first = sorted(tuple(r) for r in history.read_history(spark, path, daily).collect())
    history.monthly_load(daily, path, D(2024, 4, 7), ranges)
    assert sorted(tuple(r) for r in history.read_history(spark, path, daily).collect()) == first


def test_backfill_missing_modes(spark, scratch):
    daily = _daily(spark)
    ranges = history.calendar_ranges(["2024-01", "2024-02", "2024-03"])
    path = os.path.join(scratch, "hist")
    history.load_month(daily, path, "2024-01", *ranges["2024-01"])
    loaded = history.backfill(daily, path, D(2024, 4, 10), ranges, "missing_last_2")
    assert [c["partition_month"] for c in loaded] == ["2024-02", "2024-03"]
    months = sorted({r.partition_month for r in spark.read.parquet(path).collect()})
    assert months == ["2024-01", "2024-02", "2024-03"]
    assert spark.read.parquet(path).filter("partition_month = '2024-01'").count() == 3


def test_latest_date_reads_only_the_newest_month(spark, scratch):
    for month, day in (("2024-01", 31), ("2024-02", 10)):
        spark.createDataFrame([(D(2024, int(month[-1]), day),)], "fecha date").write.parquet(f"{scratch}/h/partition_month={month}")
    assert history.history_latest(spark, f"{scratch}/h") == D(2024, 2, 10)
    # Files of an older month are not opened: this one, made up for the test, isn't even Parquet.
    with open(f"{scratch}/h/partition_month=2024-01/part-broken.parquet", "w") as f:
        f.write("no rows here")
    assert history.history_latest(spark, f"{scratch}/h") == D(2024, 2, 10)
    assert history.history_latest(spark, f"{scratch}/none") is None


def test_load_conformed_guards(spark, target):
    from callgrid.sinks import load_conformed
    src = spark.createDataFrame([("20240102", "1,024.5", "3", "a")], "D string, amount string, n string, name string")
    assert load_conformed(src, target, TARGET, {"d": "yyyyMMdd"}) == "written"
    assert load_conformed(src.limit(0), target, TARGET, {"d": "yyyyMMdd"}) == "skipped-empty"
    assert [tuple(r) for r in spark.table(target).collect()] == [(D(2024, 1, 2), 1024.5, 3, "a")]
    with pytest.raises(MissingColumn):
        load_conformed(src.drop("name"), target, TARGET)
    assert spark.table(target).count() == 1


def test_catalogue_table_loads(spark):
    from callgrid.sinks import (MissingTable, create_or_replace_table, insert_into_table, stamp_column,
                                target_layout)
    spark.sql("DROP TABLE IF EXISTS promises_hist")
    spark.sql("CREATE TABLE promises_hist (contrato STRING, total DOUBLE, partition_month STRING) "
              "USING parquet PARTITIONED BY (partition_month)")
    schema, parts = target_layout(spark, "promises_hist")
    assert [f.name for f in schema.fields] == ["contrato", "total", "partition_month"] and parts == ["partition_month"]
    jan = spark.createDataFrame([("2024-01", "$1,000", "c1", "x")], "Partition_Month string, TOTAL string, "
                                                                    "contrato string, extra string")
    feb = spark.createDataFrame([("2024-02", "5", "c2")], "partition_month string, total string, contrato string")
    assert insert_into_table(jan, "promises_hist") == "written"
    assert insert_into_table(feb, "promises_hist") == "written"
    assert insert_into_table(feb.limit(0), "promises_hist") == "skipped-empty"
    replace_feb = spark.createDataFrame([("2024-02", "7", "c3")], "partition_month string, total string, contrato string")
    insert_into_table(replace_feb, "promises_hist")
    got = sorted(tuple(r) for r in spark.table("promises_hist").collect())
    assert got == [("c1", 1000.0, "2024-01"), ("c3", 7.0, "2024-02")]
    with pytest.raises(MissingTable):
        insert_into_table(feb, "no_such_table")
    stamped = stamp_column(spark.createDataFrame([(1, "old")], "v int, ProcessDate string"), "processdate", "2024-03-01")
    assert stamped.columns == ["v", "processdate"] and stamped.first().processdate == "2024-03-01"
    create_or_replace_table(stamped, "stamped_copy")
    create_or_replace_table(stamped, "stamped_copy")
    assert spark.table("stamped_copy").count() == 1


def test_an_empty_result_replaces_the_table_where_asked(spark, target):
    staged_replace(spark.range(5), target)
    assert staged_replace(spark.range(0), target) == "skipped-empty" and spark.table(target).count() == 5
    staged_replace(spark.range(0), target, keep_when_empty=False)
    assert spark.table(target).count() == 0


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_readers_keep_the_old_rows_until_a_load_is_published(spark, target, monkeypatch, mode):
    from callgrid.sinks import writers

    spark.range(3).write.saveAsTable(target)  # a table made by other means is taken over as it is
    before = spark.table(target)

    def lost(*args):
        raise OSError("connection lost")

    with monkeypatch.context() as broken:
        broken.setattr(writers, "_switch" if mode == "overwrite" else "_add", lost)
        with pytest.raises(OSError):
            staged_replace(spark.range(10, 12), target, mode)
    assert values(spark, target) == [0, 1, 2]
    staged_replace(spark.range(10, 12), target, mode)
    assert values(spark, target) == [0, 1, 2] * (mode == "append") + [10, 11]
    staged_replace(spark.table(target), target, "append")
    assert spark.table(target).count() == 2 * (2 + 3 * (mode == "append"))
    assert before.count() == 3  # a reader that began earlier is not disturbed


def test_loads_at_once_never_lose_rows_silently(spark, target):
    from callgrid.sinks import writers

    staged_replace(spark.range(3), target)
    early = writers.table_details(spark, target)["Location"]
    staged_replace(spark.range(4), target, "append")
    assert spark.table(target).count() == 7
    spark.range(5).write.parquet(f"{early}/_load-late")
    staged_replace(spark.range(2), target)
    with pytest.raises(OSError, match="was replaced"):
        writers._add(spark, target, f"{early}/_load-late")
    assert spark.table(target).count() == 2


def test_existing_columns_and_partitioned_tables(spark, target):
    staged_replace(spark.createDataFrame([(1.0, "a")], "v double, t string"), target)
    staged_replace(spark.createDataFrame([("b", "1,000")], "T string, V string"), target, "append")
    assert sorted(map(tuple, spark.table(target).collect())) == [(1.0, "a"), (1000.0, "b")]
    spark.range(3).selectExpr("id", "id % 2 AS part").write.partitionBy("part").saveAsTable(f"{target}_parts")
    with pytest.raises(ValueError):
        staged_replace(spark.range(3), f"{target}_parts")


def test_number_of_files(spark, scratch):
    from callgrid.sinks import write_table

    write_table(spark.range(1000).repartition(20), f"{scratch}/t", files=3)
    assert len([x for x in os.listdir(f"{scratch}/t") if x.startswith("part-")]) == 3
