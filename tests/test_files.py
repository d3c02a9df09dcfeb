"""Delivered files: manifest, dated union, stacking (files made up for the tests)."""

import os

import pandas as pd
from pyspark.sql.types import StructType

from callgrid.sources import files


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_manifest_and_verdict(spark, scratch):
    _write(scratch, "calls_20240101.txt", "a|b\n1|2\n3|4\n")
    _write(scratch, "calls_20240102.txt", "a|b\n5|6\n")
    _write(scratch, "agents.csv", "x,y\n1,2\n")
    manifest = files.file_manifest(spark, scratch, [("calls", "txt"), ("agents", "csv"), ("book", "xlsx"),
                                                    ("missing", "csv")])
    got = {r.prefix: r for r in manifest.collect()}
    assert got["agents"].rows == 1 and got["agents"].status == "ok"
    assert got["calls"].status == "ok" and got["calls"].name.startswith("calls_2024010")
    assert got["missing"].status == "Error: file not found"
    assert got["book"].status == "Error: file not found"
    verdict = files.intake_verdict(manifest).first()
    assert verdict.verdict == "Warning" and verdict.problems == 2
    ok = files.intake_verdict(manifest.filter("prefix in ('calls', 'agents')")).first()
    assert ok.verdict == "Completed"


def test_an_unreadable_file_gets_an_error_and_the_others_their_rows(spark, scratch):
    for i in range(5):
        _write(scratch, f"part{i} [a].txt", "a|b\n" + "1|2\n" * i)
    _write(scratch, ".part3 [a].txt.crc", "crc\0" + "damaged" * 3)  # a checksum made up for the test, which the file doesn't meet
    got = {r.prefix: r for r in files.file_manifest(spark, scratch, [(f"part{i}", "txt") for i in range(5)]).collect()}
    assert {k: r.rows for k, r in got.items()} == {"part0": 0, "part1": 1, "part2": 2, "part3": None, "part4": 4}
    assert got["part3"].status.startswith("Error: ") and {r.status for k, r in got.items() if k != "part3"} == {"ok"}
    assert files.intake_verdict(files.file_manifest(spark, scratch, [("part3", "txt")])).first().verdict == "Warning"


def test_dated_union_requires_both_prefixes(spark, scratch):
    _write(scratch, "aa_20240101.txt", "k|v\n1|x\n2|y\n")
    _write(scratch, "bb_20240101.txt", "k|v\n3|z\n")
    _write(scratch, "aa_20240102.txt", "k|v\n4|w\n")
    _write(scratch, "notes.txt", "k|v\n9|q\n")
    union = files.dated_union(spark, scratch, "|", ["aa", "bb"])
    assert sorted((r.prefix, r.file_date, r.k) for r in union.collect()) == [
        ("aa", "20240101", "1"), ("aa", "20240101", "2"), ("aa", "20240102", "4"), ("bb", "20240101", "3")]
    both = files.dated_union(spark, scratch, "|", ["aa", "bb"], require_all=True)
    assert sorted(r.file_date for r in both.collect()) == ["20240101"] * 3


def test_stack_by_name_and_local_frames(spark, scratch):
    _write(scratch, "sheet1.csv", "id,name\n1,<b>ana</b>\n")
    _write(scratch, "sheet2.csv", "id,score\n2,7\n")
    stacked = files.stack_files(spark, [os.path.join(scratch, "sheet1.csv"), os.path.join(scratch, "sheet2.csv")])
    rows = sorted(tuple(r) for r in stacked.select("id", "name", "score", "__sheet_name").collect())
    assert rows == [("1", "<b>ana</b>", None, "sheet1"), ("2", None, "7", "sheet2")]
    clean = files.read_delimited(spark, os.path.join(scratch, "sheet1.csv"), ",", strip_tags=True)
    assert clean.first().name == "ana"
    pdf = pd.DataFrame({"a": [1.5, float("nan")], "b": ["x", "not a number"]})
    typed = files.local_frame(spark, pdf, schema=None)
    assert typed.collect()[1].a is None
    from pyspark.sql.types import DoubleType, StructField
    cast = files.local_frame(spark, pdf, StructType([StructField("a", DoubleType()), StructField("b", DoubleType())]),
                             view="db.small_frame")
    assert [tuple(r) for r in cast.collect()] == [(1.5, None), (None, None)]
    assert spark.table("small_frame").count() == 2
    empty = files.local_frame(spark, pdf.iloc[0:0], StructType([StructField("a", DoubleType())]))
    assert empty.count() == 0 and empty.columns == ["a"]


def test_write_per_date(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write(src, "aa_20240101.txt", "k|v\n1|x\n")
    _write(src, "aa_20240102.txt", "k|v\n2|y\n")
    out = os.path.join(scratch, "out")
    files.write_per_date(files.dated_union(spark, src, "|"), out)
    assert sorted(n for n in os.listdir(out) if n.startswith("file_date=")) == ["file_date=20240101",
                                                                                "file_date=20240102"]
    back = spark.read.option("header", True).option("sep", "|").csv(out)
    assert sorted((r.k, str(r.file_date)) for r in back.collect()) == [("1", "20240101"), ("2", "20240102")]


def test_union_by_name_counts_delivered_files_without_rows(spark, scratch):
    from pathlib import Path

    texts = {"fcst_20260101.txt": "ctid|ctname\n1|north\n", "info_20260101.txt": "agent|ctid\nab|7\n",
             "fcst_20260102.txt": "ctid|ctname\n", "info_20260102.txt": "agent|ctid\ncd|8\n", "fcst_20260103.txt": "ctid|ctname\n3|south\n"}
    for name, text in texts.items():
        (Path(scratch) / name).write_text(text)
    rows = files.dated_union(spark, scratch, "|", ["fcst", "info"], require_all=True).collect()
    assert sorted((r.file_date, r.prefix, r.ctid, r.ctname, r.agent) for r in rows) == [
        ("20260101", "fcst", "1", "north", None), ("20260101", "info", "7", None, "ab"), ("20260102", "info", "8", None, "cd")]


def test_manifest_counts_rows_of_names_with_blanks(spark, scratch):
    from pathlib import Path

    (Path(scratch) / "daily list+1.csv").write_text("a,b\n1,2\n3,4\n")
    row = files.file_manifest(spark, scratch, [("daily", "csv")]).first()
    assert (row["rows"], row["status"]) == (2, "ok")


def test_whole_numbers_beside_gaps_stay_integers(spark):
    pdf = pd.DataFrame({"n": [7, None, 2.5], "name": ["a", None, "c"]})
    typed = files.local_frame(spark, pdf, StructType().add("n", "integer").add("name", "string"))
    assert [tuple(r) for r in typed.collect()] == [(7, "a"), (None, None), (None, "c")]


def test_gate_gives_names_as_given(spark, data_dir):
    from callgrid.sources import Tables, input_gate

    report = input_gate(Tables(spark, f"{data_dir}/sf0.001"), ["ACD_Calls", "acd_calls", "No_Table"])
    assert sorted(map(tuple, report.collect())) == [("ACD_Calls", True), ("No_Table", False)]
