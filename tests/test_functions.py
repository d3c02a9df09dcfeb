"""Column functions on hand-made rows (values made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from callgrid.functions import (decimal_comma_number, half_hour_label, local_time, parse_date,
                                period_hhmm, read_number, safe_numeric)
from callgrid.functions.dates import DAY_FIRST


def test_half_hour_slots_and_shift(spark):
    ts = [dt.datetime(2024, 1, 1, 15, 0), dt.datetime(2024, 1, 1, 15, 29, 59), dt.datetime(2024, 1, 1, 15, 30),
          dt.datetime(2024, 1, 1, 15, 59), dt.datetime(2024, 1, 2, 3, 10)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    out = df.select(half_hour_label(local_time("ts")).alias("slot"), F.to_date(local_time("ts")).alias("d")).collect()
    assert [r.slot for r in out] == ["9:00", "9:00", "9:30", "9:30", "21:00"]
    assert out[-1].d == dt.date(2024, 1, 1)  # crosses midnight after the shift


def test_period_normalisation(spark):
    df = spark.createDataFrame([("9:30",), ("09:30",), (" 7:00 ",), ("N/A",), (None,)], "p string")
    assert [r[0] for r in df.select(period_hhmm("p")).collect()] == ["09:30", "09:30", "07:00", None, None]


def test_day_first_dates(spark):
    df = spark.createDataFrame([("01/02/2026",), ("31/02/2026",), ("",), (None,), ("01/01/1900",)], "s string")
    got = [r[0] for r in df.select(parse_date("s", DAY_FIRST)).collect()]
    assert got == [dt.date(2026, 2, 1), None, None, None, dt.date(1900, 1, 1)]


def test_safe_numeric(spark):
    vals = ["1.5", "1,5", "$-2", "1-2", "", None, "--3", "-3", "$1,500.50", "N/A", "1,024.5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(safe_numeric("s")).collect()]
    assert got == [1.5, 15.0, -2.0, None, None, None, None, -3.0, 1500.5, None, 1024.5]


def test_read_number_and_decimal_comma(spark):
    vals = [" 12.5 ", "1,024.5", "12,5", "N/A", "", None, "1e3", "Infinity", "1d"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    assert [r[0] for r in df.select(read_number("s")).collect()] == [12.5, None, None, None, None, None, 1000.0,
                                                                     None, None]
    assert [r[0] for r in df.select(decimal_comma_number("s")).collect()] == [12.5, 0.0, 12.5, 0.0, 0.0, 0.0,
                                                                              1000.0, 0.0, 0.0]


def test_a_final_line_break_is_no_part_of_a_number(spark):
    from callgrid.functions.numbers import is_decimal

    rows = spark.createDataFrame([("12",), ("12\n",), ("-1.5e3",)], "v string")
    assert [r[0] for r in rows.select(is_decimal("v")).collect()] == [True, False, True]
