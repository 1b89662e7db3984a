"""Column functions: typing, time parts, labels, keys and cent rounding."""

import pytest
from pyspark.sql import functions as F

from faregauge.functions.calendar import hour_label, hour_of_day, month_name
from faregauge.functions.measures import cents_ratio, joined_key, split_key
from faregauge.functions.parsing import decimal_from_text, integer_from_text
from faregauge.functions.timeparts import time_parts


def one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_integer_and_decimal_text(spark):
    # Export texts made up for the test, including the kinds of dirt seen in real exports.
    texts = [(" 12 ",), ("-60",), ("+7",), ("1,260",), ("NaN",), ("",), (None,), ("1.5",), ("99999999999999999999",)]
    assert one(spark, integer_from_text(F.col("t")), "t string", texts) == [12, -60, 7, None, None, None, None, None, None]
    dist = [("3.4",), ("n/a",), ("",), (None,), ("1e2",), (".5",), (" 2.0",)]
    got = one(spark, decimal_from_text(F.col("t")), "t string", dist)
    assert [None if g is None else float(g) for g in got] == [3.4, None, None, None, None, 0.5, None]


def test_time_parts(spark):
    # Start times made up for the test: valid, midnight, noon, impossible and other layouts.
    rows = [("01/06/2020 08:15:00 AM",), ("01/06/2020 12:00:00 AM",), ("01/06/2020 12:30:00 PM",),
            ("02/30/2020 08:00:00 AM",), ("13/45/2020 08:00:00 AM",), ("2020-01-06 08:15:00",),
            ("7/4/2019 9:00:00 AM",), ("",), (None,)]
    parts = time_parts(F.col("s"))
    df = spark.createDataFrame(rows, "s string").select(*[v.alias(k) for k, v in parts.items()])
    got = [tuple(r) for r in df.collect()]
    assert got[0][0:2] == ("2020", "01") and got[0][3] == 2 and got[0][4] == "08AM"
    assert got[1][4] == "12AM" and got[2][4] == "12PM"
    assert all(all(v is None for v in g) for g in got[3:])


def test_hour_labels_round_trip(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    labels = [r[0] for r in df.select(hour_label(F.col("h"))).collect()]
    assert labels[0] == "12AM" and labels[8] == "08AM" and labels[12] == "12PM" and labels[23] == "11PM"
    back = [r[0] for r in df.select(hour_of_day(hour_label(F.col("h")))).collect()]
    assert back == list(range(24))


def test_month_names(spark):
    got = one(spark, month_name(F.col("m")), "m string", [("01",), ("12",), ("13",), (None,), ("1",)])
    assert got == ["January", "December", None, None, None]


@pytest.mark.parametrize("n,d,factor,want", [
    (201, 2, 1, 1.01), (199, 2, 1, 1.0), (-201, 2, 1, -1.01), (5, 0, 1, None), (None, 3, 1, None),
    (3800, 70, 10, 5.43), (995, 720, 60, 0.83), (1, 3, 1, 0.0), (3, 2, 1, 0.02),
])
def test_cents_ratio_rounds_half_away_from_zero(spark, n, d, factor, want):
    got = one(spark, cents_ratio("n", "d", factor), "n long, d long", [(n, d)])[0]
    assert got == want


def test_key_round_trip(spark):
    parts = ["a", "b", "c"]
    df = spark.createDataFrame([("2020", "May", "Hyde Park"), ("2020", None, "x")], "a string, b string, c string")
    keyed = df.select(joined_key(parts).alias("key"))
    assert [r[0] for r in keyed.collect()] == ["2020:May:Hyde Park", None]
    back = split_key(keyed.limit(1), parts).select(*parts).collect()[0]
    assert tuple(back) == ("2020", "May", "Hyde Park")


def test_display_text(spark):
    from faregauge.functions.measures import integer_text, two_decimals
    got = one(spark, two_decimals(F.col("v")), "v double", [(5.43,), (0.0,), (-1.5,), (None,), (1234567.8,), (12.0,)])
    assert got == ["5.43", "0.00", "-1.50", "-", "1234567.80", "12.00"]
    assert one(spark, integer_text(F.col("n")), "n long", [(3,), (None,), (0,)]) == ["3", "-", "0"]
