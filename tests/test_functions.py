"""Cleaning, parsing and fingerprint expressions on hand-built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from emporia.functions import (
    blank_to_null,
    md5_labelled,
    md5_normalized,
    md5_raw,
    md5_skip_nulls,
    parse_double,
    parse_flag,
    parse_int,
    parse_timestamp,
    strip,
)
from emporia.functions.fingerprints import packed, unpacked


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


TS = dt.datetime(2018, 1, 5, 9, 3, 7)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2018-01-05 09:03:07", TS),
        ("2018-1-5 9:3:7", TS),
        ("2018-01-05T09:03:07", TS),
        ("  2018-01-05 09:03:07 ", TS),
        ("2018-01-05", dt.datetime(2018, 1, 5)),
        ("01/05/2018", dt.datetime(2018, 1, 5)),
        ("1/5/2018 9:03", dt.datetime(2018, 1, 5, 9, 3)),
        ("", None),
        (None, None),
        ("2018-02-30", None),
        ("13/01/2018", None),
        ("1/5/18", None),
        ("2018-01-05 09:03", None),
        ("1/5/2018 9:03:07", None),
        ("2018-01-05 09:03:07.5", None),
        ("2018-01-05T09:03:07Z", None),
        ("2018-001-05", None),
        ("2018-01-05 24:00:00", None),
        ("n/a", None),
        ("12018-01-05", None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    got = one_column(spark, [text]).select(parse_timestamp("s").alias("t")).first()["t"]
    assert got == expected


@pytest.mark.parametrize(
    "text,as_int,as_double",
    [
        ("3.7", 3, 3.7),
        ("-3.7", -3, -3.7),
        ("1e3", 1000, 1000.0),
        (" 129.90 ", 129, 129.9),
        ("1.2990e+02", 129, 129.9),
        ("3.0", 3, 3.0),
        ("inf", None, math.inf),
        ("-inf", None, -math.inf),
        ("", None, None),
        ("nan", None, None),
        ("NaN", None, None),
        ("1,5", None, None),
        ("12,90", None, None),
        ("1d", None, None),
        ("0x1p3", None, None),
        ("0x10", None, None),
        ("two", None, None),
        ("-", None, None),
        ("1e20", None, 1e20),
        (None, None, None),
    ],
)
def test_parse_numbers(spark, text, as_int, as_double):
    row = one_column(spark, [text]).select(parse_int("s").alias("i"), parse_double("s").alias("d")).first()
    assert row["i"] == as_int
    assert row["d"] == as_double


def test_flags_and_text(spark):
    df = one_column(spark, ["TRUE", " false ", "1", "0", "True", "", None, "yes"])
    got = [r[0] for r in df.select(parse_flag("s")).collect()]
    assert got == [1, 0, 1, 0, 1, None, None, None]
    # a no-break space and a tab count as white space
    df = one_column(spark, ["  a b\t", "   ", None])
    assert [tuple(r) for r in df.select(strip("s"), blank_to_null("s")).collect()] == [
        ("a b", "a b"),
        ("", None),
        (None, None),
    ]


def test_fingerprint_variants(spark):
    row = spark.createDataFrame([("s1", None, "São Paulo", "SP")], "a string, b string, c string, d string")
    fields = ["a", "b", "c", "d"]
    got = row.select(
        md5_normalized(fields).alias("n"),
        md5_raw(fields, "None").alias("rn"),
        md5_raw(fields, "").alias("ra"),
        md5_skip_nulls(fields).alias("sk"),
    ).first()
    assert got["n"] == "ddd0ee35baa29ea91b70b900f07b53f5"
    assert got["rn"] == "55d8777661fe42ee47f689b856c6be6b"
    assert got["ra"] == "f766b42efeb3c2f9f5234306c5ebb1ae"
    assert got["sk"] == "761b61a296d5d0d3e68ceb48067ece85"


def test_labelled_fingerprint(spark):
    row = spark.createDataFrame([("Feb", None, "0")], "Month string, VisitorType string, Weekend string")
    got = row.select(
        md5_labelled(
            [
                ("Month", strip("Month")),
                ("VisitorType", strip("VisitorType")),
                ("Weekend", parse_flag("Weekend").cast("string")),
            ]
        )
    ).first()[0]
    assert got == "b01a3f24322c1e8b7e58c5d5b4e6d07a"


def test_separators_are_not_escaped(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c")], "x string, y string")
    hashes = {r[0] for r in df.select(md5_normalized(["x", "y"])).collect()}
    assert len(hashes) == 1


def test_packed_fingerprints_take_16_bytes(spark):
    rows = spark.createDataFrame([("0cc175b9c0f1b6a831c399e269772661",), (None,)], "h string").select(packed("h").alias("p"))
    got = rows.select(F.length("p"), unpacked("p")).collect()
    assert [tuple(r) for r in got] == [(16, "0cc175b9c0f1b6a831c399e269772661"), (None, None)]
