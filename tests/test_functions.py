"""Edge cases of the text-to-number and text-to-timestamp rules, the fill and the label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellar.functions.numbers import parse_number
from cellar.functions.timestamps import invoice_date, parse_invoice_timestamp
from cellar.operators.clean import fill_nulls, sign_class, validate_lines, with_total
from cellar.plans.wine import high_quality


def test_line_total(spark):
    df = spark.createDataFrame([("3", "1.5"), ("x", "2"), ("", "2"), ("-2", "1,25"), ("4.5e1", " 2 ")], "Quantity string, UnitPrice string")
    assert [r["total"] for r in with_total(df).collect()] == [4.5, None, None, None, 90.0]


def test_sign_classes(spark):
    texts = ["-2", "7", "+7", " 7", ".5", "1.0", "0", "00", "0.0", "-0", "abc", "NaN", "Infinity", "", None, "1,25", "1.2.3", "1e3", "."]
    df = spark.createDataFrame([(t,) for t in texts], "Quantity string")
    got = [r["c"] for r in df.select(sign_class("Quantity").alias("c")).collect()]
    want = ["negative"] + ["positive"] * 5 + ["zero"] * 4 + ["unparseable"] * 7 + ["positive", "unparseable"]
    assert got == want


def test_parse_number_values(spark):
    df = spark.createDataFrame([("\t-3.5 ",), ("2E-1",), ("+.5",)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [-3.5, 0.2, 0.5]


def test_fill_leaves_empty_strings(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("7",)], "CustomerID string")
    assert [r[0] for r in fill_nulls(df, {"CustomerID": "123456"}).collect()] == ["123456", "", " ", "7"]


def test_invoice_timestamps(spark):
    cases = {
        "3/4/11 9:05": dt.datetime(2011, 3, 4, 9, 5),
        "3/4/2011 9:05": dt.datetime(2011, 3, 4, 9, 5),
        "3/4/11 9:05:59": dt.datetime(2011, 3, 4, 9, 5),
        "3/4/11 9:055": dt.datetime(2011, 3, 4, 9, 5),
        "03/04/2011 09:05 PM": dt.datetime(2011, 3, 4, 9, 5),
        " 3/4/11 9:05": None,
        "1/1/68 0:00": dt.datetime(2068, 1, 1, 0, 0),
        "1/1/69 0:00": dt.datetime(1969, 1, 1, 0, 0),
        "12/31/99 23:59": dt.datetime(1999, 12, 31, 23, 59),
        "2/29/24 12:00": dt.datetime(2024, 2, 29, 12, 0),
        "2/30/11 9:05": None,
        "13/1/23 8:00": None,
        "1/1/23 24:00": None,
        "1/1/23 8:60": None,
        "1/1/123 8:00": None,
        "2023-01-05 10:00": None,
        "junk": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "InvoiceDate string")
    out = df.select("InvoiceDate", parse_invoice_timestamp("InvoiceDate").alias("ts"), invoice_date("InvoiceDate").alias("d")).collect()
    for r in out:
        want = cases[r["InvoiceDate"]]
        assert r["ts"] == want, r
        assert r["d"] == (want.date() if want else None), r


def test_timestamps_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("3/4/11 9:05",)], "InvoiceDate string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(F.date_format(parse_invoice_timestamp("InvoiceDate"), "yyyy-MM-dd HH:mm").alias("t"), invoice_date("InvoiceDate").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["d"] == dt.date(2011, 3, 4)
    assert row["t"] == "2011-03-04 01:05"


def test_validation_reasons_in_order(spark):
    # Made-up raw lines for the test.
    df = spark.createDataFrame(
        [("1", "2", "1/1/23 8:00"), ("x", "n/a", "junk"), (None, "1", "1/1/23 8:00"), ("-1", "0", None)],
        "Quantity string, UnitPrice string, InvoiceDate string",
    )
    good, bad = validate_lines(df)
    assert good.count() == 1
    reasons = sorted(tuple(r["reasons"]) for r in bad.collect())
    assert reasons == [("date",), ("quantity",), ("quantity", "price", "date")]


def test_binarize_is_inclusive_and_missing_is_zero(spark):
    df = spark.createDataFrame([(6,), (7,), (None,), (9,)], "quality int")
    assert [r[0] for r in df.select(high_quality("quality")).collect()] == [0, 1, 0, 1]
    nan = spark.createDataFrame([(6.0,), (7.0,), (None,), (float("nan"),)], "quality double")
    assert [r[0] for r in nan.select(high_quality("quality")).collect()] == [0, 1, 0, 0]


def test_select_and_drop_reject_unknown_columns(spark):
    import pytest

    from cellar.operators.clean import drop_columns, select_columns

    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, quality int")
    assert drop_columns(df, ["quality"]).columns == ["a", "b"]
    assert select_columns(df, ["b", "a"]).columns == ["b", "a"]
    with pytest.raises(ValueError):
        drop_columns(df, ["qualty"])
    with pytest.raises(ValueError):
        select_columns(df, ["c"])


def test_pivot_year_moves_the_century(spark):
    df = spark.createDataFrame([("1/1/50 0:00",)], "InvoiceDate string")
    assert df.select(invoice_date("InvoiceDate")).first()[0] == dt.date(2050, 1, 1)
    assert df.select(invoice_date("InvoiceDate", pivot=40)).first()[0] == dt.date(1950, 1, 1)
