"""Cleansing raw invoice lines.

Every operator here is a narrow transformation (filter or projection): no shuffle, one stage, and
fused into whole-stage generated code with the scan that feeds it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.numbers import is_number, parse_number
from cellar.functions.timestamps import invoice_date, parse_invoice_timestamp

# Customer number given to lines sold without one (guest sales).
GUEST_CUSTOMER = "123456"


def with_total(df: DataFrame, qty: str = "Quantity", price: str = "UnitPrice", out: str = "total") -> DataFrame:
    """Add the line total: parsed quantity times parsed price, NULL when either is unparseable."""
    return df.withColumn(out, parse_number(qty) * parse_number(price))


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the given columns; empty strings and white space stay as they are."""
    return df.na.fill(dict(values))


def tag(df: DataFrame, name: str, value: object) -> DataFrame:
    """Add a constant column that records where the rows came from."""
    return df.withColumn(name, F.lit(value))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; repeats stay, columns missing from a frame become NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep ``cols`` in the given order; an unknown name is an error."""
    _require(df, cols)
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop ``cols`` (for example the label, leaving the features); an unknown name is an error,
    so a misspelt label cannot slip into the features."""
    _require(df, cols)
    return df.drop(*cols)


def binarize(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Replace ``col`` in place with 1 when it is at least ``threshold``, else 0.

    The bound is inclusive, and NULL and NaN count as 0.
    """
    value = F.col(col)
    flag = F.coalesce((value >= F.lit(threshold)) & ~F.isnan(value), F.lit(False)).cast("int")
    return df.withColumn(col, flag)


def _require(df: DataFrame, cols: Sequence[str]) -> None:
    have = {c.lower() for c in df.columns}
    missing = [c for c in cols if c.lower() not in have]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL (the empty string is a value, not missing)."""
    return df.where(F.col(col).isNull())


def rows_equal(df: DataFrame, col: str, value: object) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))


def negative_rows(df: DataFrame, col: str = "Quantity") -> DataFrame:
    """Rows whose text ``col`` reads as a number below zero."""
    return df.where(parse_number(col) < 0)


def positive_rows(df: DataFrame, col: str = "Quantity") -> DataFrame:
    """Rows whose text ``col`` reads as a number above zero."""
    return df.where(parse_number(col) > 0)


def sign_class(col: str = "Quantity") -> Column:
    """'negative', 'zero', 'positive' or 'unparseable' for a text quantity."""
    value = parse_number(col)
    return (
        F.when(value.isNull(), F.lit("unparseable"))
        .when(value < 0, F.lit("negative"))
        .when(value > 0, F.lit("positive"))
        .otherwise(F.lit("zero"))
    )


def with_dates(df: DataFrame, col: str = "InvoiceDate", ts: str | None = None, date: str = "Date") -> DataFrame:
    """Add the parsed invoice timestamp (optional) and its calendar date."""
    if ts:
        df = df.withColumn(ts, parse_invoice_timestamp(col))
    return df.withColumn(date, invoice_date(col))


def clean_transactions(
    df: DataFrame,
    qty: str = "Quantity",
    price: str = "UnitPrice",
    date_col: str = "InvoiceDate",
    customer: str = "CustomerID",
    fill_value: str = GUEST_CUSTOMER,
) -> DataFrame:
    """Raw invoice lines to sales lines.

    Keeps lines with a positive quantity (returns and cancellations are dropped, not netted), adds
    ``total`` and ``Date``, and files every line without a customer under ``fill_value`` so that
    guest sales compete as one customer in the reports. Repeated lines stay repeated.
    """
    return (
        df.transform(positive_rows, qty)
        .transform(with_total, qty, price)
        .withColumn("Date", invoice_date(date_col))
        .transform(fill_nulls, {customer: fill_value})
    )


def validation_reasons(
    qty: str = "Quantity", price: str = "UnitPrice", date_col: str = "InvoiceDate"
) -> Column:
    """Array of failed checks, in the order quantity, price, date; empty when the line is readable."""
    checks = [
        F.when(~is_number(qty), F.lit("quantity")),
        F.when(~is_number(price), F.lit("price")),
        F.when(parse_invoice_timestamp(date_col).isNull(), F.lit("date")),
    ]
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def check_lines(
    df: DataFrame, qty: str = "Quantity", price: str = "UnitPrice", date_col: str = "InvoiceDate"
) -> DataFrame:
    """Every line with ``reasons``, the failed checks, and ``readable``, whether there are none.

    A line fails if its quantity, price or date cannot be read. Missing customers and negative or zero
    numbers are not failures.
    """
    checked = df.withColumn("reasons", validation_reasons(qty, price, date_col))
    return checked.withColumn("readable", F.size("reasons") == 0)


def validate_lines(
    df: DataFrame, qty: str = "Quantity", price: str = "UnitPrice", date_col: str = "InvoiceDate"
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (passing, quarantined) by :func:`check_lines`.

    Quarantined lines carry an extra ``reasons`` array. Passing lines come through unchanged.
    """
    checked = check_lines(df, qty, price, date_col)
    good = checked.where("readable").drop("readable", "reasons")
    return good, checked.where("not readable").drop("readable")
