"""Shared fragments of the DuckDB check SQL that the tests run against the same tables.

The fragments restate, in DuckDB's dialect, the text-to-number and text-to-timestamp rules of
``cellar.functions``, so each check query is plain SQL over the raw tables.
"""

from __future__ import annotations

NUMBER_RE = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
DATE_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})"


def num(col: str) -> str:
    """DuckDB expression: the text column as a double, NULL when it is not a number."""
    return (
        f"(CASE WHEN regexp_matches({col}, '{NUMBER_RE}') "
        f"THEN CAST(regexp_extract({col}, '{NUMBER_RE}', 1) AS DOUBLE) END)"
    )


def _part(col: str, i: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{DATE_RE}', {i}), '') AS INTEGER)"


def _year(col: str) -> str:
    y = _part(col, 3)
    return (
        f"(CASE WHEN length(regexp_extract({col}, '{DATE_RE}', 3)) = 4 THEN {y} "
        f"WHEN {y} >= 69 THEN {y} + 1900 ELSE {y} + 2000 END)"
    )


def ts(col: str) -> str:
    """DuckDB expression: the invoice date text as a timestamp, NULL when it cannot be read."""
    h, mi = _part(col, 4), _part(col, 5)
    return (
        f"(CASE WHEN regexp_matches({col}, '{DATE_RE}') AND {h} < 24 AND {mi} < 60 "
        f"THEN TRY(make_timestamp({_year(col)}, {_part(col, 1)}, {_part(col, 2)}, {h}, {mi}, 0)) END)"
    )


def date(col: str) -> str:
    """DuckDB expression: the calendar date of the invoice date text."""
    return f"CAST({ts(col)} AS DATE)"


RAW_COLUMNS = (
    "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, "
    "source_file, ingested_at"
)
RAW_FILLED = (
    "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, "
    "COALESCE(CustomerID, '123456') AS CustomerID, Country, source_file, ingested_at"
)
CLEANSED = (
    f"SELECT {RAW_FILLED}, {num('Quantity')} * {num('UnitPrice')} AS total, "
    f"{date('InvoiceDate')} AS Date FROM invoice_lines WHERE {num('Quantity')} > 0"
)
