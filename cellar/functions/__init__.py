"""Column expressions shared by the jobs."""

from cellar.functions.columns import nan_to_null, normalize_names, pack_features, positive_probability
from cellar.functions.numbers import NUMBER_PATTERN, is_number, parse_number
from cellar.functions.timestamps import invoice_date, parse_invoice_timestamp

__all__ = [
    "NUMBER_PATTERN",
    "invoice_date",
    "is_number",
    "nan_to_null",
    "normalize_names",
    "pack_features",
    "parse_invoice_timestamp",
    "parse_number",
    "positive_probability",
]
