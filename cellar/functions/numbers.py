"""Reading numbers that arrive as text.

Raw retail files carry every value as text. A text counts as a number when, after trimming white
space, it is an optional sign, digits with at most one decimal point (at least one digit), and an
optional exponent. Everything else - ``NaN``, ``Infinity``, empty text, ``1,25``, NULL - is
unparseable and reads as NULL. The grammar is checked with one regular expression and the cast runs
only on text that passed it, so the whole expression stays inside generated code and never raises
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text reads as a number, false otherwise (also for NULL)."""
    return F.coalesce(_col(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str) -> Column:
    """The text as a double, or NULL when it is not a number.

    The pattern check is the only regular-expression pass: Spark's cast to double trims the same
    white space characters that the pattern allows around the number.
    """
    text = _col(c)
    return F.when(is_number(text), text.try_cast("double"))
