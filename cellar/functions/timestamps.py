"""Reading invoice timestamps written as ``month/day/year hour:minute``.

Month, day and hour have one or two digits, minutes two, the year two or four. Two-digit years
69..99 mean 1969..1999 and 00..68 mean 2000..2068. Text after the minutes (such as seconds) is
ignored. Impossible dates or times and every other shape give NULL. The result is the wall-clock
time written, taken as UTC, so it does not move with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month / day / year(2 or 4 digits) space hour : minute, anything after the minutes ignored.
INVOICE_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})"

# Two-digit years below this value belong to the 2000s, the others to the 1900s.
CENTURY_PIVOT = 69


def invoice_time(c: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Struct (ts, date) of an invoice date text; both NULL when the text cannot be read.

    One regular expression checks the shape and one pass collects the digit runs; a
    higher-order function binds them once, so every part is an array lookup instead of another
    pass of the expression. The timestamp is built in UTC and the date from the same fields, so
    neither moves with the session time zone.
    """
    text = F.col(c) if isinstance(c, str) else c
    matched = F.coalesce(text.rlike(INVOICE_DATE_PATTERN), F.lit(False))
    runs = F.regexp_extract_all(text, F.lit("[0-9]+"), 0)

    def build(fields: Column) -> Column:
        def num(i: int) -> Column:
            return F.element_at(fields, i + 1).try_cast("int")

        short = num(2)
        year = (
            F.when(F.length(F.element_at(fields, 3)) == 4, short)
            .when(short >= pivot, short + 1900)
            .otherwise(short + 2000)
        )
        minute = F.substring(F.element_at(fields, 5), 1, 2).try_cast("int")
        ts = F.try_make_timestamp(year, num(0), num(1), num(3), minute, F.lit(0), F.lit("UTC"))
        date = F.when(ts.isNotNull(), F.make_date(year, num(0), num(1)))
        return F.struct(ts.alias("ts"), date.alias("date"))

    parsed = F.transform(F.array(runs), build)[0]
    empty = F.struct(F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("date").alias("date"))
    return F.when(matched, parsed).otherwise(empty)


def parse_invoice_timestamp(c: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Timestamp (UTC, seconds zero) of an invoice date text, NULL when it cannot be read.

    Two-digit years below ``pivot`` are in the 2000s, the others in the 1900s.
    """
    return invoice_time(c, pivot)["ts"]


def invoice_date(c: Column | str, pivot: int = CENTURY_PIVOT) -> Column:
    """Calendar date of an invoice date text, NULL when the text cannot be read as a timestamp."""
    return invoice_time(c, pivot)["date"]
