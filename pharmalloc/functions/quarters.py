"""Quarter labels as column expressions.

A quarter is text ``YYYYQn``. Most of the engine treats it as an opaque key; the
calendar helpers here are used only where a query steps from one quarter to the
previous one or to the same quarter a year earlier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits, 'Q', one digit: the label an archive key carries (Q0-Q9 accepted).
QUARTER_LABEL = r"\d{4}Q\d"
# A calendar quarter: the label with a quarter number of 1 to 4.
CALENDAR_QUARTER = r"^\d{4}Q[1-4]$"


def quarter_label(text: Column | str) -> Column:
    """First ``YYYYQn`` substring of ``text``; NULL when there is none."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_substr(col, F.lit(QUARTER_LABEL))


def quarter_index(quarter: Column | str) -> Column:
    """Quarters counted from year 0 (``year * 4 + n - 1``); NULL unless a calendar quarter."""
    q = F.col(quarter) if isinstance(quarter, str) else quarter
    ok = q.rlike(CALENDAR_QUARTER)
    year = F.substring(q, 1, 4).cast("int")
    n = F.substring(q, 6, 1).cast("int")
    return F.when(ok, year * 4 + n - 1)


def quarter_from_index(index: Column | str) -> Column:
    """Inverse of :func:`quarter_index`."""
    i = F.col(index) if isinstance(index, str) else index
    return F.concat(
        F.lpad(F.floor(i / 4).cast("string"), 4, "0"),
        F.lit("Q"),
        (F.pmod(i, F.lit(4)) + 1).cast("string"),
    )


def shift_quarter(quarter: Column | str, quarters: int) -> Column:
    """The calendar quarter ``quarters`` steps away (2021Q1 shifted by -1 is 2020Q4)."""
    return quarter_from_index(quarter_index(quarter) + F.lit(quarters))
