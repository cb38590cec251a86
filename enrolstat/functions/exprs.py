"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a delivered field: space, tab and
# carriage return.
FIELD_BLANKS = " \t\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL.

    The integer 100 keeps the product exact before the one division.
    """
    return F.try_divide(F.lit(100) * _col(part), _col(whole)).cast("double")


def share_or_zero(part: Column | str, whole: Column | str) -> Column:
    """pct(part, whole), but 0.0 when there is nothing to divide."""
    return F.coalesce(pct(part, whole), F.lit(0.0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum of value over the rows where condition holds (0 when none do)."""
    return F.sum(F.when(condition, _col(value)).otherwise(F.lit(0)))


def count_if(condition: Column) -> Column:
    """Number of rows where condition is true, as bigint."""
    return F.count(F.when(condition, F.lit(1)))


def trim_blanks(c: Column | str) -> Column:
    """Strip spaces, tabs and carriage returns from both ends only."""
    return F.btrim(_col(c), F.lit(FIELD_BLANKS))


def fold_spacing_and_case(c: Column | str) -> Column:
    """Lower-case, collapse white-space runs to one space, trim the ends.

    Accents are kept, so only case and spacing differences fold together.
    """
    return F.trim(F.regexp_replace(F.lower(_col(c)), r"\s+", " "))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
