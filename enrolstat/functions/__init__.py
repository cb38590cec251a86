"""Column expressions shared by the reports."""

from enrolstat.functions.exprs import (count_if, fold_spacing_and_case, pct,
                                       share_or_zero, sum_if, trim_blanks,
                                       utc_day)

__all__ = ["count_if", "fold_spacing_and_case", "pct", "share_or_zero",
           "sum_if", "trim_blanks", "utc_day"]
