"""Scalar column expressions shared by the reports."""

from rankwise.functions.dates import is_bad_date, month_start, parse_date
from rankwise.functions.numeric import as_money, money_mean, money_sum, percent, ratio

__all__ = [
    "as_money", "is_bad_date",
    "money_mean", "money_sum", "month_start", "parse_date", "percent", "ratio",
]
