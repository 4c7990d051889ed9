"""Null-safe arithmetic used by the reports.

Money columns are summed as decimals and turned back into DOUBLE at the end, so totals
are exact and do not depend on how Spark splits the rows across tasks. Divisions go
through ``try_divide`` and give NULL on a zero or NULL divisor in ANSI and non-ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale amounts carry two decimal places; 38 digits leave room for any realistic total.
MONEY_TYPE = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(c: str | Column) -> Column:
    return _col(c).cast(MONEY_TYPE)


def money_sum(c: str | Column) -> Column:
    """Exact sum of non-null amounts as DOUBLE; NULL when there is none."""
    return F.sum(as_money(c)).cast("double")


def money_mean(c: str | Column) -> Column:
    """Mean of non-null amounts: exact decimal sum divided by the count, as DOUBLE."""
    return F.try_divide(F.sum(as_money(c)).cast("double"), F.count(_col(c)))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """(numerator / denominator) * 100, NULL on a zero or NULL denominator."""
    return ratio(numerator, denominator) * F.lit(100.0)

