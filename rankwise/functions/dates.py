"""Date parsing that never fails a job on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date counts only when the text is exactly four digits, dash, two digits, dash, two
# digits and names a real calendar day. Padded, short or impossible dates become NULL.
STRICT_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: str | Column) -> Column:
    """`yyyy-MM-dd` text to DATE, NULL for anything else (no ANSI parse errors)."""
    t = _col(text)
    return F.when((F.length(t) == 10) & t.rlike(STRICT_DATE_PATTERN),
                  F.try_to_date(t, DATE_FORMAT))


def is_bad_date(text: str | Column) -> Column:
    """True when text is present but is not a valid date."""
    t = _col(text)
    return t.isNotNull() & parse_date(t).isNull()


def month_start(date: str | Column) -> Column:
    return F.trunc(_col(date), "month")
