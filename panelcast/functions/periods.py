"""Period text helpers: validation, integer indices and calendar ends.

Quarters are text 'YYYY-Qn' and months 'YYYY-MM'. Text order equals time order, but calendar
arithmetic (gaps, offsets, release dates) needs an integer index:

* quarter index = year*4 + quarter - 1
* month index   = year*12 + month - 1

All helpers are Column expressions (JVM side, codegen friendly).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of a text; $ would also match before a final line feed.
QUARTER_PATTERN = r"^[0-9]{4}-Q[1-4]\z"
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
YEAR_PATTERN = r"^[0-9]{4}\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_quarter(c: Column | str) -> Column:
    """True when the text is exactly 'YYYY-Qn' with n in 1..4 (NULL text gives false)."""
    return F.coalesce(_c(c).rlike(QUARTER_PATTERN), F.lit(False))


def is_month(c: Column | str) -> Column:
    """True when the text is exactly 'YYYY-MM' with month 01..12."""
    return F.coalesce(_c(c).rlike(MONTH_PATTERN), F.lit(False))


def is_year(c: Column | str) -> Column:
    """True when the text is exactly four digits."""
    return F.coalesce(_c(c).rlike(YEAR_PATTERN), F.lit(False))


def quarter_year(c: Column | str) -> Column:
    return F.substring(_c(c), 1, 4).try_cast("int")


def quarter_number(c: Column | str) -> Column:
    return F.substring(_c(c), 7, 1).try_cast("int")


def quarter_index(c: Column | str) -> Column:
    """year*4 + quarter - 1 of a 'YYYY-Qn' text."""
    return quarter_year(c) * 4 + quarter_number(c) - 1


def month_index(c: Column | str) -> Column:
    """year*12 + month - 1 of a 'YYYY-MM' text."""
    c = _c(c)
    return F.substring(c, 1, 4).try_cast("int") * 12 + F.substring(c, 6, 2).try_cast("int") - 1


def quarter_end(c: Column | str) -> Column:
    """Last calendar day of the quarter of a 'YYYY-Qn' text."""
    return F.last_day(F.make_date(quarter_year(c), quarter_number(c) * 3, F.lit(1)))


def month_end(c: Column | str) -> Column:
    """Last calendar day of the month of a 'YYYY-MM' text."""
    index = month_index(c)
    return F.last_day(F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1)))
