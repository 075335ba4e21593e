"""Lenient reading of observation value text.

Statistical exports carry values as text: padded numbers, thousands separators, 'NaN', 'n/a', '..',
'-', long notes. Every extraction reads them with the one rule below, so a bad cell becomes NULL and
never an error, NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional point and fraction (or a point and a
# fraction), optional exponent with optional sign. Checked on the trimmed text.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space stripped from both ends: space, tab, line feed, carriage return, form feed, vertical tab.
_EDGE_SPACE = " \t\n\r\f\u000b"


def parse_obs_value(text: Column | str) -> Column:
    """Parsed value of an OBS_VALUE text column: a double, or NULL when it is not a plain number.

    Runs inside whole-stage codegen: a character trim, one regex match and a cast; no Python per
    row. Callers should evaluate it once per row (project it, then filter on the result column
    only after an aggregate) because a filter on it pushed below the projection evaluates it twice.
    """
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.btrim(c, F.lit(_EDGE_SPACE))
    value = F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))
    # Exponents beyond the double range overflow to infinity: such a cell is not a usable number.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def finite(value: Column) -> Column:
    """The value, or NULL where it is infinite or not a number."""
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either side is NULL, den is zero or the ratio overflows."""
    return finite(F.when(den != 0, F.try_divide(num, den)))
