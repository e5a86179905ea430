"""Rounding rules used by the reports.

Reports round half up on the decimal value; model metrics round half to even,
as Python's ``round`` does.  A double is first cleaned to 12 decimals so that
binary noise (0.52343749999999998 for the exact 0.5234375) does not decide
a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLEAN_DIGITS = 12


def half_up(c: Column, digits: int) -> Column:
    return F.round(F.round(c, _CLEAN_DIGITS), digits)


def half_even(c: Column, digits: int) -> Column:
    return F.bround(F.round(c, _CLEAN_DIGITS), digits)
