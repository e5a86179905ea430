"""Column expressions that read landed feed text as numbers.

Feed payloads are CSV text.  Numbers are read leniently: surrounding blanks
are ignored, ``2.0`` is a valid count, and anything that is not a finite
number becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts beyond this magnitude cannot be match statistics and would overflow an int.
_INT_LIMIT = 2_000_000_000
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text without white space at either end; a plain trim would take spaces only."""
    return F.trim(_col(c), F.lit(" \t\n\r\v\f"))


def number(c: str | Column) -> Column:
    """Trimmed text read as a number, for ``count_of`` and ``price_of``; NULL when it is none."""
    # A cast alone would also take Java's spellings of numbers, such as 2f or 0x1p3.
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def count_of(d: Column) -> Column:
    """A number truncated toward zero to an int."""
    return F.when(~F.isnan(d) & (F.abs(d) < _INT_LIMIT), d.cast("int"))


def price_of(d: Column) -> Column:
    """A decimal price, or NULL unless the number is finite and above 1."""
    return F.when((d > 1) & ~F.isnan(d) & (d < F.lit(float("inf"))), d)


def text_to_count(c: str | Column) -> Column:
    """Trimmed text read as a number and truncated toward zero to an int."""
    return count_of(number(c))


def text_to_price(c: str | Column) -> Column:
    """A decimal price, or NULL unless the text is a finite number above 1."""
    return price_of(number(c))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string as NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)
