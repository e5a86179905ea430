"""Column expressions for words and lines, shared by the corpus operators.

Words are the longest runs of characters other than space and the five ASCII
control characters from tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    An array that a lambda indexes must not be an expression of its own: Spark
    would evaluate it again for every element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def without(text: Column, characters: str) -> Column:
    """The text without any of the given characters."""
    return F.translate(text, characters, "")
