"""Odds arithmetic as column expressions.

Decimal odds ``o`` imply a probability ``1/o``.  The implied probabilities of
all outcomes of a market sum to more than one; the excess is the bookmaker
margin (overround).  Dividing each implied probability by their sum removes
the margin and gives fair probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plausible margin range of a two-way market; outside it a price is suspect.
MARGIN_LOW = -0.02
MARGIN_HIGH = 0.20


def implied_prob(o: Column) -> Column:
    """1/o for a valid price (o > 1); NULL otherwise."""
    return F.when(o > 1, F.lit(1.0) / o)


def margin_two_way(over: Column, under: Column) -> Column:
    """Overround of a two-way market: 1/over + 1/under - 1."""
    return F.lit(1.0) / over + F.lit(1.0) / under - F.lit(1.0)


def fair_prob_two_way(price: Column, other: Column) -> Column:
    """Margin-free probability of ``price``'s outcome: (1/price) / (1/price + 1/other)."""
    return (F.lit(1.0) / price) / (F.lit(1.0) / price + F.lit(1.0) / other)


def margin_flag(margin: Column) -> Column:
    """'low' / 'high' when the margin lies outside the plausible range, else NULL."""
    return F.when(margin < MARGIN_LOW, F.lit("low")).when(margin > MARGIN_HIGH, F.lit("high"))


def odds_movement(open_: Column, close: Column) -> Column:
    """Price drift from an early to the closing quote: open - close."""
    return open_ - close


def prob_movement(open_: Column, close: Column) -> Column:
    """Implied probability drift: 1/close - 1/open."""
    return F.lit(1.0) / close - F.lit(1.0) / open_


def closing_line_value(taken: Column, close: Column) -> Column:
    """taken/close - 1; NULL when either is NULL or close is 0."""
    return F.try_divide(taken, F.when(close != 0, close)) - F.lit(1.0)
