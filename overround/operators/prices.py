"""Bookmaker prices of the over/under 2.5 goals market.

All price pairs of a match come from the same chosen feed row, so the odds
table and the wide market features are row-local projections of that row:
no shuffle is needed to pivot or unpivot them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overround.functions.odds import fair_prob_two_way, margin_flag, margin_two_way, odds_movement, prob_movement
from overround.functions.rounding import half_up

MARKET_TYPE = "ou25"
SNAPSHOT_TYPE = "closing"
LINE = 2.5

# Feed price prefixes per bookmaker id, in priority order: for bookmaker 1 the
# early B365 price is used and its closing price only when the early one is
# missing or invalid.
BOOK_PREFIXES = {1: ["b365", "b365c"], 2: ["p"], 4: ["avg"], 5: ["max"]}
BOOK_COLUMN_PREFIX = {1: "b365", 2: "pin", 4: "avg", 5: "max"}


def _chosen_pair(book_id: int) -> tuple[Column, Column]:
    """The first price pair of the book whose two prices are both valid."""
    prefixes = BOOK_PREFIXES[book_id]
    ok = [F.col(f"{p}_over25").isNotNull() & F.col(f"{p}_under25").isNotNull() for p in prefixes]
    over = F.when(ok[0], F.col(f"{prefixes[0]}_over25"))
    under = F.when(ok[0], F.col(f"{prefixes[0]}_under25"))
    for i in range(1, len(prefixes)):
        over = over.when(ok[i], F.col(f"{prefixes[i]}_over25"))
        under = under.when(ok[i], F.col(f"{prefixes[i]}_under25"))
    return over, under


def _quote(book_id: int) -> Column:
    over, under = F.col(f"__o{book_id}"), F.col(f"__u{book_id}")
    return F.when(
        over.isNotNull(),
        F.struct(
            F.lit(book_id).alias("bookmaker_id"),
            half_up(over, 4).alias("odds_over"),
            half_up(under, 4).alias("odds_under"),
            half_up(fair_prob_two_way(over, under), 6).alias("implied_prob_over"),
            half_up(fair_prob_two_way(under, over), 6).alias("implied_prob_under"),
            half_up(margin_two_way(over, under), 6).alias("margin"),
            margin_two_way(over, under).alias("raw_margin"),
        ),
    )


def match_quotes(chosen: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per match with a quote struct per bookmaker (NULL when unpriced).

    Prices arrive parsed (valid decimal odds above 1, else NULL).  ``carry``
    names further match columns to keep.
    """
    pairs = {}
    for b in BOOK_PREFIXES:
        o, u = _chosen_pair(b)
        pairs[f"__o{b}"] = o
        pairs[f"__u{b}"] = u
    keep = ["match_id", "season", "over_25", "b365_over25", "b365c_over25", *carry]
    return chosen.select(*keep, *[c.alias(n) for n, c in pairs.items()]).select(
        *keep, *[_quote(b).alias(BOOK_COLUMN_PREFIX[b]) for b in BOOK_PREFIXES]
    )


def odds_snapshots(quotes: DataFrame, keep_raw_margin: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """The odds table: one row per (match_id, bookmaker_id) with a valid price pair.

    ``carry`` names match columns of the quote rows (season, over_25) to keep
    on every odds row, which saves joining the odds back to the matches.
    """
    books = F.filter(F.array(*[F.col(BOOK_COLUMN_PREFIX[b]) for b in BOOK_PREFIXES]), lambda q: q.isNotNull())
    out = quotes.select("match_id", *carry, F.inline(books)).select(
        "match_id", *carry,
        F.col("bookmaker_id").cast("int"),
        F.lit(MARKET_TYPE).alias("market_type"),
        F.lit(SNAPSHOT_TYPE).alias("snapshot_type"),
        F.lit(LINE).alias("line"),
        "odds_over", "odds_under", "implied_prob_over", "implied_prob_under", "margin", "raw_margin",
    )
    return out if keep_raw_margin else out.drop("raw_margin")


def margin_anomalies(quotes: DataFrame) -> DataFrame:
    """Odds rows whose unrounded margin lies outside the plausible range."""
    return (
        odds_snapshots(quotes, keep_raw_margin=True)
        .withColumn("kind", margin_flag(F.col("raw_margin")))
        .where(F.col("kind").isNotNull())
        .select("match_id", "bookmaker_id", "odds_over", "odds_under", F.col("raw_margin").alias("margin"), "kind")
    )


def market_columns() -> list[Column]:
    """Probabilities, prices and margins per book, and divergences, from a row of quotes."""
    pin = F.col("pin.implied_prob_over")
    b365 = F.col("b365.implied_prob_over")
    return [
        pin.alias("pin_implied_prob_over"),
        F.col("pin.odds_over").alias("pin_odds_over"),
        F.col("pin.odds_under").alias("pin_odds_under"),
        F.col("pin.margin").alias("pin_margin"),
        b365.alias("b365_implied_prob_over"),
        F.col("b365.odds_over").alias("b365_odds_over"),
        F.col("b365.odds_under").alias("b365_odds_under"),
        F.col("b365.margin").alias("b365_margin"),
        F.col("avg.implied_prob_over").alias("avg_implied_prob_over"),
        F.col("max.implied_prob_over").alias("max_implied_prob_over"),
        F.abs(pin - b365).alias("pin_b365_divergence"),
        pin.alias("opening_implied_prob_over"),
        pin.alias("closing_implied_prob_over"),
        F.when(pin.isNotNull(), F.lit(0.0)).alias("prob_movement"),
    ]


def market_features(quotes: DataFrame) -> DataFrame:
    """The market columns of every match with any odds."""
    any_quote = F.col("b365").isNotNull() | F.col("pin").isNotNull() | F.col("avg").isNotNull() | F.col("max").isNotNull()
    return quotes.where(any_quote).select("match_id", *market_columns())


def odds_movement_report(quotes: DataFrame) -> DataFrame:
    """Early versus closing first-book over price, where both are valid numbers above 1."""
    o = F.col("b365_over25")
    c = F.col("b365c_over25")
    return quotes.where(o.isNotNull() & c.isNotNull()).select(
        "match_id",
        o.alias("open_odds"),
        c.alias("close_odds"),
        odds_movement(o, c).alias("odds_movement"),
        prob_movement(o, c).alias("prob_movement"),
    )
