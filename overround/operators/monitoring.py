"""Watches on the stored matches: drift of the over rate, and disagreement with the xG pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overround.functions.parse import text_to_count
from overround.functions.rounding import half_up
from overround.functions.timeutil import season_from_start_year
from overround.operators.xg import xg_title_lookup

FIXTURE = ["div", "season", "home_team", "away_team"]


def base_rate_monitor(played: DataFrame, days: int = 365, tolerance: float = 0.05, decay: float = 0.5) -> DataFrame:
    """Per competition, season and match day: the recent over rate against that of all earlier seasons.

    An alert says that models should be trained with recency weights of rate
    ``decay``.  A competition's first season has nothing to be compared with.
    """
    daily = played.groupBy("div", "season", F.to_date("kickoff_utc").alias("match_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("over_25"), 1)).alias("overs")
    )
    # Windows over one row per competition, season and day.
    recent = Window.partitionBy("div").orderBy(F.unix_date("match_date")).rangeBetween(1 - days, 0)
    before = Window.partitionBy("div").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    earlier = daily.groupBy("div", "season").agg(F.sum("n").alias("n"), F.sum("overs").alias("overs")).select(
        "div", "season", (F.sum("overs").over(before) / F.sum("n").over(before)).alias("training_rate")
    )
    counted = daily.select("div", "season", "match_date", F.sum("n").over(recent).alias("recent_matches"), F.sum("overs").over(recent).alias("overs"))
    rated = counted.join(earlier.where("training_rate IS NOT NULL"), ["div", "season"]).withColumn("recent_rate", F.col("overs") / F.col("recent_matches"))
    deviation = F.col("recent_rate") - F.col("training_rate")
    alert = half_up(F.abs(deviation), 6) > tolerance
    return rated.select(
        "div", "season", "match_date", "recent_matches", "recent_rate", "training_rate", deviation.alias("deviation"),
        alert.alias("alert"), F.when(alert, decay).otherwise(0.0).alias("decay_rate"),
    )


def page_results(pages: DataFrame, aliases: DataFrame, competitions: DataFrame) -> DataFrame:
    """The played fixtures of xG pages under their canonical teams, each from the page fetched last."""
    comps = competitions.select(F.col("understat_league").alias("league"), F.col("fdco_code").alias("div"))
    titles = xg_title_lookup(aliases)
    home, away = (titles.select(F.col("title").alias(f"{s}_title"), F.col("canonical_name").alias(f"{s}_team")) for s in ("home", "away"))
    found = (
        pages.select("page_id", "fetched_at", "league", season_from_start_year(F.col("season")).alias("season"), F.inline("dates"))
        .where("isResult")
        .select("*", F.col("h.title").alias("home_title"), F.col("a.title").alias("away_title"))
        .join(comps, "league").join(home, "home_title").join(away, "away_title")
    )
    last = F.max(F.struct("fetched_at", "page_id", "id", "datetime", F.col("goals.h").alias("h"), F.col("goals.a").alias("a"))).alias("r")
    return found.groupBy(*FIXTURE).agg(last).select(
        *FIXTURE, text_to_count("r.h").alias("page_goals_home"), text_to_count("r.a").alias("page_goals_away"),
        F.try_to_timestamp("r.datetime", F.lit("yyyy-MM-dd HH:mm:ss")).alias("page_kickoff_utc"), F.lit(True).alias("on_pages"),
    )


def reconcile_results(matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Fixtures on which the stored matches and the xG pages disagree, with the first difference as ``status``.

    Only competitions' seasons that both sources hold are compared.
    """
    last = F.max(F.struct("kickoff_utc", "match_id", "goals_home", "goals_away")).alias("r")
    stored = matches.groupBy(*FIXTURE).agg(last).select(
        *FIXTURE, "r.match_id", F.col("r.goals_home").alias("feed_goals_home"), F.col("r.goals_away").alias("feed_goals_away"),
        F.col("r.kickoff_utc").alias("feed_kickoff_utc"),
    )
    shared = matches.select("div", "season").distinct().join(fixtures.select("div", "season").distinct(), ["div", "season"])

    def differs(*names: str) -> F.Column:
        return ~F.struct(*[F.col(f"feed_{n}") for n in names]).eqNullSafe(F.struct(*[F.col(f"page_{n}").alias(f"feed_{n}") for n in names]))

    status = (
        F.when(F.col("match_id").isNull(), "missing_in_feed")
        .when(F.col("on_pages").isNull(), "missing_on_pages")
        .when(F.col("feed_goals_home").isNull() | F.col("feed_goals_away").isNull(), "no_result")
        .when(differs("goals_home", "goals_away"), "goals_differ")
        .when(differs("kickoff_utc"), "kickoff_differs")
    )
    both = stored.join(fixtures, FIXTURE, "full").join(shared, ["div", "season"], "left_semi").withColumn("status", status)
    return both.where("status IS NOT NULL").select(
        *FIXTURE, "match_id", "status", "feed_goals_home", "feed_goals_away", "page_goals_home", "page_goals_away", "feed_kickoff_utc", "page_kickoff_utc"
    )
