"""Expected-goals (xG) pages linked to stored matches.

A fetched page holds one league-season as an array of fixtures.  Pages are
flattened with ``inline`` (row-local), the latest fetch of each fixture wins
through a partial max aggregation, and fixtures are linked to matches by an
equi-join on (competition, season, home team, away team).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.functions.timeutil import season_from_start_year

FIXTURE_COLUMNS = ["league", "season", "fixture_id", "home_title", "away_title", "kickoff_utc", "xg_home", "xg_away"]


def _xg_number(text):
    d = text.try_cast("double")
    return F.when(text.isNull(), F.lit(0.0)).when(d.isNotNull() & ~F.isnan(d), d)


def parse_xg_pages(pages: DataFrame) -> DataFrame:
    """One row per played fixture (league, season, fixture id) from its latest fetch.

    Ties on fetched_at go to the larger page_id.  Missing xG text is 0.0;
    text that is not a number drops the fixture.  ``fetched_at`` and
    ``page_id`` of the winning page are kept for later tie-breaks.
    """
    return fixtures_from_state(latest_fixture_state(pages))


def latest_fixture_state(pages: DataFrame) -> DataFrame:
    """Per (league, season, fixture_id) the played element of the latest fetch, packed as ``r``.

    A maximum over a struct led by (fetched_at, page_id): partially
    aggregated per task, and usable as streaming state.
    """
    fixtures = pages.select("page_id", "league", "season", "fetched_at", F.inline("dates")).where(F.col("isResult"))
    packed = F.struct(
        "fetched_at", "page_id",
        F.col("h.title").alias("home_title"),
        F.col("a.title").alias("away_title"),
        F.col("datetime").alias("datetime"),
        F.col("xG.h").alias("xg_h"),
        F.col("xG.a").alias("xg_a"),
    )
    return fixtures.groupBy("league", "season", F.col("id").alias("fixture_id")).agg(F.max(packed).alias("r"))


def fixtures_from_state(latest: DataFrame) -> DataFrame:
    """Typed fixture rows from ``latest_fixture_state``; fixtures with unreadable xG are dropped."""
    return (
        latest.select(
            "league", "season", "fixture_id",
            F.col("r.home_title").alias("home_title"),
            F.col("r.away_title").alias("away_title"),
            F.try_to_timestamp(F.col("r.datetime"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("kickoff_utc"),
            _xg_number(F.col("r.xg_h")).alias("xg_home"),
            _xg_number(F.col("r.xg_a")).alias("xg_away"),
            F.col("r.fetched_at").alias("fetched_at"),
            F.col("r.page_id").alias("page_id"),
        )
        .where(F.col("xg_home").isNotNull() & F.col("xg_away").isNotNull())
    )


def xg_title_lookup(aliases: DataFrame) -> DataFrame:
    """xG page title -> canonical team; titles shared by several teams do not resolve."""
    return (
        aliases.select(F.coalesce("understat_name", "canonical_name").alias("title"), "canonical_name")
        .groupBy("title")
        .agg(F.count_distinct("canonical_name").alias("n"), F.min("canonical_name").alias("canonical_name"))
        .where(F.col("n") == 1)
        .drop("n")
    )


def link_fixtures(fixtures: DataFrame, aliases: DataFrame, competitions: DataFrame, matches: DataFrame) -> DataFrame:
    """Every parsed fixture with its link status and, when linked, the match_id.

    status: ``linked``, ``unresolved`` (a title names no team) or
    ``unmatched`` (both titles resolve but no stored match has that
    competition, season and pairing).  A fixture linked to several stored
    matches appears once per match.
    """
    titles = xg_title_lookup(aliases)
    comps = competitions.select(F.col("understat_league").alias("league"), F.col("fdco_code").alias("div"))
    f = (
        fixtures.withColumn("match_season", season_from_start_year(F.col("season")))
        .join(comps, "league", "left")
        .join(titles.select(F.col("title").alias("home_title"), F.col("canonical_name").alias("home_team")), "home_title", "left")
        .join(titles.select(F.col("title").alias("away_title"), F.col("canonical_name").alias("away_team")), "away_title", "left")
    )
    m = matches.select(
        "match_id", "div", F.col("season").alias("match_season"), "home_team", "away_team"
    )
    linked = f.join(m, ["div", "match_season", "home_team", "away_team"], "left")
    return linked.withColumn(
        "status",
        F.when(F.col("home_team").isNull() | F.col("away_team").isNull(), F.lit("unresolved"))
        .when(F.col("match_id").isNull(), F.lit("unmatched"))
        .otherwise(F.lit("linked")),
    )


def xg_link_report(links: DataFrame) -> DataFrame:
    """Per xG league and season: fixtures parsed, linked, unresolved and unmatched."""
    per_fixture = links.groupBy("league", "season", "fixture_id").agg(F.min("status").alias("status"))
    return per_fixture.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count(F.when(F.col("status") == "linked", 1)).alias("linked"),
        F.count(F.when(F.col("status") == "unresolved", 1)).alias("unresolved"),
        F.count(F.when(F.col("status") == "unmatched", 1)).alias("unmatched"),
    )


def match_xg(links: DataFrame) -> DataFrame:
    """xG per linked match; when several fixtures link to one match the latest fetch wins."""
    return (
        links.where(F.col("status") == "linked")
        .groupBy("match_id")
        .agg(F.max(F.struct("fetched_at", "page_id", "fixture_id", "xg_home", "xg_away")).alias("r"))
        .select("match_id", F.col("r.xg_home").alias("xg_home"), F.col("r.xg_away").alias("xg_away"))
    )


def fill_xg(stats: DataFrame, links: DataFrame) -> DataFrame:
    """Team statistics with xg_for/xg_against set from the linked fixture's own and other side."""
    x = match_xg(links)
    return (
        stats.drop("xg_for", "xg_against")
        .join(x, "match_id", "left")
        .withColumn("xg_for", F.when(F.col("is_home"), F.col("xg_home")).otherwise(F.col("xg_away")))
        .withColumn("xg_against", F.when(F.col("is_home"), F.col("xg_away")).otherwise(F.col("xg_home")))
        .drop("xg_home", "xg_away")
    )
