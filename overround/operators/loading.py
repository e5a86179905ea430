"""Loads of landed feed rows and xG pages into the stored tables.

A load reads only what has landed since the last one.  It inserts new matches with
their statistics, and keeps each match's latest result beside its first landing.  The
first load writes ``matches`` first and makes the other tables from it; later ones write
it last.  Either way, a load that broke off can be run again.  The table ``to_update``
lists the seasons whose xG and features have still to follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.functions.timeutil import season_from_start_year
from overround.operators.features import RESULT_COLUMNS
from overround.operators.histories import replay_histories
from overround.operators.matches import LANDING_KEY, match_landings, quarantine, team_match_stats
from overround.operators.prices import BOOK_COLUMN_PREFIX, match_quotes, odds_snapshots
from overround.operators.xg import fill_xg, fixtures_from_state, latest_fixture_state, link_fixtures
from overround.sources.store import Store, written, written_for_now


def load_feed(rows: DataFrame, store: Store, dry_run: bool = False, with_odds: bool = True) -> DataFrame:
    """Insert the matches that a store lacks, with their odds, and report per landing date.

    The report reads the stored tables, so it is to be used before the next load.

    ``rows`` are parsed feed rows.  The first landing of a match supplies it, so
    one load of many dates stores the same as one load per date in date order.
    Stored matches only take over later results, as ``latest``.  Rejected rows go
    to the quarantine table.  A dry run only reports.  ``with_odds=False`` leaves the
    odds to ``store_odds`` if the store has none yet.
    """
    landed, rejected = match_landings(rows), quarantine(rows)
    # The first load writes ``to_update`` last; until then there is nothing to keep.
    if "to_update" not in store:
        if not dry_run:
            landed = store.replace("matches", landed)
            if with_odds:
                store_odds(store)
            store.replace("team_stats", _stored_stats(landed))
            store.replace("quarantine", rejected)
            store.replace("to_update", _seasons(landed))
        return load_report(rows, landed)
    if "matches" in store:
        landed = landed if dry_run else written(landed)
        known = store.read("matches")
        new = landed.join(known.select("match_id"), "match_id", "left_anti")
        rejected = rejected.join(store.read("quarantine").select(*LANDING_KEY), [*LANDING_KEY], "left_anti")
    else:
        new, known = landed, None
    if not dry_run:
        new = written(new)
        if "odds" in store:
            store.merge("odds", _stored_odds(new), ["match_id", "bookmaker_id"])
        store.merge("team_stats", _stored_stats(new), ["match_id", "is_home"])
        store.append("quarantine", rejected)
        store.append("to_update", _seasons(new))
        changes = new
        if known is not None:
            newer = landed.select("match_id", F.col("latest").alias("newer"))
            later = known.join(newer, "match_id").where("newer > latest").withColumn("latest", F.col("newer")).drop("newer")
            changes = new.unionByName(later)
        store.merge("matches", changes, ["match_id"])
        if with_odds and "odds" not in store:
            store_odds(store)
    return load_report(rows, new)


def _stored_odds(matches: DataFrame) -> DataFrame:
    return odds_snapshots(match_quotes(matches), carry=("season",))


def _stored_stats(matches: DataFrame) -> DataFrame:
    return team_match_stats(matches, carry=("div", "season", *RESULT_COLUMNS))


def _seasons(matches: DataFrame) -> DataFrame:
    return matches.select("div", F.col("season").alias("changed")).distinct()


def store_odds(store: Store) -> None:
    """Write the odds of all stored matches."""
    store.replace("odds", _stored_odds(store.read("matches")))


def load_report(rows: DataFrame, inserted: DataFrame) -> DataFrame:
    """Per UTC landing date: feed rows read, rejected and skipped, and rows inserted per table."""
    day = F.to_date("landed_at").alias("load_date")
    read = rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count("reason").alias("rejected")
    )
    priced = sum(F.col(book).isNotNull().cast("int") for book in BOOK_COLUMN_PREFIX.values())
    stored = match_quotes(inserted, carry=("landed_at",)).groupBy(day).agg(
        F.count(F.lit(1)).alias("matches_inserted"), F.sum(priced).alias("odds_inserted")
    )
    return read.join(stored, "load_date", "left").na.fill(0).select(
        "load_date", "rows_read", "rejected",
        (F.col("rows_read") - F.col("rejected") - F.col("matches_inserted")).alias("skipped"),
        "matches_inserted", "odds_inserted", (2 * F.col("matches_inserted")).alias("stats_inserted"),
    )


def load_pages(pages: DataFrame, store: Store) -> None:
    """Add xG pages to the stored fixtures, of which each keeps its latest fetch.

    They are kept whether or not their match has landed.
    """
    named = F.coalesce(season_from_start_year(F.col("season")), F.lit("unknown"))
    found = latest_fixture_state(pages).select("league", F.col("season").alias("start"), "fixture_id", "r", named.alias("season"))
    key = ["league", "start", "fixture_id"]
    if "xg_fixtures" in store:
        known = store.read("xg_fixtures").select(*key, F.col("r").alias("known"))
        found = found.join(known, key, "left").where("known IS NULL OR r > known").drop("known")
    with written_for_now(found) as found:
        store.append("to_update", found.select(F.lit(None).cast("string").alias("div"), F.col("season").alias("changed")).distinct())
        store.merge("xg_fixtures", found, key)


def update_histories(store: Store, aliases: DataFrame, competitions: DataFrame) -> None:
    """Bring the xG in team statistics, and the features, in line with the stored matches and fixtures."""
    waiting = store.read("to_update").distinct().checkpoint()
    # A handful of season labels, bounded by the calendar.
    seasons = [r.changed for r in waiting.select("changed").distinct().collect()]

    def part(name: str) -> DataFrame:
        return store.read(name).where(F.col("season").isin(seasons))

    fixtures = fixtures_from_state(part("xg_fixtures").select("league", F.col("start").alias("season"), "fixture_id", "r"))
    known = part("team_stats").withColumn("before", F.struct("xg_for", "xg_against"))
    filled = fill_xg(known, link_fixtures(fixtures, aliases, competitions, part("matches")))
    filled = filled.withColumn("differs", ~F.struct("xg_for", "xg_against").eqNullSafe(F.col("before"))).drop("before")
    with written_for_now(filled) as filled:
        refilled = filled.where("differs").select("div", "season").distinct().checkpoint()
        stale = sorted({r.season for r in refilled.collect()})
        if stale:
            store.replace_seasons("team_stats", filled.where(F.col("season").isin(stale)).drop("differs"))
    changed = waiting.where("div IS NOT NULL").select("div", F.col("changed").alias("season")).unionByName(refilled)
    if "features" not in store or not changed.isEmpty():
        replay_histories(store, changed)
    store.replace("to_update", waiting.limit(0))


def save_features(rows: DataFrame, store: Store, version: str, replace: bool = False) -> DataFrame:
    """Store features under a version name and return all of that version's rows.

    Only matches that the version lacks are added, unless ``replace`` puts the
    rows in the place of the whole version.  How many were written is stored as
    ``feature_inserts/<version>``.
    """
    name = f"features_{version}"
    add = name in store and not replace
    if add:
        rows = rows.join(store.read(name).select("match_id"), "match_id", "left_anti")
    # They are written first, as they may come from the version that they replace.
    with written_for_now(rows) as new:
        (store.append if add else store.replace)(name, new)
        store.replace(f"feature_inserts/{version}", new.agg(F.count("*").alias("rows_inserted")))
    return store.read(name)
