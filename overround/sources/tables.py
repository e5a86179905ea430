"""The landed tables of one data folder, and the tables and frames derived from them.

A data folder has a lasting store, in the folder that the session setting
``spark.overround.store.dir`` names, or else under the checkpoint folder.  The
first job on a data folder loads what has landed; ``load_new_files`` takes in what
landed since.  Jobs read only the columns they need of the stored tables.
Forecasts and the like belong to one state of the data, and are stored beside them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from overround.session import checkpoint_root, ensure_utc, ship_library
from overround.sources.store import CONTENT_VERSION, Store, file_stamp, written

STORE_SETTING = "spark.overround.store.dir"
LANDED = ("match_feed", "xg_pages")
RAW_TABLES = ("match_feed", "xg_pages", "team_aliases", "competitions", "bookmakers", "predictions")


def read_raw(spark: SparkSession, data_dir: str, name: str, files: list[str] | None = None) -> DataFrame:
    """Read one landed table, or some files of it; zone-less timestamps are taken as UTC instants."""
    df = spark.read.parquet(*(files or [f"{data_dir.rstrip('/')}/{name}.parquet"]))
    return df.select(*[
        F.col(f.name).cast(T.TimestampType()).alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ])


class Tables:
    """Raw and derived frames of one data folder.

    ``feed`` takes the place of the landed feed; what is derived from it is not
    stored.  ``store`` takes the place of the data folder's own store.
    """

    def __init__(self, spark: SparkSession, data_dir: str, feed: DataFrame | None = None, store: Store | None = None):
        ensure_utc(spark)
        ship_library(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._feed = feed
        if store is not None:
            self.store = store

    @cached_property
    def store(self) -> Store:
        """The store of this data folder.

        New files land in a table that is a folder.  One that is a single file can
        only be replaced, and the names of teams and competitions decide which rows
        are valid: if one of those files changes, a new store is started.
        """
        root = self.spark.conf.get(STORE_SETTING, None) or f"{checkpoint_root(self.spark)}/store"
        stamps = [file_stamp(self.spark, f"{self.data_dir}/{name}.parquet") for name in RAW_TABLES]
        key = hashlib.sha256("\n".join([self.data_dir, str(CONTENT_VERSION), *stamps]).encode()).hexdigest()[:16]
        return Store(self.spark, f"{root.rstrip('/')}/{key}")

    def load_new_files(self) -> dict[str, list[str]]:
        """Load the landed files that the store has not taken in yet, and return their names per table."""
        known = {r.file for r in self.store.read("loaded_files").collect()} if "loaded_files" in self.store else set()
        listed = {name: self.spark.read.parquet(f"{self.data_dir}/{name}.parquet").inputFiles() for name in LANDED}
        new = {name: sorted(set(files) - known) for name, files in listed.items()}
        if any(new.values()) or not known:
            first = not known
            landed = {name: self.raw(name, new[name]) if new[name] or first else None for name in LANDED}
            self.take_in(**landed, with_odds=False)
            # Written last, so that a load that broke off is run again.
            rows = [(name, file) for name, files in new.items() for file in files]
            self.store.append("loaded_files", self.spark.createDataFrame(rows, "table string, file string"))
        return new

    def take_in(self, match_feed: DataFrame | None, xg_pages: DataFrame | None, with_odds: bool = True) -> None:
        """Load landed rows into the store; ``with_odds=False`` leaves the odds table to the first job that reads it."""
        from overround.operators.loading import load_feed, load_pages
        from overround.operators.matches import parse_feed

        if match_feed is not None:
            load_feed(parse_feed(match_feed, self.team_lookup, self.competition_codes), self.store, with_odds=with_odds)
        if xg_pages is not None:
            load_pages(xg_pages, self.store)

    def update(self) -> None:
        """Let xG and features follow what has been taken in."""
        from overround.operators.loading import update_histories

        if not self.store.read("to_update").isEmpty():
            update_histories(self.store, self.team_aliases, self.competitions)

    def loaded(self, name: str) -> DataFrame:
        """A table that loads write: matches, odds, quarantine or xg_fixtures."""
        from overround.operators.loading import store_odds

        if "loaded_files" not in self.store:
            self.load_new_files()
        if name == "odds" and name not in self.store:
            store_odds(self.store)
        return self.store.read(name)

    def updated(self, name: str) -> DataFrame:
        """A table that follows the matches: team_stats with xG, or features."""
        self.loaded("matches")
        self.update()
        return self.store.read(name)

    @cached_property
    def findings(self) -> Store:
        """Tables that belong to the data as loaded so far, such as forecasts; a later load starts them anew."""
        loads = self.loaded("loaded_files").count()
        return Store(self.spark, f"{self.store.folder}/after_{loads}_files")

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table of the findings, built and written when it is missing."""
        if self._feed is not None:
            return written(build())
        return self.findings.read(name) if name in self.findings else self.findings.replace(name, build())

    def raw(self, name: str, files: list[str] | None = None) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name, files)

    @cached_property
    def match_feed(self) -> DataFrame:
        return self.raw("match_feed") if self._feed is None else self._feed

    @cached_property
    def xg_pages(self) -> DataFrame:
        return self.raw("xg_pages")

    @cached_property
    def team_aliases(self) -> DataFrame:
        return self.raw("team_aliases")

    @cached_property
    def competitions(self) -> DataFrame:
        return self.raw("competitions")

    @cached_property
    def bookmakers(self) -> DataFrame:
        return self.raw("bookmakers")

    @cached_property
    def predictions(self) -> DataFrame:
        return self.raw("predictions")

    # ---- ingest -----------------------------------------------------------

    @cached_property
    def team_lookup(self) -> DataFrame:
        from overround.operators.teams import feed_name_lookup

        return feed_name_lookup(self.team_aliases)

    @cached_property
    def competition_codes(self) -> DataFrame:
        return self.competitions.select(F.col("fdco_code").alias("div"), F.col("short_code").alias("comp_code"))

    @cached_property
    def feed_rows(self) -> DataFrame:
        from overround.operators.matches import parse_feed

        return parse_feed(self.match_feed, self.team_lookup, self.competition_codes)

    @cached_property
    def chosen_rows(self) -> DataFrame:
        """One row per match with its results, statistics and prices."""
        from overround.operators.matches import match_landings

        return self.loaded("matches") if self._feed is None else self.stored("matches", lambda: match_landings(self.feed_rows))

    @cached_property
    def matches(self) -> DataFrame:
        from overround.operators.matches import matches_table

        return matches_table(self.chosen_rows)

    @cached_property
    def played(self) -> DataFrame:
        return self.matches.where(F.col("total_goals").isNotNull())

    @cached_property
    def quotes(self) -> DataFrame:
        from overround.operators.prices import match_quotes

        return match_quotes(self.chosen_rows)

    @cached_property
    def odds(self) -> DataFrame:
        from overround.operators.prices import odds_snapshots

        return odds_snapshots(self.quotes)

    @cached_property
    def odds_with_match(self) -> DataFrame:
        """Odds rows with their match's season and outcome, and the book's short code."""
        from overround.operators.prices import odds_snapshots

        books = self.bookmakers.select("bookmaker_id", F.col("short_code").alias("bookmaker"))
        # Prices and the match's season and outcome come from the same chosen
        # feed row: no join back to the matches is needed.
        return odds_snapshots(self.quotes, carry=("season", "over_25")).join(books, "bookmaker_id")

    @cached_property
    def team_stats(self) -> DataFrame:
        from overround.operators.matches import team_match_stats

        return team_match_stats(self.chosen_rows)

    @cached_property
    def team_events(self) -> DataFrame:
        """The team view of matches, with xG."""
        from overround.operators.features import RESULT_COLUMNS, team_match_events
        from overround.operators.matches import team_match_stats
        from overround.operators.xg import fill_xg

        return team_match_events(fill_xg(team_match_stats(self.chosen_rows, carry=RESULT_COLUMNS), self.xg_links))

    @cached_property
    def xg_fixtures(self) -> DataFrame:
        from overround.operators.xg import parse_xg_pages

        return parse_xg_pages(self.xg_pages)

    @cached_property
    def xg_links(self) -> DataFrame:
        from overround.operators.xg import link_fixtures

        return link_fixtures(self.xg_fixtures, self.team_aliases, self.competitions, self.matches)

    @cached_property
    def stats_with_xg(self) -> DataFrame:
        from overround.operators.xg import fill_xg

        return fill_xg(self.team_stats, self.xg_links)

    # ---- features ---------------------------------------------------------

    @cached_property
    def team_windows(self) -> DataFrame:
        from overround.operators.features import team_window_features

        return team_window_features(self.team_events)

    @cached_property
    def rolling_form(self) -> DataFrame:
        from overround.operators.features import rolling_form

        return rolling_form(self.team_windows)

    @cached_property
    def rest_days(self) -> DataFrame:
        from overround.operators.features import rest_days

        return rest_days(self.team_windows)

    @cached_property
    def congestion(self) -> DataFrame:
        from overround.operators.features import congestion

        return congestion(self.team_windows)

    @cached_property
    def elo(self) -> DataFrame:
        from overround.operators.elo import elo_ratings
        from overround.operators.features import ELO_FEATURES

        return elo_ratings(self.matches).select("match_id", *ELO_FEATURES)

    @cached_property
    def market_features(self) -> DataFrame:
        from overround.operators.prices import market_features

        return market_features(self.quotes)

    @cached_property
    def quotes_at_kickoff(self) -> DataFrame:
        from overround.operators.prices import match_quotes

        return match_quotes(self.chosen_rows, carry=("kickoff_utc",))

    @cached_property
    def market_frame(self) -> DataFrame:
        """Matches with their market columns only, which need no history."""
        from overround.operators.prices import market_columns

        return self.quotes_at_kickoff.select("match_id", "season", "kickoff_utc", "over_25", *market_columns())

    @cached_property
    def feature_frame(self) -> DataFrame:
        """Matches with every pre-match feature family."""
        from overround.operators.features import feature_frame

        if self._feed is None:
            return self.updated("features")
        return self.stored("features", lambda: feature_frame(self.chosen_rows, self.team_windows, self.elo))
