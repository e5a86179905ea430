"""Features that depend on earlier matches, replayed only from where something changed.

The stored table ``team_state`` keeps, for every season's end, what later matches
still need of the past: each team's last five matches, those of the last fourteen
days, and its Elo rating.  When matches or xG of a season change, the features of
that competition are computed anew from that season on, starting from the state
before it; everything else stays as it is.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overround.functions.timeutil import MICROS_PER_DAY
from overround.operators.elo import elo_ratings
from overround.operators.features import CONGESTION_DAYS, WINDOWS, feature_frame, team_match_events, team_window_features
from overround.sources.store import Store, written_for_now


def season_bounds(matches: DataFrame) -> DataFrame:
    """Per competition and season: its last kickoff, the season before, and whether a replay may start there.

    It may if all matches of earlier seasons kicked off before all of this and
    later ones.  Files can hold misdated matches, so that isn't always so.
    """
    per = matches.groupBy("div", "season").agg(F.min("kickoff_utc").alias("first"), F.max("kickoff_utc").alias("last"))
    # One row per competition and season.
    order = Window.partitionBy("div").orderBy("season")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    since = F.min("first").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return per.select("div", "season", "last", F.lag("season").over(order).alias("before"), (before.isNull() | (before < since)).alias("clean"))


def replay_histories(store: Store, changed: DataFrame) -> None:
    """Bring ``features`` and ``team_state`` up to date after matches of some (div, season) have changed."""
    with ExitStack() as used:

        def keep(rows: DataFrame) -> DataFrame:
            return used.enter_context(written_for_now(rows))

        matches = store.read("matches")
        # A few rows per competition, whose known size lets the large tables stay in place when they are joined.
        bounds = keep(season_bounds(matches))
        first = changed.groupBy("div").agg(F.min("season").alias("changed"))
        starts = keep(bounds.join(first, "div").where("clean AND season <= changed").groupBy("div").agg(
            F.max(F.struct(F.col("season").alias("start"), "before")).alias("s")
        ).select("div", "s.*"))

        again = matches.join(starts, "div").where("season >= start").drop("start", "before")
        stats = store.read("team_stats").join(starts, "div").where("season >= start")
        events = team_match_events(stats, carry=("div", "season"))
        if "team_state" in store:
            saved = store.read("team_state").withColumnRenamed("season", "before").join(starts.drop("start"), ["div", "before"]).drop("before")
            saved = keep(saved.withColumn("season", F.lit("")))
            ratings = saved.groupBy("div", "team").agg(F.max_by("rating", F.struct("kickoff_utc", "match_id")).alias("rating"))
            elo = keep(elo_ratings(again, ratings))
            after = elo.select("match_id", "home_after", "away_after").unionByName(
                # Saved rows tell one side's rating each.
                saved.groupBy("match_id").agg(*[
                    F.max(F.when(F.col("is_home") == home, F.col("rating"))).alias(name) for home, name in ((True, "home_after"), (False, "away_after"))
                ])
            )
            # Saved matches have no season here, so they take part in windows only.
            events = events.unionByName(saved.drop("rating"))
            windows = team_window_features(events).join(again.select("match_id"), "match_id", "left_semi")
        else:
            elo = keep(elo_ratings(again))
            after, windows = elo.select("match_id", "home_after", "away_after"), team_window_features(events)
        # Written by themselves, so that moving rows to their teams and back to their matches doesn't take disk at once.
        store.merge("features", feature_frame(again, keep(windows), elo), ["match_id"])
        ends = season_ends(events, bounds.join(starts.drop("before"), "div").where("season >= start"))
        # Only what is saved needs ratings, so they are looked up last.
        rated = ends.join(after, "match_id").withColumn("rating", F.when(F.col("is_home"), F.col("home_after")).otherwise(F.col("away_after")))
        store.merge("team_state", rated.drop("home_after", "away_after"), ["div", "season"])


def season_ends(events: DataFrame, bounds: DataFrame) -> DataFrame:
    """The events that matches after each season of ``bounds`` may look back on, once per such season."""
    by_team = Window.partitionBy("team").orderBy("kickoff_utc", "match_id")
    # The event is among the team's last five until the fifth one after it.
    lasting = events.withColumn("until", F.lead("season", max(WINDOWS)).over(by_team)).withColumnRenamed("season", "since")
    recent = F.unix_micros("kickoff_utc") >= F.unix_micros("last") - CONGESTION_DAYS * MICROS_PER_DAY
    ends = bounds.select("div", "season", "last")
    return lasting.join(ends, "div").where(
        (F.col("season") >= F.col("since")) & (F.col("until").isNull() | (F.col("until") > F.col("season")) | recent)
    ).drop("since", "until", "last")
