"""Elo ratings per competition.

An Elo update couples the two teams of a match, so ratings cannot be written
as a window over one team.  Matches are grouped by competition (teams do not
cross competitions) and replayed in kickoff order inside the group with
``applyInPandas``.  A replay may go on from ratings saved earlier, and then needs
only the matches since; a competition's match list is bounded by its fixture
calendar (about 380 per season), not by the size of the whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K_FACTOR = 20.0
INITIAL_RATING = 1500.0

ELO_SCHEMA = "match_id string, home_elo double, away_elo double, elo_diff double, home_after double, away_after double"


def replay_elo(pdf: pd.DataFrame, k: float = K_FACTOR, initial: float = INITIAL_RATING, saved: dict[str, float] | None = None) -> pd.DataFrame:
    """Ratings before and after each match, for matches sorted by (kickoff_utc, match_id).

    Ratings before a match are rounded, as features are; those after it are exact,
    to go on from.  ``saved`` holds the teams' ratings before the first match.
    """
    ratings = dict(saved or {})
    n = len(pdf)
    before, after = np.empty((n, 2)), np.empty((n, 2))
    homes = pdf["home_team"].to_numpy()
    aways = pdf["away_team"].to_numpy()
    gh = pdf["goals_home"].to_numpy(dtype="float64", na_value=np.nan)
    ga = pdf["goals_away"].to_numpy(dtype="float64", na_value=np.nan)
    for i in range(n):
        rh = ratings.get(homes[i], initial)
        ra = ratings.get(aways[i], initial)
        before[i] = rh, ra
        if not (np.isnan(gh[i]) or np.isnan(ga[i])):
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            score = 1.0 if gh[i] > ga[i] else (0.5 if gh[i] == ga[i] else 0.0)
            delta = k * (score - expected)
            ratings[homes[i]] = rh = rh + delta
            ratings[aways[i]] = ra = ra - delta
        after[i] = rh, ra
    return pd.DataFrame(
        {
            "match_id": pdf["match_id"].to_numpy(),
            "home_elo": np.round(before[:, 0], 2),
            "away_elo": np.round(before[:, 1], 2),
            "elo_diff": np.round(before[:, 0] - before[:, 1], 2),
            "home_after": after[:, 0],
            "away_after": after[:, 1],
        }
    )


def elo_ratings(matches: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Ratings of every match; ``saved`` (div, team, rating) holds those to go on from."""
    cols = matches.select("div", "match_id", "kickoff_utc", "home_team", "away_team", "goals_home", "goals_away")
    order = ["kickoff_utc", "match_id"]
    if saved is None:
        return cols.groupBy("div").applyInPandas(lambda rows: replay_elo(rows.sort_values(order)), ELO_SCHEMA)

    def go_on(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return replay_elo(rows.sort_values(order), saved=dict(zip(known["team"], known["rating"])))

    known = saved.select(*[F.col(c).alias(c) for c in ("div", "team", "rating")])
    return cols.groupBy("div").cogroup(known.groupBy("div")).applyInPandas(go_on, ELO_SCHEMA)
