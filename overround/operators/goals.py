"""Expected goals from teams' attack and defence, estimated from past scores.

A home side is expected to score exp(level + home_edge + attack - the visitors'
defence), a visiting side exp(level + attack - the home side's defence).  The
estimates depend only on how many matches each pair of teams has played and how
many goals fell in them, so Spark adds these up first; a fit then sees one row per
pair of teams, however many matches there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRENGTHS = "div string, test_season string, team string, attack double, defence double, level double, home_edge double"


def fit_strengths(games: np.ndarray, home_goals: np.ndarray, away_goals: np.ndarray, steps: int = 200) -> np.ndarray:
    """Level, home edge, attacks and defences, in one vector, that explain the goals best.

    The matrices hold sums per home team (row) and visiting team (column).  Found
    by Newton's method: the Poisson log-likelihood, less half the sum of squared
    attacks and defences, has a single maximum if both sides have scored.
    """
    n = len(games)
    # Rows are now the scoring team and columns the conceding one, at home and away.
    played = np.stack([games, games.T])
    scored = np.stack([home_goals, away_goals.T])
    penalty = np.r_[0.0, 0.0, np.ones(2 * n)]
    x = np.zeros(2 * n + 2)
    x[0] = np.log(away_goals.sum() / games.sum())
    x[1] = np.log(home_goals.sum() / away_goals.sum())

    def expected(x: np.ndarray) -> tuple[np.ndarray, float]:
        log_rate = x[0] + np.array([x[1], 0.0])[:, None, None] + x[2 : n + 2, None] - x[None, n + 2 :]
        goals = played * np.exp(np.minimum(log_rate, 300.0))
        return goals, float((scored * log_rate - goals).sum() - (penalty * x * x).sum() / 2)

    goals, value = expected(x)
    for _ in range(steps):
        gap, both = scored - goals, goals.sum(axis=0)
        slope = np.r_[gap.sum(), gap[0].sum(), gap.sum(axis=(0, 2)), -gap.sum(axis=(0, 1))] - penalty * x
        bend = np.diag(np.r_[both.sum(), goals[0].sum(), both.sum(axis=1), both.sum(axis=0)] + penalty)
        bend[0, 1:] = np.r_[goals[0].sum(), both.sum(axis=1), -both.sum(axis=0)]
        bend[1, 2:] = np.r_[goals[0].sum(axis=1), -goals[0].sum(axis=0)]
        bend[2 : n + 2, n + 2 :] = -both
        bend = np.triu(bend) + np.triu(bend, 1).T
        move = np.linalg.solve(bend, slope)
        # Far from the maximum a whole step may overshoot.
        share = 1.0
        while share > 1e-9 and (found := expected(x + share * move))[1] < value - 1e-9 * abs(value):
            share /= 2
        x, (goals, value) = x + share * move, found
        if np.abs(move).max() < 1e-10:
            break
    return x


def _fit(key: tuple[str, str], pairs: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pairs["home_team"]) | set(pairs["away_team"]))
    place = {t: i for i, t in enumerate(teams)}
    sums = np.zeros((3, len(teams), len(teams)))
    sums[:, pairs["home_team"].map(place), pairs["away_team"].map(place)] = pairs[["games", "home_goals", "away_goals"]].to_numpy().T
    if not (sums[1].any() and sums[2].any()):
        return pd.DataFrame(columns=["div", "test_season", "team", "attack", "defence", "level", "home_edge"])
    x = fit_strengths(*sums)
    n = len(teams)
    return pd.DataFrame({
        "div": key[0], "test_season": key[1], "team": teams,
        "attack": x[2 : n + 2], "defence": x[n + 2 :], "level": x[0], "home_edge": x[1],
    })


def with_score(matches: DataFrame) -> DataFrame:
    """Matches with ``scored``: both goal counts are known and not negative."""
    return matches.withColumn("scored", F.coalesce((F.col("goals_home") >= 0) & (F.col("goals_away") >= 0), F.lit(False)))


def team_strengths(matches: DataFrame) -> DataFrame:
    """Attack and defence of the teams of each competition before each season, from all earlier seasons.

    A season is left out if no home goal or no away goal fell before it.
    """
    pairs = with_score(matches).where("scored").groupBy("div", "season", "home_team", "away_team").agg(
        F.count("*").alias("games"), F.sum("goals_home").alias("home_goals"), F.sum("goals_away").alias("away_goals")
    )
    seasons = matches.select("div", F.col("season").alias("test_season")).distinct()
    before = pairs.join(seasons, "div").where("season < test_season").groupBy("div", "test_season", "home_team", "away_team").agg(
        *(F.sum(c).cast("double").alias(c) for c in ("games", "home_goals", "away_goals"))
    )
    return before.groupBy("div", "test_season").applyInPandas(_fit, STRENGTHS)


def price_by_goals(matches: DataFrame, strengths: DataFrame) -> DataFrame:
    """Expected goals of both sides and the probability of three or more goals, for every match of a fitted season.

    A team that hadn't played before counts as average: attack and defence are zero.
    """
    fits = strengths.groupBy("div", "test_season").agg(F.max("level").alias("level"), F.max("home_edge").alias("home_edge"))

    def side(s: str) -> DataFrame:
        return strengths.select(
            "div", "test_season", F.col("team").alias(f"{s}_team"), F.col("attack").alias(f"{s}_attack"), F.col("defence").alias(f"{s}_defence")
        )

    rated = (
        with_score(matches).withColumnRenamed("season", "test_season")
        .join(fits, ["div", "test_season"])
        .join(side("home"), ["div", "test_season", "home_team"], "left")
        .join(side("away"), ["div", "test_season", "away_team"], "left")
        .fillna(0.0, ["home_attack", "home_defence", "away_attack", "away_defence"])
    )
    t = F.col("exp_goals_home") + F.col("exp_goals_away")
    return rated.withColumns({
        "exp_goals_home": F.exp(F.expr("level + home_edge + home_attack - away_defence")),
        "exp_goals_away": F.exp(F.expr("level + away_attack - home_defence")),
    }).select(
        "match_id", "div", "test_season", "exp_goals_home", "exp_goals_away",
        (1 - F.exp(-t) * (1 + t + t * t / 2)).alias("prob_over"),
        F.when(F.col("scored"), F.col("over_25").cast("int")).alias("y_true"),
    )
