"""The goal model: its estimates are the maximum they should be, and look at earlier seasons only."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from overround.operators import goals as G
from overround.plans import jobs

SCHEMA = "match_id string, div string, season string, home_team string, away_team string, goals_home int, goals_away int, over_25 boolean"


def _match(i: int, div: str, season: str, home: str, away: str, gh: int | None, ga: int | None) -> tuple:
    return f"{div}{season}{i}", div, season, home, away, gh, ga, None if gh is None or ga is None else gh + ga > 2


def _matches() -> list[tuple]:
    # Made-up scores; team E has no match before the last season, and D never scores.
    rng = random.Random(5)
    rows = []
    for div in ("X", "Y"):
        for season in ("2020/21", "2021/22", "2022/23"):
            teams = "ABCDE" if season == "2022/23" else "ABCD"
            for i, (h, a) in enumerate((h, a) for h in teams for a in teams if h != a):
                rows.append(_match(i, div, season, h, a, 0 if h == "D" else rng.randrange(5), 0 if a == "D" else rng.randrange(4)))
        rows += [_match(90, div, "2021/22", "A", "B", None, 2), _match(91, div, "2021/22", "A", "B", -1, 2)]
    return rows


def _predict(spark, rows: list[tuple]) -> dict:
    matches = spark.createDataFrame(rows, SCHEMA)
    return {r.match_id: r for r in G.price_by_goals(matches, G.team_strengths(matches)).collect()}


def test_estimates_are_where_the_penalised_likelihood_is_flat(spark):
    rows = _matches()
    fitted = G.team_strengths(spark.createDataFrame(rows, SCHEMA)).where("div = 'X' AND test_season = '2022/23'").collect()
    team = {r.team: r for r in fitted}
    assert set(team) == set("ABCD")
    slope = {k: 0.0 for k in ("level", "edge", *(f"{s}{t}" for s in "ad" for t in team))}
    for t, r in team.items():
        slope[f"a{t}"] -= r.attack
        slope[f"d{t}"] -= r.defence
    for _, div, season, h, a, gh, ga, _ in rows:
        if div == "X" and season < "2022/23" and gh is not None and gh >= 0:
            for by, to, goals, edge in ((h, a, gh, fitted[0].home_edge), (a, h, ga, 0.0)):
                gap = goals - math.exp(fitted[0].level + edge + team[by].attack - team[to].defence)
                slope["level"] += gap
                slope["edge"] += gap if edge else 0.0
                slope[f"a{by}"] += gap
                slope[f"d{to}"] -= gap
    assert max(map(abs, slope.values())) < 1e-7


def test_every_match_after_the_first_season_is_priced(spark):
    rows = _matches()
    got = _predict(spark, rows)
    assert set(got) == {r[0] for r in rows if r[2] > "2020/21"}
    assert got["X2021/2290"].y_true is None and got["X2021/2291"].y_true is None
    one = got["X2022/233"]
    t = one.exp_goals_home + one.exp_goals_away
    assert abs(one.prob_over - (1 - sum(math.exp(-t) * t**k / math.factorial(k) for k in range(3)))) < 1e-12
    assert one.y_true == int(next(r for r in rows if r[0] == one.match_id)[7])


def test_later_results_and_other_competitions_change_no_prediction(spark):
    rows = _matches()
    other = [_match(i, r[1], r[2], r[3], r[4], 9, 9) if r[1] == "Y" or r[2] == "2022/23" else r for i, r in enumerate(rows)]
    a, b = (sorted((r.test_season, r.prob_over) for r in _predict(spark, x).values() if r.div == "X") for x in (rows, other))
    assert len(a) == len(b) and all(x[0] == y[0] and abs(x[1] - y[1]) < 1e-12 for x, y in zip(a, b))


def test_without_home_or_away_goals_before_it_a_season_is_left_out(spark):
    rows = [_match(0, "X", "2020/21", "A", "B", 3, 0), _match(1, "X", "2021/22", "A", "B", 0, 1), _match(2, "X", "2022/23", "B", "A", None, None)]
    assert set(_predict(spark, rows)) == {"X2022/232"}


def test_the_job_prices_stored_matches_once(spark, small):
    got = jobs.walk_forward_goal_model(spark, small)
    assert got.count() == got.select("match_id").distinct().count() > 0
    assert got.where(~F.col("prob_over").between(0, 1)).isEmpty()
