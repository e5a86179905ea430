"""Team-history features against a manual look-back over a small built season."""

from __future__ import annotations

import datetime as dt

import pytest

from overround.operators import elo as EL
from overround.operators import features as FE

MATCH_SCHEMA = "match_id string, div string, season string, kickoff_utc timestamp, home_team string, away_team string, goals_home int, goals_away int, over_25 boolean"
STATS_SCHEMA = "match_id string, team string, is_home boolean, shots int, shots_on_target int, xg_for double, xg_against double"


def _season(spark):
    """A made-up fixture list with the cases that windows get wrong.

    Six clubs of uneven schedules: two matches of one club on a single day, a
    winter break of seven weeks, a match without a result, one without shot
    counts, and one without any xG.
    """
    day = dt.datetime(2022, 9, 3, 12, 30)
    fixtures = """
        0 ash elm 4-1 | 0 oak fir 0-0 | 0 ash yew 1-1 | 3 elm oak 2-3 | 6 fir ash 0-2 | 10 yew bay 5-0
        11 oak ash ?-? | 17 bay elm 1-0 | 18 fir yew 2-2 | 67 ash bay 3-3 | 68 elm fir 0-1 | 68 yew oak 1-4
        70 bay oak 2-1 | 74 ash fir 1-0 | 81 oak elm 0-2 | 82 yew ash 6-1 | 95 fir bay 1-1 | 96 elm yew 0-3
    """.replace("\n", "|").split("|")
    matches, stats = [], []
    for i, (after, home, away, score) in enumerate(f.split() for f in fixtures if f.strip()):
        goals = [None if g == "?" else int(g) for g in score.split("-")]
        kickoff = day + dt.timedelta(days=int(after), hours=i % 2 * 5)
        over = None if None in goals else sum(goals) >= 3
        matches.append((f"M{i:02d}", "D1", "2022/23", kickoff, home, away, *goals, over))
        for side, (team, letters) in enumerate(((home, away), (away, home))):
            shots = None if i == 4 else len(team) * 3 + ord(letters[0]) % 7
            xg = None if i == 8 else round(ord(team[1]) % 9 / 4, 2)
            stats.append((f"M{i:02d}", team, side == 0, shots, shots and shots // 3, xg, None))
    return spark.createDataFrame(matches, MATCH_SCHEMA), spark.createDataFrame(stats, STATS_SCHEMA)


def _manual(matches, stats):
    """Per (match, side) the previous-w statistics of that team, by brute force."""
    events = []
    for m in matches:
        for is_home, team, gf, ga in ((True, m.home_team, m.goals_home, m.goals_away), (False, m.away_team, m.goals_away, m.goals_home)):
            st = next(s for s in stats if s.match_id == m.match_id and s.is_home == is_home)
            played = gf is not None and ga is not None
            events.append(dict(
                match_id=m.match_id, team=team, k=m.kickoff_utc, is_home=is_home,
                goals_for=gf, goals_against=ga, shots=st.shots, shots_on_target=st.shots_on_target, xg_for=st.xg_for,
                won=(int(gf > ga) if played else None), clean_sheet=(int(ga == 0) if played else 0),
                over_25=(None if m.over_25 is None else int(m.over_25)),
            ))
    out = {}
    for e in events:
        hist = sorted((x for x in events if x["team"] == e["team"] and (x["k"], x["match_id"]) < (e["k"], e["match_id"])),
                      key=lambda x: (x["k"], x["match_id"]))
        side = "home" if e["is_home"] else "away"
        for w in (3, 5):
            prev = hist[-w:]
            for src in ("goals_for", "goals_against", "shots", "shots_on_target", "xg_for"):
                vals = [x[src] for x in prev if x[src] is not None]
                out[(e["match_id"], f"{side}_{src}_avg{w}")] = sum(vals) / len(vals) if vals else None
            for src, stem in (("won", "wins"), ("clean_sheet", "clean_sheets"), ("over_25", "over25")):
                vals = [x[src] for x in prev if x[src] is not None]
                out[(e["match_id"], f"{side}_{stem}_last{w}")] = float(sum(vals)) if vals else None
        prev_k = hist[-1]["k"] if hist else None
        out[(e["match_id"], f"{side}_rest_days")] = None if prev_k is None else int((e["k"] - prev_k).total_seconds() // 86400)
        out[(e["match_id"], f"{side}_matches_14d")] = sum(1 for x in hist if e["k"] - dt.timedelta(days=14) <= x["k"] < e["k"])
    return out


def test_rolling_rest_and_congestion_match_manual_lookback(spark):
    matches, stats = _season(spark)
    windows = FE.team_window_features(FE.team_match_events(stats.join(matches, "match_id")))
    wide = FE.team_features_wide(windows).collect()
    expected = _manual(matches.collect(), stats.collect())
    assert len(wide) == 18
    checked = 0
    for row in wide:
        for col in FE.FORM_FEATURES + ["home_rest_days", "away_rest_days", "home_matches_14d", "away_matches_14d"]:
            want = expected[(row.match_id, col)]
            got = row[col]
            if want is None:
                assert got is None, (row.match_id, col, got)
            else:
                assert got == pytest.approx(want), (row.match_id, col, got, want)
            checked += 1
        if row.home_rest_days is not None and row.away_rest_days is not None:
            assert row.rest_diff == row.home_rest_days - row.away_rest_days
    assert checked == 18 * (len(FE.FORM_FEATURES) + 4)


def test_first_match_of_a_team_has_null_form(spark):
    matches, stats = _season(spark)
    first = FE.team_features_wide(FE.team_window_features(FE.team_match_events(stats.join(matches, "match_id")))).where("match_id = 'M00'").first()
    assert first.home_goals_for_avg3 is None and first.home_wins_last5 is None and first.home_rest_days is None
    assert first.home_matches_14d == 0


def test_elo_replay_by_hand(spark):
    k = dt.datetime(2023, 8, 5, 15)
    rows = [
        ("A1", "D1", "2023/24", k, "X", "Y", 2, 0, False),
        ("A2", "D1", "2023/24", k + dt.timedelta(days=7), "Y", "X", 1, 1, False),
        ("A3", "D1", "2023/24", k + dt.timedelta(days=14), "X", "Z", None, None, None),
        ("A4", "D1", "2023/24", k + dt.timedelta(days=21), "Z", "X", 0, 1, False),
    ]
    got = {r.match_id: r for r in EL.elo_ratings(spark.createDataFrame(rows, MATCH_SCHEMA)).collect()}
    rx, ry = 1500.0, 1500.0
    d = 20 * (1 - 0.5)
    rx, ry = rx + d, ry - d
    assert (got["A2"].home_elo, got["A2"].away_elo) == (round(ry, 2), round(rx, 2))
    e = 1 / (1 + 10 ** ((rx - ry) / 400))
    d = 20 * (0.5 - e)
    ry, rx = ry + d, rx - d
    assert got["A3"].home_elo == round(rx, 2) and got["A3"].away_elo == 1500.0
    assert got["A4"].away_elo == round(rx, 2) and got["A4"].home_elo == 1500.0
    assert got["A4"].elo_diff == round(1500.0 - rx, 2)


def test_feature_table_has_no_outcome_columns_and_keeps_every_match(spark, small):
    from overround.plans import jobs

    ft = jobs.build_feature_table(spark, small)
    assert not set(ft.columns) & set(FE.OUTCOME_COLUMNS)
    assert ft.count() == jobs.build_matches(spark, small).count()
    with pytest.raises(ValueError):
        FE.audit_no_outcomes(ft.withColumn("over_25", ft.home_elo > 0))


def test_features_do_not_see_later_results(spark, small):
    from overround.plans import jobs

    audit = jobs.feature_leakage_audit(spark, small).collect()
    assert audit and all(r.passed for r in audit), [r for r in audit if not r.passed]
    assert {r.check for r in audit} == {"no_outcome_columns", "unchanged_before_cutoff"}
