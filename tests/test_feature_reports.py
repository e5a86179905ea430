"""Feature reports on small tables whose results are worked out by hand, and laws of tree models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from overround.operators import modeling as MO
from overround.operators.features import ALL_FEATURES
from overround.operators.matches import approx_team_reach
from overround.operators.reports import approx_odds_percentiles, team_season_matrix


@pytest.fixture(scope="module")
def frame(spark):
    rows = [
        ("a", "2020/21", True, 1.0, 2), ("b", "2020/21", False, 2.0, 3), ("c", "2020/21", True, 3.0, None),
        ("d", "2021/22", True, 4.0, 4), ("e", "2021/22", False, None, 1), ("f", "2021/22", None, 9.0, 5),
    ]
    return spark.createDataFrame(rows, "match_id string, season string, over_25 boolean, home_elo double, home_matches_14d int")


def test_approximate_reports_on_small_groups(spark):
    feed = spark.createDataFrame(
        [("E0", "f", 2, "Ash", "Elm "), ("E0", "f", 2, "Ash", "Elm"), ("E0", "f", 3, " Elm", None), ("E1", "g", 2, None, None)],
        "div string, feed_file string, line_no int, home_team string, away_team string",
    )
    assert {tuple(r) for r in approx_team_reach(feed).collect()} == {("E0", 3, 2, 2), ("E1", 1, 0, 1)}
    odds = spark.range(1, 101).select(F.lit("PIN").alias("bookmaker"), F.lit("2020/21").alias("season"), (F.col("id") / 10).alias("odds_over"))
    # With fewer rows than the accuracy the ranks are exact.
    assert tuple(approx_odds_percentiles(odds).first())[2:] == (100, 1.0, 2.5, 5.0, 7.5, 9.0)


def _tree_rows(spark):
    # Made-up matches: high values of x go over.
    rows = [(f"{s}-{i}", f"202{s}/2{s + 1}", None, i % 8 / 8, float(i % 3), i % 8 > 4) for s in range(3) for i in range(48)]
    return spark.createDataFrame(
        rows, "match_id string, season string, kickoff_utc timestamp, home_elo double, away_elo double, over_25 boolean"
    )


def test_tree_forecasts_importances_and_choice(spark, monkeypatch):
    monkeypatch.setattr(MO, "GBT_TREES", 3)
    data, features = _tree_rows(spark), ["home_elo", "away_elo"]
    both, shares = MO.boosted_trees(data, {"full": {"features": features}, "weak": {"features": ["away_elo"], "min_leaf": 40}})
    full, weak = (both.where(F.col("variant") == v).drop("variant") for v in ("full", "weak"))
    assert full.count() == weak.count() == 96 and full.where("y_prob < 0 OR y_prob > 1").isEmpty()
    importances = shares.where("variant = 'full'")
    assert all(r.s == pytest.approx(1) for r in importances.groupBy("fold").agg(F.sum("importance").alias("s")).collect())
    ranked = MO.feature_importance(importances, features).orderBy("rank").collect()
    assert [r.feature for r in ranked] == features
    chosen = {(r.variant, r.chosen) for r in MO.choose_variant(both, ["weak", "full"]).select("variant", "chosen").distinct().collect()}
    assert chosen == {("full", True), ("weak", False)}
    ablation = MO.xg_ablation(full, weak).collect()
    assert [r.n for r in ablation] == [48, 48] and all(r.delta_auc > 0 for r in ablation)


def test_recalibration_never_swaps_two_matches(spark, monkeypatch):
    monkeypatch.setattr(MO, "GBT_TREES", 3)
    day = F.to_timestamp(F.concat(F.substring("season", 1, 4), F.lit("-09-01"))) + F.make_dt_interval(F.split("match_id", "-")[1].cast("int"))
    known = _tree_rows(spark).withColumn("kickoff_utc", day)
    frame = known.withColumns({f: F.lit(None).cast("double") for f in ALL_FEATURES if f not in known.columns})
    rows = MO.isotonic_recalibration(frame).collect()
    assert len(rows) == 96 and all(0.01 <= r.y_prob_calibrated <= 0.99 for r in rows)
    for season in {r.test_season for r in rows}:
        mapped = [r.y_prob_calibrated for r in sorted(rows, key=lambda r: (r.y_prob_raw, r.y_prob_calibrated)) if r.test_season == season]
        assert mapped == sorted(mapped) and len(set(mapped)) > 1


def test_season_matrix_has_a_column_for_every_season(spark):
    rows = [("Ash", "2019/20", 30, 0.5), ("Ash", "2024/25", 20, 0.25), ("Elm", "2024/25", 49, 1.0)]
    wide = team_season_matrix(spark.createDataFrame(rows, "team string, season string, matches long, over_rate double"), seasons=["2019/20", "2024/25"])
    assert wide.columns == ["team", "s2019_20", "s2020_21", "s2021_22", "s2022_23", "s2023_24", "s2024_25"]
    assert [tuple(r) for r in wide.collect()] == [("Ash", 0.5, None, None, None, None, 0.25)]
