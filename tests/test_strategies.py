"""Strategy and monitoring reports against plain loops over the stored tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from overround.operators import monitoring as W
from overround.plans import jobs


def _profit(price: float, won: bool) -> float:
    return price - 1 if won else -1.0


def _rows(frame, *key):
    return {tuple(r[k] for k in key): r for r in frame.collect()}


def _same(found, want: dict) -> None:
    assert {k: found[k] if isinstance(v, (str, int, type(None))) else pytest.approx(found[k], abs=1e-9) for k, v in want.items()} == want


def test_bets_at_prices_above_the_sharp_book_s(spark, small):
    odds = defaultdict(dict)
    for r in jobs.build_odds_snapshots(spark, small).collect():
        odds[r.match_id][r.bookmaker_id] = r
    want = defaultdict(list)
    for m in jobs.build_matches(spark, small).where("over_25 IS NOT NULL").collect():
        for book in (1, 5):
            for side in ("over", "under"):
                if 2 in odds[m.match_id] and book in odds[m.match_id]:
                    price = odds[m.match_id][book][f"odds_{side}"]
                    edge = odds[m.match_id][2][f"implied_prob_{side}"] * price - 1
                    if round(edge, 6) >= 0.02 and 1.1 <= price <= 10:
                        want[book, side, m.season].append((edge, _profit(price, m.over_25 == (side == "over"))))
    found = _rows(jobs.sharp_price_bets(spark, small), "bookmaker_id", "side", "season")
    assert found.keys() == want.keys() and want
    for key, bets in want.items():
        total = round(sum(p for _, p in bets), 4)
        _same(found[key], {"n_bets": len(bets), "hit_rate": sum(p > 0 for _, p in bets) / len(bets), "avg_edge": float(np.mean([e for e, _ in bets])), "profit": total, "roi": total / len(bets)})


def test_thresholds_are_chosen_on_earlier_seasons(spark, small):
    latest = {}
    for r in sorted(spark.read.parquet(f"{small}/predictions.parquet").collect(), key=lambda r: (r.predicted_at_utc, r.prediction_id)):
        latest[r.model_name, r.model_version, r.match_id] = r
    bets = defaultdict(list)
    for (model, version, _), r in latest.items():
        if None not in (r.prob_over, r.odds_over, r.y_true) and 1.1 <= r.odds_over <= 10:
            bets[model, version].append((r.test_season, round(r.prob_over * r.odds_over - 1, 6), _profit(r.odds_over, r.y_true == 1)))
    found = _rows(jobs.tune_edge_threshold(spark, small), "model_name", "model_version", "test_season")
    seen = 0
    for model, rows in bets.items():

        def earned(threshold, wanted):
            chosen = [p for s, e, p in rows if wanted(s) and e >= threshold]
            return len(chosen), round(sum(chosen), 4)

        for season in sorted({s for s, *_ in rows})[1:]:
            best = max((earned(i / 100, lambda s: s < season)[1], i / 100) for i in range(11))[1]
            n, profit = zip(earned(best, lambda s: s < season), earned(best, lambda s: s == season), earned(0.02, lambda s: s == season))
            names = ["train", "test", "default"]
            _same(found[*model, season], {"edge_threshold": best} | {f"{k}_bets": x for k, x in zip(names, *[n])} | {f"{k}_profit": x for k, x in zip(names, profit)})
            seen += 1
    assert seen == len(found) > 0


def test_over_rates_are_compared_with_earlier_seasons(spark, small):
    played = jobs.build_matches(spark, small).where("total_goals IS NOT NULL").collect()
    by_div = defaultdict(list)
    for m in played:
        by_div[m["div"]].append((m.season, m.kickoff_utc.date(), m.over_25))
    found = _rows(jobs.base_rate_monitor(spark, small), "div", "season", "match_date")
    seen = 0
    for div, rows in by_div.items():
        first = min(s for s, *_ in rows)
        for season, day in {(s, d) for s, d, _ in rows if s > first}:
            recent = [o for _, d, o in rows if day - dt.timedelta(days=364) <= d <= day]
            before = [o for s, _, o in rows if s < season]
            rates = sum(recent) / len(recent), sum(before) / len(before)
            alert = round(abs(rates[0] - rates[1]), 6) > 0.05
            _same(found[div, season, day], {
                "recent_matches": len(recent), "recent_rate": rates[0], "training_rate": rates[1], "deviation": rates[0] - rates[1],
                "alert": alert, "decay_rate": 0.5 if alert else 0.0,
            })
            seen += 1
    assert seen == len(found) > 0


def test_differences_between_feed_and_pages(spark, small):
    # Made-up matches: one of each difference, an equal one, and one in a season that the pages lack.
    day = dt.datetime(2024, 1, 1, 15)
    matches = [
        ("m1", "D", "s", "a", "b", day, 1, 0), ("m2", "D", "s", "b", "a", day, 1, 0), ("m3", "D", "s", "a", "c", day, None, 0),
        ("m4", "D", "s", "c", "a", day, 1, 0), ("m5", "D", "s", "b", "c", day, 1, 0), ("m6", "D", "t", "b", "c", day, 1, 0),
        ("m0", "D", "s", "b", "a", day - dt.timedelta(days=9), 9, 9),
    ]
    pages = [("D", "s", "a", "b", 1, 0, day), ("D", "s", "b", "a", 1, None, day), ("D", "s", "a", "c", 1, 0, day), ("D", "s", "c", "a", 1, 0, None), ("D", "s", "c", "b", 1, 0, day)]
    found = W.reconcile_results(
        spark.createDataFrame(matches, "match_id string, div string, season string, home_team string, away_team string, kickoff_utc timestamp, goals_home int, goals_away int"),
        spark.createDataFrame([(*p, True) for p in pages], "div string, season string, home_team string, away_team string, page_goals_home int, page_goals_away int, page_kickoff_utc timestamp, on_pages boolean"),
    )
    assert {(r.match_id, r.home_team, r.status) for r in found.collect()} == {
        ("m2", "b", "goals_differ"), ("m3", "a", "no_result"), ("m4", "c", "kickoff_differs"), ("m5", "b", "missing_on_pages"), (None, "c", "missing_in_feed"),
    }
    real = jobs.reconcile_results(spark, small)
    assert real.count() == real.select("div", "season", "home_team", "away_team").distinct().count() > 0
    assert real.where("status = 'kickoff_differs' AND feed_kickoff_utc <=> page_kickoff_utc").isEmpty()
