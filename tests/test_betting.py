"""Odds arithmetic, bet selection, staking and ledgers on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from overround.functions.odds import closing_line_value, fair_prob_two_way, implied_prob, margin_two_way
from overround.functions.parse import text_to_price
from overround.operators import backtest as B

PRED_SCHEMA = (
    "prediction_id bigint, model_name string, model_version string, match_id string, kickoff_utc timestamp, "
    "predicted_at_utc timestamp, test_season string, prob_over double, odds_over double, closing_odds_over double, y_true int"
)


def _preds(spark, rows):
    base = dt.datetime(2023, 8, 5, 15, 0)
    out = []
    for i, (p, y, o, close) in enumerate(rows):
        k = base + dt.timedelta(days=7 * i)
        out.append((i + 1, "m", "v1", f"M{i:03d}", k, k - dt.timedelta(hours=2), "2023/24", p, o, close, y))
    return spark.createDataFrame(out, PRED_SCHEMA)


def test_margin_and_fair_probabilities(spark):
    r = spark.range(1).select(
        margin_two_way(F.lit(1.85), F.lit(1.95)).alias("m"),
        fair_prob_two_way(F.lit(1.85), F.lit(1.95)).alias("po"),
        fair_prob_two_way(F.lit(1.95), F.lit(1.85)).alias("pu"),
        implied_prob(F.lit(1.0)).alias("bad"),
    ).first()
    assert r.m == pytest.approx(1 / 1.85 + 1 / 1.95 - 1)
    assert r.po + r.pu == pytest.approx(1.0)
    assert r.po == pytest.approx((1 / 1.85) / (1 / 1.85 + 1 / 1.95))
    assert r.bad is None


def test_invalid_prices_are_null(spark):
    # made-up feed price texts, including deliberately broken ones
    df = spark.createDataFrame([("1.85",), (None,), ("1.00",), ("0",), ("",), ("abc",), (" 2.10 ",)], "t string")
    got = [r[0] for r in df.select(text_to_price("t")).collect()]
    assert got == [1.85, None, None, None, None, None, 2.10]


def test_value_bets_need_an_edge_within_the_price_bounds(spark):
    # Edges: 0.125, -0.1, 0.5 at a price of 15, 0.019 and 0.24; then no price and no probability.
    preds = _preds(spark, [
        (0.45, 0, 2.5, None), (0.36, 1, 2.5, None), (0.1, 0, 15.0, None), (0.1019, 1, 10.0, None), (0.31, 1, 4.0, None),
        (0.9, 1, None, None), (None, 1, 1.9, None),
    ])
    edges = {r.prediction_id: r.edge for r in B.select_value_bets(preds).collect()}
    assert edges == {1: pytest.approx(0.125), 5: pytest.approx(0.24)}


def test_edge_bounds_are_inclusive(spark):
    # edge exactly 0.02 and odds exactly at both bounds are selected
    preds = _preds(spark, [(0.51, 1, 2.0, None), (1.0, 1, 1.1, None), (0.2, 1, 10.0, None)])
    assert sorted(r.prediction_id for r in B.select_value_bets(preds).collect()) == [1, 2, 3]


def test_kelly_fraction_and_cap(spark):
    df = spark.createDataFrame([(0.5, 3.0), (0.3, 2.0), (1.5, 2.0), (0.5, 1.0)], "prob_over double, odds_over double")
    full = df.select(B.kelly_fraction(fraction=1.0, cap=1.0).alias("f")).collect()
    assert full[0].f == pytest.approx(0.25)
    assert full[1].f == 0.0  # negative edge
    assert full[2].f == 0.0  # probability outside [0, 1]
    assert full[3].f == 0.0  # price not above 1
    capped = df.select(B.kelly_fraction().alias("f")).first().f
    assert capped * 1000 == pytest.approx(50.0)


def test_flat_ledger_of_a_losing_start(spark):
    # A twentieth of the bankroll each time: 1000 - 50 = 950, - 47.5 = 902.5, + 45.125 * 3 = 1037.875.
    preds = _preds(spark, [(0.5, 0, 2.4, 3.0), (0.7, 0, 1.6, None), (0.4, 1, 4.0, 3.2)])
    rows = B.ledger(B.select_value_bets(preds), B.flat_fraction(0.05)).orderBy("bet_no").collect()
    assert [r.stake for r in rows] == pytest.approx([50, 47.5, 45.125])
    assert [r.pnl for r in rows] == pytest.approx([-50, -47.5, 135.375])
    assert [r.bankroll_after for r in rows] == pytest.approx([950, 902.5, 1037.875])
    assert [r.drawdown for r in rows] == pytest.approx([0.05, 0.0975, 0])
    assert [r.clv for r in rows] == [pytest.approx(-0.2), None, pytest.approx(0.25)]


def test_ledger_matches_a_sequential_replay(spark):
    import random

    rng = random.Random(5)
    rows = [(rng.uniform(0.35, 0.75), rng.randint(0, 1), rng.uniform(1.6, 3.2), rng.uniform(1.5, 3.3)) for _ in range(300)]
    preds = _preds(spark, rows)
    bets = B.select_value_bets(preds)
    got = B.ledger(bets, B.kelly_fraction()).orderBy("bet_no").collect()
    chosen = bets.orderBy("kickoff_utc").collect()
    bankroll, peak = 1000.0, 1000.0
    for led, bet in zip(got, chosen):
        f = min(0.05, 0.25 * max(0.0, (bet.prob_over * bet.odds_over - 1) / (bet.odds_over - 1)))
        stake = f * bankroll if bankroll > 0 else 0.0
        pnl = stake * (bet.odds_over - 1) if bet.y_true == 1 else -stake
        bankroll += pnl
        peak = max(peak, bankroll)
        assert led.stake == pytest.approx(round(stake, 4), abs=1e-4)
        assert led.bankroll_after == pytest.approx(round(bankroll, 4), abs=1e-4)
        assert led.drawdown == pytest.approx(round((peak - bankroll) / peak, 4), abs=1e-4)
    assert len(got) == len(chosen) > 50


def test_repeated_prediction_keeps_the_latest(spark):
    k = dt.datetime(2023, 9, 1, 15)
    rows = [
        (1, "m", "v1", "A", k, k - dt.timedelta(days=2), "2023/24", 0.30, 2.0, None, 1),
        (2, "m", "v1", "A", k, k - dt.timedelta(days=1), "2023/24", 0.70, 2.0, None, 1),
    ]
    preds = spark.createDataFrame(rows, PRED_SCHEMA)
    assert [r.prediction_id for r in B.select_value_bets(preds).collect()] == [2]


def test_closing_line_value_nulls(spark):
    df = spark.createDataFrame([(2.0, 1.8), (2.0, 0.0), (None, 2.0), (2.0, None)], "a double, b double")
    got = [r[0] for r in df.select(closing_line_value(F.col("a"), F.col("b"))).collect()]
    assert got[0] == pytest.approx(2.0 / 1.8 - 1)
    assert got[1:] == [None, None, None]
