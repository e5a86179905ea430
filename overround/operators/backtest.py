"""Bet selection and bankroll accounting over stored predictions.

A strategy is one (model_name, model_version).  Its bets are ordered by
kickoff, match and prediction id, and each stake is a fraction f of the
current bankroll, so the bankroll after bet k is

    1000 * prod_{j <= k} (1 + f_j * r_j),   r_j = odds - 1 on a win, -1 on a loss.

The ledger is therefore a running product, computed as a segmented scan
that splits a large strategy across tasks instead of one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overround.functions.odds import closing_line_value as clv_expr
from overround.functions.rounding import half_even
from overround.operators.ordering import segmented_scan

STRATEGY = ["model_name", "model_version"]
BET_ORDER = ["kickoff_utc", "match_id", "prediction_id"]
INITIAL_BANKROLL = 1000.0

PREDICTION_COLUMNS = [
    "prediction_id", "model_name", "model_version", "match_id", "kickoff_utc", "test_season",
    "prob_over", "odds_over", "closing_odds_over", "y_true",
]
LEDGER_COLUMNS = ["model_name", "model_version", "bet_no", "prediction_id", "stake", "pnl", "bankroll_after", "drawdown", "clv"]


def latest_predictions(preds: DataFrame) -> DataFrame:
    """The latest prediction per (model, version, match) by predicted_at_utc, then larger prediction_id."""
    others = [c for c in PREDICTION_COLUMNS if c not in ("model_name", "model_version", "match_id")]
    packed = F.struct("predicted_at_utc", *others)
    return (
        preds.groupBy(*STRATEGY, "match_id")
        .agg(F.max(packed).alias("r"))
        .select(*STRATEGY, "match_id", "r.predicted_at_utc", *[F.col(f"r.{c}").alias(c) for c in others])
    )


def select_value_bets(preds: DataFrame, edge_threshold: float = 0.02, min_odds: float = 1.1, max_odds: float = 10.0) -> DataFrame:
    """Latest predictions whose edge p * o - 1 clears the threshold within price bounds (inclusive)."""
    return select_from_latest(latest_predictions(preds), edge_threshold, min_odds, max_odds)


def select_from_latest(latest: DataFrame, edge_threshold: float = 0.02, min_odds: float = 1.1, max_odds: float = 10.0) -> DataFrame:
    """Value bets among already-deduplicated latest predictions."""
    edge = F.col("prob_over") * F.col("odds_over") - 1
    return (
        latest
        .withColumn("edge", edge)
        .where((F.col("edge") >= edge_threshold) & F.col("odds_over").between(min_odds, max_odds))
        .select(*PREDICTION_COLUMNS[:6], "prob_over", "odds_over", "closing_odds_over", "y_true", "edge")
    )


def flat_fraction(fraction: float = 0.01) -> Column:
    _check_fraction(fraction)
    return F.lit(float(fraction))


def kelly_fraction(fraction: float = 0.25, cap: float = 0.05) -> Column:
    """Fractional Kelly share of the bankroll, capped; 0 for invalid prices or probabilities."""
    _check_fraction(cap)
    p, o = F.col("prob_over"), F.col("odds_over")
    full = F.greatest(F.lit(0.0), (p * o - 1) / (o - 1))
    valid = (o > 1) & (p >= 0) & (p <= 1)
    return F.when(valid, F.least(F.lit(float(cap)), F.lit(float(fraction)) * full)).otherwise(F.lit(0.0))


def _check_fraction(f: float) -> None:
    # A stake above the whole bankroll would make it negative; the product form needs f in [0, 1].
    if not 0.0 <= f <= 1.0:
        raise ValueError(f"stake fraction must lie in [0, 1], got {f}")


def ledger(bets: DataFrame, stake_fraction: Column, initial: float = INITIAL_BANKROLL) -> DataFrame:
    """Chronological ledger per strategy for bets with a known outcome."""
    settled = bets.where(F.col("y_true").isNotNull()).withColumns(
        {
            "__f": stake_fraction,
            "__r": F.when(F.col("y_true") == 1, F.col("odds_over") - 1).otherwise(F.lit(-1.0)),
        }
    ).withColumn("__factor", F.greatest(F.lit(0.0), 1 + F.col("__f") * F.col("__r")))
    # Segments: kickoff days, monotone in the bet order.
    scanned = segmented_scan(settled, STRATEGY, BET_ORDER, "__factor", segment=F.to_date("kickoff_utc"))
    before = F.lit(initial) * F.col("prod_before")
    stake = F.when(before > 0, F.col("__f") * before).otherwise(F.lit(0.0))
    pnl = stake * F.col("__r")
    after = before + pnl
    peak = F.greatest(F.lit(initial), F.lit(initial) * F.col("prod_peak"))
    return scanned.select(
        *STRATEGY,
        F.col("seq").cast("int").alias("bet_no"),
        "prediction_id",
        half_even(stake, 4).alias("stake"),
        half_even(pnl, 4).alias("pnl"),
        half_even(after, 4).alias("bankroll_after"),
        half_even((peak - after) / peak, 4).alias("drawdown"),
        half_even(F.when(F.col("closing_odds_over") > 1, clv_expr(F.col("odds_over"), F.col("closing_odds_over"))), 4).alias("clv"),
        # carried for the summaries
        "match_id", "test_season", "y_true", "prob_over", "edge", "odds_over", "closing_odds_over",
    )


def backtest_summary(ledgers: dict[str, DataFrame], strategies: DataFrame, initial: float = INITIAL_BANKROLL) -> DataFrame:
    """Per strategy and staking rule; strategies without bets get one empty row."""
    parts = []
    for staking, led in ledgers.items():
        agg = led.groupBy(*STRATEGY).agg(
            F.count(F.lit(1)).alias("n_bets"),
            F.avg((F.col("y_true") == 1).cast("double")).alias("hit_rate"),
            F.sum("stake").alias("total_staked"),
            F.sum("pnl").alias("total_pnl"),
            F.max_by("bankroll_after", "bet_no").alias("final_bankroll"),
            F.max("drawdown").alias("max_drawdown"),
            F.avg("edge").alias("avg_edge"),
            F.avg("odds_over").alias("avg_odds"),
            F.avg("clv").alias("clv_mean"),
            F.avg(F.when(F.col("clv").isNotNull(), (F.col("clv") > 0).cast("double"))).alias("clv_positive_rate"),
        )
        parts.append(strategies.join(agg, STRATEGY, "left").withColumn("staking", F.lit(staking)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    staked = F.coalesce(F.col("total_staked"), F.lit(0.0))
    final = F.coalesce(F.col("final_bankroll"), F.lit(initial))
    return out.select(
        *STRATEGY, "staking",
        F.coalesce(F.col("n_bets"), F.lit(0)).cast("bigint").alias("n_bets"),
        F.coalesce(F.col("hit_rate"), F.lit(0.0)).alias("hit_rate"),
        staked.alias("total_staked"),
        F.coalesce(F.col("total_pnl"), F.lit(0.0)).alias("total_pnl"),
        F.when(staked == 0, F.lit(0.0)).otherwise(F.col("total_pnl") / staked).alias("roi"),
        final.alias("final_bankroll"),
        (final / initial - 1).alias("bankroll_return"),
        F.coalesce(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
        "avg_edge", "avg_odds", "clv_mean", "clv_positive_rate",
    )


def backtest_season_summary(flat_ledger: DataFrame) -> DataFrame:
    agg = flat_ledger.rollup(*STRATEGY, "test_season").agg(
        F.count(F.lit(1)).alias("n_bets"),
        F.avg((F.col("y_true") == 1).cast("double")).alias("hit_rate"),
        F.sum("stake").alias("total_staked"),
        F.sum("pnl").alias("total_pnl"),
        F.grouping_id().alias("gid"),
    )
    return agg.where(F.col("gid") <= 1).select(
        *STRATEGY,
        F.when(F.col("gid") == 1, F.lit("ALL")).otherwise(F.col("test_season")).alias("test_season"),
        "n_bets", "hit_rate", "total_staked", "total_pnl",
        F.when(F.col("total_staked") == 0, F.lit(0.0)).otherwise(F.col("total_pnl") / F.col("total_staked")).alias("roi"),
    )


def season_returns(ledgers: DataFrame) -> DataFrame:
    """Per model, staking rule and season: bets, return on turnover, largest drawdown and closing-line value."""
    return ledgers.groupBy("model_name", "staking", "test_season").agg(
        F.count(F.lit(1)).alias("n_bets"),
        (F.sum("pnl") / F.nullif(F.sum("stake"), F.lit(0.0))).alias("roi"),
        F.max("drawdown").alias("max_drawdown"),
        F.avg("clv").alias("clv_mean"),
    )


def closing_line_value(preds: DataFrame) -> DataFrame:
    clv = clv_expr(F.col("odds_over"), F.col("closing_odds_over"))
    return preds.select("prediction_id", clv.alias("clv"), (clv > 0).alias("beat_close"))


def future_leakage(preds: DataFrame) -> DataFrame:
    """Predictions made at or after kickoff (repeats kept), with their label."""
    return preds.where(~(F.col("predicted_at_utc") < F.col("kickoff_utc"))).select(
        "prediction_id", "match_id", "predicted_at_utc", "kickoff_utc", "y_true"
    )
