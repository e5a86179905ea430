"""Named jobs: each takes a session and a data folder and returns the result frame.

The data folder holds the landed tables as ``{name}.parquet``.  The first job
on a folder loads its feed into stored tables, and features and model
predictions are stored when a job first needs them; all else runs when the
caller acts on the result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from overround.plans import forecasts as FC
from overround.session import checkpoint_root
from overround.sources.store import Store, written
from overround.sources.tables import Tables
from overround.operators import matches as M
from overround.operators import prices as P
from overround.operators import teams as TM
from overround.operators import xg as X
from overround.operators import reports as R
from overround.operators import backtest as B
from overround.operators import metrics as ME
from overround.operators import features as FE
from overround.operators import feature_analysis as FA
from overround.operators import modeling as MO
from overround.operators import monitoring as W
from overround.operators import strategies as S
from overround.operators.loading import load_feed, save_features


# ---- ingest -------------------------------------------------------------------


def build_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored matches table: one row per match, first valid landing wins."""
    return Tables(spark, data_dir).matches


def load_feed_by_day(
    spark: SparkSession, data_dir: str, season: str | None = None, dry_run: bool = False, store_dir: str | None = None
) -> DataFrame:
    """Load the feed into a store, and report per landing date what was read, rejected and inserted.

    ``store_dir`` names a store that lasts: only matches that it lacks are
    inserted.  By default a new, empty one is taken.  ``season`` loads only that
    season's files; a dry run writes nothing.
    """
    rows = Tables(spark, data_dir).feed_rows
    if season is not None:
        rows = rows.where(F.col("season") == season)
    report = load_feed(rows, _new_store(spark, store_dir), dry_run)
    # The next load may replace what the report reads.
    return report if dry_run else written(report)


def _new_store(spark: SparkSession, store_dir: str | None) -> Store:
    return Store(spark, store_dir or f"{checkpoint_root(spark)}/loads/{uuid.uuid4().hex}")


def refresh_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring a store up to date year by year, and report all its seasons after each year's run.

    A run reads only the feed rows that landed and the xG pages fetched in its UTC
    year.  ``store_dir`` names a store that lasts: of the years that it has taken in
    before, only the last is read again, as more may have landed in it.  By default a
    new, empty one is taken.
    """
    t = Tables(spark, data_dir, store=_new_store(spark, store_dir))
    landed = {"match_feed": (t.match_feed, "landed_at"), "xg_pages": (t.xg_pages, "fetched_at")}
    # One row per calendar year.
    years = reduce(DataFrame.union, [rows.select(F.year(at)) for rows, at in landed.values()]).distinct().collect()
    last = t.store.read("season_reports").agg(F.max("run_year")).first()[0] if "season_reports" in t.store else 0
    for year in sorted(r[0] for r in years if r[0] >= last):
        # A range of instants, unlike the year of one, is pushed down to the files.
        t.take_in(**{
            name: rows.where(f"{at} >= timestamp'{year}-01-01' AND {at} < timestamp'{year + 1}-01-01'") for name, (rows, at) in landed.items()
        })
        t.update()
        t.store.merge("season_reports", R.store_report(t.store, year), ["run_year", "div", "season"])
    return t.store.read("season_reports")


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a missing field, an unknown team or no real date, with the first of these reasons.

    The stored quarantine table also holds rows whose competition or season is unknown.
    """
    return Tables(spark, data_dir).loaded("quarantine").where(F.col("reason").isin("missing_field", "unknown_team", "bad_date"))


def resolve_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct trimmed feed team name and its canonical team, or NULL."""
    t = Tables(spark, data_dir)
    return TM.resolve_team_names(t.match_feed, t.team_lookup)


def seed_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team dimension with ids 1..n in canonical name order."""
    t = Tables(spark, data_dir)
    return t.stored("teams", lambda: TM.seed_team_ids(t.team_aliases))


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias spellings that point to two or more canonical teams."""
    return TM.alias_conflicts(Tables(spark, data_dir).team_aliases)


def build_odds_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The odds table: margin and margin-free probabilities per match and bookmaker."""
    return Tables(spark, data_dir).loaded("odds").drop("season")


def build_team_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two statistics rows per stored match, one per team."""
    return Tables(spark, data_dir).team_stats


def merge_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches holding their latest landed played result, which loads merge into the stored matches."""
    return M.results_table(Tables(spark, data_dir).loaded("matches"))


def assign_match_keys(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Consecutive surrogate keys after ``start`` in kickoff order."""
    return M.assign_match_keys(Tables(spark, data_dir).matches, start)


def season_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored matches whose kickoff date falls outside their feed file's season."""
    return M.season_consistency(Tables(spark, data_dir).matches)


def feed_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed feed file: landings, rows, repeats and rows lacking results or prices."""
    return M.feed_landing_audit(Tables(spark, data_dir).match_feed)


def approx_team_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct teams and lines per competition in the raw feed."""
    return M.approx_team_reach(Tables(spark, data_dir).match_feed)


def margin_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds rows with an implausible margin."""
    return P.margin_anomalies(Tables(spark, data_dir).quotes)


def odds_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early versus closing first-book over price per match."""
    return P.odds_movement_report(Tables(spark, data_dir).quotes)


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match bookmaker probabilities, prices and margins as columns."""
    return Tables(spark, data_dir).market_features


# ---- xG -------------------------------------------------------------------------


def parse_xg_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per played xG fixture from its latest fetch."""
    return Tables(spark, data_dir).xg_fixtures.select(*X.FIXTURE_COLUMNS)


def update_match_xg(spark: SparkSession, data_dir: str, dry_run: bool = False) -> DataFrame:
    """Team statistics with xG filled in for linked matches.

    The stored statistics take on the xG, and the number of filled rows is stored as
    the table ``xg_fills``.  A dry run works on the landed tables and stores nothing.
    """
    t = Tables(spark, data_dir)
    if dry_run:
        landed = M.match_landings(t.feed_rows)
        links = X.link_fixtures(t.xg_fixtures, t.team_aliases, t.competitions, landed)
        stats = X.fill_xg(M.team_match_stats(landed), links)
    else:
        stats = t.updated("team_stats")
        t.stored("xg_fills", lambda: stats.agg(F.count("xg_for").alias("filled_rows")))
    return stats.select("match_id", "is_home", "xg_for", "xg_against")


def xg_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per xG league and season: fixtures parsed, linked and skipped."""
    return X.xg_link_report(Tables(spark, data_dir).xg_links)


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches missing in the results feed or on the xG pages, and differing scores and kickoffs."""
    t = Tables(spark, data_dir)
    return W.reconcile_results(t.matches, W.page_results(t.xg_pages, t.team_aliases, t.competitions))


# ---- reports ----------------------------------------------------------------------


def base_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, whether a competition's over rate has left that of its earlier seasons."""
    return W.base_rate_monitor(Tables(spark, data_dir).played)


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per competition and season: played matches, overs, over rate and mean goals."""
    return R.season_summary(Tables(spark, data_dir).played)


def monthly_over25_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over 2.5 rate and mean goals per calendar month of kickoff."""
    return R.monthly_over25_rate(Tables(spark, data_dir).played)


def goals_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of played matches per total goals."""
    return R.goals_distribution(Tables(spark, data_dir).played)


def result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of home wins, draws and away wins within each season."""
    return R.result_distribution(Tables(spark, data_dir).played)


def bookmaker_margin_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin statistics in percent per bookmaker and season."""
    return R.bookmaker_margin_by_season(Tables(spark, data_dir).odds_with_match)


def implied_prob_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and quartiles of the margin-free over probability per bookmaker."""
    return R.implied_prob_summary(Tables(spark, data_dir).odds_with_match)


def odds_distribution_by_bookmaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, six exact percentiles and maximum of over prices per bookmaker."""
    return R.odds_distribution_by_bookmaker(Tables(spark, data_dir).odds_with_match)


def approx_odds_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based over price percentiles per bookmaker and season."""
    return R.approx_odds_percentiles(Tables(spark, data_dir).odds_with_match)


def sharp_odds_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sharp-book prices, probability and margin per season."""
    return R.sharp_odds_by_season(Tables(spark, data_dir).odds_with_match)


def sharp_vs_recreational_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: first-book minus sharp-book margin and sharp minus first-book probability."""
    return R.sharp_vs_recreational_margin(Tables(spark, data_dir).quotes)


def bookmaker_prob_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match: absolute gap between sharp and first-book over probabilities."""
    return R.bookmaker_prob_divergence(Tables(spark, data_dir).quotes)


def high_divergence_matches(spark: SparkSession, data_dir: str, threshold: float = 0.05) -> DataFrame:
    """Matches whose sharp and first-book probabilities differ by at least ``threshold``."""
    return R.high_divergence_matches(Tables(spark, data_dir).quotes, threshold)


def divergence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row on how far the sharp and the first book disagree, and the over rate where they do."""
    return R.divergence_summary(Tables(spark, data_dir).quotes)


def divergence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over rate by direction and size of the sharp versus first-book gap."""
    return R.divergence_bands(Tables(spark, data_dir).quotes)


def sharp_efficiency_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharp probability deciles with actual rate, edge and flat-bet return."""
    return R.sharp_efficiency_deciles(Tables(spark, data_dir).quotes)


def quartile_edge_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge and flat-bet return per sharp-probability quartile, per season and overall."""
    return R.quartile_edge_by_season(Tables(spark, data_dir).quotes)


def season_pricing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: actual over rate minus the sharp book's mean probability, and price gap."""
    return R.season_pricing_gap(Tables(spark, data_dir).quotes)


def market_calibration_bins(spark: SparkSession, data_dir: str, book: str = "PIN", n_bins: int = 10) -> DataFrame:
    """A bookmaker's calibration in equal-width bins over the observed probability range."""
    return R.market_calibration_bins(Tables(spark, data_dir).odds_with_match, book, n_bins)


def market_calibration_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias, Brier score and log loss of each bookmaker's over probability."""
    return R.market_calibration_metrics(Tables(spark, data_dir).odds_with_match)


def team_over25_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: over rate at home, away and combined."""
    return R.team_over25_rates(Tables(spark, data_dir).played)


def team_season_over25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: matches, over rate and mean goals."""
    return R.team_season_over25(Tables(spark, data_dir).played)


def top_bottom_teams(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """The n teams with the highest and the n with the lowest combined over rate."""
    return R.top_bottom_teams(R.team_over25_rates(Tables(spark, data_dir).played), n)


def team_season_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over rate per team by season as a wide table, for teams with 50+ played matches."""
    played = Tables(spark, data_dir).played
    return R.team_season_matrix(R.team_season_over25(played), seasons=MO.seasons_of(played))


def odds_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matches priced per bookmaker and season as a share of stored matches."""
    t = Tables(spark, data_dir)
    return R.odds_coverage(t.odds_with_match, t.matches)


def margin_by_prob_band(spark: SparkSession, data_dir: str, n_bands: int = 10) -> DataFrame:
    """Mean margin and over price per bookmaker and band of the margin-free over probability."""
    return R.margin_by_prob_band(Tables(spark, data_dir).odds_with_match, n_bands)


def margin_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season margin per bookmaker, first-book premium and season-on-season change."""
    return R.margin_trends(Tables(spark, data_dir).odds_with_match)


# ---- stored predictions ---------------------------------------------------------



def select_value_bets(spark: SparkSession, data_dir: str, edge_threshold: float = 0.02, min_odds: float = 1.1, max_odds: float = 10.0) -> DataFrame:
    """Latest predictions whose expected value at the offered price clears the edge threshold."""
    return B.select_value_bets(Tables(spark, data_dir).predictions, edge_threshold, min_odds, max_odds)


def _ledger(spark, data_dir, fraction):
    bets = B.select_value_bets(Tables(spark, data_dir).predictions)
    return B.ledger(bets, fraction)


def flat_stake_ledger(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Ledger per strategy staking a fixed fraction of the current bankroll."""
    return _ledger(spark, data_dir, B.flat_fraction(fraction)).select(*B.LEDGER_COLUMNS)


def kelly_stake_ledger(spark: SparkSession, data_dir: str, fraction: float = 0.25, cap: float = 0.05) -> DataFrame:
    """Ledger per strategy with fractional, capped Kelly stakes."""
    return _ledger(spark, data_dir, B.kelly_fraction(fraction, cap)).select(*B.LEDGER_COLUMNS)


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strategy and staking rule: bets, hit rate, turnover, profit, ROI, drawdown and CLV."""
    preds = Tables(spark, data_dir).predictions
    bets = B.select_value_bets(preds)
    strategies = preds.select(*B.STRATEGY).distinct()
    ledgers = {"flat": B.ledger(bets, B.flat_fraction()), "kelly": B.ledger(bets, B.kelly_fraction())}
    return B.backtest_summary(ledgers, strategies)


def backtest_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-stake backtest per strategy and test season, with an ALL row."""
    return B.backtest_season_summary(_ledger(spark, data_dir, B.flat_fraction()))


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing-line value of every stored prediction."""
    return B.closing_line_value(Tables(spark, data_dir).predictions)


def sharp_price_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of betting wherever a price beats the sharp book's fair price; the bets are stored as ``sharp_bets``."""
    t = Tables(spark, data_dir)
    return S.sharp_bets_by_season(t.stored("sharp_bets", lambda: S.sharp_price_bets(t.quotes)))


def tune_edge_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's best edge threshold of past seasons, tested on the next."""
    return S.tune_edge_threshold(B.latest_predictions(Tables(spark, data_dir).predictions))


def backtest_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far luck alone could move each strategy's return."""
    return S.backtest_uncertainty(B.select_value_bets(Tables(spark, data_dir).predictions))


def future_leakage_check(spark: SparkSession, data_dir: str, fail_on_leak: bool = True) -> DataFrame:
    """Predictions made at or after kickoff, which are also stored as the table ``late_predictions``.

    The job fails when one of them has a label, unless ``fail_on_leak`` is off.
    """
    t = Tables(spark, data_dir)
    late = t.stored("late_predictions", lambda: B.future_leakage(t.predictions))
    if fail_on_leak and not late.where("y_true IS NOT NULL").isEmpty():
        raise RuntimeError("predictions made at or after kickoff carry outcomes")
    return late.drop("y_true")


def prediction_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and test season: n, base rate, AUC, Brier, Brier skill and log loss."""
    return ME.fold_metrics(ME.scored_predictions(B.latest_predictions(Tables(spark, data_dir).predictions)))


def model_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model and the sharp book's probabilities scored on the same matches."""
    t = Tables(spark, data_dir)
    return ME.model_vs_market(ME.scored_predictions(B.latest_predictions(t.predictions)), t.odds)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: mean and spread of fold metrics, the best model and its lift over the market model."""
    return ME.cv_summary(prediction_fold_metrics(spark, data_dir))


def prediction_calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of stored probabilities in ten fixed bins on [0, 1]."""
    scored = ME.scored_predictions(B.latest_predictions(Tables(spark, data_dir).predictions))
    return ME.calibration_bins(scored, ["model_name", "model_version"])


def season_penalty_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and season: AUC minus the other seasons' mean, and the mean residual."""
    return ME.season_penalty_residuals(ME.scored_predictions(B.latest_predictions(Tables(spark, data_dir).predictions)))


# ---- features -----------------------------------------------------------------------



def team_match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team view of matches: goals for and against, results and statistics."""
    return Tables(spark, data_dir).team_events


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, each side's form over its previous 3 and 5 matches."""
    return Tables(spark, data_dir).rolling_form


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days of rest per side and the home minus away difference."""
    return Tables(spark, data_dir).rest_days


def congestion_14d(spark: SparkSession, data_dir: str, window_days: int = 14) -> DataFrame:
    """Each side's matches in the ``window_days`` days before kickoff."""
    t = Tables(spark, data_dir)
    if window_days == 14:
        return t.congestion
    return FE.congestion(FE.team_window_features(t.team_events, window_days))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-match Elo ratings of both sides, replayed per competition."""
    return Tables(spark, data_dir).elo


def build_feature_table(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """The versioned pre-match feature table."""
    return FE.build_feature_table(Tables(spark, data_dir), version)


def save_feature_version(
    spark: SparkSession, data_dir: str, feature_version: str = "v1", force: bool = False, store_dir: str | None = None
) -> DataFrame:
    """Store the pre-match features under a version name and return that version's rows.

    Stored rows stay as they are and only new matches are added; ``force``
    replaces the whole version.  Other versions never change.  ``store_dir``
    names a store that lasts while the landed tables grow.
    """
    t = Tables(spark, data_dir)
    rows = FE.versioned_features(t.feature_frame, feature_version)
    return save_features(rows, Store(spark, store_dir) if store_dir else t.findings, feature_version, force)


def feature_leakage_audit(spark: SparkSession, data_dir: str, cutoff_season: str | None = None) -> DataFrame:
    """Outcome columns in the feature table, and features of earlier matches under changed later results.

    Results from ``cutoff_season`` (default: the last season present) on are
    perturbed in the landed feed; the whole feature table is rebuilt from
    the perturbed feed and every feature of every match before the cutoff
    is compared with the original build.
    """
    t = Tables(spark, data_dir)
    if cutoff_season is None:
        cutoff_season = t.matches.agg(F.max("season")).first()[0]
    original = FE.build_feature_table(t)
    altered = Tables(spark, data_dir, feed=FE.perturb_results_from(t.match_feed, cutoff_season))
    perturbed = FE.build_feature_table(altered)
    features = [c for c in original.columns if c not in ("match_id", "div", "season", "kickoff_utc", "feature_version", "computed_at", "is_neutral")]
    return FE.leakage_audit(original, perturbed, cutoff_season, features)


# ---- feature quality ----------------------------------------------------------------



def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of matches with a value for each pre-match feature, per season and overall."""
    return FA.feature_coverage(Tables(spark, data_dir).feature_frame)


def feature_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over rate by quintile of each feature, with the bin mean."""
    return FA.feature_outcome_rates(Tables(spark, data_dir).feature_frame)


def feature_outcome_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: means in over and under matches, and over rates on both sides of a threshold."""
    return FA.feature_outcome_contrast(Tables(spark, data_dir).feature_frame)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of well-covered features and the outcome."""
    frame = Tables(spark, data_dir).feature_frame
    return FA.feature_correlations(frame, FA.feature_coverage(frame))


def feature_group_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature family: coverage, mean and maximum absolute correlation with the outcome, grade."""
    frame = Tables(spark, data_dir).feature_frame
    cov = FA.feature_coverage(frame)
    return FA.feature_group_quality(cov, FA.feature_correlations(frame, cov))


def feature_histogram(spark: SparkSession, data_dir: str, feature: str = "pin_implied_prob_over", bins: int = 20) -> DataFrame:
    """Equal-width histogram with mean and median of one feature."""
    return FA.feature_histogram(Tables(spark, data_dir).feature_frame, feature, bins)


def feature_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and season: KS statistic and p-value against all earlier seasons."""
    t = Tables(spark, data_dir)
    seasons = sorted(r[0] for r in t.matches.select("season").distinct().collect())
    return FA.feature_drift_ks(t.feature_frame, seasons)


# ---- modelling ------------------------------------------------------------------------



def prepare_model_matrix(spark: SparkSession, data_dir: str, feature_set: str = "all", drop_incomplete: bool = True) -> DataFrame:
    """Numeric training matrix and label for a named feature set."""
    return MO.prepare_model_matrix(Tables(spark, data_dir).feature_frame, feature_set, drop_incomplete)


def naive_base_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward baseline at the over rate of all earlier seasons."""
    return MO.naive_base_rate(Tables(spark, data_dir).played)


def walk_forward_market_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions from the sharp-book probability (standardised L2 logistic)."""
    return FC.market_forecasts(Tables(spark, data_dir))


def walk_forward_form_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions from rolling-form features (standardised L2 logistic)."""
    return FC.form_forecasts(Tables(spark, data_dir))


def walk_forward_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions from gradient-boosted trees on all pre-match features."""
    return FC.tree_forecasts(Tables(spark, data_dir)).withColumn("variant", F.lit("all"))


def walk_forward_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over 2.5 priced from both sides' expected goals, by the teams' attack and defence in earlier seasons."""
    return FC.goal_forecasts(Tables(spark, data_dir))


def boosted_tree_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of smaller and more regular boosted trees, and which of them has the best Brier skill."""
    preds = FC.all_trees(Tables(spark, data_dir)).where(F.col("variant").isin(FC.VARIANTS))
    return MO.choose_variant(preds, FC.VARIANTS)


def price_unplayed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-model probabilities, fair odds and edges of matches that have no result yet.

    They are stored with the model's name and version.
    """
    t = Tables(spark, data_dir)

    def price() -> DataFrame:
        open_matches = M.results_table(t.loaded("matches")).where(F.col("total_goals").isNull()).select("match_id", "kickoff_utc")
        rows = MO.price_unplayed(t.market_frame, t.market_frame.drop("kickoff_utc").join(open_matches, "match_id"))
        return rows.withColumns({"model_name": F.lit("market_lr"), "model_version": F.lit("walk_forward")})

    return t.stored("unplayed_prices", price).drop("model_name", "model_version")


def backtest_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value bets on the walk-forward models' predictions, with a bankroll ledger per model and staking rule.

    Also stores a summary per model, staking rule and season as ``backtest_seasons``.
    """
    t = Tables(spark, data_dir)

    def settle() -> DataFrame:
        bets = B.select_from_latest(FC.bets_on_forecasts(t))
        flat = B.ledger(bets, B.flat_fraction()).withColumn("staking", F.lit("flat"))
        kelly = B.ledger(bets, B.kelly_fraction()).withColumn("staking", F.lit("kelly"))
        return flat.unionByName(kelly)

    ledgers = t.stored("backtest_bets", settle)
    t.stored("backtest_seasons", lambda: B.season_returns(ledgers))
    return ledgers.select(
        "model_name", "staking", "match_id", "bet_no", "test_season", "y_true", F.col("prob_over").alias("y_prob"),
        "odds_over", "closing_odds_over", "edge", "stake", "pnl", "bankroll_after", "drawdown", "clv",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree impurity importance across folds, with family shares of the top 20."""
    return MO.feature_importance(FC.tree_importances(Tables(spark, data_dir)), MO.ALL_FEATURES)


def xg_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward metrics with and without the four xG columns."""
    t = Tables(spark, data_dir)
    return MO.xg_ablation(FC.tree_forecasts(t), FC.tree_forecasts(t, "no_xg"))


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree probabilities recalibrated by an isotonic map fitted on held-back training rows."""
    t = Tables(spark, data_dir)
    return t.stored("forecasts/recalibrated", lambda: MO.isotonic_recalibration(t.feature_frame))


def recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential recency weights of each fold's training rows."""
    return MO.recency_weights(Tables(spark, data_dir).played)


def recency_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market logistic model trained with recency weights, one run per decay rate."""
    t = Tables(spark, data_dir)
    weights = t.stored("recency_weights", lambda: MO.recency_weights(t.played))
    runs = [
        MO.weighted_market_logistic(t.market_frame, weights.where(F.col("alpha") == a)).withColumn("alpha", F.lit(a))
        for a in MO.RECENCY_ALPHAS
    ]
    return reduce(DataFrame.unionByName, runs).select("alpha", "match_id", "test_season", "y_true", "y_prob")


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive, market, form and boosted-tree models compared per fold and pooled."""
    return MO.model_comparison(FC.all_forecasts(Tables(spark, data_dir)))
