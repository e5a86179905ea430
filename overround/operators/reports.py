"""Descriptive reports on matches and bookmaker prices.

Every report is a grouped aggregation.  Shares of a total use a window over
the already-aggregated rows (a handful per group), never over raw rows.
Exact percentiles use Spark's ``percentile``, whose state is a count per
distinct value: prices have two decimals, so the state stays small even
when a bookmaker holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overround.functions.rounding import half_up
from overround.operators.binning import equal_width_bin, fixed_unit_bin, quantile_bin, quantile_edges, with_range

SHARP_BOOK = 2
FIRST_BOOK = 1


def _rate(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def season_summary(played: DataFrame) -> DataFrame:
    return played.groupBy("div", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("over_25"), 1)).alias("overs"),
        half_up(_rate(F.col("over_25")), 4).alias("over_rate"),
        half_up(F.avg("total_goals"), 2).alias("avg_goals"),
    )


def store_report(store, run_year: int) -> DataFrame:
    """Per competition and season of a store: its matches, those landed in a year, results, xG and form with xG."""
    key = ["div", "season"]
    matches = store.read("matches").select(*key, "match_id", "landed_at", "total_goals", "over_25")
    counts = matches.groupBy(*key).agg(
        F.count(F.lit(1)).alias("matches"), F.count(F.when(F.year("landed_at") == run_year, 1)).alias("matches_added")
    )
    played = season_summary(matches.where("total_goals IS NOT NULL")).select(*key, F.col("matches").alias("played"), "over_rate", "avg_goals")
    xg = store.read("team_stats").groupBy(*key).agg(F.count("xg_for").alias("xg_rows"))
    both = F.col("home_xg_for_avg5") + F.col("away_xg_for_avg5")
    form = store.read("features").groupBy(*key).agg(F.count(both).alias("with_xg_form"))
    return counts.join(played, key, "left").join(xg, key, "left").join(form, key, "left").select(
        F.lit(run_year).alias("run_year"), *key, "matches", "matches_added", F.coalesce("played", F.lit(0)).alias("played"),
        "over_rate", "avg_goals", "xg_rows", "with_xg_form",
    )


def monthly_over25_rate(played: DataFrame) -> DataFrame:
    return played.groupBy(F.month("kickoff_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("matches"),
        half_up(_rate(F.col("over_25")), 4).alias("over_rate"),
        half_up(F.avg("total_goals"), 2).alias("avg_goals"),
    )


def goals_distribution(played: DataFrame) -> DataFrame:
    counts = played.groupBy("total_goals").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct goal total: the share window is over a handful of rows.
    return counts.select("total_goals", "n", half_up(F.col("n") / F.sum("n").over(Window.partitionBy()), 4).alias("share"))


def result_distribution(played: DataFrame) -> DataFrame:
    counts = (
        played.where(F.col("result_ftr").isin("H", "D", "A"))
        .groupBy("season", "result_ftr")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.select(
        "season", "result_ftr", "n", half_up(F.col("n") / F.sum("n").over(Window.partitionBy("season")), 4).alias("share")
    )


def bookmaker_margin_by_season(odds_m: DataFrame) -> DataFrame:
    pct = F.col("margin") * 100
    return odds_m.groupBy("bookmaker", "season").agg(
        F.count(F.lit(1)).alias("n"),
        half_up(F.avg(pct), 3).alias("avg_margin_pct"),
        half_up(F.min(pct), 3).alias("min_margin_pct"),
        half_up(F.max(pct), 3).alias("max_margin_pct"),
        half_up(F.stddev_samp(pct), 3).alias("std_margin_pct"),
    )


def implied_prob_summary(odds_m: DataFrame) -> DataFrame:
    p = F.col("implied_prob_over")
    q = F.percentile(p, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        odds_m.groupBy("bookmaker")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(p).alias("m"), F.stddev_samp(p).alias("s"), q.alias("q"))
        .select(
            "bookmaker", "n",
            half_up(F.col("m"), 4).alias("mean_prob"),
            half_up(F.col("s"), 4).alias("std_prob"),
            half_up(F.col("q")[0], 4).alias("p25"),
            half_up(F.col("q")[1], 4).alias("median"),
            half_up(F.col("q")[2], 4).alias("p75"),
        )
    )


def odds_distribution_by_bookmaker(odds_m: DataFrame) -> DataFrame:
    o = F.col("odds_over")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    names = ["p10", "p25", "p50", "p75", "p90"]
    agg = odds_m.groupBy("bookmaker").agg(
        F.count(F.lit(1)).alias("n"), F.min(o).alias("mn"), F.max(o).alias("mx"),
        F.percentile(o, F.array(*[F.lit(p) for p in probs])).alias("q"),
    )
    return agg.select(
        "bookmaker", "n", half_up(F.col("mn"), 3).alias("min_odds"),
        *[half_up(F.col("q")[i], 3).alias(n) for i, n in enumerate(names)],
        half_up(F.col("mx"), 3).alias("max_odds"),
    )


def approx_odds_percentiles(odds_m: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentiles: rank error at most n / accuracy, a fixed-size sketch per group."""
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    names = ["p10", "p25", "p50", "p75", "p90"]
    agg = odds_m.groupBy("bookmaker", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("odds_over", [float(p) for p in probs], accuracy).alias("q"),
    )
    return agg.select("bookmaker", "season", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def sharp_odds_by_season(odds_m: DataFrame) -> DataFrame:
    return (
        odds_m.where(F.col("bookmaker_id") == SHARP_BOOK)
        .groupBy("season")
        .agg(
            F.count(F.lit(1)).alias("n"),
            half_up(F.avg("odds_over"), 3).alias("avg_odds_over"),
            half_up(F.avg("odds_under"), 3).alias("avg_odds_under"),
            half_up(F.avg("implied_prob_over"), 4).alias("avg_prob_over"),
            half_up(F.avg(F.col("margin") * 100), 3).alias("avg_margin_pct"),
        )
    )


def _both_books(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("b365").isNotNull() & F.col("pin").isNotNull())


def sharp_vs_recreational_margin(quotes: DataFrame) -> DataFrame:
    return _both_books(quotes).select(
        "match_id", "season",
        (F.col("b365.margin") - F.col("pin.margin")).alias("margin_gap"),
        (F.col("pin.implied_prob_over") - F.col("b365.implied_prob_over")).alias("prob_gap"),
    )


def bookmaker_prob_divergence(quotes: DataFrame) -> DataFrame:
    pin = F.col("pin.implied_prob_over")
    b365 = F.col("b365.implied_prob_over")
    return _both_books(quotes).select(
        "match_id", pin.alias("pin_prob"), b365.alias("b365_prob"), half_up(F.abs(pin - b365), 4).alias("divergence"), "over_25"
    )


def high_divergence_matches(quotes: DataFrame, threshold: float = 0.05) -> DataFrame:
    return bookmaker_prob_divergence(quotes).where(F.col("divergence") >= threshold)


def divergence_summary(quotes: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Quantiles of the gap in percentage points, and the over rate of all and of high-gap matches.

    The gap is rounded to four decimals, so the exact quantiles need at most
    10,001 counts, however many matches there are.
    """
    gap, over = F.col("divergence") * 100, F.col("over_25").cast("int")
    high = F.col("divergence") >= threshold
    quantile = {name: F.percentile(gap, q) for name, q in (("median_pp", 0.5), ("p90_pp", 0.9), ("p99_pp", 0.99))}
    return bookmaker_prob_divergence(quotes).agg(
        F.count(F.lit(1)).alias("n"), F.avg(gap).alias("mean_pp"), *(c.alias(k) for k, c in quantile.items()),
        F.max(gap).alias("max_pp"), F.count(F.when(high, 1)).alias("n_high"),
        F.avg(over).alias("over_rate"), F.avg(F.when(high, over)).alias("over_rate_high"),
    )


def divergence_bands(quotes: DataFrame) -> DataFrame:
    pin = F.col("pin.implied_prob_over")
    gap = (pin - F.col("b365.implied_prob_over")) * 100
    size = F.abs(gap)
    rows = _both_books(quotes).where(F.col("over_25").isNotNull()).select(
        F.when(gap > 0, "pin_higher").when(gap < 0, "b365_higher").otherwise("equal").alias("direction"),
        F.when(size < 2, "<2").when(size < 3, "2-3").when(size < 5, "3-5").otherwise(">=5").alias("band"),
        pin.alias("p"), "over_25",
    )
    return rows.groupBy("direction", "band").agg(
        F.count(F.lit(1)).alias("n"), _rate(F.col("over_25")).alias("over_rate"), F.avg("p").alias("mean_pin_prob")
    )


def _sharp_played(quotes: DataFrame) -> DataFrame:
    return quotes.where(F.col("pin").isNotNull() & F.col("over_25").isNotNull()).select(
        "match_id", "season",
        F.col("pin.implied_prob_over").alias("p"),
        F.col("pin.odds_over").alias("o"),
        F.col("pin.odds_under").alias("u"),
        F.col("over_25").cast("double").alias("y"),
    )


def _edge_stats():
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_prob"),
        F.avg("y").alias("actual_rate"),
        (F.avg("y") - F.avg("p")).alias("edge"),
        (F.avg("y") * F.avg("o") - 1).alias("roi"),
    ]


def sharp_efficiency_deciles(quotes: DataFrame) -> DataFrame:
    rows = _sharp_played(quotes)
    probs = [i / 10 for i in range(11)]
    edges = quantile_edges(rows, "p", probs)
    return rows.withColumn("decile", quantile_bin(F.col("p"), edges, len(probs))).groupBy("decile").agg(*_edge_stats())


def quartile_edge_by_season(quotes: DataFrame) -> DataFrame:
    rows = _sharp_played(quotes)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    edges = quantile_edges(rows, "p", probs)
    binned = rows.withColumn("quartile", quantile_bin(F.col("p"), edges, len(probs)))
    # rollup gives (quartile, season) rows and per-quartile totals in one aggregation.
    agg = binned.rollup("quartile", "season").agg(*_edge_stats(), F.grouping_id().alias("gid"))
    return agg.where(F.col("gid") <= 1).select(
        F.when(F.col("gid") == 1, F.lit("ALL")).otherwise(F.col("season")).alias("season"),
        "quartile", "n", "mean_prob", "actual_rate", "edge", "roi",
    )


def season_pricing_gap(quotes: DataFrame) -> DataFrame:
    return _sharp_played(quotes).groupBy("season").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("actual_rate"),
        F.avg("p").alias("mean_prob"),
        (F.avg("y") - F.avg("p")).alias("pricing_gap"),
        F.avg(F.col("o") - F.col("u")).alias("price_gap"),
    )


def market_calibration_bins(odds_m: DataFrame, book: str = "PIN", n_bins: int = 10) -> DataFrame:
    rows = odds_m.where((F.col("bookmaker") == book) & F.col("over_25").isNotNull()).select(
        F.col("implied_prob_over").alias("p"), F.col("over_25").cast("double").alias("y")
    )
    binned = with_range(rows, "p", n_bins).withColumn("bin", equal_width_bin("p", n_bins))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_prob"),
        F.avg("y").alias("actual_rate"),
        (F.avg("y") - F.avg("p")).alias("error"),
    )


def market_calibration_metrics(odds_m: DataFrame) -> DataFrame:
    p = F.col("implied_prob_over")
    y = F.col("over_25").cast("double")
    eps = F.lit(1e-9)
    return (
        odds_m.where(F.col("over_25").isNotNull())
        .groupBy("bookmaker")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.avg(p) - F.avg(y)).alias("bias"),
            F.avg((p - y) * (p - y)).alias("brier"),
            (-F.avg(y * F.log(p + eps) + (1 - y) * F.log(1 - p + eps))).alias("log_loss"),
        )
    )


def _team_rows(played: DataFrame) -> DataFrame:
    """Each played match once for its home and once for its away team."""
    return played.select(
        "season", "total_goals", "over_25",
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team"), F.lit(True).alias("is_home")),
            F.struct(F.col("away_team").alias("team"), F.lit(False).alias("is_home")),
        )),
    )


def team_over25_rates(played: DataFrame) -> DataFrame:
    rows = _team_rows(played)
    over = F.col("over_25")
    agg = rows.groupBy("team").agg(
        F.count(F.when(F.col("is_home"), 1)).alias("home_matches"),
        half_up(F.avg(F.when(F.col("is_home"), over.cast("double"))), 4).alias("home_rate"),
        F.count(F.when(~F.col("is_home"), 1)).alias("away_matches"),
        half_up(F.avg(F.when(~F.col("is_home"), over.cast("double"))), 4).alias("away_rate"),
    )
    return agg.where((F.col("home_matches") > 0) & (F.col("away_matches") > 0)).withColumn(
        "combined_rate", half_up((F.col("home_rate") + F.col("away_rate")) / 2, 4)
    )


def team_season_over25(played: DataFrame) -> DataFrame:
    return _team_rows(played).groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        half_up(_rate(F.col("over_25")), 4).alias("over_rate"),
        half_up(F.avg("total_goals"), 2).alias("avg_goals"),
    )


def top_bottom_teams(rates: DataFrame, n: int = 8) -> DataFrame:
    """The n highest and n lowest combined rates; ties at the cut by team name."""
    top = Window.orderBy(F.desc("combined_rate"), F.asc("team"))
    bottom = Window.orderBy(F.asc("combined_rate"), F.asc("team"))
    # Each end is a top-n: Spark plans the rank-limited window as a per-partition
    # top-n before the single ordered partition, so only 2n rows per task move.
    ends = []
    for name, w in (("top", top), ("bottom", bottom)):
        ends.append(
            rates.select("team", "combined_rate", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= n)
            .select(F.lit(name).alias("end"), F.col("rank").cast("int"), "team", "combined_rate")
        )
    return ends[0].unionByName(ends[1])


SEASON_COLUMNS = ["2019/20", "2020/21", "2021/22", "2022/23", "2023/24"]


def season_column(season: str) -> str:
    return "s" + season.replace("/", "_")


def team_season_matrix(team_seasons: DataFrame, min_matches: int = 50, seasons: list[str] | None = None) -> DataFrame:
    """Over rates as one column per season: those of ``SEASON_COLUMNS`` and any others in ``seasons``."""
    seasons = sorted({*SEASON_COLUMNS, *(seasons or [])})
    wide = team_seasons.groupBy("team").agg(
        F.sum("matches").alias("__total"),
        *[F.max(F.when(F.col("season") == s, F.col("over_rate"))).alias(season_column(s)) for s in seasons],
    )
    return wide.where(F.col("__total") >= min_matches).drop("__total")


def odds_coverage(odds_m: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches priced per bookmaker and season (and ALL) against all stored matches.

    An odds row is unique per (match, bookmaker), so counting rows counts
    distinct matches; ``rollup`` yields the per-season and ALL rows in one
    aggregation.
    """
    priced = (
        odds_m.rollup("bookmaker", "season")
        .agg(F.count(F.lit(1)).alias("matches"), F.grouping_id().alias("gid"))
        .where("gid <= 1 AND bookmaker IS NOT NULL")
        .select("bookmaker", F.when(F.col("gid") == 1, F.lit("ALL")).otherwise(F.col("season")).alias("season"), "matches")
    )
    totals = (
        matches.rollup("season")
        .agg(F.count(F.lit(1)).alias("total"), F.grouping_id().alias("gid"))
        .select(F.when(F.col("gid") == 1, F.lit("ALL")).otherwise(F.col("season")).alias("season"), "total")
    )
    # One row per season plus ALL: bounded by the calendar.
    out = priced.join(F.broadcast(totals), "season", "left")
    return out.select(
        "bookmaker", "season", "matches", "total", half_up(F.col("matches") * 100.0 / F.col("total"), 1).alias("coverage_pct")
    )


def margin_trends(odds_m: DataFrame) -> DataFrame:
    per = odds_m.groupBy("season", "bookmaker").agg(F.avg(F.col("margin") * 100).alias("avg_margin_pct"))
    by_book = Window.partitionBy("bookmaker").orderBy("season")
    per_season = Window.partitionBy("season")
    b365 = F.max(F.when(F.col("bookmaker") == "B365", F.col("avg_margin_pct"))).over(per_season)
    pin = F.max(F.when(F.col("bookmaker") == "PIN", F.col("avg_margin_pct"))).over(per_season)
    # Windows over the aggregated rows: one per (season, bookmaker).
    return per.select(
        "season", "bookmaker", "avg_margin_pct",
        (F.col("avg_margin_pct") - F.lag("avg_margin_pct").over(by_book)).alias("change_pp"),
        (b365 - pin).alias("premium_pp"),
    )


def margin_by_prob_band(odds_m: DataFrame, n_bands: int = 10) -> DataFrame:
    """Per bookmaker and band of the margin-free over probability: rows, mean margin in percent and mean over price.

    Bands split [0, 1] into ``n_bands`` equal widths, left-closed with the
    last closed; they show whether books charge more on long or short prices.
    """
    p = F.col("implied_prob_over")
    band = fixed_unit_bin(p, n_bands)
    return (
        odds_m.withColumn("band", band)
        .where(F.col("band").isNotNull())
        .groupBy("bookmaker", "band")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("margin") * 100).alias("avg_margin_pct"),
            F.avg("odds_over").alias("avg_odds_over"),
        )
        .select(
            "bookmaker", F.col("band").cast("int"),
            ((F.col("band") - 1) / F.lit(float(n_bands))).alias("band_low"),
            (F.col("band") / F.lit(float(n_bands))).alias("band_high"),
            "n", "avg_margin_pct", "avg_odds_over",
        )
    )
