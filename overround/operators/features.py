"""Leakage-safe pre-match features.

Team history features (rolling form, rest days, congestion) come from one
window pass over the team view of matches: a single shuffle by team and one
sort by kickoff serve every window.  Frames only look at rows strictly
before the current match, so a match's features never see its own or later
results.  Per-team partitions are bounded by the calendar (a team plays at
most a few matches a week), whatever the size of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from overround.functions.timeutil import MICROS_PER_DAY, whole_days_between
from overround.operators.matches import MATCH_COLUMNS, PRICE_COLUMNS
from overround.operators.prices import market_columns, match_quotes

WINDOWS = (3, 5)
# Rolling means over the previous w matches: event column -> feature stem.
AVG_STATS = {
    "goals_for": "goals_for",
    "goals_against": "goals_against",
    "shots": "shots",
    "shots_on_target": "shots_on_target",
    "xg_for": "xg_for",
}
# Stored with the features, but not a feature of the models.
XG_AGAINST = "xg_against_avg5"
# Rolling sums over the previous w matches.
SUM_STATS = {"won": "wins", "clean_sheet": "clean_sheets", "over_25": "over25"}
SIDES = ("home", "away")
CONGESTION_DAYS = 14

FORM_FEATURES = [
    f"{side}_{stem}_{kind}{w}"
    for side in SIDES
    for stems, kind in ((AVG_STATS.values(), "avg"), (SUM_STATS.values(), "last"))
    for stem in stems
    for w in WINDOWS
]
REST_FEATURES = ["home_rest_days", "away_rest_days", "rest_diff"]
CONGESTION_FEATURES = ["home_matches_14d", "away_matches_14d"]
ELO_FEATURES = ["home_elo", "away_elo", "elo_diff"]
MARKET_FEATURES = [
    "pin_implied_prob_over", "pin_odds_over", "pin_odds_under", "pin_margin",
    "b365_implied_prob_over", "b365_odds_over", "b365_odds_under", "b365_margin",
    "avg_implied_prob_over", "max_implied_prob_over", "pin_b365_divergence",
    "opening_implied_prob_over", "closing_implied_prob_over", "prob_movement",
]
CONTEXT_FEATURES = REST_FEATURES + CONGESTION_FEATURES + ELO_FEATURES
ALL_FEATURES = FORM_FEATURES + CONTEXT_FEATURES + MARKET_FEATURES
FAMILIES = {"form": FORM_FEATURES, "context": CONTEXT_FEATURES, "market": MARKET_FEATURES}
XG_FEATURES = ["home_xg_for_avg3", "home_xg_for_avg5", "away_xg_for_avg3", "away_xg_for_avg5"]
DERIVED_FEATURES = ["combined_goals_avg5", "attack_proxy"]
RESULT_COLUMNS = ("kickoff_utc", "goals_home", "goals_away", "over_25")
# Columns that carry the result of the match itself; never allowed in a feature table.
OUTCOME_COLUMNS = ["goals_home", "goals_away", "total_goals", "over_25", "result_ftr", "ht_goals_home", "ht_goals_away"]


def family_of(feature: str) -> str | None:
    for fam, cols in FAMILIES.items():
        if feature in cols:
            return fam
    return None


def team_match_events(stats: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per team and match, goals seen from that team's side.

    ``stats`` are team statistics with the match's ``RESULT_COLUMNS``; ``carry``
    names further columns to keep.
    """
    gf = F.when(F.col("is_home"), F.col("goals_home")).otherwise(F.col("goals_away"))
    ga = F.when(F.col("is_home"), F.col("goals_away")).otherwise(F.col("goals_home"))
    played = gf.isNotNull() & ga.isNotNull()
    return stats.select(
        "match_id", "team", "kickoff_utc", "is_home",
        gf.alias("goals_for"),
        ga.alias("goals_against"),
        F.when(played, (gf > ga).cast("int")).alias("won"),
        F.when(played, (gf == ga).cast("int")).alias("drew"),
        F.when(played, (ga == 0).cast("int")).otherwise(F.lit(0)).alias("clean_sheet"),
        F.col("over_25").cast("int").alias("over_25"),
        "shots", "shots_on_target", "xg_for", "xg_against", *carry,
    )


def team_window_features(events: DataFrame, congestion_days: int = CONGESTION_DAYS) -> DataFrame:
    """Per team and match: rolling form, rest days and congestion, all from earlier matches only."""
    t = events.withColumn("__us", F.unix_micros("kickoff_utc"))
    by_team = Window.partitionBy("team").orderBy("__us", "match_id")
    cols: dict[str, Column] = {}
    for w in WINDOWS:
        frame = by_team.rowsBetween(-w, -1)
        for src, stem in AVG_STATS.items():
            cols[f"{stem}_avg{w}"] = F.avg(src).over(frame)
        for src, stem in SUM_STATS.items():
            cols[f"{stem}_last{w}"] = F.sum(src).over(frame).cast("double")
    cols[XG_AGAINST] = F.avg("xg_against").over(by_team.rowsBetween(-5, -1))
    prev = F.lag("kickoff_utc").over(by_team)
    cols["rest_days"] = whole_days_between(F.col("kickoff_utc"), prev)
    span = congestion_days * MICROS_PER_DAY
    cols["matches_recent"] = F.count(F.lit(1)).over(
        Window.partitionBy("team").orderBy("__us").rangeBetween(-span, -1)
    ).cast("int")
    return t.select("match_id", "team", "is_home", *[c.alias(n) for n, c in cols.items()])


def _pivot_sides(team_rows: DataFrame, stems: list[str], rename=None) -> DataFrame:
    """Team rows back to one row per match with home_/away_ columns."""
    rename = rename or (lambda side, stem: f"{side}_{stem}")
    aggs = [
        F.max(F.when(F.col("is_home") == (side == "home"), F.col(stem))).alias(rename(side, stem))
        for side in SIDES
        for stem in stems
    ]
    return team_rows.groupBy("match_id").agg(*aggs)


def _form_stems() -> list[str]:
    stems = []
    for stems_, kind in ((AVG_STATS.values(), "avg"), (SUM_STATS.values(), "last")):
        for stem in stems_:
            for w in WINDOWS:
                stems.append(f"{stem}_{kind}{w}")
    return stems


def team_features_wide(team_windows: DataFrame) -> DataFrame:
    """Form, rest and congestion of both sides in one pivot (one shuffle by match)."""
    stems = _form_stems() + [XG_AGAINST, "rest_days", "matches_recent"]

    def name(side: str, stem: str) -> str:
        if stem == "matches_recent":
            return f"{side}_matches_14d"
        return f"{side}_{stem}"

    wide = _pivot_sides(team_windows, stems, name)
    return wide.withColumn("rest_diff", F.col("home_rest_days") - F.col("away_rest_days")).withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) for c in CONGESTION_FEATURES}
    )


def rolling_form(team_windows: DataFrame) -> DataFrame:
    return team_features_wide(team_windows).select("match_id", *FORM_FEATURES)


def rest_days(team_windows: DataFrame) -> DataFrame:
    return team_features_wide(team_windows).select("match_id", *REST_FEATURES)


def congestion(team_windows: DataFrame) -> DataFrame:
    return team_features_wide(team_windows).select("match_id", *CONGESTION_FEATURES)


def feature_frame(chosen: DataFrame, team_windows: DataFrame, elo: DataFrame) -> DataFrame:
    """Every match with all feature families; prices come from the match's own row."""
    sides = team_features_wide(team_windows)
    ratings = elo.select("match_id", *ELO_FEATURES)
    # Prices move as landed; the columns made from them would be larger.
    joined = chosen.select(*MATCH_COLUMNS, *PRICE_COLUMNS).join(sides, "match_id", "left").join(ratings, "match_id", "left")
    found = [c for c in joined.columns if c not in (*MATCH_COLUMNS, *PRICE_COLUMNS)]
    carry = tuple(c for c in (*MATCH_COLUMNS, *found) if c not in ("match_id", "season", "over_25"))
    return add_derived_features(match_quotes(joined, carry).select(*MATCH_COLUMNS, *market_columns(), *found))


def add_derived_features(df: DataFrame) -> DataFrame:
    """Combined scoring form of both sides and an attack-versus-defence proxy."""
    return df.withColumns(
        {
            "combined_goals_avg5": (F.col("home_goals_for_avg5") + F.col("away_goals_for_avg5")) / 2,
            "attack_proxy": (
                (F.col("home_goals_for_avg5") + F.col("away_goals_against_avg5"))
                + (F.col("away_goals_for_avg5") + F.col("home_goals_against_avg5"))
            )
            / 2,
        }
    )


def audit_no_outcomes(df: DataFrame) -> None:
    """Raise when a feature table carries a column that holds the match result."""
    leaked = [c for c in df.columns if c in OUTCOME_COLUMNS]
    if leaked:
        raise ValueError(f"feature table contains outcome columns: {leaked}")


def build_feature_table(tables, version: str = "v1") -> DataFrame:
    """The versioned pre-match feature table.

    One row per stored match: keys and kickoff, every feature family, the
    derived features, ``feature_version``, ``computed_at`` (the kickoff, an
    exclusive cutoff: only earlier information is used) and ``is_neutral``.
    """
    df = tables.feature_frame.select(
        "match_id", "div", "season", "kickoff_utc", *ALL_FEATURES, *DERIVED_FEATURES,
        F.lit(version).alias("feature_version"), F.col("kickoff_utc").alias("computed_at"), F.lit(False).alias("is_neutral"),
    )
    audit_no_outcomes(df)
    return df


def versioned_features(frame: DataFrame, version: str) -> DataFrame:
    """The feature frame under its stored names, for one version of the stored features.

    ``computed_at_utc`` is the kickoff: only earlier information went in.
    Player absences have no source and stay NULL.
    """
    stems = {
        "goals_scored_avg5": "goals_for_avg5", "goals_conceded_avg5": "goals_against_avg5", "shots_avg5": "shots_avg5",
        "shots_on_target_avg5": "shots_on_target_avg5", "wins_last5": "wins_last5", "clean_sheets_last5": "clean_sheets_last5",
        "over25_last5": "over25_last5", "goals_scored_avg3": "goals_for_avg3", "goals_conceded_avg3": "goals_against_avg3",
        "xg_for_avg5": "xg_for_avg5", "xg_against_avg5": XG_AGAINST,
    }
    priced = F.coalesce(*[f"{book}_implied_prob_over" for book in ("pin", "b365", "avg", "max")]).isNotNull()
    out = frame.select(
        "match_id", F.lit(version).alias("feature_version"), F.col("kickoff_utc").alias("computed_at_utc"),
        *[F.col(f"{side}_{have}").alias(f"{side}_{name}") for side in SIDES for name, have in stems.items()],
        *DERIVED_FEATURES, "home_rest_days", "away_rest_days", F.col("rest_diff").alias("rest_differential"),
        *[F.col(f"{side}_matches_14d").alias(f"{side}_matches_in_14_days") for side in SIDES],
        F.lit(False).alias("is_neutral"), "home_elo", "away_elo", F.col("elo_diff").alias("elo_differential"),
        *[c for c in MARKET_FEATURES if c != "prob_movement"],
        F.col("pin_margin").alias("opening_margin"), F.when(priced, F.lit(0.0)).alias("odds_movement_over"),
        *[F.lit(None).cast("int").alias(f"{side}_key_absences") for side in SIDES],
    )
    audit_no_outcomes(out)
    return out


def perturb_results_from(feed: DataFrame, cutoff: str) -> DataFrame:
    """The landed feed with every result from season ``cutoff`` on changed.

    Full-time goals gain one on each side (which flips totals around 2.5 and
    many outcomes) and the shot counts gain two.  Used to show that features
    of earlier matches do not read later results.
    """
    from overround.functions.parse import text_to_count
    from overround.functions.timeutil import season_from_feed_file

    later = season_from_feed_file(F.col("feed_file")) >= F.lit(cutoff)

    def bump(c: str, by: int) -> Column:
        v = text_to_count(c)
        return F.when(later & v.isNotNull(), (v + by).cast("string")).otherwise(F.col(c)).alias(c)

    changed = {"fthg": 1, "ftag": 1, "h_shots": 2, "a_shots": 2}
    return feed.select(*[bump(c, changed[c]) if c in changed else F.col(c) for c in feed.columns])


def leakage_audit(original: DataFrame, perturbed: DataFrame, cutoff: str, features: list[str]) -> DataFrame:
    """Per feature: matches before ``cutoff`` compared and how many changed under the perturbation.

    A feature passes when no value of a match before the cutoff season
    changes (values compared null-safe).  A first row reports outcome
    columns found in the feature table (none allowed).
    """
    a = original.where(F.col("season") < cutoff).select("match_id", *features)
    b = perturbed.where(F.col("season") < cutoff).select("match_id", *[F.col(c).alias(f"__p_{c}") for c in features])
    j = a.join(b, "match_id")
    agg = j.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.when(~F.col(c).eqNullSafe(F.col(f"__p_{c}")), 1)).alias(c) for c in features],
    )
    per_feature = agg.unpivot(["__n"], features, "feature", "n_changed").select(
        F.lit("unchanged_before_cutoff").alias("check"),
        "feature",
        F.col("__n").cast("bigint").alias("n_compared"),
        F.col("n_changed").cast("bigint"),
    )
    leaked = [c for c in original.columns if c in OUTCOME_COLUMNS]
    spark = original.sparkSession
    outcome = spark.range(1).select(
        F.lit("no_outcome_columns").alias("check"),
        F.lit(",".join(leaked) if leaked else None).cast("string").alias("feature"),
        F.lit(len(original.columns)).cast("bigint").alias("n_compared"),
        F.lit(len(leaked)).cast("bigint").alias("n_changed"),
    )
    return outcome.unionByName(per_feature).withColumn("cutoff_season", F.lit(cutoff)).withColumn(
        "passed", F.col("n_changed") == 0
    )
