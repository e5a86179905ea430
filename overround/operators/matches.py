"""The results feed turned into matches.

Each landed CSV line is parsed and validated on its own (no shuffle); rows of
the same match are then reduced per ``match_id``.  The reduction is a
grouped ``min``/``max`` over a struct whose leading fields are the ordering
keys, which Spark aggregates partially on the map side, so a match (or a
competition) that lands thousands of times costs one small partial row per
task rather than a skewed window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overround.functions.parse import blank_to_null, count_of, number, price_of, text_to_count, trimmed
from overround.functions.timeutil import feed_date, feed_wall_time, local_kickoff_utc, season_from_feed_file, season_of_date

STAT_COLUMNS = {
    "shots": "shots",
    "shots_target": "shots_on_target",
    "corners": "corners",
    "fouls": "fouls",
    "yellow": "yellow_cards",
    "red": "red_cards",
}
PRICE_COLUMNS = [
    f"{book}_{side}25" for book in ("b365", "p", "avg", "max", "b365c") for side in ("over", "under")
]
STAT_FIELDS = [f"{s}_{c}" for c in STAT_COLUMNS for s in ("h", "a")]
# What identifies a landed row; repeated landings of a key are told apart by the rest of their text.
LANDING_KEY = ("landed_at", "feed_file", "line_no")

MATCH_COLUMNS = [
    "match_id", "div", "season", "kickoff_utc", "home_team", "away_team", "goals_home", "goals_away",
    "ht_goals_home", "ht_goals_away", "result_ftr", "total_goals", "over_25",
]


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (trimmed(c) != "")


def parse_feed(feed: DataFrame, lookup: DataFrame, comp_codes: DataFrame) -> DataFrame:
    """Resolve and validate every landed feed row.

    ``reason`` is NULL for a valid row, else the first failing check:
    ``missing_field`` (a team or the date empty), ``unknown_team`` (a trimmed
    name that resolves to no single team), ``bad_date``, ``unknown_competition``
    or ``no_season`` (a feed file without a season code).  ``landed`` keeps the
    row's text, columns in alphabetical order.
    """
    home = lookup.select(
        F.col("spelling").alias("__hn"), F.col("canonical_name").alias("home_team"), F.col("team_code").alias("home_code")
    )
    away = lookup.select(
        F.col("spelling").alias("__an"), F.col("canonical_name").alias("away_team"), F.col("team_code").alias("away_code")
    )
    rows = (
        feed.select(
            *LANDING_KEY, "div", "match_date", "match_time",
            F.col("home_team").alias("raw_home"), F.col("away_team").alias("raw_away"),
            text_to_count("fthg").alias("goals_home"), text_to_count("ftag").alias("goals_away"),
            F.struct(*sorted(c for c in feed.columns if c not in LANDING_KEY)).alias("landed"),
        )
        .withColumn("__hn", trimmed("raw_home"))
        .withColumn("__an", trimmed("raw_away"))
        .join(home, "__hn", "left")
        .join(away, "__an", "left")
        .join(comp_codes, "div", "left")
    )
    # Staged projections: the local date and wall time are parsed once and
    # the kickoff is derived from them once, then referenced by name.
    rows = rows.select(
        "*", feed_date(F.col("match_date")).alias("__local_date"), feed_wall_time(F.col("match_time")).alias("__wall"),
        season_from_feed_file(F.col("feed_file")).alias("season"),
    )
    return rows.select(
        "*",
        F.when(~(_filled("raw_home") & _filled("raw_away") & _filled("match_date")), F.lit("missing_field"))
        .when(F.col("home_team").isNull() | F.col("away_team").isNull(), F.lit("unknown_team"))
        .when(F.col("__local_date").isNull(), F.lit("bad_date"))
        .when(F.col("comp_code").isNull(), F.lit("unknown_competition"))
        .when(F.col("season").isNull(), F.lit("no_season"))
        .alias("reason"),
        local_kickoff_utc(F.col("__local_date"), F.col("__wall")).alias("kickoff_utc"),
    ).withColumn(
        "match_id",
        F.concat_ws(
            "_",
            F.col("comp_code"),
            F.regexp_replace("season", "/", ""),
            F.date_format("kickoff_utc", "yyyyMMdd"),
            F.concat("home_code", "away_code"),
        ),
    ).drop("__hn", "__an", "__local_date", "__wall")


def valid_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("reason").isNull())


def quarantine(rows: DataFrame) -> DataFrame:
    """Every rejected feed row with its first failing reason (repeats kept)."""
    return rows.where(F.col("reason").isNotNull()).select(
        "feed_file", "line_no", "landed_at", "raw_home", "raw_away", "reason"
    )


def _latest_result() -> Column:
    """The row with both goals that landed last, else the row that landed last, for a match's rows."""
    has = F.col("goals_home").isNotNull() & F.col("goals_away").isNotNull()
    return F.max(F.struct(has.alias("has_goals"), *LANDING_KEY, "landed", "kickoff_utc", "goals_home", "goals_away"))


def match_landings(rows: DataFrame) -> DataFrame:
    """One row per match_id: its first valid row in landing order, and its latest result as ``latest``.

    Rows that repeat a landing key are ordered by their text.  Numbers are read
    after the reduction, once per match.
    """
    resolved = ["season", "kickoff_utc", "home_team", "away_team", "home_code", "away_code"]
    # Rows are this wide that sorting them before they are moved, to add up each task's share, would spill them all.
    moved = valid_rows(rows).select("match_id", *LANDING_KEY, "landed", *resolved, "goals_home", "goals_away").repartition("match_id")
    chosen = (
        moved.groupBy("match_id")
        .agg(F.min(F.struct(*LANDING_KEY, "landed", *resolved)).alias("r"), _latest_result().dropFields("landed").alias("latest"))
        .select("match_id", "r.*", "latest")
    )
    total = F.col("goals_home") + F.col("goals_away")
    goals = {"goals_home": "fthg", "goals_away": "ftag", "ht_goals_home": "hthg", "ht_goals_away": "htag"}
    # Staged, so that each text is read as a number once.
    read = chosen.select(
        "match_id", *LANDING_KEY, "landed.div", *resolved,
        *[number(f"landed.{c}").alias(name) for name, c in goals.items()],
        blank_to_null("landed.ftr").alias("result_ftr"),
        *[number(f"landed.{c}").alias(c) for c in (*STAT_FIELDS, *PRICE_COLUMNS)],
        "latest",
    )
    return read.withColumns(
        {c: count_of(F.col(c)) for c in (*goals, *STAT_FIELDS)} | {c: price_of(F.col(c)) for c in PRICE_COLUMNS}
    ).withColumns({"total_goals": total, "over_25": total > 2})


def matches_table(chosen: DataFrame) -> DataFrame:
    return chosen.select(*MATCH_COLUMNS)


def latest_results(rows: DataFrame) -> DataFrame:
    """Per match_id the latest landed row that carries both goals, else the latest valid row.

    Equal to applying rows in landing order as merges
    in which a row without goals never replaces one with goals; the result is
    the same in any arrival order, so re-running or replaying is a no-op.
    """
    return results_table(valid_rows(rows).groupBy("match_id").agg(_latest_result().alias("latest")))


def results_table(matches: DataFrame) -> DataFrame:
    """The latest results of matches, as columns."""
    total = F.col("latest.goals_home") + F.col("latest.goals_away")
    return matches.select(
        "match_id", "latest.kickoff_utc", "latest.goals_home", "latest.goals_away",
        total.alias("total_goals"), (total > 2).alias("over_25"), "latest.landed_at",
    )


def team_match_stats(chosen: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match (home, away) with the six statistics of the chosen row.

    ``carry`` names match columns to keep on both rows.
    """

    def side(is_home: bool) -> Column:
        p = "h" if is_home else "a"
        return F.struct(
            F.col("home_team" if is_home else "away_team").alias("team"),
            F.lit(is_home).alias("is_home"),
            *[F.col(f"{p}_{raw}").alias(name) for raw, name in STAT_COLUMNS.items()],
        )

    return chosen.select("match_id", *carry, F.inline(F.array(side(True), side(False)))).select(
        "match_id", *carry, "team", "is_home", *STAT_COLUMNS.values(),
        F.lit(None).cast("double").alias("xg_for"), F.lit(None).cast("double").alias("xg_against"),
    )


def assign_match_keys(matches: DataFrame, start: int = 0) -> DataFrame:
    """Surrogate keys start+1, start+2, ... in kickoff_utc, match_id order."""
    from overround.operators.ordering import global_row_number

    # Buckets: one kickoff instant, a slice bounded by the fixture calendar.
    keyed = global_row_number(
        matches.select("match_id", "kickoff_utc"), [F.col("kickoff_utc"), F.col("match_id")], "match_key",
        bucket=F.col("kickoff_utc"), start=start,
    )
    return keyed.select(F.col("match_key").cast("bigint"), "match_id")


def season_consistency(matches: DataFrame) -> DataFrame:
    """Matches whose UTC kickoff date lies outside the season of their feed file."""
    return (
        matches.withColumn("date_season", season_of_date(F.to_date("kickoff_utc")))
        .where(F.col("date_season") != F.col("season"))
        .select("match_id", "season", "date_season", "kickoff_utc")
    )


def feed_landing_audit(feed: DataFrame) -> DataFrame:
    """Per feed file: landings, rows, exact repeats, distinct lines, rows lacking results or prices."""
    cols = feed.columns
    # Exact repeats: rows minus distinct rows, nulls compared equal.  Counting
    # duplicates per full row keeps the work a partial aggregation.
    per_row = feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    repeats = per_row.groupBy("feed_file").agg(F.sum(F.col("copies") - 1).alias("exact_repeats"))

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.trim(c) == "")

    main = feed.groupBy("feed_file").agg(
        F.count_distinct("landed_at").alias("landings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count(F.when(blank("fthg") | blank("ftag"), 1)).alias("no_result"),
        F.count(F.when(blank("p_over25") | blank("p_under25"), 1)).alias("no_sharp_price"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return main.join(repeats, "feed_file").select(
        "feed_file", "landings", "rows", F.col("exact_repeats").cast("bigint"), "distinct_lines",
        "no_result", "no_sharp_price", "first_landed", "last_landed",
    )


def approx_team_reach(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per competition: exact row count and HyperLogLog++ estimates of distinct teams and lines."""
    names = F.filter(F.array(F.trim("home_team"), F.trim("away_team")), lambda x: x.isNotNull())
    rows = feed.groupBy("div").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("feed_file", "line_no"), rsd).alias("approx_lines"),
    )
    teams = (
        feed.select("div", F.explode(names).alias("team"))
        .groupBy("div")
        .agg(F.approx_count_distinct("team", rsd).alias("approx_teams"))
    )
    return rows.join(teams, "div", "left").select(
        "div", "rows", F.coalesce("approx_teams", F.lit(0)).cast("bigint").alias("approx_teams"), F.col("approx_lines").cast("bigint")
    )
