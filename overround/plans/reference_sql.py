"""Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

Each statement runs over the landed tables registered as views under their
own names (``match_feed``, ``team_aliases``, ``competitions``,
``bookmakers``, ``xg_pages``, ``predictions``).  They re-derive the stored
tables from the raw feeds with the same rules as the Spark jobs, written
independently and without any of the jobs' partitioning tricks, so that the
tests can compare the two.

Rounding: Spark rounds a double through its shortest decimal text; the SQL
casts to DECIMAL before rounding to get the same half-up or half-even result.
"""

from __future__ import annotations


def _num(x: str) -> str:
    return f"try_cast(trim({x}) AS DOUBLE)"


def _count(x: str) -> str:
    """Feed text read as a number and truncated to an int; junk gives NULL."""
    d = _num(x)
    return f"(CASE WHEN NOT isnan({d}) AND abs({d}) < 2000000000 THEN CAST(trunc({d}) AS INTEGER) END)"


def _price(x: str) -> str:
    """A valid decimal price (a finite number above 1) or NULL."""
    d = _num(x)
    return f"(CASE WHEN NOT isnan({d}) AND NOT isinf({d}) AND {d} > 1 THEN {d} END)"


def _up(e: str, n: int) -> str:
    return f"CAST(round(CAST(({e}) AS DECIMAL(38,12)), {n}) AS DOUBLE)"


def _even(e: str, n: int) -> str:
    return f"CAST(round_even(CAST(({e}) AS DECIMAL(38,12)), {n}) AS DOUBLE)"


_DATE_RE = r"^(\d{2})/(\d{2})/(\d{4}|\d{2})$"
_TIME_RE = r"^(\d{2}):(\d{2})$"
_STATS = [("shots", "shots"), ("shots_target", "shots_on_target"), ("corners", "corners"),
          ("fouls", "fouls"), ("yellow", "yellow_cards"), ("red", "red_cards")]
_PRICES = [f"{b}_{s}25" for b in ("b365", "p", "avg", "max", "b365c") for s in ("over", "under")]


def _local_date(md: str) -> str:
    y = f"regexp_extract({md}, '{_DATE_RE}', 3)"
    year = f"(CASE WHEN length({y}) = 4 THEN CAST({y} AS INTEGER) ELSE 2000 + CAST({y} AS INTEGER) END)"
    return (
        f"(CASE WHEN regexp_matches({md}, '{_DATE_RE}') THEN try_cast(CAST({year} AS VARCHAR) || '-' || "
        f"lpad(regexp_extract({md}, '{_DATE_RE}', 2), 2, '0') || '-' || lpad(regexp_extract({md}, '{_DATE_RE}', 1), 2, '0') AS DATE) END)"
    )


def _wall_time(mt: str) -> str:
    h = f"try_cast(regexp_extract({mt}, '{_TIME_RE}', 1) AS INTEGER)"
    m = f"try_cast(regexp_extract({mt}, '{_TIME_RE}', 2) AS INTEGER)"
    return f"(CASE WHEN regexp_matches({mt}, '{_TIME_RE}') AND {h} < 24 AND {m} < 60 THEN make_time({h}, {m}, 0) ELSE TIME '15:00:00' END)"


# The feed's text columns in alphabetical order: they order rows that repeat a landing key.
_FEED_TEXT = (
    "a_corners", "a_fouls", "a_red", "a_shots", "a_shots_target", "a_yellow", "avg_over25", "avg_under25", "away_team",
    "b365_over25", "b365_under25", "b365c_over25", "b365c_under25", "div", "ftag", "fthg", "ftr", "h_corners", "h_fouls",
    "h_red", "h_shots", "h_shots_target", "h_yellow", "home_team", "htag", "hthg", "htr", "match_date", "match_time",
    "max_over25", "max_under25", "p_over25", "p_under25", "referee",
)
# NULL comes before every text.
_LANDED = "[" + ", ".join(f"coalesce('+' || f.{c}, '')" for c in _FEED_TEXT) + "]"
_FIRST_LANDING_ORDER = "landed_at, feed_file, line_no, landed"
_LATEST_RESULT_ORDER = (
    "(goals_home IS NOT NULL AND goals_away IS NOT NULL) DESC, landed_at DESC, feed_file DESC, line_no DESC, landed DESC"
)

# The stored tables re-derived from the landed feed: team lookup, parsed and
# validated feed rows, the first valid landing per match, matches, odds and
# team statistics.
STORED_TABLES_CTE = f"""
alias_spellings AS (
    SELECT trim(fdco_name) AS spelling, trim(canonical_name) AS canonical_name,
           coalesce(short_code, upper(substr(trim(canonical_name), 1, 3))) AS team_code FROM team_aliases
    UNION ALL
    SELECT trim(canonical_name), trim(canonical_name),
           coalesce(short_code, upper(substr(trim(canonical_name), 1, 3))) FROM team_aliases
),
feed_lookup AS (
    SELECT spelling, min(canonical_name) AS canonical_name, min(team_code) AS team_code
    FROM alias_spellings WHERE spelling IS NOT NULL
    GROUP BY spelling HAVING count(DISTINCT canonical_name) = 1
),
feed_parsed AS (
    SELECT f.feed_file, f.line_no, CAST(f.landed_at AS TIMESTAMP) AS landed_at, {_LANDED} AS landed, f.div, f.match_date,
           f.home_team AS raw_home, f.away_team AS raw_away,
           h.canonical_name AS home_team, h.team_code AS home_code,
           a.canonical_name AS away_team, a.team_code AS away_code,
           c.short_code AS comp_code,
           {_local_date("trim(f.match_date)")} AS local_date,
           {_wall_time("trim(f.match_time)")} AS wall_time,
           CASE WHEN regexp_matches(f.feed_file, '^\\d{{4}}/') THEN '20' || substr(f.feed_file, 1, 2) || '/' || substr(f.feed_file, 3, 2) END AS season,
           {_count("f.fthg")} AS goals_home, {_count("f.ftag")} AS goals_away,
           {_count("f.hthg")} AS ht_goals_home, {_count("f.htag")} AS ht_goals_away,
           nullif(trim(f.ftr), '') AS result_ftr,
           {", ".join(f"{_count('f.' + s + '_' + raw)} AS {s}_{raw}" for raw, _ in _STATS for s in ("h", "a"))},
           {", ".join(f"{_price('f.' + p)} AS {p}" for p in _PRICES)}
    FROM match_feed f
    LEFT JOIN feed_lookup h ON h.spelling = trim(f.home_team)
    LEFT JOIN feed_lookup a ON a.spelling = trim(f.away_team)
    LEFT JOIN competitions c ON c.fdco_code = f.div
),
feed_checked AS (
    SELECT *,
           CASE WHEN coalesce(trim(raw_home), '') = '' OR coalesce(trim(raw_away), '') = '' OR coalesce(trim(match_date), '') = '' THEN 'missing_field'
                WHEN home_team IS NULL OR away_team IS NULL THEN 'unknown_team'
                WHEN local_date IS NULL THEN 'bad_date' END AS reason,
           timezone('UTC', timezone('Europe/London', local_date + wall_time)) AS kickoff_utc
    FROM feed_parsed
),
feed_valid AS (
    SELECT *, goals_home + goals_away AS total_goals, goals_home + goals_away > 2 AS over_25,
           comp_code || '_' || replace(season, '/', '') || '_' || strftime(kickoff_utc, '%Y%m%d') || '_' || home_code || away_code AS match_id
    FROM feed_checked WHERE reason IS NULL AND comp_code IS NOT NULL AND season IS NOT NULL
),
chosen AS (
    SELECT * FROM feed_valid
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {_FIRST_LANDING_ORDER}) = 1
),
matches AS (
    SELECT match_id, div, season, kickoff_utc, home_team, away_team, goals_home, goals_away,
           ht_goals_home, ht_goals_away, result_ftr, total_goals, over_25 FROM chosen
),
played AS (SELECT * FROM matches WHERE total_goals IS NOT NULL),
price_pairs AS (
    SELECT match_id, 1 AS bookmaker_id, b365_over25 AS o, b365_under25 AS u, 1 AS pri FROM chosen
    UNION ALL SELECT match_id, 2, p_over25, p_under25, 1 FROM chosen
    UNION ALL SELECT match_id, 4, avg_over25, avg_under25, 1 FROM chosen
    UNION ALL SELECT match_id, 5, max_over25, max_under25, 1 FROM chosen
    UNION ALL SELECT match_id, 1, b365c_over25, b365c_under25, 2 FROM chosen
),
odds_raw AS (
    SELECT * FROM price_pairs WHERE o IS NOT NULL AND u IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, bookmaker_id ORDER BY pri) = 1
),
odds AS (
    SELECT match_id, CAST(bookmaker_id AS INTEGER) AS bookmaker_id, 'ou25' AS market_type, 'closing' AS snapshot_type, 2.5 AS line,
           {_up("o", 4)} AS odds_over, {_up("u", 4)} AS odds_under,
           {_up("(1/o) / (1/o + 1/u)", 6)} AS implied_prob_over,
           {_up("(1/u) / (1/o + 1/u)", 6)} AS implied_prob_under,
           {_up("1/o + 1/u - 1", 6)} AS margin,
           1/o + 1/u - 1 AS raw_margin
    FROM odds_raw
),
odds_m AS (
    SELECT o.*, m.season, m.over_25, b.short_code AS bookmaker
    FROM odds o JOIN matches m USING (match_id) JOIN bookmakers b ON b.bookmaker_id = o.bookmaker_id
),
both_books AS (
    SELECT m.match_id, m.season, m.over_25,
           p.implied_prob_over AS pin_prob, b.implied_prob_over AS b365_prob,
           p.margin AS pin_margin, b.margin AS b365_margin, p.odds_over AS pin_odds_over
    FROM matches m JOIN odds p ON p.match_id = m.match_id AND p.bookmaker_id = 2
    JOIN odds b ON b.match_id = m.match_id AND b.bookmaker_id = 1
),
sharp_played AS (
    SELECT m.match_id, m.season, o.implied_prob_over AS p, o.odds_over AS o, o.odds_under AS u,
           CAST(m.over_25 AS DOUBLE) AS y
    FROM played m JOIN odds o ON o.match_id = m.match_id AND o.bookmaker_id = 2
),
team_rows AS (
    SELECT home_team AS team, TRUE AS is_home, season, total_goals, over_25 FROM played
    UNION ALL SELECT away_team, FALSE, season, total_goals, over_25 FROM played
)
"""


def _with(body: str, extra: str = "") -> str:
    return "WITH " + STORED_TABLES_CTE + (", " + extra if extra else "") + "\n" + body


BUILD_MATCHES = _with("SELECT * FROM matches")

QUARANTINED_FEED_ROWS = _with(
    "SELECT feed_file, line_no, landed_at, raw_home, raw_away, reason FROM feed_checked WHERE reason IS NOT NULL"
)

RESOLVED_TEAM_NAMES = _with("""
SELECT n.feed_name, l.canonical_name, l.team_code AS short_code
FROM (SELECT DISTINCT trim(home_team) AS feed_name FROM match_feed WHERE home_team IS NOT NULL
      UNION SELECT DISTINCT trim(away_team) FROM match_feed WHERE away_team IS NOT NULL) n
LEFT JOIN feed_lookup l ON l.spelling = n.feed_name
""")

SEEDED_TEAM_IDS = """
SELECT CAST(row_number() OVER (ORDER BY CAST(canonical_name AS BLOB)) AS BIGINT) AS team_id, canonical_name,
       coalesce(short_code, upper(substr(canonical_name, 1, 3))) AS short_code, comp_code
FROM team_aliases
"""

ALIAS_CONFLICTS = """
WITH s AS (
    SELECT 'fdco' AS source, trim(fdco_name) AS spelling, trim(canonical_name) AS canonical_name FROM team_aliases
    UNION ALL SELECT 'understat', trim(coalesce(understat_name, canonical_name)), trim(canonical_name) FROM team_aliases
    UNION ALL SELECT 'api_football', trim(api_football_name), trim(canonical_name) FROM team_aliases
    UNION ALL SELECT 'all', trim(canonical_name), trim(canonical_name) FROM team_aliases
    UNION ALL SELECT src, trim(canonical_name), trim(canonical_name) FROM team_aliases, (VALUES ('fdco'), ('understat'), ('api_football')) v(src)
)
SELECT source, spelling, CAST(count(DISTINCT canonical_name) AS BIGINT) AS n_teams, list_sort(list(DISTINCT canonical_name)) AS teams
FROM s WHERE spelling IS NOT NULL GROUP BY source, spelling HAVING count(DISTINCT canonical_name) >= 2
"""

ODDS_SNAPSHOTS = _with(
    "SELECT match_id, bookmaker_id, market_type, snapshot_type, line, odds_over, odds_under, implied_prob_over, implied_prob_under, margin FROM odds"
)

TEAM_MATCH_STATS = _with(f"""
SELECT match_id, home_team AS team, TRUE AS is_home, {", ".join(f"h_{raw} AS {name}" for raw, name in _STATS)},
       CAST(NULL AS DOUBLE) AS xg_for, CAST(NULL AS DOUBLE) AS xg_against FROM chosen
UNION ALL
SELECT match_id, away_team, FALSE, {", ".join(f"a_{raw}" for raw, _ in _STATS)}, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM chosen
""")

LATEST_RESULTS = _with("""
SELECT match_id, kickoff_utc, goals_home, goals_away, total_goals, over_25, landed_at FROM feed_valid
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY {_LATEST_RESULT_ORDER}) = 1
""".replace("{_LATEST_RESULT_ORDER}", _LATEST_RESULT_ORDER))

MATCH_KEYS = _with("SELECT CAST(row_number() OVER (ORDER BY kickoff_utc, match_id) AS BIGINT) AS match_key, match_id FROM matches")

SEASON_CONSISTENCY = _with("""
SELECT match_id, season, date_season, kickoff_utc FROM (
    SELECT *, printf('%d/%02d', sy, (sy + 1) % 100) AS date_season
    FROM (SELECT *, CASE WHEN month(kickoff_utc) >= 8 THEN year(kickoff_utc) ELSE year(kickoff_utc) - 1 END AS sy FROM matches)
) WHERE date_season <> season
""")

FEED_LANDING_AUDIT = """
WITH d AS (SELECT feed_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM match_feed) GROUP BY feed_file)
SELECT f.feed_file, count(DISTINCT landed_at) AS landings, count(*) AS rows,
       CAST(count(*) - any_value(d.distinct_rows) AS BIGINT) AS exact_repeats,
       count(DISTINCT line_no) AS distinct_lines,
       count(*) FILTER (WHERE coalesce(trim(fthg), '') = '' OR coalesce(trim(ftag), '') = '') AS no_result,
       count(*) FILTER (WHERE coalesce(trim(p_over25), '') = '' OR coalesce(trim(p_under25), '') = '') AS no_sharp_price,
       CAST(min(landed_at) AS TIMESTAMP) AS first_landed, CAST(max(landed_at) AS TIMESTAMP) AS last_landed
FROM match_feed f JOIN d USING (feed_file) GROUP BY f.feed_file
"""

MARGIN_ANOMALIES = _with("""
SELECT match_id, bookmaker_id, odds_over, odds_under, raw_margin AS margin,
       CASE WHEN raw_margin < -0.02 THEN 'low' ELSE 'high' END AS kind
FROM odds WHERE raw_margin < -0.02 OR raw_margin > 0.20
""")

ODDS_MOVEMENT = _with("""
SELECT match_id, b365_over25 AS open_odds, b365c_over25 AS close_odds,
       b365_over25 - b365c_over25 AS odds_movement, 1/b365c_over25 - 1/b365_over25 AS prob_movement
FROM chosen WHERE b365_over25 IS NOT NULL AND b365c_over25 IS NOT NULL
""")

SEASON_SUMMARY = _with(f"""
SELECT div, season, count(*) AS matches, count(*) FILTER (WHERE over_25) AS overs,
       {_up("avg(CAST(over_25 AS DOUBLE))", 4)} AS over_rate, {_up("avg(total_goals)", 2)} AS avg_goals
FROM played GROUP BY div, season
""")

MONTHLY_OVER25_RATE = _with(f"""
SELECT CAST(month(kickoff_utc) AS INTEGER) AS month, count(*) AS matches,
       {_up("avg(CAST(over_25 AS DOUBLE))", 4)} AS over_rate, {_up("avg(total_goals)", 2)} AS avg_goals
FROM played GROUP BY 1
""")

GOALS_DISTRIBUTION = _with(f"""
SELECT total_goals, count(*) AS n, {_up("count(*) / sum(count(*)) OVER ()", 4)} AS share FROM played GROUP BY total_goals
""")

RESULT_DISTRIBUTION = _with(f"""
SELECT season, result_ftr, count(*) AS n, {_up("count(*) / sum(count(*)) OVER (PARTITION BY season)", 4)} AS share
FROM played WHERE result_ftr IN ('H', 'D', 'A') GROUP BY season, result_ftr
""")

BOOKMAKER_MARGIN_BY_SEASON = _with(f"""
SELECT bookmaker, season, count(*) AS n, {_up("avg(100 * margin)", 3)} AS avg_margin_pct,
       {_up("min(100 * margin)", 3)} AS min_margin_pct, {_up("max(100 * margin)", 3)} AS max_margin_pct,
       {_up("stddev_samp(100 * margin)", 3)} AS std_margin_pct
FROM odds_m GROUP BY bookmaker, season
""")

IMPLIED_PROB_SUMMARY = _with(f"""
SELECT bookmaker, count(*) AS n, {_up("avg(implied_prob_over)", 4)} AS mean_prob, {_up("stddev_samp(implied_prob_over)", 4)} AS std_prob,
       {_up("quantile_cont(implied_prob_over, 0.25)", 4)} AS p25, {_up("quantile_cont(implied_prob_over, 0.5)", 4)} AS median,
       {_up("quantile_cont(implied_prob_over, 0.75)", 4)} AS p75
FROM odds_m GROUP BY bookmaker
""")

ODDS_DISTRIBUTION_BY_BOOKMAKER = _with(f"""
SELECT bookmaker, count(*) AS n, {_up("min(odds_over)", 3)} AS min_odds,
       {", ".join(f"{_up(f'quantile_cont(odds_over, {q})', 3)} AS p{int(q * 100)}" for q in (0.1, 0.25, 0.5, 0.75, 0.9))},
       {_up("max(odds_over)", 3)} AS max_odds
FROM odds_m GROUP BY bookmaker
""")

SHARP_ODDS_BY_SEASON = _with(f"""
SELECT season, count(*) AS n, {_up("avg(odds_over)", 3)} AS avg_odds_over, {_up("avg(odds_under)", 3)} AS avg_odds_under,
       {_up("avg(implied_prob_over)", 4)} AS avg_prob_over, {_up("avg(100 * margin)", 3)} AS avg_margin_pct
FROM odds_m WHERE bookmaker_id = 2 GROUP BY season
""")

SHARP_VS_RECREATIONAL_MARGIN = _with(
    "SELECT match_id, season, b365_margin - pin_margin AS margin_gap, pin_prob - b365_prob AS prob_gap FROM both_books"
)

BOOKMAKER_PROB_DIVERGENCE = _with(
    f"SELECT match_id, pin_prob, b365_prob, {_up('abs(pin_prob - b365_prob)', 4)} AS divergence, over_25 FROM both_books"
)

HIGH_DIVERGENCE_MATCHES = _with(
    f"SELECT * FROM (SELECT match_id, pin_prob, b365_prob, {_up('abs(pin_prob - b365_prob)', 4)} AS divergence, over_25 FROM both_books) WHERE divergence >= 0.05"
)

DIVERGENCE_BANDS = _with("""
SELECT direction, band, count(*) AS n, avg(CAST(over_25 AS DOUBLE)) AS over_rate, avg(pin_prob) AS mean_pin_prob FROM (
    SELECT *, CASE WHEN gap > 0 THEN 'pin_higher' WHEN gap < 0 THEN 'b365_higher' ELSE 'equal' END AS direction,
           CASE WHEN abs(gap) < 2 THEN '<2' WHEN abs(gap) < 3 THEN '2-3' WHEN abs(gap) < 5 THEN '3-5' ELSE '>=5' END AS band
    FROM (SELECT *, 100 * (pin_prob - b365_prob) AS gap FROM both_books WHERE over_25 IS NOT NULL)
) GROUP BY direction, band
""")


def _quantile_binned(probs: list[float], name: str) -> str:
    return f"""
edges AS (SELECT list_distinct(list_sort(quantile_cont(p, {probs}))) AS e FROM sharp_played),
binned AS (
    SELECT s.*, greatest(1, len(list_filter(e, lambda x: x < s.p))) AS {name}
    FROM sharp_played s, edges
)"""


SHARP_EFFICIENCY_DECILES = _with("""
SELECT CAST(decile AS INTEGER) AS decile, count(*) AS n, avg(p) AS mean_prob, avg(y) AS actual_rate,
       avg(y) - avg(p) AS edge, avg(y) * avg(o) - 1 AS roi
FROM binned GROUP BY decile
""", _quantile_binned([i / 10 for i in range(11)], "decile"))

QUARTILE_EDGE_BY_SEASON = _with("""
SELECT season, CAST(quartile AS INTEGER) AS quartile, count(*) AS n, avg(p) AS mean_prob, avg(y) AS actual_rate,
       avg(y) - avg(p) AS edge, avg(y) * avg(o) - 1 AS roi
FROM binned GROUP BY season, quartile
UNION ALL
SELECT 'ALL', CAST(quartile AS INTEGER), count(*), avg(p), avg(y), avg(y) - avg(p), avg(y) * avg(o) - 1
FROM binned GROUP BY quartile
""", _quantile_binned([0.0, 0.25, 0.5, 0.75, 1.0], "quartile"))

SEASON_PRICING_GAP = _with("""
SELECT season, count(*) AS n, avg(y) AS actual_rate, avg(p) AS mean_prob, avg(y) - avg(p) AS pricing_gap, avg(o - u) AS price_gap
FROM sharp_played GROUP BY season
""")

MARKET_CALIBRATION_BINS = _with("""
SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(p) AS mean_prob, avg(y) AS actual_rate, avg(y) - avg(p) AS error FROM (
    SELECT r.*, 1 + (CASE WHEN p > lo + 1 * step THEN 1 ELSE 0 END) + (CASE WHEN p > lo + 2 * step THEN 1 ELSE 0 END)
             + (CASE WHEN p > lo + 3 * step THEN 1 ELSE 0 END) + (CASE WHEN p > lo + 4 * step THEN 1 ELSE 0 END)
             + (CASE WHEN p > lo + 5 * step THEN 1 ELSE 0 END) + (CASE WHEN p > lo + 6 * step THEN 1 ELSE 0 END)
             + (CASE WHEN p > lo + 7 * step THEN 1 ELSE 0 END) + (CASE WHEN p > lo + 8 * step THEN 1 ELSE 0 END)
             + (CASE WHEN p > lo + 9 * step THEN 1 ELSE 0 END) AS bin
    FROM pin_rows r, (SELECT min(p) AS lo, (max(p) - min(p)) / 10.0 AS step FROM pin_rows)
) GROUP BY bin
""", """pin_rows AS (SELECT implied_prob_over AS p, CAST(over_25 AS DOUBLE) AS y FROM odds_m WHERE bookmaker = 'PIN' AND over_25 IS NOT NULL)""")

MARKET_CALIBRATION_METRICS = _with("""
SELECT bookmaker, count(*) AS n, avg(p) - avg(y) AS bias, avg((p - y) * (p - y)) AS brier,
       -avg(y * ln(p + 1e-9) + (1 - y) * ln(1 - p + 1e-9)) AS log_loss
FROM (SELECT bookmaker, implied_prob_over AS p, CAST(over_25 AS DOUBLE) AS y FROM odds_m WHERE over_25 IS NOT NULL)
GROUP BY bookmaker
""")

_TEAM_RATES = f"""
team_rates AS (
    SELECT team, home_matches, home_rate, away_matches, away_rate, {_up("(home_rate + away_rate) / 2", 4)} AS combined_rate FROM (
        SELECT team, count(*) FILTER (WHERE is_home) AS home_matches,
               {_up("avg(CAST(over_25 AS DOUBLE)) FILTER (WHERE is_home)", 4)} AS home_rate,
               count(*) FILTER (WHERE NOT is_home) AS away_matches,
               {_up("avg(CAST(over_25 AS DOUBLE)) FILTER (WHERE NOT is_home)", 4)} AS away_rate
        FROM team_rows GROUP BY team
    ) WHERE home_matches > 0 AND away_matches > 0
)"""

TEAM_OVER25_RATES = _with("SELECT * FROM team_rates", _TEAM_RATES)

TEAM_SEASON_OVER25 = _with(f"""
SELECT team, season, count(*) AS matches, {_up("avg(CAST(over_25 AS DOUBLE))", 4)} AS over_rate, {_up("avg(total_goals)", 2)} AS avg_goals
FROM team_rows GROUP BY team, season
""")

TOP_BOTTOM_TEAMS = _with("""
SELECT 'top' AS "end", CAST(rank AS INTEGER) AS rank, team, combined_rate FROM (
    SELECT team, combined_rate, row_number() OVER (ORDER BY combined_rate DESC, team) AS rank FROM team_rates) WHERE rank <= 8
UNION ALL
SELECT 'bottom', CAST(rank AS INTEGER), team, combined_rate FROM (
    SELECT team, combined_rate, row_number() OVER (ORDER BY combined_rate ASC, team) AS rank FROM team_rates) WHERE rank <= 8
""", _TEAM_RATES)

TEAM_SEASON_MATRIX = _with(f"""
SELECT team, {", ".join(f"max(over_rate) FILTER (WHERE season = '{s}') AS s{s.replace('/', '_')}" for s in ("2019/20", "2020/21", "2021/22", "2022/23", "2023/24"))}
FROM ts GROUP BY team HAVING sum(matches) >= 50
""", f"""ts AS (SELECT team, season, count(*) AS matches, {_up("avg(CAST(over_25 AS DOUBLE))", 4)} AS over_rate FROM team_rows GROUP BY team, season)""")

ODDS_COVERAGE = _with(f"""
SELECT bookmaker, season, matches, total, {_up("100.0 * matches / total", 1)} AS coverage_pct FROM (
    SELECT o.bookmaker, o.season, count(DISTINCT o.match_id) AS matches, any_value(t.total) AS total
    FROM odds_m o JOIN (SELECT season, count(*) AS total FROM matches GROUP BY season) t USING (season)
    GROUP BY o.bookmaker, o.season
    UNION ALL
    SELECT bookmaker, 'ALL', count(DISTINCT match_id), (SELECT count(*) FROM matches) FROM odds_m GROUP BY bookmaker
)
""")

MARGIN_TRENDS = _with("""
SELECT season, bookmaker, avg_margin_pct,
       avg_margin_pct - lag(avg_margin_pct) OVER (PARTITION BY bookmaker ORDER BY season) AS change_pp,
       max(avg_margin_pct) FILTER (WHERE bookmaker = 'B365') OVER (PARTITION BY season)
         - max(avg_margin_pct) FILTER (WHERE bookmaker = 'PIN') OVER (PARTITION BY season) AS premium_pp
FROM (SELECT season, bookmaker, avg(100 * margin) AS avg_margin_pct FROM odds_m GROUP BY season, bookmaker)
""")

# ---- stored predictions ---------------------------------------------------------

LATEST_PREDICTIONS_CTE = """
latest AS (
    SELECT * FROM predictions
    QUALIFY row_number() OVER (PARTITION BY model_name, model_version, match_id ORDER BY predicted_at_utc DESC, prediction_id DESC) = 1
),
bets AS (
    SELECT prediction_id, model_name, model_version, match_id, CAST(kickoff_utc AS TIMESTAMP) AS kickoff_utc, test_season,
           prob_over, odds_over, closing_odds_over, y_true, prob_over * odds_over - 1 AS edge
    FROM latest WHERE prob_over * odds_over - 1 >= 0.02 AND odds_over BETWEEN 1.1 AND 10
),
scored AS (
    SELECT model_name, model_version, test_season, match_id, CAST(y_true AS DOUBLE) AS y, prob_over AS p
    FROM latest WHERE prob_over IS NOT NULL AND y_true IS NOT NULL
)
"""


def _ledger_cte(fraction_expr: str, suffix: str = "") -> str:
    """A bankroll ledger: the bankroll before bet k is 1000 times the product of the earlier factors."""
    return f"""
settled{suffix} AS (
    SELECT b.*, {fraction_expr} AS f,
           CASE WHEN y_true = 1 THEN odds_over - 1 ELSE -1.0 END AS r,
           row_number() OVER (PARTITION BY model_name, model_version ORDER BY kickoff_utc, match_id, prediction_id) AS bet_no
    FROM bets b WHERE y_true IS NOT NULL
),
scan{suffix} AS (
    SELECT *, 1000.0 * coalesce(product(greatest(0.0, 1 + f * r)) OVER w_before, 1.0) AS before,
           1000.0 * product(greatest(0.0, 1 + f * r)) OVER w_upto AS after_raw
    FROM settled{suffix}
    WINDOW w_before AS (PARTITION BY model_name, model_version ORDER BY bet_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           w_upto AS (PARTITION BY model_name, model_version ORDER BY bet_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
priced{suffix} AS (
    SELECT *, CASE WHEN before > 0 THEN f * before ELSE 0.0 END AS stake_raw,
           greatest(1000.0, max(after_raw) OVER (PARTITION BY model_name, model_version ORDER BY bet_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS peak
    FROM scan{suffix}
),
ledger{suffix} AS (
    SELECT model_name, model_version, CAST(bet_no AS INTEGER) AS bet_no, prediction_id,
           {_even("stake_raw", 4)} AS stake, {_even("stake_raw * r", 4)} AS pnl,
           {_even("before + stake_raw * r", 4)} AS bankroll_after,
           {_even("(peak - (before + stake_raw * r)) / peak", 4)} AS drawdown,
           {_even("CASE WHEN closing_odds_over > 1 THEN odds_over / closing_odds_over - 1 END", 4)} AS clv,
           test_season, y_true, edge, odds_over
    FROM priced{suffix}
)
"""


_FLAT = "0.01"
_KELLY = "CASE WHEN odds_over > 1 AND prob_over BETWEEN 0 AND 1 THEN least(0.05, 0.25 * greatest(0.0, (prob_over * odds_over - 1) / (odds_over - 1))) ELSE 0.0 END"

SELECTED_VALUE_BETS = "WITH " + LATEST_PREDICTIONS_CTE + "SELECT * FROM bets"

FLAT_STAKE_LEDGER = (
    "WITH " + LATEST_PREDICTIONS_CTE + ", " + _ledger_cte(_FLAT)
    + "SELECT model_name, model_version, bet_no, prediction_id, stake, pnl, bankroll_after, drawdown, clv FROM ledger"
)

KELLY_STAKE_LEDGER = (
    "WITH " + LATEST_PREDICTIONS_CTE + ", " + _ledger_cte(_KELLY)
    + "SELECT model_name, model_version, bet_no, prediction_id, stake, pnl, bankroll_after, drawdown, clv FROM ledger"
)

BACKTEST_SEASON_SUMMARY = (
    "WITH " + LATEST_PREDICTIONS_CTE + ", " + _ledger_cte(_FLAT) + """
SELECT model_name, model_version, coalesce(test_season, 'ALL') AS test_season, count(*) AS n_bets,
       avg(CAST(y_true = 1 AS DOUBLE)) AS hit_rate, sum(stake) AS total_staked, sum(pnl) AS total_pnl,
       CASE WHEN sum(stake) = 0 THEN 0.0 ELSE sum(pnl) / sum(stake) END AS roi
FROM ledger GROUP BY GROUPING SETS ((model_name, model_version, test_season), (model_name, model_version))
"""
)

CLOSING_LINE_VALUE = """
SELECT prediction_id, CASE WHEN closing_odds_over <> 0 THEN odds_over / closing_odds_over - 1 END AS clv,
       CASE WHEN closing_odds_over <> 0 THEN odds_over / closing_odds_over - 1 > 0 END AS beat_close
FROM predictions
"""

FUTURE_LEAKAGE = """
SELECT prediction_id, match_id, CAST(predicted_at_utc AS TIMESTAMP) AS predicted_at_utc, CAST(kickoff_utc AS TIMESTAMP) AS kickoff_utc
FROM predictions WHERE NOT (predicted_at_utc < kickoff_utc)
"""

_AUC_CTE = """
score_counts AS (
    SELECT model_name, model_version, test_season, p, sum(y) AS pos, sum(1 - y) AS neg FROM scored GROUP BY ALL
),
auc AS (
    SELECT model_name, model_version, test_season,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
    FROM (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, model_version, test_season ORDER BY p
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM score_counts)
    GROUP BY ALL
),
fold AS (
    SELECT s.model_name, s.model_version, s.test_season, count(*) AS n, avg(y) AS base_rate, avg((p - y) * (p - y)) AS brier,
           -avg(y * ln(least(greatest(p, 1e-7), 1 - 1e-7)) + (1 - y) * ln(1 - least(greatest(p, 1e-7), 1 - 1e-7))) AS log_loss
    FROM scored s GROUP BY ALL
),
fold_metrics AS (
    SELECT f.model_name, f.model_version, f.test_season, f.n, f.base_rate, a.auc, f.brier,
           CASE WHEN f.base_rate * (1 - f.base_rate) = 0 THEN 0.0 ELSE 1 - f.brier / (f.base_rate * (1 - f.base_rate)) END AS bss,
           f.log_loss
    FROM fold f LEFT JOIN auc a USING (model_name, model_version, test_season)
)
"""

PREDICTION_FOLD_METRICS = "WITH " + LATEST_PREDICTIONS_CTE + ", " + _AUC_CTE + f"""
SELECT model_name, model_version, test_season, n, {_even("base_rate", 4)} AS base_rate, {_even("auc", 4)} AS auc,
       {_even("brier", 4)} AS brier, {_even("bss", 4)} AS bss, {_even("log_loss", 4)} AS log_loss
FROM fold_metrics
"""

CV_SUMMARY = "WITH " + LATEST_PREDICTIONS_CTE + ", " + _AUC_CTE + f""",
rounded AS (
    SELECT model_name, model_version, {_even("auc", 4)} AS auc, {_even("brier", 4)} AS brier,
           {_even("bss", 4)} AS bss, {_even("log_loss", 4)} AS log_loss FROM fold_metrics
),
s AS (
    SELECT model_name, model_version, count(*) AS folds,
           avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std, avg(brier) AS brier_mean, stddev_pop(brier) AS brier_std,
           avg(bss) AS bss_mean, stddev_pop(bss) AS bss_std, avg(log_loss) AS log_loss_mean, stddev_pop(log_loss) AS log_loss_std
    FROM rounded GROUP BY ALL
)
SELECT s.*, row_number() OVER (ORDER BY bss_mean DESC NULLS LAST, model_name, model_version) = 1 AS is_best,
       auc_mean - (SELECT arg_max(auc_mean, model_version) FROM s WHERE model_name = 'market_lr') AS auc_lift
FROM s
"""

PREDICTION_CALIBRATION_BINS = "WITH " + LATEST_PREDICTIONS_CTE + f"""
SELECT model_name, model_version, CAST(bin AS INTEGER) AS bin, count(*) AS n, {_even("avg(p)", 4)} AS mean_prob,
       {_even("avg(y)", 4)} AS actual_rate, {_even("avg(y)", 4)} - {_even("avg(p)", 4)} AS error
FROM (SELECT *, least(10, 1 + {" + ".join(f"(CASE WHEN p >= {i / 10} THEN 1 ELSE 0 END)" for i in range(1, 10))}) AS bin
      FROM scored WHERE p BETWEEN 0 AND 1)
GROUP BY ALL
"""

SEASON_PENALTY_RESIDUALS = "WITH " + LATEST_PREDICTIONS_CTE + ", " + _AUC_CTE + """
SELECT f.model_name, f.model_version, f.test_season, f.n, f.auc,
       CASE WHEN count(*) OVER m > 1 AND count(f.auc) OVER m = count(*) OVER m
            THEN f.auc - (sum(f.auc) OVER m - f.auc) / (count(*) OVER m - 1) END AS penalty,
       r.mean_residual
FROM fold_metrics f JOIN (SELECT model_name, model_version, test_season, avg(y - p) AS mean_residual FROM scored GROUP BY ALL) r
  USING (model_name, model_version, test_season)
WINDOW m AS (PARTITION BY f.model_name, f.model_version)
"""

NAIVE_BASE_RATE = _with("""
SELECT p.match_id, p.season AS test_season, CAST(p.over_25 AS INTEGER) AS y_true, r.y_prob
FROM played p JOIN (
    SELECT season, sum(o) OVER w / sum(n) OVER w AS y_prob FROM (
        SELECT season, count(*) AS n, count(*) FILTER (WHERE over_25) AS o FROM played GROUP BY season)
    WINDOW w AS (ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
) r USING (season) WHERE r.y_prob IS NOT NULL
""")

RECENCY_WEIGHTS = _with("""
SELECT test_season, alpha, match_id, raw * n / sum(raw) OVER (PARTITION BY test_season, alpha) AS weight FROM (
    SELECT t.season AS test_season, a.alpha, p.match_id,
           exp(-a.alpha * (count(*) OVER f - 1 - (row_number() OVER f - 1)) / count(*) OVER f) AS raw,
           count(*) OVER f AS n
    FROM played p JOIN (SELECT DISTINCT season FROM played) t ON p.season < t.season
    CROSS JOIN (VALUES (0.3), (0.5), (0.7)) a(alpha)
    WINDOW f AS (PARTITION BY t.season, a.alpha ORDER BY p.kickoff_utc, p.match_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
""")

BACKTEST_SUMMARY = (
    "WITH " + LATEST_PREDICTIONS_CTE + ", " + _ledger_cte(_FLAT, "_flat") + ", " + _ledger_cte(_KELLY, "_kelly") + """,
strategies AS (SELECT DISTINCT model_name, model_version FROM predictions),
both_ledgers AS (SELECT 'flat' AS staking, * FROM ledger_flat UNION ALL SELECT 'kelly', * FROM ledger_kelly),
agg AS (
    SELECT staking, model_name, model_version, count(*) AS n_bets, avg(CAST(y_true = 1 AS DOUBLE)) AS hit_rate,
           sum(stake) AS total_staked, sum(pnl) AS total_pnl, arg_max(bankroll_after, bet_no) AS final_bankroll,
           max(drawdown) AS max_drawdown, avg(edge) AS avg_edge, avg(odds_over) AS avg_odds, avg(clv) AS clv_mean,
           avg(CASE WHEN clv IS NOT NULL THEN CAST(clv > 0 AS DOUBLE) END) AS clv_positive_rate
    FROM both_ledgers GROUP BY ALL
)
SELECT s.model_name, s.model_version, k.staking, coalesce(a.n_bets, 0) AS n_bets, coalesce(a.hit_rate, 0.0) AS hit_rate,
       coalesce(a.total_staked, 0.0) AS total_staked, coalesce(a.total_pnl, 0.0) AS total_pnl,
       CASE WHEN coalesce(a.total_staked, 0.0) = 0 THEN 0.0 ELSE a.total_pnl / a.total_staked END AS roi,
       coalesce(a.final_bankroll, 1000.0) AS final_bankroll, coalesce(a.final_bankroll, 1000.0) / 1000.0 - 1 AS bankroll_return,
       coalesce(a.max_drawdown, 0.0) AS max_drawdown, a.avg_edge, a.avg_odds, a.clv_mean, a.clv_positive_rate
FROM strategies s CROSS JOIN (VALUES ('flat'), ('kelly')) k(staking)
LEFT JOIN agg a ON a.model_name = s.model_name AND a.model_version = s.model_version AND a.staking = k.staking
"""
)


def _xg_value(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN 0.0 WHEN NOT isnan(try_cast({x} AS DOUBLE)) THEN try_cast({x} AS DOUBLE) END)"


XG_FIXTURES_CTE = f"""
xg_elements AS (SELECT page_id, league, season, fetched_at, unnest(dates) AS d FROM xg_pages),
xg_played AS (
    SELECT league, season, d.id AS fixture_id, d.h.title AS home_title, d.a.title AS away_title, d.datetime AS dt,
           d.xG.h AS xh, d.xG.a AS xa, CAST(fetched_at AS TIMESTAMP) AS fetched_at, page_id
    FROM xg_elements WHERE d.isResult
),
xg_latest AS (
    SELECT * FROM xg_played
    QUALIFY row_number() OVER (PARTITION BY league, season, fixture_id
        ORDER BY fetched_at DESC, page_id DESC, home_title DESC NULLS LAST, away_title DESC NULLS LAST,
                 dt DESC NULLS LAST, xh DESC NULLS LAST, xa DESC NULLS LAST) = 1
),
xg_fixtures AS (
    SELECT league, season, fixture_id, home_title, away_title, try_strptime(dt, '%Y-%m-%d %H:%M:%S') AS kickoff_utc,
           {_xg_value("xh")} AS xg_home, {_xg_value("xa")} AS xg_away, fetched_at, page_id
    FROM xg_latest WHERE {_xg_value("xh")} IS NOT NULL AND {_xg_value("xa")} IS NOT NULL
),
xg_titles AS (
    SELECT coalesce(understat_name, canonical_name) AS title, min(canonical_name) AS canonical_name
    FROM team_aliases GROUP BY 1 HAVING count(DISTINCT canonical_name) = 1
),
xg_resolved AS (
    SELECT f.*, printf('%d/%02d', try_cast(f.season AS INTEGER), (try_cast(f.season AS INTEGER) + 1) % 100) AS match_season,
           c.fdco_code AS div, th.canonical_name AS home_team, ta.canonical_name AS away_team
    FROM xg_fixtures f LEFT JOIN competitions c ON c.understat_league = f.league
    LEFT JOIN xg_titles th ON th.title = f.home_title LEFT JOIN xg_titles ta ON ta.title = f.away_title
),
xg_links AS (
    SELECT r.*, m.match_id,
           CASE WHEN r.home_team IS NULL OR r.away_team IS NULL THEN 'unresolved'
                WHEN m.match_id IS NULL THEN 'unmatched' ELSE 'linked' END AS status
    FROM xg_resolved r LEFT JOIN matches m
      ON m.div = r.div AND m.season = r.match_season AND m.home_team = r.home_team AND m.away_team = r.away_team
),
match_xg AS (
    SELECT match_id, xg_home, xg_away FROM xg_links WHERE status = 'linked'
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, page_id DESC, fixture_id DESC, xg_home DESC, xg_away DESC) = 1
)
"""

PARSED_XG_PAGES = _with(
    "SELECT league, season, fixture_id, home_title, away_title, kickoff_utc, xg_home, xg_away FROM xg_fixtures", XG_FIXTURES_CTE
)

MATCH_XG_FILLED = _with("""
SELECT s.match_id, s.is_home,
       CASE WHEN s.is_home THEN x.xg_home ELSE x.xg_away END AS xg_for,
       CASE WHEN s.is_home THEN x.xg_away ELSE x.xg_home END AS xg_against
FROM (SELECT match_id, TRUE AS is_home FROM chosen UNION ALL SELECT match_id, FALSE FROM chosen) s
LEFT JOIN match_xg x USING (match_id)
""", XG_FIXTURES_CTE)

XG_LINK_REPORT = _with("""
SELECT league, season, count(*) AS parsed, count(*) FILTER (WHERE status = 'linked') AS linked,
       count(*) FILTER (WHERE status = 'unresolved') AS unresolved, count(*) FILTER (WHERE status = 'unmatched') AS unmatched
FROM (SELECT league, season, fixture_id, min(status) AS status FROM xg_links GROUP BY ALL)
GROUP BY league, season
""", XG_FIXTURES_CTE)

MARKET_FEATURES = _with("""
SELECT m.match_id,
       p.implied_prob_over AS pin_implied_prob_over, p.odds_over AS pin_odds_over, p.odds_under AS pin_odds_under, p.margin AS pin_margin,
       b.implied_prob_over AS b365_implied_prob_over, b.odds_over AS b365_odds_over, b.odds_under AS b365_odds_under, b.margin AS b365_margin,
       a.implied_prob_over AS avg_implied_prob_over, x.implied_prob_over AS max_implied_prob_over,
       abs(p.implied_prob_over - b.implied_prob_over) AS pin_b365_divergence,
       p.implied_prob_over AS opening_implied_prob_over, p.implied_prob_over AS closing_implied_prob_over,
       CASE WHEN p.implied_prob_over IS NOT NULL THEN 0.0 END AS prob_movement
FROM (SELECT DISTINCT match_id FROM odds) m
LEFT JOIN odds p ON p.match_id = m.match_id AND p.bookmaker_id = 2
LEFT JOIN odds b ON b.match_id = m.match_id AND b.bookmaker_id = 1
LEFT JOIN odds a ON a.match_id = m.match_id AND a.bookmaker_id = 4
LEFT JOIN odds x ON x.match_id = m.match_id AND x.bookmaker_id = 5
""")

_TEAM_KICKOFFS = """
team_kickoffs AS (
    SELECT match_id, kickoff_utc, home_team AS team, TRUE AS is_home FROM matches
    UNION ALL SELECT match_id, kickoff_utc, away_team, FALSE FROM matches
)"""

REST_DAYS = _with("""
SELECT match_id, max(rest) FILTER (WHERE is_home) AS home_rest_days, max(rest) FILTER (WHERE NOT is_home) AS away_rest_days,
       max(rest) FILTER (WHERE is_home) - max(rest) FILTER (WHERE NOT is_home) AS rest_diff
FROM (
    SELECT match_id, is_home,
           CAST(floor((epoch_us(kickoff_utc) - epoch_us(lag(kickoff_utc) OVER (PARTITION BY team ORDER BY kickoff_utc, match_id))) / 86400000000.0) AS INTEGER) AS rest
    FROM team_kickoffs
) GROUP BY match_id
""", _TEAM_KICKOFFS)

CONGESTION_14D = _with("""
SELECT match_id, CAST(coalesce(max(n) FILTER (WHERE is_home), 0) AS INTEGER) AS home_matches_14d,
       CAST(coalesce(max(n) FILTER (WHERE NOT is_home), 0) AS INTEGER) AS away_matches_14d
FROM (
    SELECT a.match_id, a.is_home, count(b.match_id) AS n
    FROM team_kickoffs a LEFT JOIN team_kickoffs b
      ON b.team = a.team AND b.kickoff_utc >= a.kickoff_utc - INTERVAL 14 DAY AND b.kickoff_utc < a.kickoff_utc
    GROUP BY a.match_id, a.is_home
) GROUP BY match_id
""", _TEAM_KICKOFFS)


_TEAM_EVENTS_CTE = XG_FIXTURES_CTE + """,
team_events AS (
    SELECT match_id, team, kickoff_utc, is_home, gf AS goals_for, ga AS goals_against,
           CASE WHEN gf IS NOT NULL AND ga IS NOT NULL THEN CAST(gf > ga AS INTEGER) END AS won,
           CASE WHEN gf IS NOT NULL AND ga IS NOT NULL THEN CAST(gf = ga AS INTEGER) END AS drew,
           CASE WHEN gf IS NOT NULL AND ga IS NOT NULL THEN CAST(ga = 0 AS INTEGER) ELSE 0 END AS clean_sheet,
           over_25, shots, shots_on_target, xg_for, xg_against
    FROM (
        SELECT c.match_id, c.home_team AS team, c.kickoff_utc, TRUE AS is_home, c.goals_home AS gf, c.goals_away AS ga,
               CAST(c.over_25 AS INTEGER) AS over_25, c.h_shots AS shots, c.h_shots_target AS shots_on_target,
               x.xg_home AS xg_for, x.xg_away AS xg_against
        FROM chosen c LEFT JOIN match_xg x USING (match_id)
        UNION ALL
        SELECT c.match_id, c.away_team, c.kickoff_utc, FALSE, c.goals_away, c.goals_home,
               CAST(c.over_25 AS INTEGER), c.a_shots, c.a_shots_target, x.xg_away, x.xg_home
        FROM chosen c LEFT JOIN match_xg x USING (match_id)
    )
)"""

TEAM_MATCH_EVENTS = _with("SELECT * FROM team_events", _TEAM_EVENTS_CTE)

_ROLLING_AVG = ["goals_for", "goals_against", "shots", "shots_on_target", "xg_for"]
_ROLLING_SUM = [("won", "wins"), ("clean_sheet", "clean_sheets"), ("over_25", "over25")]
_ROLLING_STEMS = [f"{c}_avg{w}" for c in _ROLLING_AVG for w in (3, 5)] + [f"{stem}_last{w}" for _, stem in _ROLLING_SUM for w in (3, 5)]
_ROLLING_WINDOWS = ",\n           ".join(
    [f"avg({c}) OVER (PARTITION BY team ORDER BY kickoff_utc, match_id ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) AS {c}_avg{w}"
     for c in _ROLLING_AVG for w in (3, 5)]
    + [f"CAST(sum({c}) OVER (PARTITION BY team ORDER BY kickoff_utc, match_id ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) AS DOUBLE) AS {stem}_last{w}"
       for c, stem in _ROLLING_SUM for w in (3, 5)]
)
_ROLLING_PIVOT = ",\n       ".join(
    f"max({stem}) FILTER (WHERE {'is_home' if side == 'home' else 'NOT is_home'}) AS {side}_{stem}"
    for side in ("home", "away") for stem in _ROLLING_STEMS
)

ROLLING_FORM = _with(f"""
SELECT match_id,
       {_ROLLING_PIVOT}
FROM (SELECT match_id, is_home,
           {_ROLLING_WINDOWS}
      FROM team_events)
GROUP BY match_id
""", _TEAM_EVENTS_CTE)


MARGIN_BY_PROB_BAND = _with(f"""
SELECT bookmaker, CAST(band AS INTEGER) AS band, (band - 1) / 10.0 AS band_low, band / 10.0 AS band_high,
       count(*) AS n, avg(100 * margin) AS avg_margin_pct, avg(odds_over) AS avg_odds_over
FROM (SELECT *, least(10, 1 + {" + ".join(f"(CASE WHEN implied_prob_over >= {i / 10} THEN 1 ELSE 0 END)" for i in range(1, 10))}) AS band
      FROM odds_m WHERE implied_prob_over BETWEEN 0 AND 1)
GROUP BY bookmaker, band
""")


ORACLE_SQL: dict[str, str] = {
    "build_matches": BUILD_MATCHES,
    "quarantine_feed_rows": QUARANTINED_FEED_ROWS,
    "resolve_team_names": RESOLVED_TEAM_NAMES,
    "seed_team_ids": SEEDED_TEAM_IDS,
    "alias_conflicts": ALIAS_CONFLICTS,
    "build_odds_snapshots": ODDS_SNAPSHOTS,
    "build_team_match_stats": TEAM_MATCH_STATS,
    "merge_latest_results": LATEST_RESULTS,
    "stream_feed_to_matches": LATEST_RESULTS,
    "assign_match_keys": MATCH_KEYS,
    "season_consistency": SEASON_CONSISTENCY,
    "feed_landing_audit": FEED_LANDING_AUDIT,
    "margin_anomalies": MARGIN_ANOMALIES,
    "odds_movement": ODDS_MOVEMENT,
    "season_summary": SEASON_SUMMARY,
    "monthly_over25_rate": MONTHLY_OVER25_RATE,
    "goals_distribution": GOALS_DISTRIBUTION,
    "result_distribution": RESULT_DISTRIBUTION,
    "bookmaker_margin_by_season": BOOKMAKER_MARGIN_BY_SEASON,
    "implied_prob_summary": IMPLIED_PROB_SUMMARY,
    "odds_distribution_by_bookmaker": ODDS_DISTRIBUTION_BY_BOOKMAKER,
    "sharp_odds_by_season": SHARP_ODDS_BY_SEASON,
    "sharp_vs_recreational_margin": SHARP_VS_RECREATIONAL_MARGIN,
    "bookmaker_prob_divergence": BOOKMAKER_PROB_DIVERGENCE,
    "high_divergence_matches": HIGH_DIVERGENCE_MATCHES,
    "divergence_bands": DIVERGENCE_BANDS,
    "sharp_efficiency_deciles": SHARP_EFFICIENCY_DECILES,
    "quartile_edge_by_season": QUARTILE_EDGE_BY_SEASON,
    "season_pricing_gap": SEASON_PRICING_GAP,
    "market_calibration_bins": MARKET_CALIBRATION_BINS,
    "market_calibration_metrics": MARKET_CALIBRATION_METRICS,
    "team_over25_rates": TEAM_OVER25_RATES,
    "team_season_over25": TEAM_SEASON_OVER25,
    "top_bottom_teams": TOP_BOTTOM_TEAMS,
    "team_season_matrix": TEAM_SEASON_MATRIX,
    "odds_coverage": ODDS_COVERAGE,
    "margin_trends": MARGIN_TRENDS,
    "select_value_bets": SELECTED_VALUE_BETS,
    "flat_stake_ledger": FLAT_STAKE_LEDGER,
    "stream_settle_bets": FLAT_STAKE_LEDGER,
    "kelly_stake_ledger": KELLY_STAKE_LEDGER,
    "backtest_season_summary": BACKTEST_SEASON_SUMMARY,
    "closing_line_value": CLOSING_LINE_VALUE,
    "future_leakage_check": FUTURE_LEAKAGE,
    "prediction_fold_metrics": PREDICTION_FOLD_METRICS,
    "cv_summary": CV_SUMMARY,
    "prediction_calibration_bins": PREDICTION_CALIBRATION_BINS,
    "season_penalty_residuals": SEASON_PENALTY_RESIDUALS,
    "naive_base_rate": NAIVE_BASE_RATE,
    "recency_weights": RECENCY_WEIGHTS,
    "backtest_summary": BACKTEST_SUMMARY,
    "parse_xg_pages": PARSED_XG_PAGES,
    "update_match_xg": MATCH_XG_FILLED,
    "stream_xg_updates": MATCH_XG_FILLED,
    "xg_link_report": XG_LINK_REPORT,
    "market_features": MARKET_FEATURES,
    "rest_days": REST_DAYS,
    "congestion_14d": CONGESTION_14D,
    "team_match_events": TEAM_MATCH_EVENTS,
    "rolling_form": ROLLING_FORM,
    "margin_by_prob_band": MARGIN_BY_PROB_BAND,
}
