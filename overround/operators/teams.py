"""Team dimension: alias lookup, id assignment and alias conflicts.

Feeds spell team names differently.  ``team_aliases`` holds one row per team
with its canonical name and its spelling in each feed.  Lookups are exact and
case-sensitive after trimming blanks at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from overround.functions.parse import trimmed


def short_code(canonical: Column, stored: Column) -> Column:
    """Stored three-letter code, else the first three letters of the name upper-cased."""
    return F.coalesce(stored, F.upper(F.substring(canonical, 1, 3)))


def feed_name_lookup(aliases: DataFrame) -> DataFrame:
    """spelling -> (canonical_name, team_code) for the results feed.

    A spelling is the trimmed ``fdco_name`` or ``canonical_name`` of a team.
    Spellings shared by two or more teams are ambiguous and left out, so they
    do not resolve.
    """
    a = aliases.select(
        F.trim("canonical_name").alias("canonical_name"),
        F.trim("fdco_name").alias("fdco_name"),
        short_code(F.trim("canonical_name"), F.col("short_code")).alias("team_code"),
    )
    pairs = a.select(F.col("fdco_name").alias("spelling"), "canonical_name", "team_code").unionByName(
        a.select(F.col("canonical_name").alias("spelling"), "canonical_name", "team_code")
    )
    return (
        pairs.where(F.col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(
            F.count_distinct("canonical_name").alias("n"),
            F.min("canonical_name").alias("canonical_name"),
            F.min("team_code").alias("team_code"),
        )
        .where(F.col("n") == 1)
        .drop("n")
    )


def resolve_team_names(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every distinct trimmed feed name with its canonical team (NULL when unknown)."""
    names = (
        feed.select(F.explode(F.array(trimmed("home_team"), trimmed("away_team"))).alias("feed_name"))
        .where(F.col("feed_name").isNotNull())
        .distinct()
    )
    return names.join(lookup.withColumnRenamed("spelling", "feed_name"), "feed_name", "left").select(
        "feed_name", "canonical_name", F.col("team_code").alias("short_code")
    )


def seed_team_ids(aliases: DataFrame) -> DataFrame:
    """Team ids 1..n in ascending code-point order of canonical_name.

    A global rank: rows are range-partitioned by name, numbered within each
    partition and shifted by the sizes of the partitions before them, so no
    single task sees all teams.
    """
    from overround.operators.ordering import global_row_number

    teams = aliases.select(
        "canonical_name",
        short_code(F.col("canonical_name"), F.col("short_code")).alias("short_code"),
        "comp_code",
    )
    # Binary order of UTF-8 bytes equals code-point order.
    name = F.col("canonical_name").cast("binary")
    # Buckets: the first two bytes of the name, monotone in binary order.
    ranked = global_row_number(teams, [name], "team_id", bucket=F.substring(name, 1, 2))
    return ranked.select(F.col("team_id").cast("bigint"), "canonical_name", "short_code", "comp_code")


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Spellings that map to two or more canonical teams within a source."""
    canon = F.trim("canonical_name")
    spellings = aliases.select(
        F.explode(
            F.array(
                F.struct(F.lit("fdco").alias("source"), F.trim("fdco_name").alias("spelling")),
                F.struct(
                    F.lit("understat").alias("source"),
                    F.trim(F.coalesce("understat_name", "canonical_name")).alias("spelling"),
                ),
                F.struct(F.lit("api_football").alias("source"), F.trim("api_football_name").alias("spelling")),
                F.struct(F.lit("all").alias("source"), canon.alias("spelling")),
            )
        ).alias("s"),
        canon.alias("canonical_name"),
    ).select("s.source", "s.spelling", "canonical_name")
    # Every canonical name is also a spelling of itself in each source.
    selves = aliases.select(
        F.explode(F.array(*[F.lit(s) for s in ("fdco", "understat", "api_football")])).alias("source"),
        canon.alias("spelling"),
        canon.alias("canonical_name"),
    )
    return (
        spellings.unionByName(selves)
        .where(F.col("spelling").isNotNull())
        .groupBy("source", "spelling")
        .agg(F.sort_array(F.collect_set("canonical_name")).alias("teams"))
        .withColumn("n_teams", F.size("teams").cast("bigint"))
        .where(F.col("n_teams") >= 2)
        .select("source", "spelling", "n_teams", "teams")
    )
