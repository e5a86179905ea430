"""Positions and running products in a global order without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the order is cut into *buckets*: a coarse key that is monotone in the
order (a kickoff instant, a kickoff day, a name prefix).  Each bucket is
numbered or scanned by an ordinary partitioned window, and the totals of all
earlier buckets, computed from one small row per bucket, are added back.

Bucket keys are plain columns of the data, so every evaluation assigns rows
to the same buckets: a recomputation after a lost executor gives the same
numbers (unlike offsets taken from sampled range partitions or partition
ids, which depend on the order in which shuffled blocks arrive).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str, bucket: Column, start: int = 0) -> DataFrame:
    """Add ``name`` = start + 1-based position of each row in ``order``.

    ``bucket`` must be monotone in ``order`` (rows of an earlier bucket
    come first) and ``order`` must be a total order (end it with a unique
    key).  One window partition holds one bucket.
    """
    keyed = df.withColumn("__bucket", bucket)
    sizes = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    # One row per bucket; the running total runs over those rows only.
    offsets = sizes.select(
        "__bucket",
        F.coalesce(
            F.sum("__size").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    local = F.row_number().over(Window.partitionBy("__bucket").orderBy(*order))
    numbered = keyed.withColumn("__local", local)
    out = numbered.join(offsets, "__bucket")
    return out.withColumn(name, F.lit(start) + F.col("__offset") + F.col("__local")).drop("__bucket", "__offset", "__local")


def segmented_scan(df: DataFrame, group: list[str], order: list[str], factor: str, segment: Column) -> DataFrame:
    """Running products and positions within each group, split into segments.

    Adds, per row in ``order`` within ``group``:

    * ``seq``: 1-based position;
    * ``prod_before``: product of ``factor`` over the earlier rows (1 for the first);
    * ``prod_peak``: running maximum of the inclusive product.

    ``segment`` (for example the kickoff day) must be monotone in ``order``
    within a group.  Each (group, segment) is scanned by its own window
    partition; the segments' totals, one row per (group, segment), are
    combined by a window over those rows and joined back as offsets.
    ``factor`` must be non-negative so that scaling preserves the peak.
    """
    keyed = df.withColumn("__seg", segment)
    local = Window.partitionBy(*group, "__seg").orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local.rowsBetween(Window.unboundedPreceding, -1)
    scanned = keyed.select(
        "*",
        F.row_number().over(local).alias("__lseq"),
        F.coalesce(F.product(factor).over(before), F.lit(1.0)).alias("__lbefore"),
        F.product(factor).over(upto).alias("__lincl"),
    )
    scanned = scanned.withColumn("__lpeak", F.max("__lincl").over(upto))
    seg = scanned.groupBy(*group, "__seg").agg(
        F.count(F.lit(1)).alias("__n"),
        # the inclusive product at the segment's last row: all its factors
        F.max_by("__lincl", "__lseq").alias("__segprod_exact"),
        F.max("__lpeak").alias("__segpeak"),
    )
    prior = Window.partitionBy(*group).orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.select(
        *group, "__seg",
        F.coalesce(F.sum("__n").over(prior), F.lit(0)).alias("__seq0"),
        F.coalesce(F.product("__segprod_exact").over(prior), F.lit(1.0)).alias("__off"),
        "__segprod_exact", "__segpeak",
    )
    seg = seg.withColumn("__off_peak", F.col("__off") * F.col("__segpeak"))
    seg = seg.withColumn("__peak0", F.max("__off_peak").over(prior))
    # One row per (group, segment); the scanned rows are already partitioned by these keys.
    out = scanned.join(seg.drop("__segprod_exact", "__segpeak", "__off_peak"), [*group, "__seg"])
    return out.select(
        *df.columns,
        (F.col("__seq0") + F.col("__lseq")).alias("seq"),
        (F.col("__off") * F.col("__lbefore")).alias("prod_before"),
        F.greatest(F.coalesce(F.col("__peak0"), F.lit(float("-inf"))), F.col("__off") * F.col("__lpeak")).alias("prod_peak"),
    )


def value_segment(value: Column) -> Column:
    """A coarse key that never falls as a number rises: about 700 steps on [0, 1], then ever wider ones."""
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * 1000)


def totals_below(counts: DataFrame, group: list[str], value: str, columns: list[str]) -> DataFrame:
    """Add per count column its sum over the group's smaller values (``_below``) and over all (``_total``).

    ``counts`` has one row per group and value, without nulls in either.  One
    window partition holds one segment of a group's values.
    """
    keyed = counts.withColumn("__seg", value_segment(F.col(value)))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)
    segments = keyed.groupBy(*group, "__seg").agg(*[F.sum(c).alias(c) for c in columns]).select(
        *group, "__seg",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__{c}_before") for c in columns],
        *[F.sum(c).over(whole).alias(f"{c}_total") for c in columns],
    )
    within = Window.partitionBy(*group, "__seg").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumns({f"__{c}_within": F.coalesce(F.sum(c).over(within), F.lit(0)) for c in columns})
    return local.join(segments, [*group, "__seg"]).select(
        *counts.columns,
        *[(F.col(f"__{c}_before") + F.col(f"__{c}_within")).alias(f"{c}_below") for c in columns],
        *[f"{c}_total" for c in columns],
    )


def exact_quantiles(rows: DataFrame, group: list[str], value: str, probs: list[float]) -> DataFrame:
    """Per group the array ``quantiles`` of ``value`` at ``probs``, interpolated linearly between ranks.

    The result is that of Spark's ``percentile``, which holds all distinct
    values of a group in one task.  ``value`` has no nulls.
    """
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("rows"))
    ranked = totals_below(counts, group, value, ["rows"])
    last = F.col("rows_total") - 1

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("rows_below") <= rank) & (rank < F.col("rows_below") + F.col("rows")), F.col(value)))

    found = ranked.groupBy(*group).agg(
        F.max(last).alias("last"),
        *[at_rank(F.floor(last * p)).alias(f"lower{i}") for i, p in enumerate(probs)],
        *[at_rank(F.ceil(last * p)).alias(f"upper{i}") for i, p in enumerate(probs)],
    )

    def between(i: int, p: float) -> Column:
        place, lower, upper = F.col("last") * p, F.col(f"lower{i}"), F.col(f"upper{i}")
        mixed = (F.ceil(place) - place) * lower + (place - F.floor(place)) * upper
        return F.when(lower == upper, lower).otherwise(mixed)

    return found.select(*group, F.array(*[between(i, p) for i, p in enumerate(probs)]).alias("quantiles"))
