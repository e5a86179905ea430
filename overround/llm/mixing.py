"""Mix sources to target weights by thresholds on a hash of the document id.

Each source takes its documents a whole number of times, and once more those
whose hash lies below a threshold.  The threshold comes from a histogram of
words by hash bucket; only the bucket that holds the boundary is divided
further.  The choice is then a filter on the hash: nothing is sorted, a rerun
takes the same documents, and a larger budget takes a superset.  Only built-in
column functions run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from overround.llm.text import word_count
from overround.session import checkpoint_root

BUCKET_BITS = 12


def hash_part(key: Column, level: int) -> Column:
    """The bucket of a key at one level: the next 12 bits of its hash."""
    shift = 64 - BUCKET_BITS * (level + 1)
    return F.shiftrightunsigned(F.xxhash64(key), shift).bitwiseAND((1 << BUCKET_BITS) - 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """The words each source should give, from (source, source_size).

    Sources in code point order, null last, take the weights in turn.  They
    divide ``share`` times all words by weight; none exceeds ``max_repeats``
    times its own size, and what it can't give goes to the others by weight.

    With the sources ordered by the level at which they run out, the common
    level (words per unit of weight) is the highest one that any prefix of
    exhausted sources leaves for the rest.
    """
    # One row per source: the sources of a mix are as few as its weights.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*(F.lit(float(w)) for w in weights))
    weighed = sizes.select(
        "source", "source_size", F.get(turn, (F.row_number().over(order) - 1) % len(weights)).alias("weight")
    ).withColumn("most", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * float(share)
    levels = weighed.withColumn("level", (total - before) / weight_left)
    return levels.select(
        "source", "source_size",
        F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def source_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often all documents are taken, and below which hash once more.

    ``sized`` holds source, size and the two hash parts ``part0``, ``part1``.
    """
    ratio = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("whole", ratio.cast("long")).withColumn(
        "budget", F.col("target") - F.col("whole") * F.col("source_size")
    )

    def running(sums: DataFrame, part: str) -> DataFrame:
        below = Window.partitionBy("source").orderBy(part)
        return sums.withColumn("upto", F.sum("words").over(below))

    coarse = running(sized.groupBy("source", "part0").agg(F.sum("size").alias("words")), "part0")
    edges = (
        coarse.alias("c")
        .join(budgets.alias("b"), F.col("c.source").eqNullSafe(F.col("b.source")))
        .where((F.col("upto") >= F.col("budget")) & (F.col("upto") - F.col("words") < F.col("budget")))
        .select("b.source", F.col("part0").alias("edge0"), (F.col("budget") - F.col("upto") + F.col("words")).alias("rest"))
    )
    fine = running(
        sized.alias("s")
        .join(edges.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")) & (F.col("part0") == F.col("edge0")))
        .groupBy("s.source", "part1", "edge0", "rest")
        .agg(F.sum("size").alias("words")),
        "part1",
    )
    # Take a fine bucket if that brings the sum nearer to the budget.
    limits = fine.groupBy("source", "edge0").agg(
        F.coalesce(F.max(F.when(F.col("upto") - F.col("words") / 2 <= F.col("rest"), F.col("part1"))), F.lit(-1)).alias("edge1")
    )
    return (
        budgets.alias("b")
        .join(limits.alias("l"), F.col("b.source").eqNullSafe(F.col("l.source")), "left")
        .select(
            "b.source", "source_size", "target", "whole",
            F.coalesce("edge0", F.lit(-1)).alias("edge0"), F.coalesce("edge1", F.lit(-1)).alias("edge1"),
        )
    )


def copies(part0: Column, part1: Column) -> Column:
    """How often the mix takes a document, next to its source's thresholds ``t``."""
    edge0, edge1 = F.col("t.edge0"), F.col("t.edge1")
    return F.col("t.whole") + ((part0 < edge0) | ((part0 == edge0) & (part1 <= edge1))).cast("long")


def mix_plan(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2,
) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the thresholds of their sources.

    Word counts are written to the shared checkpoint folder once, so that the
    texts are read a single time and lost executors can read the counts again.
    """
    checkpoint_root(documents.sparkSession)
    key = F.col("doc_id")
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        hash_part(key, 0).alias("part0"), hash_part(key, 1).alias("part1"),
    ).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    return sized, source_thresholds(sized, targets).checkpoint()


def mix_sources(documents: DataFrame, **plan) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken.

    Null sources form one source, which comes last.  Null or empty texts have
    size 0 and give no words.  Rows that repeat a ``doc_id`` are taken equally
    often.  An empty table gives no rows.  Other columns of the input are
    ignored.
    """
    sized, thresholds = mix_plan(documents, **plan)
    return (
        sized.alias("d")
        .join(thresholds.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("size") * copies(F.col("part0"), F.col("part1"))).alias("taken"),
        )
    )


def take_mix(documents: DataFrame, **plan) -> DataFrame:
    """The documents of the mix, all columns, each repeated as often as it is taken.

    Nulls, repeated ids and empty tables are treated as in ``mix_sources``.
    """
    _, thresholds = mix_plan(documents, **plan)
    times = copies(hash_part(F.col("row.doc_id"), 0), hash_part(F.col("row.doc_id"), 1)).cast("int")
    return (
        documents.select(F.struct("*").alias("row"))
        .join(thresholds.alias("t"), F.col("row.source").eqNullSafe(F.col("t.source")))
        .select("row", F.explode(F.array_repeat(F.lit(0), times)))
        .select("row.*")
    )
