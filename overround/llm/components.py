"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overround.session import checkpoint_root


def smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = smallest_neighbour(both).withColumn("least", F.least("a", "least"))
    return both.join(hubs, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    hubs = smallest_neighbour(links)
    moved = links.join(hubs, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(hubs.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """For each node with a link (integer columns ``a``, ``b``): ``node`` and the smallest node it reaches.

    Large and small stars alternate until every node points straight at the
    smallest of its component.  Links never grow in number, each round is
    written to the shared checkpoint folder, and a node with very many links
    is only ever the many side of a join with one row for it.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = links.distinct().checkpoint()

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before, after = None, state(links)
    while after != before:
        links = small_star(large_star(links).distinct()).distinct().checkpoint()
        before, after = after, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
