"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.scratch import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The rows of `df`, computed now and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(`node`, `component`) for every node of `links` (`a`, `b`: long); a component is named by its
    smallest node.

    Alternates two steps until nothing changes: every node points its larger neighbours, then its
    smaller ones, at the smallest node it knows. Each step is a grouped minimum, which combines rows
    before the shuffle, and a join; the rounds needed grow with the logarithm of the graph's size.
    """
    edges = saved(_downward(links))
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = saved(_small_star(_large_star(edges)))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        roots.distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    return (
        links.where("a != b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
    )
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return (
        both.where("near > node")
        .join(least, "node")
        .select(F.col("near").alias("a"), F.col("least").alias("b"))
        .transform(_downward)
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").select(F.col("low").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("high").alias("a"), F.col("least").alias("b"))
    return _downward(moved.union(own))
