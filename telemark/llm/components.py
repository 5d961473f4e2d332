"""Connected components of links, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.session import Scratch


def _pull(edges: DataFrame) -> DataFrame:
    """Link everything that ``a`` touches to the least of it."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def _stars(edges: DataFrame) -> bool:
    """Whether every node is either linked to one other or linked to by others."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out")).union(edges.select(F.col("b").alias("node"), F.lit(0).alias("out")))
    each = ends.groupBy("node").agg(F.sum("out").alias("out"), F.count(F.lit(1)).alias("all"))
    return each.where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("all") > 1))).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The least reachable node of every linked node: (node, component).

    ``links`` has two columns of whole numbers, in either order; links of a node to itself
    add nothing. Each round links larger neighbours to a node's least neighbour, then
    smaller ones; a number of rounds logarithmic in the longest path suffices. Rounds are
    written as tables, so a lost executor costs no earlier round.
    """
    a, b = links.columns
    scratch = Scratch(links.sparkSession, "components")
    edges = scratch.table(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    while not _stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # A node's larger neighbours go to the least of its neighbourhood.
        large = _pull(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        # Its smaller neighbours, and itself, do the same.
        small = _pull(large)
        edges = scratch.table(
            small.select("a", F.col("least").alias("b")).union(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
