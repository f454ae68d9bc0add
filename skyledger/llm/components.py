"""Connected components of a graph given as pairs of long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut_lineage


def _settled(pairs: DataFrame) -> bool:
    """Whether every node is tied to one node only, and that one to none."""
    ends = pairs.selectExpr("a AS node", "1 AS ties", "0 AS tied").unionByName(pairs.selectExpr("b AS node", "0 AS ties", "1 AS tied"))
    nodes = ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.max("tied").alias("tied"))
    return not nodes.where("ties > 1 OR ties + tied > 1").agg(F.count("*")).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """node, root (the smallest node it reaches) for every node of an edge (a, b).

    Alternates two steps until every node is tied to its root: each node ties its
    larger neighbours, then itself and its smaller ones, to the smallest of all
    (large-star and small-star contraction). The number of rows never grows, each
    step is an aggregate and a join that Spark may split, and every pass is
    written to the shared folder.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = cut_lineage(pairs, "components")
    while not _settled(pairs):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.inline(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))))
        pairs = cut_lineage(small.where("a <> b").distinct(), "components")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
