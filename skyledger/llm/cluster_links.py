"""Exact links within clusters of candidates, however large a cluster is.

A cluster holds all nodes that may be linked with each other. One that fits a task is
compared at once. A larger one is dealt out in blocks, and each block is compared with
itself and with a few representatives of the cluster: copies of one text fall into
one group by that alone. Two nodes of one group need no further comparison, so only
nodes outside the largest group are then compared with the whole cluster. No task gets
more than two blocks, and only links leave it, fewer than it has nodes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.session import cut_lineage

#: Nodes of a large cluster that are compared with all others.
REPRESENTATIVES = 16


def ties(nodes: np.ndarray, linked: np.ndarray) -> pa.Table:
    """a, b: each node and the first one that it reaches by links, unless it is that one."""
    root = np.full(len(nodes), -1)
    for k in range(len(nodes)):
        if root[k] < 0:
            front = np.array([k])
            root[k] = k
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
                root[front] = k
    tied = nodes[root] != nodes
    return pa.table({"a": nodes[tied], "b": nodes[root[tied]]})


def linked_groups(placed: DataFrame, load: Column, linked: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """node, root (the group's smallest node) for each node that is linked with another of its cluster.

    ``placed`` has root (the cluster), node and what ``linked`` reads to tell which
    of a table's rows are linked; ``load`` is the part of a task that a row fills.
    """

    def compared(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy("root", *by).applyInArrow(lambda t: ties(np.asarray(t.column("node")), linked(t.combine_chunks())), "a long, b long")

    count = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    placed = cut_lineage(placed, "clusters")
    blocks = cut_lineage(placed.groupBy("root").agg(F.ceil(F.sum(load)).alias("blocks")), "cluster_sizes")
    dealt = placed.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    large = dealt.where("blocks > 1")
    order = Window.partitionBy("root").orderBy(F.xxhash64("node", F.lit(1)), "node")
    chosen = large.withColumn("place", F.row_number().over(order)).where(F.col("place") <= REPRESENTATIVES).drop("place")
    chosen = chosen.withColumn("at", F.explode(count("blocks"))).where("at <> block").withColumn("block", F.col("at")).drop("at")
    links = cut_lineage(compared(dealt.unionByName(chosen), "block"), "links")
    groups = connected_components(links)
    if blocks.where("blocks > 1").isEmpty():
        return groups

    named = large.join(groups.withColumnRenamed("root", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    sizes = named.groupBy("root", "part").agg(F.count("*").alias("n"))
    most = sizes.groupBy("root").agg(F.max_by("part", F.struct("n", "part")).alias("most"))
    rest = cut_lineage(named.join(most, "root").where("part <> most").drop("part", "most"), "unlinked")
    rest_blocks = rest.groupBy("root").agg(F.ceil(F.sum(load)).alias("rest_blocks"))
    others = large.join(rest_blocks, "root").withColumn("rest_block", F.explode(count("rest_blocks")))
    rest = rest.join(rest_blocks, "root").withColumn("rest_block", F.pmod(F.xxhash64("node", F.lit(2)), "rest_blocks"))
    rest = rest.withColumn("at", F.explode(count("blocks"))).where("at <> block").withColumn("block", F.col("at")).drop("at")
    return connected_components(links.unionByName(compared(others.unionByName(rest), "block", "rest_block")))


def similar_sets(percent: int) -> Callable[[pa.Table], np.ndarray]:
    """For ``linked_groups`` over ``tokens`` lists: overlap of at least ``percent`` of the union."""

    def linked(rows: pa.Table) -> np.ndarray:
        lists = rows.column("tokens").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        size = np.asarray(lists.value_lengths()).astype(np.int64)
        m = len(size)
        tokens, token = np.unique(np.asarray(lists.flatten()), return_inverse=True)
        owner = np.repeat(np.arange(m), size)
        shared = np.bincount(token, minlength=len(tokens)) > 1
        column = np.cumsum(shared) - 1
        token, owner = column[token[shared[token]]], owner[shared[token]]
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        overlap = np.zeros((m, m), np.float32)
        step = max(64, 4_000_000 // m)
        for low in range(0, int(shared.sum()), step):
            a, b = np.searchsorted(token, (low, low + step))
            part = np.zeros((m, min(step, int(shared.sum()) - low)), np.float32)
            part[owner[a:b], token[a:b] - low] = 1
            overlap += part @ part.T
        return 100 * overlap >= percent * (size[:, None] + size[None, :] - overlap)

    return linked


def grouped_rows(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The group of each row: doc_id, id, text_key, n_shingles, component_id and is_first.

    ``members`` has the set (node) of each row, ``groups`` the root of each set that
    is linked. component_id is the smallest doc_id of the group; is_first marks the
    row with it. Rows with an empty set are in no group.
    """
    grouped = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "id", "text_key")
    least = grouped.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"), F.min(row).alias("first"))
    least = cut_lineage(least, "first_of_groups")  # written first, so that the join can split a large group
    alone = F.col("n_shingles") == 0
    return grouped.join(least.hint("merge"), "root", "left").select(
        "doc_id",
        "id",
        "text_key",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("least")).alias("component_id"),
        (alone | (row == F.col("first"))).alias("is_first"),
    )
