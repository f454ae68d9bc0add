"""Aggregates that can be published because no group in them is small."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import cut_lineage

#: What each level groups by. Members of groups too small to publish move on to the next.
LEVELS = (("province", "education", "gender", "loyalty_card"), ("province", "loyalty_card"), ())


def privacy_safe_release(joined: DataFrame, k: int = 10) -> DataFrame:
    """Members, flights and distance of every group of at least ``k`` members, each member in one group at most.

    Members are counted once, in the finest groups. Later levels add up the groups that
    were too small, so they need neither members nor activity again.
    """
    columns, sums = LEVELS[0], ("members", "total_flights", "total_distance")
    per_member = joined.groupBy("loyalty_number").agg(
        *(F.any_value(c).alias(c) for c in columns),
        F.lit(1).cast("bigint").alias("members"),
        F.sum("total_flights").alias("total_flights"),
        F.sum("distance").cast("double").alias("total_distance"),
    )
    left, published = per_member, []
    for level, used in enumerate(LEVELS, 1):
        keys = [F.col(c) if c in used else F.lit(None).cast("string").alias(c) for c in columns]
        groups = left.select(*keys, *sums).groupBy(*columns).agg(*(F.sum(c).alias(c) for c in sums))
        groups = cut_lineage(groups, "release_groups")
        published.append(groups.where(F.col("members") >= k).select(F.lit(level).alias("level"), "*"))
        left = groups.where(F.col("members") < k)
    return reduce(DataFrame.unionByName, published)
