"""Segments of members who travel alike, found by k-means.

The search runs as aggregates over one row per member; only the segments' centres
reach the driver. Distances are measured in whole millionths and starting points are
drawn by a hash of the member id, so that the same members get the same segments
however they are spread over the cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import safe_ratio
from skyledger.session import cut_lineage

MEASURES = ("flights_per_month", "km_per_flight", "companion_share", "redeemed_per_month")
UNIT = 1_000_000

Centre = tuple[float, ...]


def travel_measures(joined: DataFrame) -> DataFrame:
    """One row per member: the four measures, those per flight NULL without flights."""
    sums = joined.groupBy("loyalty_number").agg(
        F.count(F.lit(1)).alias("months"),
        *(F.sum(c).alias(c) for c in ("total_flights", "distance", "flights_with_companions", "points_redeemed")),
    )
    flights = F.when(F.col("total_flights") > 0, F.col("total_flights"))
    return sums.select(
        "loyalty_number",
        safe_ratio(F.col("total_flights"), F.col("months")).alias("flights_per_month"),
        safe_ratio(F.col("distance"), flights).alias("km_per_flight"),
        safe_ratio(F.col("flights_with_companions"), flights).alias("companion_share"),
        safe_ratio(F.col("points_redeemed"), F.col("months")).alias("redeemed_per_month"),
    )


def scaled(flyers: DataFrame) -> DataFrame:
    """``flyers`` with ``place``: the logarithm of each measure at mean 0 and deviation 1, in millionths."""
    logs = {c: F.log1p(c) for c in MEASURES}
    figures = flyers.agg(
        *(f(v).alias(f"{name}_{c}") for c, v in logs.items() for name, f in (("mean", F.avg), ("dev", F.stddev_pop), ("min", F.min), ("max", F.max)))
    ).first()
    place = [
        F.round((v - figures[f"mean_{c}"]) / figures[f"dev_{c}"] * UNIT).cast("long") if figures[f"min_{c}"] != figures[f"max_{c}"] else F.lit(0).cast("long")
        for c, v in logs.items()
    ]
    return flyers.withColumn("place", F.array(*place))


def _distance(centre: Centre) -> Column:
    """Squared distance of a member from ``centre``."""
    parts = [F.pow(F.col("place")[i] / UNIT - x / UNIT, 2) for i, x in enumerate(centre)]
    return reduce(lambda a, b: a + b, parts)


def _nearest(centres: list[Centre]) -> Column:
    """(distance, index) of the nearest centre, the first one on a tie."""
    return F.array_min(F.array(*(F.struct(_distance(c).alias("distance"), F.lit(i).alias("index")) for i, c in enumerate(centres))))


def _starting_centres(flyers: DataFrame, k: int) -> list[Centre]:
    """Up to ``k`` different members' places, each drawn with a chance that grows with
    the squared distance from those drawn before."""
    centres: list[Centre] = []
    while len(centres) < k:
        distance = _nearest(centres)["distance"] if centres else F.lit(1.0)
        chance = (F.pmod(F.xxhash64("loyalty_number", F.lit(len(centres))), F.lit(2**40)) + 1) / (2**40 + 1)
        # the least of such exponential draws falls on a member in proportion to the distance
        draw = F.struct((-F.log(chance) / F.col("distance")).alias("draw"), "loyalty_number", "place")
        first = flyers.withColumn("distance", distance).where("distance > 0").agg(F.min(draw).alias("drawn")).first().drawn
        if first is None:  # fewer than k different members
            break
        centres.append(tuple(first.place))
    return centres


def find_centres(flyers: DataFrame, k: int, max_passes: int = 300) -> list[Centre]:
    """Centres such that moving each to its members' mean would change the segment of
    at most one member in a thousand. Each has members."""
    centres = _starting_centres(flyers, k)
    before: list[Centre] = []
    for _ in range(max_passes if centres else 0):
        near = flyers.select("place", _nearest(centres).alias("near"), (_nearest(before)["index"] if before else F.lit(-1)).alias("before"))
        found = near.groupBy(F.col("near.index").alias("index")).agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if(F.col("near.index") != F.col("before")).alias("moved"),
            F.array(*(F.avg(F.col("place")[i]) for i in range(len(MEASURES)))).alias("mean"),
            F.max(F.struct("near.distance", "place")).alias("farthest"),
        )
        rows = {r["index"]: r for r in found.collect()}  # one row per centre
        full = len(rows) == len(centres)
        if full and before and 1000 * sum(r.moved for r in rows.values()) <= sum(r.members for r in rows.values()):
            return before
        before = centres if full else []
        centres = [tuple(rows[i]["mean"]) if i in rows else c for i, c in enumerate(centres)]
        if not full:  # a centre without members starts again at the member farthest from all centres
            lost = min(set(range(len(centres))) - rows.keys())
            centres[lost] = tuple(max(r.farthest for r in rows.values()).place)
    return before or centres


def behavioural_segments(joined: DataFrame, k: int = 4) -> DataFrame:
    """Per member: four measures of how they travel, and the segment of those who travel alike.

    Segments 1 to ``k`` are numbered from the most to the fewest flights a month.
    Members without flights have segment 0.
    """
    measures = cut_lineage(travel_measures(joined), "travel_measures")
    flyers = cut_lineage(scaled(measures.where("flights_per_month > 0")), "scaled_measures")
    centres = find_centres(flyers, k)
    idle = measures.where("flights_per_month <= 0").withColumn("segment", F.lit(0))
    if not centres:
        return idle
    placed = flyers.withColumn("index", _nearest(centres)["index"])
    means = {r["index"]: r["mean"] for r in placed.groupBy("index").agg(F.avg("flights_per_month").alias("mean")).collect()}
    order = sorted(means, key=lambda i: (-means[i], i))
    number = F.element_at(F.array(*(F.lit(order.index(i) + 1 if i in means else 0) for i in range(len(centres)))), F.col("index") + 1)
    return placed.select("loyalty_number", *MEASURES, number.alias("segment")).unionByName(idle)
