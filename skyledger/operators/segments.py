"""Loyalty-tier performance from the member summary extract.

One hash aggregate per tier: partial aggregation runs map-side, so only one
row per tier and input partition crosses the shuffle, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import HALF_EVEN, HALF_UP, SegmentModel
from skyledger.functions import round_mode


def segment_aggregates(summary: DataFrame) -> DataFrame:
    """Per non-null card: member count and unrounded means and distance sum.

    Uses every member, including those who never flew; means skip NULLs.
    """
    return (
        summary.groupBy("loyalty_card")
        .agg(
            F.count("loyalty_number").cast("int").alias("customer_count"),
            F.avg("total_flights_lifetime").alias("avg_flights"),
            F.avg("total_distance_km").alias("avg_distance"),
            F.avg("total_points_earned").alias("avg_points"),
            F.sum("total_distance_km").alias("total_distance"),
        )
        .where(F.col("loyalty_card").isNotNull())
    )


def _health(avg_flights, avg_points, model: SegmentModel):
    return (avg_flights * F.lit(model.flights_weight) + avg_points / F.lit(model.points_divisor)) / F.lit(2.0)


def loyalty_segments(summary: DataFrame, model: SegmentModel = SegmentModel(), rounding: str = HALF_UP) -> DataFrame:
    """Tier performance, every figure from unrounded aggregates, rounded last."""
    agg = segment_aggregates(summary)
    return agg.select(
        "loyalty_card",
        "customer_count",
        round_mode(F.col("avg_flights"), 2, rounding).alias("avg_flights_per_customer"),
        round_mode(F.col("avg_distance"), 2, rounding).alias("avg_distance_per_customer"),
        round_mode(F.col("avg_points"), 2, rounding).alias("avg_points_per_customer"),
        round_mode(F.col("total_distance") * F.lit(model.revenue_per_km), 2, rounding).alias(
            "total_revenue_estimate"
        ),
        round_mode(_health(F.col("avg_flights"), F.col("avg_points"), model), 2, rounding).alias(
            "segment_health_score"
        ),
    )


def loyalty_segments_prerounded(
    summary: DataFrame, model: SegmentModel = SegmentModel(), rounding: str = HALF_EVEN
) -> DataFrame:
    """Tier performance as the scheduled job computes it: aggregates are
    rounded first, then revenue and health are derived and rounded again."""
    agg = segment_aggregates(summary)
    rounded = agg.select(
        "loyalty_card",
        "customer_count",
        round_mode(F.col("avg_flights"), 2, rounding).alias("avg_flights_per_customer"),
        round_mode(F.col("avg_distance"), 2, rounding).alias("avg_distance_per_customer"),
        round_mode(F.col("avg_points"), 2, rounding).alias("avg_points_per_customer"),
        round_mode(F.col("total_distance"), 2, rounding).alias("_distance"),
    )
    return rounded.select(
        "loyalty_card",
        "customer_count",
        "avg_flights_per_customer",
        "avg_distance_per_customer",
        "avg_points_per_customer",
        round_mode(F.col("_distance") * F.lit(model.revenue_per_km), 2, rounding).alias("total_revenue_estimate"),
        round_mode(
            _health(F.col("avg_flights_per_customer"), F.col("avg_points_per_customer"), model), 2, rounding
        ).alias("segment_health_score"),
    )


def segment_health_additive(summary: DataFrame) -> DataFrame:
    """Documented additive health score: flights + distance/1000 + points/1000."""
    agg = segment_aggregates(summary)
    return agg.select(
        "loyalty_card",
        "customer_count",
        (
            F.col("avg_flights")
            + F.col("avg_distance") / F.lit(1000.0)
            + F.col("avg_points") / F.lit(1000.0)
        ).alias("segment_health_score"),
    )
