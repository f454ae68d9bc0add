"""Report figures and ad-hoc reports over the batch results.

The reports read figures "as stored": scores, distances and points are taken
at the 2 decimals of the result tables and averaged exactly (integer sums and
counts) before a single half-up rounding. Orders are deterministic: every sort
ends on the table key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.config import (
    FLIGHT_BAND_DEFAULT,
    FLIGHT_BAND_STEPS,
    HIGH_RISK,
    VALUE_BAND_DEFAULT,
    VALUE_BAND_STEPS,
)
from skyledger.functions import at_least, round_half_up
from skyledger.functions.numeric import mean_parts, rounded_mean


def _stored(col: str, precision: int) -> Column:
    """A double as stored in a DECIMAL(p,2) column (widened so no value fails)."""
    return F.col(col).cast(f"decimal({precision + 8},2)")


def churn_category_counts(churn: DataFrame) -> DataFrame:
    return (
        churn.groupBy("churn_category")
        .agg(F.count(F.lit(1)).alias("customer_count"))
        .orderBy(F.desc("customer_count"), "churn_category")
    )


def churn_category_share(churn: DataFrame) -> DataFrame:
    """Count and percentage per category. The window runs over the
    aggregated rows only (one per category), never over customers."""
    counts = churn.groupBy("churn_category").agg(F.count(F.lit(1)).alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.select(
        "churn_category",
        "customer_count",
        round_half_up(F.col("customer_count") / total * F.lit(100.0), 2).alias("percentage"),
    )


def churn_summary_stats(churn: DataFrame) -> DataFrame:
    return churn.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("churn_risk_score").alias("avg_churn_risk"),
        F.count_if(F.col("churn_category") == HIGH_RISK).alias("high_risk_customers"),
    )


def retention_summary_stats(retention: DataFrame) -> DataFrame:
    return retention.agg(
        F.avg("retention_rate").alias("avg_retention_rate"),
        F.avg("churn_rate").alias("avg_churn_rate"),
    )


def total_revenue(segments: DataFrame) -> DataFrame:
    return segments.where(F.col("loyalty_card").isNotNull()).agg(
        round_half_up(F.sum("total_revenue_estimate"), 2).alias("total_revenue")
    )


def churn_distribution(churn: DataFrame) -> DataFrame:
    return (
        churn.groupBy("churn_category")
        .agg(F.count(F.lit(1)).alias("customer_count"), *mean_parts(F.col("churn_risk_score"), 2, "score"))
        .select("churn_category", "customer_count", rounded_mean("score", 2, 2).alias("avg_risk_score"))
        .orderBy(F.desc("avg_risk_score"), "churn_category")
    )


def top_high_risk_customers(churn: DataFrame, k: int = 10) -> DataFrame:
    """The k HIGH_RISK customers with the highest score (ties by id).

    ``orderBy().limit()`` plans as a per-partition top-k and a k-row merge.
    """
    return (
        churn.where(F.col("churn_category") == HIGH_RISK)
        .orderBy(F.desc("churn_risk_score"), F.asc("customer_id"))
        .limit(k)
        .select("customer_id", "total_flights", "churn_risk_score", "retention_recommendation")
    )


def flight_band(flights: Column) -> Column:
    return at_least(flights, FLIGHT_BAND_STEPS, FLIGHT_BAND_DEFAULT)


def value_band(flights: Column) -> Column:
    return at_least(flights, VALUE_BAND_STEPS, VALUE_BAND_DEFAULT)


def risk_by_flight_band(churn: DataFrame) -> DataFrame:
    return (
        churn.groupBy(flight_band(F.col("total_flights")).alias("flight_category"))
        .agg(F.count(F.lit(1)).alias("customers"), *mean_parts(F.col("churn_risk_score"), 2, "score"))
        .select("flight_category", "customers", rounded_mean("score", 2, 2).alias("avg_risk"))
        .orderBy(F.desc("avg_risk"), "flight_category")
    )


def retention_trend(retention: DataFrame) -> DataFrame:
    return retention.select("year_month", "retention_rate", "churn_rate", "total_customers").orderBy("year_month")


def best_worst_month(retention: DataFrame) -> DataFrame:
    """Highest and lowest retention month; ties go to the earliest month."""
    best = (
        retention.orderBy(F.desc("retention_rate"), "year_month")
        .limit(1)
        .select(F.lit("Best Month").alias("type"), "year_month", "retention_rate")
    )
    worst = (
        retention.orderBy(F.asc("retention_rate"), "year_month")
        .limit(1)
        .select(F.lit("Worst Month").alias("type"), "year_month", "retention_rate")
    )
    return best.unionByName(worst)


def loyalty_tier_comparison(segments: DataFrame) -> DataFrame:
    return segments.select(
        "loyalty_card",
        "customer_count",
        F.col("avg_flights_per_customer").alias("avg_flights"),
        F.col("total_revenue_estimate").alias("revenue_estimate"),
        F.col("segment_health_score").alias("health_score"),
    ).orderBy(F.desc("health_score"), "loyalty_card")


def revenue_per_customer(segments: DataFrame) -> DataFrame:
    revenue = _stored("total_revenue_estimate", 15)
    per_customer = F.try_divide(revenue, F.when(F.col("customer_count") != 0, F.col("customer_count")))
    return segments.select(
        "loyalty_card",
        F.round(per_customer, 2).cast("double").alias("revenue_per_customer"),
    ).orderBy(F.desc("revenue_per_customer"), "loyalty_card")


def customer_value_segmentation(churn: DataFrame) -> DataFrame:
    return (
        churn.groupBy(value_band(F.col("total_flights")).alias("customer_segment"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            *mean_parts(F.col("total_distance"), 2, "dist"),
            *mean_parts(F.col("avg_points_per_flight"), 2, "ppf"),
        )
        .select(
            "customer_segment",
            "customers",
            rounded_mean("dist", 2, 0).alias("avg_distance"),
            rounded_mean("ppf", 2, 0).alias("avg_points_per_flight"),
        )
        .orderBy(F.desc("avg_distance"), "customer_segment")
    )


def risk_vs_activity(churn: DataFrame) -> DataFrame:
    return (
        churn.groupBy("churn_category")
        .agg(
            *mean_parts(F.col("total_flights"), 0, "flights"),
            *mean_parts(F.col("total_distance"), 2, "dist"),
            F.count(F.lit(1)).alias("customer_count"),
        )
        .select(
            "churn_category",
            rounded_mean("flights", 0, 1).alias("avg_flights"),
            rounded_mean("dist", 2, 0).alias("avg_distance"),
            "customer_count",
        )
        .orderBy(F.desc("avg_flights"), "churn_category")
    )


def table_record_counts(churn: DataFrame, retention: DataFrame, segments: DataFrame) -> DataFrame:
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("table_name"), "records")

    return (
        count(churn, "customer_churn_analysis")
        .unionByName(count(retention, "monthly_retention_metrics"))
        .unionByName(count(segments, "loyalty_segment_performance"))
    )


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Repeatable preview: the first ``n`` rows by ``key``."""
    return df.orderBy(F.asc(key)).limit(n)
