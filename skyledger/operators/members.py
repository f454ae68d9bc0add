"""Member-level derived figures from the member summary extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import SalarySegments
from skyledger.functions import round_half_up, safe_ratio


def utilization_rate(used: Column, earned: Column) -> Column:
    """Redeemed over earned points in percent; NULL when nothing was earned.
    Rates above 100 are kept (redemptions of points earned earlier)."""
    return round_half_up(safe_ratio(used, F.when(earned > 0, earned)) * F.lit(100.0), 2)


def points_utilization(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("loyalty_number").isNotNull()).select(
        "loyalty_number",
        utilization_rate(F.col("total_points_used"), F.col("total_points_earned")).alias("points_utilization_rate"),
    )


def salary_segment(salary: Column, bounds: SalarySegments = SalarySegments()) -> Column:
    return (
        F.when(salary >= bounds.high, "High Value")
        .when(salary >= bounds.low, "Medium Value")
        .when(salary >= 0, "Low Value")
        .otherwise("Unknown")
    )


def salary_value_segments(summary: DataFrame, bounds: SalarySegments = SalarySegments()) -> DataFrame:
    return summary.where(F.col("loyalty_number").isNotNull()).select(
        "loyalty_number",
        "avg_salary",
        salary_segment(F.col("avg_salary"), bounds).alias("value_segment"),
    )
