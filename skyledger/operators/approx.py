"""Approximate aggregates: fixed-size sketches per group, merged map-side,
so a hot group costs no more memory than a cold one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketches: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def approx_monthly_active_members(activity: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    flying = F.when(F.col("total_flights") > 0, F.col("loyalty_number"))
    return activity.groupBy("year", "month").agg(
        F.approx_count_distinct(flying, rsd).cast("double").alias("active_members_estimate")
    )


def approx_quantiles(df: DataFrame, value: str, group: str, probs: dict[str, float], accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    names = list(probs)
    agg = df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.percentile_approx(value, [probs[n] for n in names], accuracy).alias("_q")
    )
    return agg.select(group, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def approx_salary_quantiles(member_rows: DataFrame) -> DataFrame:
    valid = member_rows.where(F.col("salary").isNotNull() & (F.col("salary") > 0))
    return approx_quantiles(valid, "salary", "education", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def approx_lifetime_flight_percentiles(summary: DataFrame) -> DataFrame:
    return approx_quantiles(summary, "total_flights_lifetime", "loyalty_card", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
