"""Trend analyses over monthly figures (one row per month, so every window
here runs over a bounded number of rows: months, not members)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import round_half_up, safe_ratio


def time_trends(trends: DataFrame) -> DataFrame:
    return trends.select(
        "year",
        "month",
        "monthly_total_flights",
        "monthly_avg_flights_per_customer",
        "unique_customers",
        round_half_up(safe_ratio(F.col("monthly_total_flights"), F.col("unique_customers")), 2).alias(
            "flights_per_active_customer"
        ),
    ).orderBy("year", "month")


def year_over_year_growth(trends: DataFrame) -> DataFrame:
    """Flights against the same month one year earlier.

    A range frame on the year (not ``lag``) so that a missing year is not
    bridged: the previous value is NULL unless year - 1 is present.
    """
    prior = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    with_prev = trends.select(
        "year",
        "month",
        "monthly_total_flights",
        F.first("monthly_total_flights").over(prior).alias("prev_year_flights"),
    )
    return with_prev.select(
        "*",
        round_half_up(
            safe_ratio(F.col("monthly_total_flights") - F.col("prev_year_flights"), F.col("prev_year_flights"))
            * F.lit(100.0),
            2,
        ).alias("growth_pct"),
    )


def seasonal_profile(trends: DataFrame) -> DataFrame:
    """Calendar-month mean of flights against the overall monthly mean."""
    by_month = trends.groupBy("month").agg(
        F.avg("monthly_total_flights").alias("avg_monthly_flights"),
        F.sum("monthly_total_flights").alias("_sum"),
        F.count("monthly_total_flights").alias("_n"),
    )
    overall = F.sum("_sum").over(Window.partitionBy()) / F.sum("_n").over(Window.partitionBy())
    return by_month.select(
        "month",
        "avg_monthly_flights",
        round_half_up(safe_ratio(F.col("avg_monthly_flights"), overall), 4).alias("seasonal_index"),
    )
