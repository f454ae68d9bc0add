"""Trend jobs over the monthly extract and member figures over the member
summary extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import members, trends
from skyledger.sources.tables import Tables


def time_trends_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flights with flights per active member, from the monthly extract."""
    return trends.time_trends(Tables(spark, tables_dir).monthly_trends)


def year_over_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flights against the same month one year earlier."""
    return trends.year_over_year_growth(Tables(spark, tables_dir).monthly_trends)


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal index of flights per calendar month."""
    return trends.seasonal_profile(Tables(spark, tables_dir).monthly_trends)


def points_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of earned points each member has redeemed."""
    return members.points_utilization(Tables(spark, tables_dir).customer_summary)


def salary_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value segment of each member by salary."""
    return members.salary_value_segments(Tables(spark, tables_dir).customer_summary)


def _up(x: str, d: int = 2) -> str:
    return f"round((({x})::VARCHAR)::DECIMAL(38, 18), {d})::DOUBLE"


TIME_TRENDS_ANALYSIS_SQL = f"""
SELECT year, month, monthly_total_flights, monthly_avg_flights_per_customer, unique_customers,
       {_up('monthly_total_flights::DOUBLE / NULLIF(unique_customers, 0)')} AS flights_per_active_customer
FROM monthly_trends ORDER BY year, month
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""
SELECT t.year, t.month, t.monthly_total_flights, p.monthly_total_flights AS prev_year_flights,
       {_up('(t.monthly_total_flights - p.monthly_total_flights)::DOUBLE / NULLIF(p.monthly_total_flights, 0) * 100')}
         AS growth_pct
FROM monthly_trends t LEFT JOIN monthly_trends p ON p.month = t.month AND p.year = t.year - 1
"""

SEASONAL_PROFILE_SQL = f"""
SELECT month, avg(monthly_total_flights) AS avg_monthly_flights,
       {_up('avg(monthly_total_flights) / NULLIF((SELECT avg(monthly_total_flights) FROM monthly_trends), 0)', 4)}
         AS seasonal_index
FROM monthly_trends GROUP BY month
"""

POINTS_UTILIZATION_SQL = f"""
SELECT loyalty_number,
       {_up('total_points_used / CASE WHEN total_points_earned > 0 THEN total_points_earned END * 100')}
         AS points_utilization_rate
FROM customer_summary WHERE loyalty_number IS NOT NULL
"""

SALARY_VALUE_SEGMENTS_SQL = """
SELECT loyalty_number, avg_salary,
       CASE WHEN avg_salary >= 100000 THEN 'High Value' WHEN avg_salary >= 50000 THEN 'Medium Value'
            WHEN avg_salary >= 0 THEN 'Low Value' ELSE 'Unknown' END AS value_segment
FROM customer_summary WHERE loyalty_number IS NOT NULL
"""
