"""Loyalty-tier performance jobs over the member summary extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import reports
from skyledger.operators import segments as ops
from skyledger.sources.tables import Tables


def loyalty_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier performance rounded last (half-up)."""
    return ops.loyalty_segments(Tables(spark, tables_dir).customer_summary)


def loyalty_segments_prerounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier performance with aggregates rounded first (half-to-even)."""
    return ops.loyalty_segments_prerounded(Tables(spark, tables_dir).customer_summary)


def segment_health_additive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documented additive health score per loyalty card."""
    return ops.segment_health_additive(Tables(spark, tables_dir).customer_summary)


def total_revenue_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programme-wide revenue estimate: the sum over the tiers."""
    return reports.total_revenue(loyalty_segments_prerounded(spark, tables_dir))


def loyalty_tier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiers by customers, mean flights, revenue estimate and health score."""
    return reports.loyalty_tier_comparison(loyalty_segments_prerounded(spark, tables_dir))


def revenue_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated revenue per customer for each loyalty card."""
    return reports.revenue_per_customer(loyalty_segments_prerounded(spark, tables_dir))


_AGG = """
  SELECT loyalty_card, count(loyalty_number)::INTEGER AS customer_count,
         avg(total_flights_lifetime) AS af,
         avg(CASE WHEN isfinite(total_distance_km) OR isinf(total_distance_km) THEN total_distance_km END) AS ad,
         avg(total_points_earned) AS ap,
         sum(CASE WHEN isfinite(total_distance_km) OR isinf(total_distance_km) THEN total_distance_km END) AS td
  FROM customer_summary WHERE loyalty_card IS NOT NULL GROUP BY loyalty_card
"""


def _up(x: str, d: int = 2) -> str:
    return f"round((({x})::VARCHAR)::DECIMAL(38, 18), {d})::DOUBLE"


def _even(x: str, d: int = 2) -> str:
    return f"(round_even(({x}) * {10 ** d}, 0) / {10 ** d})"


LOYALTY_SEGMENTS_SQL = f"""
WITH a AS ({_AGG})
SELECT loyalty_card, customer_count,
       {_up('af')} AS avg_flights_per_customer,
       {_up('ad')} AS avg_distance_per_customer,
       {_up('ap')} AS avg_points_per_customer,
       {_up('td * 0.10::DOUBLE')} AS total_revenue_estimate,
       {_up('(af * 10.0::DOUBLE + ap / 100.0::DOUBLE) / 2.0::DOUBLE')} AS segment_health_score
FROM a
"""

LOYALTY_SEGMENTS_PREROUNDED_SQL = f"""
WITH a AS ({_AGG}),
r AS (
  SELECT loyalty_card, customer_count, {_even('af')} AS f, {_even('ad')} AS d, {_even('ap')} AS p, {_even('td')} AS t
  FROM a
)
SELECT loyalty_card, customer_count, f AS avg_flights_per_customer, d AS avg_distance_per_customer,
       p AS avg_points_per_customer,
       {_even('t * 0.10::DOUBLE')} AS total_revenue_estimate,
       {_even('(f * 10.0::DOUBLE + p / 100.0::DOUBLE) / 2.0::DOUBLE')} AS segment_health_score
FROM r
"""

SEGMENT_HEALTH_ADDITIVE_SQL = f"""
WITH a AS ({_AGG})
SELECT loyalty_card, customer_count, af + ad / 1000.0::DOUBLE + ap / 1000.0::DOUBLE AS segment_health_score FROM a
"""

TOTAL_REVENUE_ESTIMATE_SQL = f"""
SELECT {_up('sum(total_revenue_estimate)')} AS total_revenue
FROM ({LOYALTY_SEGMENTS_PREROUNDED_SQL}) WHERE loyalty_card IS NOT NULL
"""

LOYALTY_TIER_COMPARISON_SQL = f"""
SELECT loyalty_card, customer_count, avg_flights_per_customer AS avg_flights,
       total_revenue_estimate AS revenue_estimate, segment_health_score AS health_score
FROM ({LOYALTY_SEGMENTS_PREROUNDED_SQL}) ORDER BY health_score DESC, loyalty_card
"""

REVENUE_PER_CUSTOMER_SQL = f"""
SELECT loyalty_card,
       round(total_revenue_estimate::DECIMAL(23, 2) / NULLIF(customer_count, 0)::DECIMAL(18, 0), 2)::DOUBLE
         AS revenue_per_customer
FROM ({LOYALTY_SEGMENTS_PREROUNDED_SQL}) ORDER BY revenue_per_customer DESC, loyalty_card
"""
