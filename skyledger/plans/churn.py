"""Churn jobs over the member summary extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import churn as ops
from skyledger.sources.tables import Tables


def churn_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled churn model: score by lifetime flights, category and advice."""
    return ops.churn_frequency(Tables(spark, tables_dir).customer_summary)


def churn_rfm(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """RFM churn model with four categories."""
    return ops.churn_rfm(Tables(spark, tables_dir).customer_summary, as_of)


def churn_four_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-tier flight-count variant: under five flights is critical."""
    return ops.churn_four_tier(Tables(spark, tables_dir).customer_summary)


# Shared SQL: the qualifying members of the summary extract.
_ACTIVE = """
    SELECT loyalty_number, total_flights_lifetime AS f,
           CASE WHEN isfinite(total_distance_km) OR isinf(total_distance_km) THEN total_distance_km END AS dist,
           total_points_earned AS pts, loyalty_card
    FROM customer_summary
    WHERE loyalty_number IS NOT NULL AND total_flights_lifetime > 0
"""

CHURN_FREQUENCY_SQL = f"""
WITH a AS ({_ACTIVE}),
s AS (
  SELECT *, CASE WHEN f >= 20 THEN 90.0 WHEN f >= 10 THEN 70.0 WHEN f >= 5 THEN 50.0 ELSE 30.0 END::DOUBLE AS score
  FROM a
),
c AS (
  SELECT *, CASE WHEN score >= 80 THEN 'LOW_RISK' WHEN score >= 60 THEN 'MEDIUM_RISK' ELSE 'HIGH_RISK' END AS cat
  FROM s
)
SELECT loyalty_number AS customer_id,
       f::INTEGER AS total_flights,
       dist AS total_distance,
       round_even((pts / f) * 100, 0) / 100 AS avg_points_per_flight,
       (CASE WHEN f >= 12 THEN 12 WHEN f >= 6 THEN 6 WHEN f >= 3 THEN 3 ELSE 1 END)::INTEGER AS months_active,
       DATE '2024-12-01' AS last_flight_date,
       score AS churn_risk_score,
       cat AS churn_category,
       CASE cat WHEN 'LOW_RISK' THEN 'Maintain engagement: Regular communications'
                WHEN 'MEDIUM_RISK' THEN 'Engagement programs: Newsletter, loyalty rewards'
                WHEN 'HIGH_RISK' THEN 'Targeted campaigns: Bonus points, upgrade offers' END
         AS retention_recommendation
FROM c
"""

CHURN_RFM_SQL = f"""
WITH a AS ({_ACTIVE}),
p AS (
  SELECT *, round(((pts / f)::VARCHAR)::DECIMAL(38, 18), 2)::DOUBLE AS ppf,
         (DATE '2025-01-01' - DATE '2024-12-01') AS days
  FROM a
),
s AS (
  SELECT *,
    CASE WHEN days <= 30 THEN 100 WHEN days <= 90 THEN 75 WHEN days <= 180 THEN 50 WHEN days <= 365 THEN 25 ELSE 0 END AS r,
    CASE WHEN f >= 20 THEN 100 WHEN f >= 10 THEN 75 WHEN f >= 5 THEN 50 WHEN f >= 2 THEN 25 ELSE 0 END AS fr,
    CASE WHEN ppf >= 1000 THEN 100 WHEN ppf >= 500 THEN 75 WHEN ppf >= 250 THEN 50 WHEN ppf >= 100 THEN 25 ELSE 0 END AS m
  FROM p
),
sc AS (
  SELECT *, round(((r * 0.5::DOUBLE + fr * 0.3::DOUBLE + m * 0.2::DOUBLE)::VARCHAR)::DECIMAL(38, 18), 2)::DOUBLE AS score
  FROM s
),
c AS (
  SELECT *, CASE WHEN score >= 75 THEN 'LOW_RISK' WHEN score >= 50 THEN 'MEDIUM_RISK'
                 WHEN score >= 25 THEN 'HIGH_RISK' ELSE 'CRITICAL_RISK' END AS cat
  FROM sc
)
SELECT loyalty_number AS customer_id, f::INTEGER AS total_flights, dist AS total_distance,
       ppf AS avg_points_per_flight,
       (CASE WHEN f >= 12 THEN 12 WHEN f >= 6 THEN 6 WHEN f >= 3 THEN 3 ELSE 1 END)::INTEGER AS months_active,
       DATE '2024-12-01' AS last_flight_date, score AS churn_risk_score, cat AS churn_category,
       CASE cat WHEN 'LOW_RISK' THEN 'Maintain engagement: Regular communications'
                WHEN 'MEDIUM_RISK' THEN 'Engagement programs: Newsletter, loyalty rewards'
                WHEN 'HIGH_RISK' THEN 'Targeted campaigns: Bonus points, upgrade offers'
                ELSE 'Immediate intervention: Personal outreach, exclusive offers' END AS retention_recommendation
FROM c
"""

CHURN_FOUR_TIER_SQL = f"""
WITH a AS ({_ACTIVE})
SELECT loyalty_number AS customer_id, f AS total_flights,
       (CASE WHEN f >= 20 THEN 90.0 WHEN f >= 10 THEN 70.0 WHEN f >= 5 THEN 50.0 ELSE 30.0 END)::DOUBLE AS churn_risk_score,
       CASE WHEN f >= 20 THEN 'LOW_RISK' WHEN f >= 10 THEN 'MEDIUM_RISK' WHEN f >= 5 THEN 'HIGH_RISK'
            ELSE 'CRITICAL_RISK' END AS churn_category
FROM a
"""
