"""Report jobs over the scheduled batch's results (churn, retention, tiers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import QualityRules
from skyledger.operators import quality, reports
from skyledger.plans.churn import CHURN_FREQUENCY_SQL, churn_frequency
from skyledger.plans.retention import MONTHLY_RETENTION_SQL, monthly_retention
from skyledger.plans.segments import LOYALTY_SEGMENTS_PREROUNDED_SQL, loyalty_segments_prerounded


def churn_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per churn category of the scheduled churn model."""
    return reports.churn_category_counts(churn_frequency(spark, tables_dir))


def churn_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn customers, mean risk score and high-risk customers."""
    return reports.churn_summary_stats(churn_frequency(spark, tables_dir))


def churn_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and percentage of all churn rows per churn category."""
    return reports.churn_category_share(churn_frequency(spark, tables_dir))


def churn_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean risk score per churn category, highest mean first."""
    return reports.churn_distribution(churn_frequency(spark, tables_dir))


def top_high_risk_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-scoring HIGH_RISK customers."""
    return reports.top_high_risk_customers(churn_frequency(spark, tables_dir), k)


def risk_by_flight_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean risk score per lifetime flight band."""
    return reports.risk_by_flight_band(churn_frequency(spark, tables_dir))


def customer_value_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, mean distance and mean points per flight per value segment."""
    return reports.customer_value_segmentation(churn_frequency(spark, tables_dir))


def risk_vs_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean flights, mean distance and customers per churn category."""
    return reports.risk_vs_activity(churn_frequency(spark, tables_dir))


def preview_churn_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first churn rows by customer id."""
    return reports.preview_rows(churn_frequency(spark, tables_dir), "customer_id", n)


def table_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the three batch result tables."""
    return reports.table_record_counts(
        churn_frequency(spark, tables_dir),
        monthly_retention(spark, tables_dir),
        loyalty_segments_prerounded(spark, tables_dir),
    )


def quality_gate(spark: SparkSession, tables_dir: str, min_customers: int = QualityRules().min_customers) -> DataFrame:
    """Row counts of the batch results and PASSED or FAILED on the churn minimum."""
    return quality.quality_gate(
        churn_frequency(spark, tables_dir),
        monthly_retention(spark, tables_dir),
        loyalty_segments_prerounded(spark, tables_dir),
        min_customers,
    )


def _up(x: str, d: int = 2) -> str:
    return f"round((({x})::VARCHAR)::DECIMAL(38, 18), {d})::DOUBLE"


CHURN_CATEGORY_COUNTS_SQL = f"""
SELECT churn_category, count(*) AS customer_count FROM ({CHURN_FREQUENCY_SQL}) GROUP BY 1
"""

CHURN_SUMMARY_STATS_SQL = f"""
SELECT count(*) AS total_customers, avg(churn_risk_score) AS avg_churn_risk,
       count(*) FILTER (WHERE churn_category = 'HIGH_RISK') AS high_risk_customers
FROM ({CHURN_FREQUENCY_SQL})
"""

CHURN_CATEGORY_SHARE_SQL = f"""
WITH c AS (SELECT churn_category, count(*) AS customer_count FROM ({CHURN_FREQUENCY_SQL}) GROUP BY 1)
SELECT churn_category, customer_count,
       {_up('customer_count::DOUBLE / (SELECT sum(customer_count) FROM c) * 100')} AS percentage
FROM c
"""

CHURN_DISTRIBUTION_SQL = f"""
SELECT churn_category, count(*) AS customer_count,
       {_up('avg(churn_risk_score::DECIMAL(5, 2))')} AS avg_risk_score
FROM ({CHURN_FREQUENCY_SQL}) GROUP BY 1 ORDER BY avg_risk_score DESC, churn_category
"""

TOP_HIGH_RISK_CUSTOMERS_SQL = f"""
SELECT customer_id, total_flights, churn_risk_score, retention_recommendation
FROM ({CHURN_FREQUENCY_SQL}) WHERE churn_category = 'HIGH_RISK'
ORDER BY churn_risk_score DESC, customer_id LIMIT 10
"""

RISK_BY_FLIGHT_BAND_SQL = f"""
SELECT CASE WHEN total_flights >= 20 THEN '20+ flights' WHEN total_flights >= 10 THEN '10-19 flights'
            WHEN total_flights >= 5 THEN '5-9 flights' ELSE 'Under 5 flights' END AS flight_category,
       count(*) AS customers,
       {_up('avg(churn_risk_score::DECIMAL(5, 2))')} AS avg_risk
FROM ({CHURN_FREQUENCY_SQL}) GROUP BY 1 ORDER BY avg_risk DESC
"""

CUSTOMER_VALUE_SEGMENTATION_SQL = f"""
SELECT CASE WHEN total_flights >= 30 THEN 'VIP' WHEN total_flights >= 15 THEN 'Premium'
            WHEN total_flights >= 5 THEN 'Regular' ELSE 'Occasional' END AS customer_segment,
       count(*) AS customers,
       {_up('avg(total_distance::DECIMAL(20, 2))', 0)} AS avg_distance,
       {_up('avg(avg_points_per_flight::DECIMAL(18, 2))', 0)} AS avg_points_per_flight
FROM ({CHURN_FREQUENCY_SQL}) GROUP BY 1 ORDER BY avg_distance DESC
"""

RISK_VS_ACTIVITY_SQL = f"""
SELECT churn_category,
       {_up('avg(total_flights)', 1)} AS avg_flights,
       {_up('avg(total_distance::DECIMAL(20, 2))', 0)} AS avg_distance,
       count(*) AS customer_count
FROM ({CHURN_FREQUENCY_SQL}) GROUP BY 1 ORDER BY avg_flights DESC
"""

PREVIEW_CHURN_ROWS_SQL = f"""
SELECT * FROM ({CHURN_FREQUENCY_SQL}) ORDER BY customer_id LIMIT 5
"""

TABLE_RECORD_COUNTS_SQL = f"""
SELECT 'customer_churn_analysis' AS table_name, count(*) AS records FROM ({CHURN_FREQUENCY_SQL})
UNION ALL SELECT 'monthly_retention_metrics', count(*) FROM ({MONTHLY_RETENTION_SQL})
UNION ALL SELECT 'loyalty_segment_performance', count(*) FROM ({LOYALTY_SEGMENTS_PREROUNDED_SQL})
"""

QUALITY_GATE_SQL = f"""
WITH c AS (
  SELECT (SELECT count(*) FROM ({CHURN_FREQUENCY_SQL})) AS churn_records,
         (SELECT count(*) FROM ({MONTHLY_RETENTION_SQL})) AS retention_records,
         (SELECT count(*) FROM ({LOYALTY_SEGMENTS_PREROUNDED_SQL})) AS loyalty_records
)
SELECT *, CASE WHEN churn_records >= 1000 THEN 'PASSED' ELSE 'FAILED' END AS quality_status FROM c
"""
