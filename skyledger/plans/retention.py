"""Retention jobs over the monthly extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import HALF_EVEN, HALF_UP, RetentionAssumptions
from skyledger.operators import reports
from skyledger.operators.retention import monthly_retention as _monthly_retention
from skyledger.sources.tables import Tables


def retention_metrics(spark: SparkSession, tables_dir: str, rounding: str = HALF_EVEN) -> DataFrame:
    """Monthly retention from the monthly extract with the given rounding mode."""
    trends = Tables(spark, tables_dir).monthly_trends
    return _monthly_retention(trends, RetentionAssumptions(rounding=rounding))


def monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention with the scheduled job's half-to-even rounding."""
    return retention_metrics(spark, tables_dir, HALF_EVEN)


def monthly_retention_half_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention with the Spark batch's half-up rounding."""
    return retention_metrics(spark, tables_dir, HALF_UP)


def monthly_retention_measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention measured from clean activity: retained, new,
    returning and lapsed members, with rates against the month before."""
    from skyledger.operators.prepare import merge_duplicate_activity
    from skyledger.operators.retention import measured_monthly_retention

    activity = Tables(spark, tables_dir).flight_activity
    return measured_monthly_retention(merge_duplicate_activity(activity), activity.where("loyalty_number IS NOT NULL"))


def retention_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean retention and churn rates over the months."""
    return reports.retention_summary_stats(monthly_retention(spark, tables_dir))


def retention_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention and churn rates with customer counts, in month order."""
    return reports.retention_trend(monthly_retention(spark, tables_dir))


def best_worst_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months with the highest and the lowest retention rate (ties: earliest month)."""
    return reports.best_worst_month(monthly_retention(spark, tables_dir))


MONTHLY_RETENTION_SQL = """
WITH m AS (
  SELECT year, month, unique_customers::INTEGER AS t FROM monthly_trends
  WHERE unique_customers IS NOT NULL AND unique_customers > 0
), c AS (
  SELECT *, round_even(t * 0.08::DOUBLE, 0)::INTEGER AS churned, round_even(t * 0.15::DOUBLE, 0)::INTEGER AS new
  FROM m
)
SELECT printf('%d-%02d', year, month) AS year_month, t AS total_customers, t AS active_customers,
       new AS new_customers, churned AS churned_customers,
       round_even(((t - churned)::DOUBLE / t * 100) * 100, 0) / 100 AS retention_rate,
       round_even((churned::DOUBLE / t * 100) * 100, 0) / 100 AS churn_rate
FROM c
"""

MONTHLY_RETENTION_HALF_UP_SQL = """
WITH m AS (
  SELECT year, month, unique_customers::INTEGER AS t FROM monthly_trends
  WHERE unique_customers IS NOT NULL AND unique_customers > 0
), c AS (
  SELECT *, round(((t * 0.08::DOUBLE)::VARCHAR)::DECIMAL(38, 18), 0)::INTEGER AS churned,
            round(((t * 0.15::DOUBLE)::VARCHAR)::DECIMAL(38, 18), 0)::INTEGER AS new
  FROM m
)
SELECT printf('%d-%02d', year, month) AS year_month, t AS total_customers, t AS active_customers,
       new AS new_customers, churned AS churned_customers,
       round((((t - churned)::DOUBLE / t * 100)::VARCHAR)::DECIMAL(38, 18), 2)::DOUBLE AS retention_rate,
       round(((churned::DOUBLE / t * 100)::VARCHAR)::DECIMAL(38, 18), 2)::DOUBLE AS churn_rate
FROM c
"""

RETENTION_SUMMARY_STATS_SQL = f"""
SELECT avg(retention_rate) AS avg_retention_rate, avg(churn_rate) AS avg_churn_rate
FROM ({MONTHLY_RETENTION_SQL})
"""

RETENTION_TREND_SQL = f"""
SELECT year_month, retention_rate, churn_rate, total_customers FROM ({MONTHLY_RETENTION_SQL}) ORDER BY year_month
"""

BEST_WORST_MONTH_SQL = f"""
WITH r AS ({MONTHLY_RETENTION_SQL})
SELECT * FROM (SELECT 'Best Month' AS type, year_month, retention_rate FROM r
               ORDER BY retention_rate DESC, year_month LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'Worst Month' AS type, year_month, retention_rate FROM r
               ORDER BY retention_rate ASC, year_month LIMIT 1)
"""

MONTHLY_RETENTION_MEASURED_SQL = """
WITH c AS (
  SELECT loyalty_number, year * 12 + month AS m, sum(coalesce(total_flights, 0)) AS f
  FROM (SELECT DISTINCT * FROM flight_activity WHERE loyalty_number IS NOT NULL)
  GROUP BY loyalty_number, year, month
),
a AS (SELECT loyalty_number, m FROM c WHERE f > 0),
fm AS (SELECT loyalty_number, min(m) AS first_m FROM a GROUP BY 1),
g AS (SELECT unnest(range((SELECT min(m) FROM c), (SELECT max(m) FROM c) + 1)) AS m),
x AS (
  SELECT g.m,
    (SELECT count(*) FROM a WHERE a.m = g.m) AS active_members,
    (SELECT count(*) FROM a JOIN a p ON p.loyalty_number = a.loyalty_number AND p.m = a.m - 1 WHERE a.m = g.m) AS retained_members,
    (SELECT count(*) FROM fm WHERE fm.first_m = g.m) AS new_members,
    (SELECT count(*) FROM a JOIN fm USING (loyalty_number) WHERE a.m = g.m AND fm.first_m < g.m
       AND NOT EXISTS (SELECT 1 FROM a p WHERE p.loyalty_number = a.loyalty_number AND p.m = g.m - 1)) AS returning_members,
    (SELECT count(*) FROM a p WHERE p.m = g.m - 1
       AND NOT EXISTS (SELECT 1 FROM a q WHERE q.loyalty_number = p.loyalty_number AND q.m = g.m)) AS lapsed_members,
    (SELECT count(*) FROM a p WHERE p.m = g.m - 1) AS prior
  FROM g
)
SELECT printf('%d-%02d', (m - 1) // 12, m - ((m - 1) // 12) * 12) AS year_month,
       active_members, retained_members, new_members, returning_members, lapsed_members,
       round(((retained_members::DOUBLE / NULLIF(prior, 0) * 100)::VARCHAR)::DECIMAL(38, 18), 2)::DOUBLE AS retention_rate,
       round(((lapsed_members::DOUBLE / NULLIF(prior, 0) * 100)::VARCHAR)::DECIMAL(38, 18), 2)::DOUBLE AS churn_rate
FROM x
"""
