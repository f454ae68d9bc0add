"""Jobs for steering the programme: backtests, change feeds, scorecards, the
points liability, publishable aggregates and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import audits, forecast, points, prepare, release, replay, scorecard
from skyledger.plans.activity import JOIN_CUSTOMER_ACTIVITY_SQL, MERGE_DUPLICATE_ACTIVITY_SQL
from skyledger.session import output_folder
from skyledger.sources.tables import Tables


def _member_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prepare.join_customer_activity(t.flight_activity, t.loyalty_history, t.calendar, salary=False)


def churn_backtest(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = dt.date(2019, 1, 1),
    last: dt.date = dt.date(2024, 7, 1),
    outcome_months: int = 6,
) -> DataFrame:
    """Churn categories at past quarter starts against who stopped flying afterwards."""
    t = Tables(spark, tables_dir)
    quarters = t.calendar.where(F.col("start_of_quarter").between(first, last)).select("start_of_quarter").distinct()
    cutoffs = [r.start_of_quarter for r in quarters.collect()]  # four a year
    return replay.churn_backtest(t.flight_activity, t.loyalty_history, cutoffs, outcome_months)


def churn_change_feed(
    spark: SparkSession,
    tables_dir: str,
    previous: dt.date = dt.date(2024, 12, 1),
    current: dt.date = dt.date(2025, 1, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Members whose churn category changed between two runs, joined or left; written as a feed of the current run."""
    t = Tables(spark, tables_dir)
    path = f"{output_folder(spark, 'churn_change_feed', out_dir)}/run_date={current}"
    replay.churn_change_feed(t.flight_activity, t.loyalty_history, previous, current).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def retention_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled and active members, retention, flights and distance per month, card and province, with subtotals."""
    t = Tables(spark, tables_dir)
    return scorecard.retention_scorecard(t.flight_activity, t.loyalty_history, t.calendar)


def points_liability_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing points balance per card and month, with late and corrected activity as adjustments."""
    t = Tables(spark, tables_dir)
    return points.points_liability_rollforward(t.flight_activity, t.loyalty_history)


def points_expiry_exposure(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1), expiry_months: int = 24) -> DataFrame:
    """Points per member that are older than the expiry period and not yet redeemed."""
    return points.points_expiry_exposure(_member_months(spark, tables_dir), as_of, expiry_months)


def privacy_safe_release(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Travel profile in which every published group has at least k members."""
    return release.privacy_safe_release(_member_months(spark, tables_dir), k)


def flight_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per card expected in each of the next twelve months, with a range."""
    return forecast.flight_demand_forecast(_member_months(spark, tables_dir))


def transformation_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and flights before and after each step from raw activity to the member summary."""
    t = Tables(spark, tables_dir)
    return audits.transformation_audit_trail(t.flight_activity, t.loyalty_history)


# ------------------------------------------------------------------------ SQL

_MEMBERS = "(SELECT DISTINCT * FROM loyalty_history)"


def _scores_sql(dates: str) -> str:
    """d, loyalty_number, cat: each date's scores from the rows known at that date."""
    return f"""
days AS ({dates}),
seen AS (
  SELECT d, a.* FROM days JOIN (SELECT DISTINCT * FROM flight_activity) a
  ON make_date(a.year, a.month, 1) < date_trunc('month', d) AND a.loaded_at < d
),
months AS (
  SELECT d, loyalty_number, year * 12 + month AS idx, sum(coalesce(total_flights, 0)) AS f, sum(coalesce(points_accumulated, 0)) AS p
  FROM seen GROUP BY ALL
),
lives AS (
  SELECT d, loyalty_number, max(idx) FILTER (WHERE f > 0) AS last, sum(f)::BIGINT AS f, sum(p) AS p
  FROM months JOIN {_MEMBERS} m USING (loyalty_number)
  WHERE cancellation_year IS NULL OR cancellation_month IS NULL OR make_date(cancellation_year, cancellation_month, 1) >= date_trunc('month', d)
  GROUP BY ALL
),
parts AS (
  SELECT *, date_diff('day', make_date(((last - 1) // 12)::INTEGER, ((last - 1) % 12 + 1)::INTEGER, 1), d::DATE) AS days,
         round(CASE WHEN f > 0 THEN p / f END::VARCHAR::DECIMAL(38, 18), 2) AS ppf
  FROM lives
),
scores AS (
  SELECT d, loyalty_number,
    (CASE WHEN days <= 30 THEN 100 WHEN days <= 90 THEN 75 WHEN days <= 180 THEN 50 WHEN days <= 365 THEN 25 ELSE 0 END) * 0.5
    + (CASE WHEN f >= 20 THEN 100 WHEN f >= 10 THEN 75 WHEN f >= 5 THEN 50 WHEN f >= 2 THEN 25 ELSE 0 END) * 0.3
    + (CASE WHEN ppf >= 1000 THEN 100 WHEN ppf >= 500 THEN 75 WHEN ppf >= 250 THEN 50 WHEN ppf >= 100 THEN 25 ELSE 0 END) * 0.2 AS s
  FROM parts
),
cats AS (
  SELECT d, loyalty_number, CASE WHEN s >= 75 THEN 'LOW_RISK' WHEN s >= 50 THEN 'MEDIUM_RISK' WHEN s >= 25 THEN 'HIGH_RISK' ELSE 'CRITICAL_RISK' END AS cat
  FROM scores
)"""


CHURN_BACKTEST_SQL = f"""
WITH {_scores_sql("SELECT DISTINCT start_of_quarter AS d FROM calendar WHERE start_of_quarter BETWEEN '2019-01-01' AND '2024-07-01'")},
flown AS (SELECT loyalty_number, make_date(year, month, 1) AS m FROM ({MERGE_DUPLICATE_ACTIVITY_SQL}) WHERE total_flights > 0),
judged AS (
  SELECT d, cat, NOT EXISTS (
    SELECT 1 FROM flown WHERE flown.loyalty_number = cats.loyalty_number AND m >= d AND m < d + INTERVAL 6 MONTH) AS gone
  FROM cats
),
g AS (SELECT d, cat, count(*) AS members, count(*) FILTER (WHERE gone) AS churned FROM judged GROUP BY ALL),
t AS (SELECT d, sum(churned) / sum(members) * 100 AS overall FROM g GROUP BY d)
SELECT d::DATE AS cutoff, cat AS churn_category, members, churned, churned / members * 100 AS churn_rate,
       churned / members * 100 / nullif(overall, 0) AS lift
FROM g JOIN t USING (d)
"""

CHURN_CHANGE_FEED_SQL = f"""
WITH {_scores_sql("SELECT unnest([DATE '2024-12-01', DATE '2025-01-01']) AS d")},
b AS (SELECT loyalty_number, cat AS previous_category FROM cats WHERE d = '2024-12-01'),
n AS (SELECT loyalty_number, cat AS current_category FROM cats WHERE d = '2025-01-01')
SELECT loyalty_number,
       CASE WHEN previous_category IS NULL THEN 'new' WHEN current_category IS NULL THEN 'left' ELSE 'changed' END AS change,
       previous_category, current_category,
       CASE current_category
         WHEN 'CRITICAL_RISK' THEN 'Immediate intervention: Personal outreach, exclusive offers'
         WHEN 'HIGH_RISK' THEN 'Targeted campaigns: Bonus points, upgrade offers'
         WHEN 'MEDIUM_RISK' THEN 'Engagement programs: Newsletter, loyalty rewards'
         WHEN 'LOW_RISK' THEN 'Maintain engagement: Regular communications' END AS retention_recommendation
FROM b FULL JOIN n USING (loyalty_number) WHERE previous_category IS DISTINCT FROM current_category
"""

RETENTION_SCORECARD_SQL = f"""
WITH m AS (
  SELECT loyalty_number, loyalty_card, province, enrollment_year * 12 + enrollment_month AS a,
         coalesce(cancellation_year * 12 + cancellation_month, 999999) AS z
  FROM {_MEMBERS}
),
e AS (
  SELECT c.i, m.* FROM (SELECT DISTINCT year * 12 + month AS i FROM calendar) c JOIN m ON c.i BETWEEN a AND z
),
x AS (
  SELECT e.*, coalesce(f.total_flights, 0) AS f, coalesce(f.distance, 0) AS km
  FROM e LEFT JOIN ({MERGE_DUPLICATE_ACTIVITY_SQL}) f ON f.loyalty_number = e.loyalty_number AND f.year * 12 + f.month = e.i
)
SELECT printf('%d-%02d', (i - 1) // 12, (i - 1) % 12 + 1) AS year_month,
       CASE grouping(loyalty_card, province) WHEN 3 THEN 'all' WHEN 1 THEN 'card' WHEN 2 THEN 'province' ELSE 'card_province' END AS level,
       loyalty_card, province, count(*) AS total_customers, count(*) FILTER (WHERE f > 0) AS active_customers,
       count(*) FILTER (WHERE f > 0) / count(*) * 100 AS retention_rate,
       100 - count(*) FILTER (WHERE f > 0) / count(*) * 100 AS churn_rate,
       sum(f)::BIGINT AS total_flights, sum(km)::BIGINT AS total_distance
FROM x GROUP BY GROUPING SETS ((i), (i, loyalty_card), (i, province), (i, loyalty_card, province))
"""

POINTS_LIABILITY_ROLLFORWARD_SQL = f"""
WITH r AS (
  SELECT m.loyalty_card, year(loaded_at) * 12 + month(loaded_at) AS b, year(loaded_at) * 12 + month(loaded_at) = a.year * 12 + a.month + 1 AS regular,
         coalesce(points_accumulated, 0) AS e, points_redeemed AS u
  FROM (SELECT DISTINCT * FROM flight_activity) a JOIN {_MEMBERS} m USING (loyalty_number)
),
grid AS (
  SELECT loyalty_card, unnest(range((SELECT min(b) FROM r), (SELECT max(b) FROM r) + 1)) AS b FROM (SELECT DISTINCT loyalty_card FROM r)
),
s AS (
  SELECT g.loyalty_card, g.b, coalesce(sum(e) FILTER (WHERE regular), 0)::DOUBLE AS e, coalesce(sum(u) FILTER (WHERE regular), 0)::BIGINT AS u,
         coalesce(sum(e - u) FILTER (WHERE NOT regular), 0)::DOUBLE AS j
  FROM grid g LEFT JOIN r ON r.b = g.b AND r.loyalty_card IS NOT DISTINCT FROM g.loyalty_card GROUP BY ALL
),
c AS (SELECT *, sum(e - u + j) OVER (PARTITION BY loyalty_card ORDER BY b) AS closing FROM s)
SELECT loyalty_card, printf('%d-%02d', (b - 1) // 12, (b - 1) % 12 + 1) AS period, closing - (e - u + j) AS opening_points,
       e AS earned_points, u AS redeemed_points, j AS adjustment_points, closing AS closing_points
FROM c
"""

POINTS_EXPIRY_EXPOSURE_SQL = f"""
WITH p AS (
  SELECT loyalty_number, any_value(loyalty_card) AS loyalty_card,
         coalesce(sum(points_accumulated) FILTER (WHERE make_date(year, month, 1) < DATE '2023-01-01'), 0) AS old_points,
         sum(points_redeemed)::BIGINT AS redeemed_points
  FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) WHERE make_date(year, month, 1) < DATE '2025-01-01' GROUP BY 1
), x AS (SELECT *, greatest(old_points - redeemed_points, 0)::DOUBLE AS exposed_points FROM p)
SELECT *, sum(exposed_points) OVER (PARTITION BY loyalty_card) AS tier_exposed_points FROM x
"""

PRIVACY_SAFE_RELEASE_SQL = f"""
WITH s AS (
  SELECT loyalty_number, any_value(province) AS province, any_value(education) AS education, any_value(gender) AS gender,
         any_value(loyalty_card) AS loyalty_card, sum(total_flights) AS f, sum(distance)::DOUBLE AS km
  FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) GROUP BY 1
),
a AS (SELECT *, count(*) OVER (PARTITION BY province, education, gender, loyalty_card) AS n FROM s),
b AS (SELECT *, count(*) OVER (PARTITION BY province, loyalty_card) AS n2 FROM a WHERE n < 10),
c AS (
  SELECT 1 AS level, province, education, gender, loyalty_card, f, km FROM a WHERE n >= 10
  UNION ALL SELECT 2, province, NULL, NULL, loyalty_card, f, km FROM b WHERE n2 >= 10
  UNION ALL SELECT 3, NULL, NULL, NULL, NULL, f, km FROM b WHERE n2 < 10
)
SELECT level, province, education, gender, loyalty_card, count(*) AS members, sum(f)::BIGINT AS total_flights, sum(km) AS total_distance
FROM c GROUP BY ALL HAVING count(*) >= 10
"""

TRANSFORMATION_AUDIT_TRAIL_SQL = f"""
WITH s AS (
  SELECT 0 AS k, '' AS step, count(*) AS n, sum(total_flights) AS f FROM flight_activity
  UNION ALL SELECT 1, 'drop_missing_member', count(*), sum(total_flights) FROM flight_activity WHERE loyalty_number IS NOT NULL
  UNION ALL SELECT 2, 'drop_repeats', count(*), sum(total_flights) FROM (SELECT DISTINCT * FROM flight_activity WHERE loyalty_number IS NOT NULL)
  UNION ALL SELECT 3, 'merge_member_months', count(*), sum(total_flights) FROM ({MERGE_DUPLICATE_ACTIVITY_SQL})
  UNION ALL SELECT 4, 'join_profiles', count(*), sum(total_flights) FROM ({JOIN_CUSTOMER_ACTIVITY_SQL})
  UNION ALL SELECT 5, 'summarise_members', count(DISTINCT loyalty_number), sum(total_flights) FROM ({JOIN_CUSTOMER_ACTIVITY_SQL})
)
SELECT b.k AS step_number, b.step, a.n AS rows_in, b.n AS rows_out, coalesce(a.f, 0)::BIGINT AS flights_in, coalesce(b.f, 0)::BIGINT AS flights_out
FROM s a JOIN s b ON b.k = a.k + 1
"""
