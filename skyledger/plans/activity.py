"""Jobs over the raw tables: preparation, rebuilt extracts, analyses and
audits of member-month activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import activity as act
from skyledger.operators import approx, audits, churn, enrich, prepare, summaries
from skyledger.session import cut_lineage, output_folder
from skyledger.sources import sinks
from skyledger.sources.result_store import job_store, with_surrogate_key
from skyledger.sources.tables import Tables


# ----------------------------------------------------------------- preparation


def fill_missing_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw activity with missing earned points counted as zero."""
    return prepare.fill_missing_points(Tables(spark, tables_dir).flight_activity)


def merge_duplicate_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw activity merged to one row per member-month."""
    return prepare.merge_duplicate_activity(Tables(spark, tables_dir).flight_activity)


def impute_salary_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member salaries with missing or negative values replaced by the median."""
    return prepare.impute_salary_median(prepare.members(Tables(spark, tables_dir).loyalty_history))


def join_customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined dataset: clean member-months with profile, imputed salary and quarter."""
    t = Tables(spark, tables_dir)
    return prepare.join_customer_activity(t.flight_activity, t.loyalty_history, t.calendar)


def _activity_with_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prepare.join_customer_activity(t.flight_activity, t.loyalty_history, t.calendar, salary=False)


def build_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member summary extract: lifetime totals per member from the joined dataset."""
    return summaries.build_customer_summary(join_customer_activity(spark, tables_dir))


def build_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trend extract: flights, members on record, distance and points per month."""
    return summaries.build_monthly_trends(_activity_with_profiles(spark, tables_dir))


def build_card_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card performance extract: members and per member-month means and totals per card."""
    return summaries.build_card_performance(_activity_with_profiles(spark, tables_dir))


# ------------------------------------------------------------------- analyses


def loyalty_card_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members and mean lifetime points, flights and distance per loyalty card."""
    return summaries.loyalty_card_analysis(build_customer_summary(spark, tables_dir))


def education_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member summary feeds three branches (figures, median cut points,
    cumulative counts), so it is materialised once in the shared checkpoint
    folder instead of being rebuilt from raw activity three times."""
    return summaries.education_analysis(cut_lineage(build_customer_summary(spark, tables_dir)))


def dataset_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-row summary of the upstream analysis (members, records, tiers, levels,
    months, raw counts), also exported as one nested JSON object."""
    t = Tables(spark, tables_dir)
    joined = cut_lineage(prepare.join_customer_activity(t.flight_activity, t.loyalty_history, t.calendar))
    figures = summaries.dataset_summary(
        summaries.build_customer_summary(joined), joined, t.calendar, t.flight_activity, t.loyalty_history
    )
    figures = cut_lineage(figures, "dataset_summary")
    path = f"{output_folder(spark, 'dataset_summary', out_dir)}/analysis_summary"
    sinks.write_json_records(summaries.summary_document(figures), path)
    return figures


def _activity_churn(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    return churn.churn_from_activity(_activity_with_profiles(spark, tables_dir), as_of)


def churn_from_activity(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2025, 1, 1),
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Activity-based churn per member: last flight month, lifetime totals and RFM
    score. Fills the churn_analysis table, with a surrogate id, and returns its rows."""
    rows = _activity_churn(spark, tables_dir, as_of)
    store, _ = job_store(spark, "churn_from_activity", out_dir, database)
    store.replace({"churn_analysis": with_surrogate_key(rows)})
    return store.read("churn_analysis").select(*rows.columns)


def churn_by_tier_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per churn category, loyalty card and education level (activity-based churn)."""
    return churn.churn_by_tier_education(_activity_churn(spark, tables_dir))


def churn_label_vs_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed cancellation rate per rule-based churn category."""
    t = Tables(spark, tables_dir)
    return churn.churn_label_vs_score(_activity_churn(spark, tables_dir), prepare.members(t.loyalty_history))


def cohort_retention(spark: SparkSession, tables_dir: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Share of each first-flight cohort flying in every later month. Fills the
    retention_analysis table and returns its rows."""
    activity = Tables(spark, tables_dir).flight_activity
    rows = act.cohort_retention(prepare.merge_duplicate_activity(activity), activity.where("loyalty_number IS NOT NULL"))
    store, _ = job_store(spark, "cohort_retention", out_dir, database)
    store.replace({"retention_analysis": rows})
    return store.read("retention_analysis").select(*rows.columns)


def rolling_three_month_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-calendar-month flights for every member-month."""
    return act.rolling_three_month_flights(merge_duplicate_activity(spark, tables_dir))


def inactivity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of months without flights per member, and where it starts."""
    return act.inactivity_gaps(merge_duplicate_activity(spark, tables_dir))


def tier_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members on record, active members, flights and distance per card and month."""
    return act.tier_monthly_activity(_activity_with_profiles(spark, tables_dir))


def companion_travel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companion flights as a share of all flights per loyalty card and year."""
    return act.companion_travel_share(_activity_with_profiles(spark, tables_dir))


def province_travel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, flights, flights per member and distance per province."""
    return act.province_travel_profile(_activity_with_profiles(spark, tables_dir))


def points_liability_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points earned, redeemed and outstanding, and redemption cost per card."""
    return act.points_liability_by_tier(_activity_with_profiles(spark, tables_dir))


def cancellation_rate_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, cancelled members and cancellation rate per loyalty card."""
    return act.cancellation_rate_by_tier(prepare.members(Tables(spark, tables_dir).loyalty_history))


def enrollment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly enrollments, cancellations and running membership."""
    return act.enrollment_trend(prepare.members(Tables(spark, tables_dir).loyalty_history))


def top_members_by_distance_per_tier(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k members with the longest lifetime distance in each card."""
    return act.top_members_by_distance(build_customer_summary(spark, tables_dir), k)


def tier_upgrade_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of a lower card flying, over the last twelve months, at least the median of the card above."""
    return act.tier_upgrade_candidates(_activity_with_profiles(spark, tables_dir))


def enriched_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined member-months with flight band, salary segment and points utilisation."""
    return enrich.enrich_activity(join_customer_activity(spark, tables_dir))


# --------------------------------------------------------------------- audits


def late_activity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity month: rows and flights delivered more than a month late."""
    return audits.late_activity_audit(Tables(spark, tables_dir).flight_activity)


def orphan_activity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity of member ids without a member profile."""
    t = Tables(spark, tables_dir)
    return audits.orphan_activity_audit(prepare.merge_duplicate_activity(t.flight_activity), t.loyalty_history)


def duplicate_activity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member-months delivered more than once: raw rows, distinct rows, repeats and versions."""
    return audits.duplicate_activity_audit(Tables(spark, tables_dir).flight_activity)


def customer_summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered member summary against the one rebuilt from raw activity, member by member."""
    t = Tables(spark, tables_dir)
    return audits.customer_summary_reconciliation(t.customer_summary, build_customer_summary(spark, tables_dir))


def member_profiles_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated member dimension with normalised address text and issues."""
    return audits.clean_member_profiles(prepare.members(Tables(spark, tables_dir).loyalty_history))


# ---------------------------------------------------------------- approximate


def approx_monthly_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct flying members per month (HyperLogLog, within 5%)."""
    return approx.approx_monthly_active_members(Tables(spark, tables_dir).flight_activity)


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate salary quartiles per education level over valid salaries."""
    return approx.approx_salary_quantiles(prepare.members(Tables(spark, tables_dir).loyalty_history))


def approx_lifetime_flight_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of lifetime flights per loyalty card (sketches, rank error under 1%)."""
    return approx.approx_lifetime_flight_percentiles(build_customer_summary(spark, tables_dir))


# ------------------------------------------------------------------------ SQL


def _up(x: str, d: int = 2) -> str:
    return f"round((({x})::VARCHAR)::DECIMAL(38, 18), {d})::DOUBLE"


MERGE_DUPLICATE_ACTIVITY_SQL = """
SELECT loyalty_number, year, month,
       sum(flights_booked)::BIGINT AS flights_booked,
       sum(flights_with_companions)::BIGINT AS flights_with_companions,
       sum(coalesce(total_flights, 0))::BIGINT AS total_flights,
       sum(distance)::BIGINT AS distance,
       sum(coalesce(points_accumulated, 0.0)) AS points_accumulated,
       sum(points_redeemed)::BIGINT AS points_redeemed,
       sum(dollar_cost_points_redeemed)::BIGINT AS dollar_cost_points_redeemed,
       count(*) AS source_rows
FROM (SELECT DISTINCT * FROM flight_activity WHERE loyalty_number IS NOT NULL)
GROUP BY loyalty_number, year, month
"""

FILL_MISSING_POINTS_SQL = """
SELECT loyalty_number, year, month, flights_booked, flights_with_companions, total_flights, distance,
       coalesce(points_accumulated, 0.0) AS points_accumulated, points_redeemed, dollar_cost_points_redeemed, loaded_at
FROM flight_activity
"""

_MEMBERS = "(SELECT DISTINCT * FROM loyalty_history)"

IMPUTE_SALARY_MEDIAN_SQL = f"""
SELECT loyalty_number,
       CASE WHEN salary > 0 THEN salary ELSE (SELECT median(salary) FROM {_MEMBERS} WHERE salary > 0) END AS salary,
       NOT coalesce(salary > 0, false) AS salary_imputed
FROM {_MEMBERS}
"""

JOIN_CUSTOMER_ACTIVITY_SQL = f"""
SELECT c.loyalty_number, c.year, c.month, cal.quarter,
       c.flights_booked, c.flights_with_companions, c.total_flights, c.distance, c.points_accumulated,
       c.points_redeemed, c.dollar_cost_points_redeemed,
       m.loyalty_card, m.education, m.gender, m.marital_status, m.province, i.salary
FROM ({MERGE_DUPLICATE_ACTIVITY_SQL}) c
JOIN {_MEMBERS} m ON m.loyalty_number = c.loyalty_number
JOIN ({IMPUTE_SALARY_MEDIAN_SQL}) i ON i.loyalty_number = c.loyalty_number
LEFT JOIN calendar cal ON cal.date = make_date(c.year, c.month, 1)
"""

BUILD_CUSTOMER_SUMMARY_SQL = f"""
SELECT loyalty_number, any_value(loyalty_card) AS loyalty_card, any_value(education) AS education,
       any_value(gender) AS gender, sum(total_flights)::BIGINT AS total_flights_lifetime,
       sum(distance)::DOUBLE AS total_distance_km, sum(points_accumulated) AS total_points_earned,
       sum(points_redeemed)::DOUBLE AS total_points_used, avg(salary) AS avg_salary,
       count(*) AS total_activity_periods
FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) GROUP BY loyalty_number
"""

BUILD_MONTHLY_TRENDS_SQL = f"""
SELECT year, month, sum(total_flights)::BIGINT AS monthly_total_flights,
       sum(total_flights)::DOUBLE / count(DISTINCT loyalty_number) AS monthly_avg_flights_per_customer,
       count(DISTINCT loyalty_number) AS unique_customers,
       sum(distance)::DOUBLE AS monthly_total_distance, sum(points_accumulated) AS monthly_points_earned,
       sum(points_redeemed)::DOUBLE AS monthly_points_redeemed
FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) GROUP BY year, month
"""

BUILD_CARD_PERFORMANCE_SQL = f"""
SELECT loyalty_card, count(DISTINCT loyalty_number) AS unique_customers,
       avg(total_flights) AS avg_flights_per_period, avg(points_accumulated) AS avg_points_per_period,
       avg(distance) AS avg_distance_per_period, sum(total_flights)::BIGINT AS total_flights,
       sum(points_accumulated) AS total_points_earned
FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) GROUP BY loyalty_card
"""

LOYALTY_CARD_ANALYSIS_SQL = f"""
SELECT loyalty_card, count(*) AS total_customers,
       {_up('avg(total_points_earned)')} AS avg_points_per_customer,
       {_up('avg(total_flights_lifetime)')} AS avg_flights_per_customer,
       {_up('avg(total_distance_km)')} AS avg_distance_per_customer
FROM ({BUILD_CUSTOMER_SUMMARY_SQL}) GROUP BY loyalty_card
"""

EDUCATION_ANALYSIS_SQL = f"""
SELECT education, count(*) AS total_customers,
       {_up('avg(total_flights_lifetime)')} AS avg_lifetime_flights,
       {_up('avg(total_distance_km)')} AS avg_lifetime_distance,
       {_up('avg(avg_salary)')} AS avg_customer_salary,
       quantile_disc(total_flights_lifetime, 0.5)::BIGINT AS median_flights
FROM ({BUILD_CUSTOMER_SUMMARY_SQL}) GROUP BY education ORDER BY avg_lifetime_flights DESC
"""

DATASET_SUMMARY_SQL = f"""
WITH s AS ({BUILD_CUSTOMER_SUMMARY_SQL}), j AS ({JOIN_CUSTOMER_ACTIVITY_SQL})
SELECT (SELECT count(*) FROM s) AS total_customers,
       (SELECT count(*) FROM j) AS total_flight_records,
       {_up('(SELECT sum(total_flights_lifetime) FROM s)::DOUBLE / (SELECT count(*) FROM s)')} AS avg_flights_per_customer,
       (SELECT count(DISTINCT loyalty_card) FROM s) AS loyalty_card_types,
       (SELECT count(DISTINCT education) FROM s) AS education_levels,
       (SELECT count(*) FROM (SELECT DISTINCT year, month FROM j)) AS time_periods,
       (SELECT count(*) FROM calendar) AS calendar_records,
       (SELECT count(*) FROM flight_activity) AS flight_activity_records,
       (SELECT count(*) FROM loyalty_history) AS loyalty_history_records
"""

CHURN_FROM_ACTIVITY_SQL = f"""
WITH p AS (
  SELECT loyalty_number, any_value(loyalty_card) AS loyalty_card, any_value(education) AS education,
         any_value(gender) AS gender,
         max(CASE WHEN total_flights > 0 THEN year * 12 + month END) AS last_idx,
         sum(total_flights)::BIGINT AS total_lifetime_flights, sum(points_accumulated) AS total_lifetime_points,
         count(*) AS n
  FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) GROUP BY loyalty_number
), d AS (
  SELECT *, ((last_idx - 1) // 12)::INTEGER AS ly, (last_idx - ((last_idx - 1) // 12) * 12)::INTEGER AS lm FROM p
), e AS (
  SELECT *, DATE '2025-01-01' - make_date(ly, lm, 1) AS days,
         CASE WHEN total_lifetime_flights > 0
              THEN {_up('total_lifetime_points / total_lifetime_flights')} END AS ppf
  FROM d
), s AS (
  SELECT *,
    {_up('''(CASE WHEN days <= 30 THEN 100 WHEN days <= 90 THEN 75 WHEN days <= 180 THEN 50 WHEN days <= 365 THEN 25 ELSE 0 END) * 0.5::DOUBLE
     + (CASE WHEN total_lifetime_flights >= 20 THEN 100 WHEN total_lifetime_flights >= 10 THEN 75
             WHEN total_lifetime_flights >= 5 THEN 50 WHEN total_lifetime_flights >= 2 THEN 25 ELSE 0 END) * 0.3::DOUBLE
     + (CASE WHEN ppf >= 1000 THEN 100 WHEN ppf >= 500 THEN 75 WHEN ppf >= 250 THEN 50 WHEN ppf >= 100 THEN 25 ELSE 0 END) * 0.2::DOUBLE''')} AS score
  FROM e
)
SELECT loyalty_number, loyalty_card, education, gender, ly AS last_flight_year, lm AS last_flight_month,
       (2025 * 12 + 1 - last_idx)::INTEGER AS months_since_last_flight, total_lifetime_flights, total_lifetime_points,
       {_up('total_lifetime_flights::DOUBLE / n')} AS avg_flights_per_month,
       score AS churn_risk_score,
       CASE WHEN score >= 75 THEN 'LOW_RISK' WHEN score >= 50 THEN 'MEDIUM_RISK' WHEN score >= 25 THEN 'HIGH_RISK'
            ELSE 'CRITICAL_RISK' END AS churn_category
FROM s
"""

CHURN_BY_TIER_EDUCATION_SQL = f"""
SELECT loyalty_card, education, churn_category, count(*) AS members
FROM ({CHURN_FROM_ACTIVITY_SQL}) GROUP BY ALL
"""

CHURN_LABEL_VS_SCORE_SQL = f"""
WITH c AS ({CHURN_FROM_ACTIVITY_SQL}),
m AS (SELECT loyalty_number, bool_or(cancellation_year IS NOT NULL) AS x FROM {_MEMBERS} GROUP BY 1)
SELECT churn_category, count(*) AS members, count(*) FILTER (WHERE m.x) AS cancelled,
       {_up('(count(*) FILTER (WHERE m.x))::DOUBLE / count(*) * 100')} AS cancellation_rate
FROM c LEFT JOIN m USING (loyalty_number) GROUP BY churn_category
"""

COHORT_RETENTION_SQL = f"""
WITH c AS ({MERGE_DUPLICATE_ACTIVITY_SQL}),
f AS (SELECT loyalty_number, year * 12 + month AS idx FROM c WHERE total_flights > 0),
k AS (SELECT loyalty_number, min(idx) AS cohort FROM f GROUP BY 1),
sz AS (SELECT cohort, count(*) AS n FROM k GROUP BY 1),
lst AS (SELECT max(year * 12 + month) AS last FROM c),
g AS (SELECT cohort, n, unnest(range(0, (SELECT last FROM lst) - cohort + 1)) AS period FROM sz),
a AS (SELECT k.cohort, f.idx - k.cohort AS period, count(*) AS act FROM f JOIN k USING (loyalty_number) GROUP BY 1, 2)
SELECT printf('%d-%02d', (g.cohort - 1) // 12, g.cohort - ((g.cohort - 1) // 12) * 12) AS cohort_month,
       g.period::INTEGER AS period_number, g.n AS customers_in_cohort, coalesce(a.act, 0) AS customers_active,
       {_up('coalesce(a.act, 0)::DOUBLE / g.n * 100')} AS retention_rate
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.period = g.period
"""

ROLLING_THREE_MONTH_FLIGHTS_SQL = f"""
WITH c AS ({MERGE_DUPLICATE_ACTIVITY_SQL})
SELECT a.loyalty_number, a.year, a.month, a.total_flights,
       (SELECT sum(b.total_flights) FROM c b WHERE b.loyalty_number = a.loyalty_number
          AND b.year * 12 + b.month BETWEEN a.year * 12 + a.month - 2 AND a.year * 12 + a.month)::BIGINT
         AS rolling_3m_flights
FROM c a
"""

INACTIVITY_GAPS_SQL = f"""
WITH c AS ({MERGE_DUPLICATE_ACTIVITY_SQL}),
b AS (SELECT loyalty_number, min(year * 12 + month) AS lo, max(year * 12 + month) AS hi FROM c GROUP BY 1),
m AS (SELECT loyalty_number, unnest(range(lo, hi + 1)) AS idx FROM b),
s AS (
  SELECT m.loyalty_number, m.idx, coalesce(c.total_flights, 0) > 0 AS act
  FROM m LEFT JOIN c ON c.loyalty_number = m.loyalty_number AND c.year * 12 + c.month = m.idx
),
r AS (
  SELECT *, idx - row_number() OVER (PARTITION BY loyalty_number, act ORDER BY idx) AS grp FROM s
),
runs AS (
  SELECT loyalty_number, min(idx) AS start, count(*) AS len FROM r WHERE NOT act GROUP BY loyalty_number, grp
),
best AS (
  SELECT loyalty_number, max(len) AS len, arg_min(start, (-len, start)) AS start FROM runs GROUP BY 1
)
SELECT b.loyalty_number, coalesce(best.len, 0)::INTEGER AS longest_gap_months,
       CASE WHEN best.len > 0 THEN printf('%d-%02d', (best.start - 1) // 12, best.start - ((best.start - 1) // 12) * 12) END
         AS gap_start,
       (b.hi - b.lo + 1)::INTEGER AS months_on_record
FROM b LEFT JOIN best USING (loyalty_number)
"""

TIER_MONTHLY_ACTIVITY_SQL = f"""
SELECT loyalty_card, year, month, count(*) AS members_on_record,
       count(*) FILTER (WHERE total_flights > 0) AS active_members,
       sum(total_flights)::BIGINT AS total_flights, sum(distance)::BIGINT AS total_distance
FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) GROUP BY ALL
"""

COMPANION_TRAVEL_SHARE_SQL = f"""
SELECT loyalty_card, year, sum(flights_booked)::BIGINT AS flights_booked,
       sum(flights_with_companions)::BIGINT AS flights_with_companions,
       {_up('sum(flights_with_companions)::DOUBLE / NULLIF(sum(flights_booked) + sum(flights_with_companions), 0) * 100')}
         AS companion_share
FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) GROUP BY ALL
"""

PROVINCE_TRAVEL_PROFILE_SQL = f"""
SELECT trim(province) AS province, count(DISTINCT loyalty_number) AS members,
       sum(total_flights)::BIGINT AS total_flights, sum(distance)::BIGINT AS total_distance,
       {_up('sum(total_flights)::DOUBLE / count(DISTINCT loyalty_number)')} AS flights_per_member
FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) GROUP BY 1
"""

POINTS_LIABILITY_BY_TIER_SQL = f"""
SELECT loyalty_card, sum(points_accumulated) AS points_earned, sum(points_redeemed)::BIGINT AS points_redeemed,
       sum(points_accumulated) - sum(points_redeemed) AS outstanding_points,
       sum(dollar_cost_points_redeemed)::BIGINT AS redemption_cost
FROM ({JOIN_CUSTOMER_ACTIVITY_SQL}) GROUP BY 1
"""

CANCELLATION_RATE_BY_TIER_SQL = f"""
SELECT loyalty_card, count(DISTINCT loyalty_number) AS members,
       count(DISTINCT loyalty_number) FILTER (WHERE cancellation_year IS NOT NULL) AS cancelled,
       {_up('(count(DISTINCT loyalty_number) FILTER (WHERE cancellation_year IS NOT NULL))::DOUBLE / count(DISTINCT loyalty_number) * 100')}
         AS cancellation_rate
FROM {_MEMBERS} GROUP BY 1
"""

ENROLLMENT_TREND_SQL = f"""
WITH ev AS (
  SELECT enrollment_year AS year, enrollment_month AS month, 1 AS e, 0 AS c FROM {_MEMBERS}
  UNION ALL
  SELECT cancellation_year, cancellation_month, 0, 1 FROM {_MEMBERS} WHERE cancellation_year IS NOT NULL
), m AS (SELECT year, month, sum(e)::BIGINT AS enrollments, sum(c)::BIGINT AS cancellations FROM ev GROUP BY 1, 2)
SELECT year, month, enrollments, cancellations, enrollments - cancellations AS net_change,
       sum(enrollments - cancellations) OVER (ORDER BY year, month)::BIGINT AS cumulative_members
FROM m
"""

TOP_MEMBERS_BY_DISTANCE_PER_TIER_SQL = f"""
SELECT loyalty_card, rank_in_tier, loyalty_number, total_distance_km, total_flights_lifetime FROM (
  SELECT *, (row_number() OVER (PARTITION BY loyalty_card ORDER BY total_distance_km DESC NULLS LAST, loyalty_number))::INTEGER
    AS rank_in_tier
  FROM ({BUILD_CUSTOMER_SUMMARY_SQL})
) WHERE rank_in_tier <= 10
"""

ENRICHED_ACTIVITY_SQL = f"""
WITH j AS ({JOIN_CUSTOMER_ACTIVITY_SQL}),
l AS (SELECT loyalty_number, sum(total_flights) AS f, sum(points_accumulated) AS e, sum(points_redeemed) AS r FROM j GROUP BY 1)
SELECT j.loyalty_number, j.year, j.month, j.total_flights, j.distance, j.points_accumulated, j.loyalty_card, j.salary,
       CASE WHEN l.f >= 20 THEN '20+ flights' WHEN l.f >= 10 THEN '10-19 flights' WHEN l.f >= 5 THEN '5-9 flights'
            ELSE 'Under 5 flights' END AS flight_frequency_category,
       CASE WHEN j.salary >= 100000 THEN 'High Value' WHEN j.salary >= 50000 THEN 'Medium Value'
            WHEN j.salary >= 0 THEN 'Low Value' ELSE 'Unknown' END AS value_segment,
       {_up('l.r::DOUBLE / CASE WHEN l.e > 0 THEN l.e END * 100')} AS points_utilization_rate
FROM j JOIN l USING (loyalty_number)
"""

LATE_ACTIVITY_AUDIT_SQL = """
WITH a AS (
  SELECT *, loaded_at >= (make_date(year, month, 1) + INTERVAL 2 MONTH) AS late,
         date_diff('day', (make_date(year, month, 1) + INTERVAL 1 MONTH)::DATE, loaded_at::DATE) AS delay
  FROM flight_activity
)
SELECT year, month, count(*) AS total_rows, count(*) FILTER (WHERE late) AS late_rows,
       coalesce(sum(coalesce(total_flights, 0)) FILTER (WHERE late), 0)::BIGINT AS late_flights,
       (max(delay) FILTER (WHERE late))::INTEGER AS max_delay_days
FROM a GROUP BY 1, 2
"""

ORPHAN_ACTIVITY_AUDIT_SQL = f"""
SELECT loyalty_number, count(*) AS member_months, sum(total_flights)::BIGINT AS total_flights,
       printf('%d-%02d', min(year * 12 + month) // 12 - CASE WHEN min(year * 12 + month) % 12 = 0 THEN 1 ELSE 0 END,
              CASE WHEN min(year * 12 + month) % 12 = 0 THEN 12 ELSE min(year * 12 + month) % 12 END) AS first_month,
       printf('%d-%02d', max(year * 12 + month) // 12 - CASE WHEN max(year * 12 + month) % 12 = 0 THEN 1 ELSE 0 END,
              CASE WHEN max(year * 12 + month) % 12 = 0 THEN 12 ELSE max(year * 12 + month) % 12 END) AS last_month
FROM ({MERGE_DUPLICATE_ACTIVITY_SQL})
WHERE loyalty_number NOT IN (SELECT loyalty_number FROM loyalty_history)
GROUP BY 1
"""

DUPLICATE_ACTIVITY_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM flight_activity WHERE loyalty_number IS NOT NULL GROUP BY ALL)
SELECT loyalty_number, year, month, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS exact_repeats, count(DISTINCT loaded_at) AS versions
FROM d GROUP BY 1, 2, 3 HAVING sum(copies) > 1
"""

CUSTOMER_SUMMARY_RECONCILIATION_SQL = f"""
WITH e AS (
  SELECT loyalty_number, total_flights_lifetime AS fe,
         CASE WHEN isfinite(total_distance_km) OR isinf(total_distance_km) THEN total_distance_km END AS de
  FROM customer_summary WHERE loyalty_number IS NOT NULL
), b AS (SELECT loyalty_number, total_flights_lifetime AS fb, total_distance_km AS db FROM ({BUILD_CUSTOMER_SUMMARY_SQL}))
SELECT coalesce(e.loyalty_number, b.loyalty_number) AS loyalty_number,
       CASE WHEN b.loyalty_number IS NULL THEN 'extract_only' WHEN e.loyalty_number IS NULL THEN 'built_only'
            WHEN fe = fb AND de = db THEN 'match' ELSE 'mismatch' END AS status,
       fe AS flights_extract, fb AS flights_built, de AS distance_extract, db AS distance_built
FROM e FULL OUTER JOIN b ON e.loyalty_number = b.loyalty_number
"""

TIER_UPGRADE_CANDIDATES_SQL = f"""
WITH j AS ({JOIN_CUSTOMER_ACTIVITY_SQL}),
lst AS (SELECT max(year * 12 + month) AS last FROM j),
r AS (
  SELECT loyalty_number, loyalty_card, sum(total_flights)::BIGINT AS flights_12m, sum(distance)::BIGINT AS distance_12m
  FROM j WHERE year * 12 + month > (SELECT last FROM lst) - 12 GROUP BY 1, 2
),
m AS (SELECT loyalty_card AS next_card, quantile_disc(flights_12m, 0.5)::BIGINT AS med FROM r WHERE flights_12m > 0 GROUP BY 1),
c AS (
  SELECT *, CASE loyalty_card WHEN 'Vega' THEN 'Polaris' WHEN 'Lyra' THEN 'Vega' END AS next_card
  FROM r WHERE flights_12m > 0
)
SELECT c.loyalty_number, c.loyalty_card, c.next_card, c.flights_12m, c.distance_12m, m.med AS next_tier_median_flights
FROM c JOIN m USING (next_card) WHERE c.flights_12m >= m.med
"""
