"""Jobs about members over time: how long they stay and why, how they travel, what
they are owed, keeping their summaries up to date and removing them in the end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import behaviour, membership, points, prepare, purge
from skyledger.plans.activity import BUILD_CUSTOMER_SUMMARY_SQL, MERGE_DUPLICATE_ACTIVITY_SQL
from skyledger.session import output_folder
from skyledger.sources.summary_store import SummaryStore
from skyledger.sources.tables import Tables, table_path

PURGED_TABLES = ("flight_activity", "loyalty_history", "customer_summary")


def membership_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of members still enrolled after each month of membership, per card."""
    t = Tables(spark, tables_dir)
    return membership.membership_survival(t.loyalty_history, t.calendar)


def promotion_campaign_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-year flights and staying of promotion members against like standard members."""
    t = Tables(spark, tables_dir)
    return membership.promotion_campaign_impact(t.flight_activity, t.loyalty_history, t.calendar)


def missing_points_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points members are probably owed for kilometres flown without any points recorded."""
    t = Tables(spark, tables_dir)
    return points.missing_points_credit(t.flight_activity, t.loyalty_history)


def behavioural_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Members grouped by how they travel, for marketing."""
    t = Tables(spark, tables_dir)
    return behaviour.behavioural_segments(prepare.join_customer_activity(t.flight_activity, t.loyalty_history, t.calendar, salary=False), k)


def purge_departed_members(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2025, 1, 1),
    retention_months: int = 24,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the tables without members who left longer ago than their data may be kept.

    The given tables stay as they are. The folder written to must not hold the tables yet.
    """
    # as stored: no declared schema and no cleaning, so that the rows that stay do not change
    tables = {name: spark.read.parquet(table_path(tables_dir, name)) for name in PURGED_TABLES}
    folder = output_folder(spark, "purge_departed_members", out_dir)
    return purge.purge_departed_members(tables, tables["loyalty_history"], folder, as_of, retention_months)


def incremental_summary_refresh(
    spark: SparkSession,
    tables_dir: str,
    previous: dt.datetime = dt.datetime(2025, 1, 1),
    current: dt.datetime = dt.datetime(2025, 1, 2),
    out_dir: str | None = None,
) -> DataFrame:
    """Bring the stored summary extracts up to date with newly delivered activity; returns the members in it.

    ``out_dir`` keeps the extracts from run to run. Without it a run fills extracts of its own first.
    """
    t = Tables(spark, tables_dir)
    store = SummaryStore(spark, output_folder(spark, "summary_extracts", out_dir))
    return store.refresh(t.flight_activity, t.loyalty_history, previous, current)


# ------------------------------------------------------------------------ SQL

_MEMBERS = """(
  SELECT DISTINCT *, enrollment_year * 12 + enrollment_month AS a, cancellation_year * 12 + cancellation_month AS z FROM loyalty_history
)"""
_SPAN = "(SELECT min(year * 12 + month) AS lo, max(year * 12 + month) AS hi FROM calendar)"

MEMBERSHIP_SURVIVAL_SQL = f"""
WITH r AS (
  SELECT loyalty_card, i - a AS tenure_month, coalesce(i = z, false) AS gone
  FROM {_MEMBERS} m JOIN (SELECT DISTINCT year * 12 + month AS i FROM calendar) c ON i >= a AND (z IS NULL OR i <= z)
),
g AS (SELECT loyalty_card, tenure_month, count(*) AS at_risk, count(*) FILTER (WHERE gone) AS cancelled FROM r GROUP BY ALL)
SELECT loyalty_card, tenure_month::INTEGER AS tenure_month, at_risk, cancelled,
       100 * product(1 - cancelled / at_risk) OVER (PARTITION BY loyalty_card ORDER BY tenure_month) AS survival_rate
FROM g
"""

PROMOTION_CAMPAIGN_IMPACT_SQL = f"""
WITH p AS (
  SELECT m.*, coalesce((
           SELECT sum(total_flights) FROM ({MERGE_DUPLICATE_ACTIVITY_SQL}) f
           WHERE f.loyalty_number = m.loyalty_number AND f.year * 12 + f.month BETWEEN a AND a + 11), 0) AS f,
         CASE WHEN z <= a + 11 THEN 0 ELSE 100 END AS s
  FROM {_MEMBERS} m, {_SPAN} WHERE a >= lo AND a + 11 <= hi
),
std AS (SELECT loyalty_card, a, avg(f) AS f, avg(s) AS s FROM p WHERE enrollment_type = 'Standard' GROUP BY ALL)
SELECT p.loyalty_card, count(*) AS promotion_members, count(std.f) AS matched_members,
       avg(p.f) FILTER (WHERE std.f IS NOT NULL) AS promotion_flights, avg(std.f) AS standard_flights,
       avg(p.s) FILTER (WHERE std.f IS NOT NULL) AS promotion_stay_rate, avg(std.s) AS standard_stay_rate
FROM p LEFT JOIN std ON std.loyalty_card IS NOT DISTINCT FROM p.loyalty_card AND std.a = p.a
WHERE enrollment_type = 'Promotion' GROUP BY p.loyalty_card
"""

MISSING_POINTS_CREDIT_SQL = f"""
WITH r AS (
  SELECT a.loyalty_number, m.loyalty_card, a.distance, CASE WHEN NOT isnan(points_accumulated) THEN points_accumulated END AS p
  FROM (SELECT DISTINCT * FROM flight_activity WHERE distance > 0) a JOIN {_MEMBERS} m USING (loyalty_number)
),
t AS (SELECT loyalty_card, sum(p) / sum(distance) FILTER (WHERE p IS NOT NULL) AS rate FROM r GROUP BY 1)
SELECT r.loyalty_number, r.loyalty_card, count(*) AS uncredited_rows, sum(distance)::BIGINT AS uncredited_distance,
       sum(distance) * any_value(rate) AS owed_points
FROM r JOIN t ON t.loyalty_card IS NOT DISTINCT FROM r.loyalty_card WHERE p IS NULL GROUP BY ALL
"""

PURGE_DEPARTED_MEMBERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before, count(g.n) AS rows_removed, count(*) - count(g.n) AS rows_after, count(DISTINCT g.n) AS members_removed
FROM {name} t LEFT JOIN (SELECT DISTINCT loyalty_number AS n FROM {_MEMBERS} WHERE 2025 * 12 + 1 - z > 24) g ON g.n = t.loyalty_number"""
    for name in PURGED_TABLES
)


def _summary_before(day: str) -> str:
    return BUILD_CUSTOMER_SUMMARY_SQL.replace("FROM flight_activity", f"FROM (SELECT * FROM flight_activity WHERE loaded_at < '{day}')")


INCREMENTAL_SUMMARY_REFRESH_SQL = f"""
SELECT n.*, b.total_flights_lifetime AS previous_flights
FROM ({_summary_before("2025-01-02")}) n LEFT JOIN ({_summary_before("2025-01-01")}) b USING (loyalty_number)
WHERE loyalty_number IN (SELECT loyalty_number FROM flight_activity WHERE loaded_at >= '2025-01-01' AND loaded_at < '2025-01-02')
"""
