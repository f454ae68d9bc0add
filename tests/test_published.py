"""The programme's published figures, reproduced from inputs built to carry
the published per-card means and totals, and the sum laws that tie the
rebuilt extracts together."""

import pytest
from pyspark.sql import functions as F

from skyledger.config import HALF_EVEN, HALF_UP, RetentionAssumptions
from skyledger.operators.retention import monthly_retention
from skyledger.operators.segments import loyalty_segments_prerounded
from skyledger.operators import reports
from skyledger.plans import activity

# per card: mean lifetime flights, mean lifetime points, total distance (published)
PUBLISHED = {
    "Aurora": (30.60, 48038.97, 158509592.0, 393.19),
    "Nova": (30.47, 47540.00, 259517873.0, 390.05),
    "Star": (30.25, 46798.34, 344834282.0, 385.24),
}


def _summary_rows(card, flights_mean, points_mean, distance_total, n=100):
    flights_total = round(flights_mean * n)
    points_total = round(points_mean * n, 2)
    rows = []
    for i in range(n):
        flights = flights_total // n + (1 if i < flights_total % n else 0)
        points = round(points_mean) if i < n - 1 else round(points_total - round(points_mean) * (n - 1), 2)
        distance = distance_total if i == 0 else 0.0
        rows.append((hash((card, i)) & 0xFFFFFFF, card, "College", "Male", flights, distance, float(points), 0.0, None, 1))
    return rows


def test_tier_health_and_revenue_match_published(spark):
    rows = [r for card, v in PUBLISHED.items() for r in _summary_rows(card, *v[:3])]
    summary = spark.createDataFrame(
        rows,
        "loyalty_number bigint, loyalty_card string, education string, gender string, total_flights_lifetime bigint, "
        "total_distance_km double, total_points_earned double, total_points_used double, avg_salary double, "
        "total_activity_periods bigint",
    )
    seg = {r["loyalty_card"]: r for r in loyalty_segments_prerounded(summary).collect()}
    for card, (fl, pts, dist, health) in PUBLISHED.items():
        assert seg[card]["avg_flights_per_customer"] == fl
        assert seg[card]["avg_points_per_customer"] == pts
        assert seg[card]["segment_health_score"] == health
    total = reports.total_revenue(loyalty_segments_prerounded(summary)).first()["total_revenue"]
    assert total == 76286174.70


@pytest.mark.parametrize("mode", [HALF_EVEN, HALF_UP])
def test_retention_months_match_published(spark, mode):
    trends = spark.createDataFrame(
        [(2018, 1, 1, 1.0, 15766, 1.0, 1.0, 1.0), (2018, 2, 1, 1.0, 16737, 1.0, 1.0, 1.0)],
        "year int, month int, monthly_total_flights bigint, monthly_avg_flights_per_customer double, "
        "unique_customers bigint, monthly_total_distance double, monthly_points_earned double, monthly_points_redeemed double",
    )
    got = {r["year_month"]: r for r in monthly_retention(trends, RetentionAssumptions(rounding=mode)).collect()}
    assert (got["2018-01"]["new_customers"], got["2018-01"]["churned_customers"]) == (2365, 1261)
    assert (got["2018-02"]["new_customers"], got["2018-02"]["churned_customers"]) == (2511, 1339)
    assert all((r["retention_rate"], r["churn_rate"]) == (92.0, 8.0) for r in got.values())


def test_rebuilt_extracts_sum_laws(spark, sf001):
    joined_rows = activity.join_customer_activity(spark, sf001).count()
    monthly = activity.build_monthly_trends(spark, sf001)
    m = monthly.agg(F.sum("unique_customers").alias("u"), F.sum("monthly_total_flights").alias("f")).first()
    assert m["u"] == joined_rows
    cards = activity.build_card_performance(spark, sf001).agg(F.sum("total_flights").alias("f")).first()
    assert cards["f"] == m["f"]
    tiers = activity.tier_monthly_activity(spark, sf001).groupBy("year", "month").agg(F.sum("members_on_record").alias("n"))
    mismatched = tiers.join(monthly, ["year", "month"]).where(F.col("n") != F.col("unique_customers")).count()
    assert mismatched == 0
