"""Model parameters.

Thresholds, weights, rates and texts are frozen dataclasses whose defaults are
the programme's published business rules; every job takes them as arguments so
a team can re-tune a model without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

HALF_UP = "half_up"
HALF_EVEN = "half_even"

LOW_RISK = "LOW_RISK"
MEDIUM_RISK = "MEDIUM_RISK"
HIGH_RISK = "HIGH_RISK"
CRITICAL_RISK = "CRITICAL_RISK"

# Retention advice attached to each churn category.
RETENTION_ADVICE = {
    CRITICAL_RISK: "Immediate intervention: Personal outreach, exclusive offers",
    HIGH_RISK: "Targeted campaigns: Bonus points, upgrade offers",
    MEDIUM_RISK: "Engagement programs: Newsletter, loyalty rewards",
    LOW_RISK: "Maintain engagement: Regular communications",
}

# The scheduled jobs stamp this date as every customer's last flight when the
# extract carries no real date.
DEFAULT_LAST_FLIGHT_DATE = dt.date(2024, 12, 1)
DEFAULT_AS_OF = dt.date(2025, 1, 1)


@dataclass(frozen=True)
class FrequencyChurnModel:
    """Churn by lifetime flight count (the scheduled model).

    A high score means LOW risk: the score is a loyalty score.
    """

    # (minimum flights, score), first match wins
    score_steps: tuple = ((20, 90.0), (10, 70.0), (5, 50.0))
    score_default: float = 30.0
    # (minimum score, category)
    category_steps: tuple = ((80, LOW_RISK), (60, MEDIUM_RISK))
    category_default: str = HIGH_RISK
    rounding: str = HALF_EVEN
    last_flight_date: dt.date = DEFAULT_LAST_FLIGHT_DATE


@dataclass(frozen=True)
class FourTierChurnModel:
    """Documented four-tier variant: fewer than five flights is critical."""

    score_steps: tuple = ((20, 90.0), (10, 70.0), (5, 50.0))
    score_default: float = 30.0
    category_steps: tuple = ((20, LOW_RISK), (10, MEDIUM_RISK), (5, HIGH_RISK))
    category_default: str = CRITICAL_RISK


@dataclass(frozen=True)
class RfmChurnModel:
    """Recency / frequency / monetary churn model of the Spark batch."""

    # (maximum days since last flight, score)
    recency_steps: tuple = ((30, 100), (90, 75), (180, 50), (365, 25))
    recency_default: int = 0
    # (minimum lifetime flights, score)
    frequency_steps: tuple = ((20, 100), (10, 75), (5, 50), (2, 25))
    frequency_default: int = 0
    # (minimum points per flight, score), applied to the rounded ratio
    monetary_steps: tuple = ((1000, 100), (500, 75), (250, 50), (100, 25))
    monetary_default: int = 0
    weights: tuple = (0.5, 0.3, 0.2)
    category_steps: tuple = ((75, LOW_RISK), (50, MEDIUM_RISK), (25, HIGH_RISK))
    category_default: str = CRITICAL_RISK
    rounding: str = HALF_UP
    last_flight_date: dt.date = DEFAULT_LAST_FLIGHT_DATE


# (minimum flights, months) proxy for months active
MONTHS_ACTIVE_STEPS = ((12, 12), (6, 6), (3, 3))
MONTHS_ACTIVE_DEFAULT = 1

# Lifetime flight bands used by reports and the enriched export.
FLIGHT_BAND_STEPS = ((20, "20+ flights"), (10, "10-19 flights"), (5, "5-9 flights"))
FLIGHT_BAND_DEFAULT = "Under 5 flights"

# Customer value segments by lifetime flights.
VALUE_BAND_STEPS = ((30, "VIP"), (15, "Premium"), (5, "Regular"))
VALUE_BAND_DEFAULT = "Occasional"


@dataclass(frozen=True)
class SalarySegments:
    low: float = 50000.0
    high: float = 100000.0


@dataclass(frozen=True)
class RetentionAssumptions:
    """Monthly retention is estimated, not measured: fixed shares of the
    month's customers are assumed new and churned."""

    new_share: float = 0.15
    churn_share: float = 0.08
    rounding: str = HALF_EVEN


@dataclass(frozen=True)
class SegmentModel:
    revenue_per_km: float = 0.10
    flights_weight: float = 10.0
    points_divisor: float = 100.0


@dataclass(frozen=True)
class QualityRules:
    min_customers: int = 1000
    known_categories: tuple = (LOW_RISK, MEDIUM_RISK, HIGH_RISK, CRITICAL_RISK)
    rate_tolerance: float = 0.01


@dataclass(frozen=True)
class ResultTableTypes:
    """Declared column types of the three result tables (before loading)."""

    churn: tuple = field(
        default=(
            ("customer_id", "varchar", 50),
            ("total_flights", "int", None),
            ("total_distance", "decimal", 12),
            ("avg_points_per_flight", "decimal", 10),
            ("churn_risk_score", "decimal", 5),
            ("churn_category", "varchar", 20),
        )
    )
    retention: tuple = field(
        default=(
            ("year_month", "varchar", 7),
            ("total_customers", "int", None),
            ("active_customers", "int", None),
            ("new_customers", "int", None),
            ("churned_customers", "int", None),
            ("retention_rate", "decimal", 5),
            ("churn_rate", "decimal", 5),
        )
    )
    segments: tuple = field(
        default=(
            ("loyalty_card", "varchar", 20),
            ("customer_count", "int", None),
            ("avg_flights_per_customer", "decimal", 8),
            ("avg_distance_per_customer", "decimal", 12),
            ("avg_points_per_customer", "decimal", 10),
            ("total_revenue_estimate", "decimal", 15),
            ("segment_health_score", "decimal", 5),
        )
    )


# Loyalty cards from the top tier down.
TIER_ORDER = ("Polaris", "Vega", "Lyra")
