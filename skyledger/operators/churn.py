"""Churn models over the member summary extract.

All of them are a filter plus one projection: no shuffle, one codegen stage.
Scores are loyalty scores: a HIGH score means LOW churn risk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import (
    MONTHS_ACTIVE_DEFAULT,
    MONTHS_ACTIVE_STEPS,
    RETENTION_ADVICE,
    FourTierChurnModel,
    FrequencyChurnModel,
    RfmChurnModel,
    HALF_UP,
    CRITICAL_RISK,
)
from skyledger.functions import at_least, at_most, lookup, round_mode, safe_ratio

CHURN_COLUMNS = (
    "customer_id",
    "total_flights",
    "total_distance",
    "avg_points_per_flight",
    "months_active",
    "last_flight_date",
    "churn_risk_score",
    "churn_category",
    "retention_recommendation",
)


def active_customers(summary: DataFrame) -> DataFrame:
    """Members with an id and at least one lifetime flight (NULL, 0 and
    negative flight counts are dropped)."""
    return summary.where(
        F.col("loyalty_number").isNotNull() & (F.col("total_flights_lifetime") > 0)
    )


def project_customers(summary: DataFrame, with_salary: bool = False) -> DataFrame:
    """The summary extract under the churn models' names and types:
    customer_id, int flight count, distance, points and card (plus salary)."""
    cols = [
        F.col("loyalty_number").alias("customer_id"),
        F.col("total_flights_lifetime").cast("int").alias("total_flights"),
        F.col("total_distance_km").cast("double").alias("total_distance"),
        F.col("total_points_earned").cast("double").alias("total_points"),
        F.col("loyalty_card"),
    ]
    if with_salary:
        cols.append(F.col("avg_salary").cast("double").alias("salary"))
    return summary.select(*cols)


def days_since(last_flight: Column, as_of) -> Column:
    """Whole days from the last flight date to ``as_of``."""
    return F.datediff(F.lit(as_of), last_flight)


def months_since_days(days: Column) -> Column:
    """Elapsed time as 30-day months, one decimal (not calendar months)."""
    return F.round(days / F.lit(30.0), 1)


def points_per_flight(points: Column, flights: Column, mode: str) -> Column:
    return round_mode(safe_ratio(points, flights), 2, mode)


def months_active(flights: Column) -> Column:
    """A proxy from the flight count, not a count of months."""
    return at_least(flights, MONTHS_ACTIVE_STEPS, MONTHS_ACTIVE_DEFAULT).cast("int")


def advice(category: Column, unknown: str | None = None) -> Column:
    return lookup(category, RETENTION_ADVICE, unknown)


def frequency_score(flights: Column, model=FrequencyChurnModel()) -> Column:
    return at_least(flights, model.score_steps, model.score_default).cast("double")


def churn_frequency(summary: DataFrame, model: FrequencyChurnModel = FrequencyChurnModel()) -> DataFrame:
    """The scheduled churn model: risk by lifetime flight count."""
    flights = F.col("total_flights_lifetime")
    score = frequency_score(flights, model)
    category = at_least(score, model.category_steps, model.category_default)
    return active_customers(summary).select(
        F.col("loyalty_number").alias("customer_id"),
        flights.cast("int").alias("total_flights"),
        F.col("total_distance_km").alias("total_distance"),
        points_per_flight(F.col("total_points_earned"), flights, model.rounding).alias(
            "avg_points_per_flight"
        ),
        months_active(flights).alias("months_active"),
        F.lit(model.last_flight_date).alias("last_flight_date"),
        score.alias("churn_risk_score"),
        category.alias("churn_category"),
        advice(category).alias("retention_recommendation"),
    )


def churn_four_tier(summary: DataFrame, model: FourTierChurnModel = FourTierChurnModel()) -> DataFrame:
    """Documented variant: under five lifetime flights is CRITICAL_RISK."""
    flights = F.col("total_flights_lifetime")
    return active_customers(summary).select(
        F.col("loyalty_number").alias("customer_id"),
        flights.alias("total_flights"),
        at_least(flights, model.score_steps, model.score_default).cast("double").alias("churn_risk_score"),
        at_least(flights, model.category_steps, model.category_default).alias("churn_category"),
    )


def churn_simple(summary: DataFrame, model: FrequencyChurnModel = FrequencyChurnModel()) -> DataFrame:
    """Cut-down churn job: flight-count score with tier and points, half-up."""
    flights = F.col("total_flights_lifetime")
    score = frequency_score(flights, model)
    return active_customers(summary).select(
        F.col("loyalty_number").alias("customer_id"),
        flights.cast("int").alias("total_flights"),
        F.col("total_distance_km").alias("total_distance"),
        F.col("total_points_earned").alias("total_points"),
        F.col("loyalty_card"),
        points_per_flight(F.col("total_points_earned"), flights, HALF_UP).alias("avg_points_per_flight"),
        score.alias("churn_risk_score"),
        at_least(score, model.category_steps, model.category_default).alias("churn_category"),
    )


def rfm_score(days: Column, flights: Column, ppf_rounded: Column, model: RfmChurnModel) -> Column:
    recency = at_most(days, model.recency_steps, model.recency_default)
    frequency = at_least(flights, model.frequency_steps, model.frequency_default)
    monetary = at_least(ppf_rounded, model.monetary_steps, model.monetary_default)
    wr, wf, wm = model.weights
    weighted = recency * F.lit(wr) + frequency * F.lit(wf) + monetary * F.lit(wm)
    return round_mode(weighted, 2, model.rounding)


def rfm_category(score: Column, model: RfmChurnModel) -> Column:
    return at_least(score, model.category_steps, model.category_default)


def churn_rfm(
    summary: DataFrame,
    as_of: dt.date = dt.date(2025, 1, 1),
    model: RfmChurnModel = RfmChurnModel(),
) -> DataFrame:
    """Recency / frequency / monetary churn model with four categories."""
    flights = F.col("total_flights_lifetime")
    last_flight = F.lit(model.last_flight_date)
    days = days_since(last_flight, as_of)
    ppf = points_per_flight(F.col("total_points_earned"), flights, model.rounding)
    score = rfm_score(days, flights, ppf, model)
    category = rfm_category(score, model)
    return active_customers(summary).select(
        F.col("loyalty_number").alias("customer_id"),
        flights.cast("int").alias("total_flights"),
        F.col("total_distance_km").alias("total_distance"),
        ppf.alias("avg_points_per_flight"),
        months_active(flights).alias("months_active"),
        last_flight.alias("last_flight_date"),
        score.alias("churn_risk_score"),
        category.alias("churn_category"),
        advice(category, RETENTION_ADVICE[CRITICAL_RISK]).alias("retention_recommendation"),
    )


# --------------------------------------------------------------------------- #
# Churn from real activity


def activity_score(last_month: Column, flights: Column, points: Column, as_of: Column, model: RfmChurnModel) -> Column:
    """RFM score from real activity: ``last_month`` is the month index of the last flight, NULL if none."""
    from skyledger.functions import round_half_up

    year = F.floor((last_month - 1) / 12).cast("int")
    first_day = F.make_date(year, (last_month - year * 12).cast("int"), F.lit(1))
    ppf = round_half_up(safe_ratio(points, F.when(flights > 0, flights)), 2)
    return rfm_score(F.datediff(as_of, first_day), flights, ppf, model)


def churn_from_activity(
    joined: DataFrame, as_of: dt.date = dt.date(2025, 1, 1), model: RfmChurnModel = RfmChurnModel()
) -> DataFrame:
    """Per member: last month with a flight, months since, lifetime totals,
    flights per month on record and the RFM score on the real recency.

    One aggregate per member over the joined member-months.
    """
    from skyledger.functions import month_index, round_half_up

    idx = month_index("year", "month")
    per_member = joined.groupBy("loyalty_number").agg(
        F.any_value("loyalty_card").alias("loyalty_card"),
        F.any_value("education").alias("education"),
        F.any_value("gender").alias("gender"),
        F.max(F.when(F.col("total_flights") > 0, idx)).alias("_last"),
        F.sum("total_flights").alias("total_lifetime_flights"),
        F.sum("points_accumulated").alias("total_lifetime_points"),
        F.count(F.lit(1)).alias("_rows"),
    )
    last_year = F.floor((F.col("_last") - 1) / 12).cast("int")
    last_month = (F.col("_last") - last_year * 12).cast("int")
    as_of_idx = as_of.year * 12 + as_of.month
    flights = F.col("total_lifetime_flights")
    score = activity_score(F.col("_last"), flights, F.col("total_lifetime_points"), F.lit(as_of), model)
    return per_member.select(
        "loyalty_number",
        "loyalty_card",
        "education",
        "gender",
        last_year.alias("last_flight_year"),
        last_month.alias("last_flight_month"),
        (F.lit(as_of_idx) - F.col("_last")).cast("int").alias("months_since_last_flight"),
        "total_lifetime_flights",
        "total_lifetime_points",
        round_half_up(safe_ratio(flights, F.col("_rows")), 2).alias("avg_flights_per_month"),
        score.alias("churn_risk_score"),
        rfm_category(score, model).alias("churn_category"),
    )


def churn_by_tier_education(churn: DataFrame) -> DataFrame:
    return churn.groupBy("loyalty_card", "education", "churn_category").agg(F.count(F.lit(1)).alias("members"))


def churn_label_vs_score(churn: DataFrame, member_rows: DataFrame) -> DataFrame:
    """Observed cancellation rate per rule-based churn category."""
    from skyledger.functions import round_half_up

    cancelled = member_rows.groupBy("loyalty_number").agg(
        F.max(F.col("cancellation_year").isNotNull()).alias("_cancelled")
    )
    agg = (
        churn.join(cancelled, on="loyalty_number", how="left")
        .groupBy("churn_category")
        .agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("_cancelled")).alias("cancelled"))
    )
    return agg.select("*", round_half_up(safe_ratio(F.col("cancelled"), F.col("members")) * 100.0, 2).alias("cancellation_rate"))
