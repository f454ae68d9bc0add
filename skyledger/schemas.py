"""Declared schemas of the programme's tables.

Every input is read with its declared schema instead of inference: inference
costs an extra pass over the data and silently changes types between
deliveries.
"""

from __future__ import annotations

from pyspark.sql import types as T

FLIGHT_ACTIVITY = T.StructType(
    [
        T.StructField("loyalty_number", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("flights_booked", T.LongType()),
        T.StructField("flights_with_companions", T.LongType()),
        T.StructField("total_flights", T.LongType()),
        T.StructField("distance", T.LongType()),
        T.StructField("points_accumulated", T.DoubleType()),
        T.StructField("points_redeemed", T.LongType()),
        T.StructField("dollar_cost_points_redeemed", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

LOYALTY_HISTORY = T.StructType(
    [
        T.StructField("loyalty_number", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("loyalty_card", T.StringType()),
        T.StructField("clv", T.DoubleType()),
        T.StructField("enrollment_type", T.StringType()),
        T.StructField("enrollment_year", T.IntegerType()),
        T.StructField("enrollment_month", T.IntegerType()),
        T.StructField("cancellation_year", T.IntegerType()),
        T.StructField("cancellation_month", T.IntegerType()),
    ]
)

CUSTOMER_SUMMARY = T.StructType(
    [
        T.StructField("loyalty_number", T.LongType()),
        T.StructField("loyalty_card", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("total_flights_lifetime", T.LongType()),
        T.StructField("total_distance_km", T.DoubleType()),
        T.StructField("total_points_earned", T.DoubleType()),
        T.StructField("total_points_used", T.DoubleType()),
        T.StructField("avg_salary", T.DoubleType()),
        T.StructField("total_activity_periods", T.LongType()),
    ]
)

MONTHLY_TRENDS = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("monthly_total_flights", T.LongType()),
        T.StructField("monthly_avg_flights_per_customer", T.DoubleType()),
        T.StructField("unique_customers", T.LongType()),
        T.StructField("monthly_total_distance", T.DoubleType()),
        T.StructField("monthly_points_earned", T.DoubleType()),
        T.StructField("monthly_points_redeemed", T.DoubleType()),
    ]
)

LOYALTY_CARD_PERFORMANCE = T.StructType(
    [
        T.StructField("loyalty_card", T.StringType()),
        T.StructField("unique_customers", T.LongType()),
        T.StructField("avg_flights_per_period", T.DoubleType()),
        T.StructField("avg_points_per_period", T.DoubleType()),
        T.StructField("avg_distance_per_period", T.DoubleType()),
        T.StructField("total_flights", T.LongType()),
        T.StructField("total_points_earned", T.DoubleType()),
    ]
)

CALENDAR = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("start_of_year", T.DateType()),
        T.StructField("start_of_quarter", T.DateType()),
        T.StructField("start_of_month", T.DateType()),
    ]
)

TABLES = {
    "flight_activity": FLIGHT_ACTIVITY,
    "loyalty_history": LOYALTY_HISTORY,
    "customer_summary": CUSTOMER_SUMMARY,
    "monthly_trends": MONTHLY_TRENDS,
    "loyalty_card_performance": LOYALTY_CARD_PERFORMANCE,
    "calendar": CALENDAR,
}

# Summary extracts delivered to the daily batch.
EXTRACTS = ("customer_summary", "monthly_trends", "loyalty_card_performance")

# Natural keys of the raw tables.
KEYS = {
    "loyalty_history": ("loyalty_number",),
    "flight_activity": ("loyalty_number", "year", "month"),
}

ACTIVITY_MEASURES = (
    "flights_booked",
    "flights_with_companions",
    "total_flights",
    "distance",
    "points_accumulated",
    "points_redeemed",
    "dollar_cost_points_redeemed",
)
