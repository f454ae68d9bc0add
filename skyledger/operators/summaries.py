"""The summary extracts and analyses rebuilt from the joined dataset.

The joined dataset has exactly one row per member-month, so "distinct members
in a month" is a plain row count: no distinct aggregate (and no extra
shuffle) is needed for it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import round_half_up, safe_ratio
from skyledger.operators.stats import lower_median


def build_customer_summary(joined: DataFrame) -> DataFrame:
    """Lifetime totals per member. Grouping on the member id alone keeps the
    output hash-partitioned by member for later member-level joins."""
    return joined.groupBy("loyalty_number").agg(
        F.any_value("loyalty_card").alias("loyalty_card"),
        F.any_value("education").alias("education"),
        F.any_value("gender").alias("gender"),
        F.sum("total_flights").alias("total_flights_lifetime"),
        F.sum("distance").cast("double").alias("total_distance_km"),
        F.sum("points_accumulated").alias("total_points_earned"),
        F.sum("points_redeemed").cast("double").alias("total_points_used"),
        F.avg("salary").alias("avg_salary"),
        F.count(F.lit(1)).alias("total_activity_periods"),
    )


def build_monthly_trends(joined: DataFrame) -> DataFrame:
    agg = joined.groupBy("year", "month").agg(
        F.sum("total_flights").alias("monthly_total_flights"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("distance").cast("double").alias("monthly_total_distance"),
        F.sum("points_accumulated").alias("monthly_points_earned"),
        F.sum("points_redeemed").cast("double").alias("monthly_points_redeemed"),
    )
    return agg.select(
        "year",
        "month",
        "monthly_total_flights",
        safe_ratio(F.col("monthly_total_flights"), F.col("unique_customers")).alias("monthly_avg_flights_per_customer"),
        "unique_customers",
        "monthly_total_distance",
        "monthly_points_earned",
        "monthly_points_redeemed",
    )


def build_card_performance(joined: DataFrame) -> DataFrame:
    """Per card: distinct members and per member-month means and totals."""
    return joined.groupBy("loyalty_card").agg(
        F.count_distinct("loyalty_number").alias("unique_customers"),
        F.avg("total_flights").alias("avg_flights_per_period"),
        F.avg("points_accumulated").alias("avg_points_per_period"),
        F.avg("distance").alias("avg_distance_per_period"),
        F.sum("total_flights").alias("total_flights"),
        F.sum("points_accumulated").alias("total_points_earned"),
    )


def loyalty_card_analysis(summary: DataFrame) -> DataFrame:
    return summary.groupBy("loyalty_card").agg(
        F.count(F.lit(1)).alias("total_customers"),
        round_half_up(F.avg("total_points_earned"), 2).alias("avg_points_per_customer"),
        round_half_up(F.avg("total_flights_lifetime"), 2).alias("avg_flights_per_customer"),
        round_half_up(F.avg("total_distance_km"), 2).alias("avg_distance_per_customer"),
    )


def education_analysis(summary: DataFrame) -> DataFrame:
    """Per education level, with the lower median of lifetime flights."""
    figures = summary.groupBy("education").agg(
        F.count(F.lit(1)).alias("total_customers"),
        round_half_up(F.avg("total_flights_lifetime"), 2).alias("avg_lifetime_flights"),
        round_half_up(F.avg("total_distance_km"), 2).alias("avg_lifetime_distance"),
        round_half_up(F.avg("avg_salary"), 2).alias("avg_customer_salary"),
    )
    medians = lower_median(summary, "total_flights_lifetime", ["education"]).select(
        "education", F.col("median").cast("bigint").alias("median_flights")
    )
    return (
        figures.join(medians, on=figures["education"].eqNullSafe(medians["education"]), how="left")
        .select(figures["education"], "total_customers", "avg_lifetime_flights", "avg_lifetime_distance",
                "avg_customer_salary", "median_flights")
        .orderBy(F.desc("avg_lifetime_flights"), F.col("education"))
    )


def dataset_summary(
    summary: DataFrame, joined: DataFrame, calendar: DataFrame, activity: DataFrame, history: DataFrame
) -> DataFrame:
    """One-row run summary: one aggregate over the member summary, one over
    the joined rows and a row count per raw table. Each gives its figures as
    rows (name, value), which are folded into a single row."""
    rows = F.count(F.lit(1))
    periods = joined.groupBy("year", "month").agg(rows.alias("rows"))
    parts = [
        summary.agg(
            rows.alias("total_customers"),
            F.sum("total_flights_lifetime").alias("_flights"),
            F.count_distinct("loyalty_card").alias("loyalty_card_types"),
            F.count_distinct("education").alias("education_levels"),
        ),
        periods.agg(F.sum("rows").alias("total_flight_records"), rows.alias("time_periods")),
        calendar.agg(rows.alias("calendar_records")),
        activity.agg(rows.alias("flight_activity_records")),
        history.agg(rows.alias("loyalty_history_records")),
    ]
    names = [c for part in parts for c in part.columns]
    figures = [
        part.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value")) for c in part.columns])))
        for part in parts
    ]
    counts = reduce(DataFrame.unionByName, figures).agg(*[F.max(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in names])
    return counts.select(
        F.coalesce("total_customers", F.lit(0)).alias("total_customers"),
        F.coalesce("total_flight_records", F.lit(0)).alias("total_flight_records"),
        round_half_up(safe_ratio(F.col("_flights"), F.col("total_customers")), 2).alias("avg_flights_per_customer"),
        "loyalty_card_types",
        "education_levels",
        "time_periods",
        "calendar_records",
        "flight_activity_records",
        "loyalty_history_records",
    )


def summary_document(figures: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """The run summary as one nested object, for export as JSON."""
    return figures.select(
        F.lit(str(run_date or dt.date.today())).alias("analysis_date"),
        "total_customers",
        "total_flight_records",
        "avg_flights_per_customer",
        "loyalty_card_types",
        "education_levels",
        "time_periods",
        F.struct(
            F.col("calendar_records").alias("calendar"),
            F.col("flight_activity_records").alias("flight_activity"),
            F.col("loyalty_history_records").alias("loyalty_history"),
        ).alias("datasets_processed"),
        F.struct(
            F.lit("csv").alias("summary_extracts"),
            F.lit("csv,json").alias("analyses"),
            F.lit("parquet").alias("joined_datasets"),
        ).alias("export_status"),
    ).coalesce(1)
