"""The enhanced joined dataset: member-month rows with member-level bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.config import SalarySegments
from skyledger.operators.members import salary_segment, utilization_rate
from skyledger.operators.reports import flight_band


def enrich_activity(joined: DataFrame, bounds: SalarySegments = SalarySegments()) -> DataFrame:
    """Adds the lifetime flight band, salary value segment and lifetime points
    utilisation. Lifetime figures are window sums over the member's rows
    (bounded by months on record) instead of a join back to the summary."""
    member = Window.partitionBy("loyalty_number")
    lifetime_flights = F.sum("total_flights").over(member)
    earned = F.sum("points_accumulated").over(member)
    redeemed = F.sum("points_redeemed").over(member)
    return joined.select(
        "loyalty_number",
        "year",
        "month",
        "total_flights",
        "distance",
        "points_accumulated",
        "loyalty_card",
        "salary",
        flight_band(lifetime_flights).alias("flight_frequency_category"),
        salary_segment(F.col("salary"), bounds).alias("value_segment"),
        utilization_rate(redeemed, earned).alias("points_utilization_rate"),
    )
