"""The monthly scorecard: enrolled and active members by card and province, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import month_index
from skyledger.functions.keys import index_to_key
from skyledger.operators.prepare import members, merge_duplicate_activity
from skyledger.operators.retention import active_retention_rate

#: The columns that each level groups by.
LEVELS = {"all": (), "card": ("loyalty_card",), "province": ("province",), "card_province": ("loyalty_card", "province")}

COUNTS = ("joined", "active", "flights", "distance")


def retention_scorecard(activity: DataFrame, history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per month, level and group: members enrolled and flying, retention and churn rate, flights and distance.

    A member is enrolled from the enrolment to the cancellation month. Nobody is
    listed month by month: joining counts +1 and leaving -1 in the month after, and
    running sums over the groups give the members of each month.
    """
    months = sorted(r.m for r in calendar.select(month_index("year", "month").alias("m")).distinct().collect())  # twelve a year
    every = F.array(*(F.lit(m) for m in months)).cast("array<int>")
    start = month_index("enrollment_year", "enrollment_month")
    end = month_index("cancellation_year", "cancellation_month")
    group = ("loyalty_card", "province")
    profiles = members(history).select("loyalty_number", *group, start.alias("start"), end.alias("end")).where("end IS NULL OR end >= start")
    first, last = (months[0], months[-1]) if months else (0, -1)

    month = F.greatest("month", F.lit(first))  # who joined before the calendar is there from its first month on
    zero = F.lit(0).cast("bigint")
    joining = F.array(F.struct(F.col("start").alias("month"), F.lit(1).alias("joined")), F.struct((F.col("end") + 1).alias("month"), F.lit(-1).alias("joined")))
    moves = profiles.select(*group, F.inline(joining)).where(F.col("month") <= last)
    moves = moves.groupBy(*group, month.alias("month")).agg(F.sum("joined").alias("joined"))

    flown = merge_duplicate_activity(activity).select("loyalty_number", month_index("year", "month").alias("month"), "total_flights", "distance")
    flown = flown.join(profiles, "loyalty_number").where("month >= start AND (end IS NULL OR month <= end)")
    flown = flown.groupBy(*group, "month").agg(
        F.count_if(F.col("total_flights") > 0).alias("active"), F.sum("total_flights").alias("flights"), F.sum("distance").alias("distance")
    )
    grid = profiles.select(*group).distinct().select(*group, F.explode(every).alias("month"))
    parts = grid.unionByName(moves, allowMissingColumns=True).unionByName(flown, allowMissingColumns=True)
    levels = F.array(*(F.struct(F.lit(name).alias("level"), *(F.col(c) if c in used else F.lit(None).cast("string").alias(c) for c in group)) for name, used in LEVELS.items()))
    sums = parts.select(F.inline(levels), "month", *COUNTS).groupBy("level", *group, "month").agg(*(F.coalesce(F.sum(c), zero).alias(c) for c in COUNTS))
    enrolled = F.sum("joined").over(Window.partitionBy("level", *group).orderBy("month"))
    found = sums.withColumn("total", enrolled).where(F.col("total") > 0).where(F.array_contains(every, F.col("month")))
    retention, churn = active_retention_rate(F.col("active"), F.col("total"))
    return found.select(
        index_to_key(F.col("month")).alias("year_month"),
        "level",
        *group,
        F.col("total").alias("total_customers"),
        F.col("active").alias("active_customers"),
        retention.alias("retention_rate"),
        churn.alias("churn_rate"),
        F.col("flights").alias("total_flights"),
        F.col("distance").alias("total_distance"),
    )
