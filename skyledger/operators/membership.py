"""How long members stay, and whether the enrolment promotion brought good ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import month_index, safe_ratio
from skyledger.operators.prepare import members, merge_duplicate_activity

FIRST_YEAR = 12  # months


def _memberships(history: DataFrame, *columns: str) -> DataFrame:
    """Members with ``columns`` and the months in which they ``joined`` and ``left``, as month indexes."""
    joined, left = month_index("enrollment_year", "enrollment_month"), month_index("cancellation_year", "cancellation_month")
    return members(history).select(*columns, joined.alias("joined"), left.alias("left"))


def observed_span(calendar: DataFrame) -> tuple[int, int]:
    """The calendar's first and last month, as month indexes; an empty span without a calendar."""
    month = month_index("year", "month")
    first, last = calendar.agg(F.min(month), F.max(month)).first()
    return (first, last) if first is not None else (0, -1)


def membership_survival(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of members still enrolled after each month of membership, per card.

    Members count from the first to the last month in which they were both enrolled and
    observed, so those who joined before the calendar or have not left yet neither raise
    nor lower the rate for months nobody saw (the product-limit estimate). Nobody is listed
    month by month: a member adds +1 where they come in and -1 after they drop out.
    """
    first, last = observed_span(calendar)
    enter = F.greatest(F.lit(first) - F.col("joined"), F.lit(0))
    drop = F.least("left", F.lit(last)) - F.col("joined")  # the least of what is known
    seen = (
        _memberships(history, "loyalty_card")
        .select("loyalty_card", enter.alias("enter"), drop.alias("drop"), (F.col("left") <= last).alias("gone"))
        .where("enter <= drop")
    )
    steps = F.array(
        F.struct(F.col("enter").alias("tenure_month"), F.lit(1).alias("moved"), F.lit(0).alias("cancelled")),
        F.struct(F.col("drop").alias("tenure_month"), F.lit(0).alias("moved"), F.when(F.col("gone"), 1).otherwise(0).alias("cancelled")),
        F.struct((F.col("drop") + 1).alias("tenure_month"), F.lit(-1).alias("moved"), F.lit(0).alias("cancelled")),
    )
    sums = [F.sum(c).alias(c) for c in ("moved", "cancelled")]
    moves = seen.select("loyalty_card", F.inline(steps)).groupBy("loyalty_card", "tenure_month").agg(*sums)
    # months in which nobody moves get a row too
    order = Window.partitionBy("loyalty_card").orderBy("tenure_month")
    until = F.coalesce(F.lead("tenure_month").over(order) - 1, F.col("tenure_month"))
    at_risk = moves.select("*", F.sum("moved").over(order).alias("at_risk"), until.alias("until")).where("at_risk > 0")
    months = at_risk.select(
        "loyalty_card", "at_risk", F.col("tenure_month").alias("from"), F.col("cancelled").alias("those"),
        F.explode(F.sequence("tenure_month", "until")).alias("tenure_month"),
    )
    cancelled = F.when(F.col("tenure_month") == F.col("from"), F.col("those")).otherwise(0)
    stayed = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(order)
    return months.withColumn("cancelled", cancelled).select(
        "loyalty_card", "tenure_month", "at_risk", "cancelled", (stayed * 100).alias("survival_rate")
    )


def promotion_campaign_impact(activity: DataFrame, history: DataFrame, calendar: DataFrame) -> DataFrame:
    """First-year flights and staying of promotion members against like standard members, per card.

    Like members have the same card and joined in the same month. Members are summed up
    per card and month first, so promotion and standard members never meet in pairs.
    """
    first, last = observed_span(calendar)
    end = F.col("joined") + FIRST_YEAR - 1
    people = (
        _memberships(history, "loyalty_number", "loyalty_card", "enrollment_type")
        .where((F.col("joined") >= first) & (end <= last))
    )
    flown = merge_duplicate_activity(activity).select("loyalty_number", month_index("year", "month").alias("month"), "total_flights")
    flights = F.sum(F.when(F.col("month").between(F.col("joined"), end), F.col("total_flights")).otherwise(0))
    first_years = people.join(flown, "loyalty_number", "left").groupBy(*people.columns).agg(flights.alias("flights"))

    stayed = F.when(F.col("left") <= end, 0).otherwise(1)
    of = lambda kind, value: F.sum(F.when(F.col("enrollment_type") == kind, value).otherwise(0))
    cohorts = first_years.groupBy("loyalty_card", "joined").agg(
        *(of(kind, value).alias(f"{kind}_{name}") for kind in ("Promotion", "Standard")
          for name, value in (("members", F.lit(1)), ("flights", F.col("flights")), ("stayed", stayed)))
    )
    matched = F.when(F.col("Standard_members") > 0, F.col("Promotion_members")).otherwise(0)
    mean_of = lambda total: safe_ratio(F.sum(F.when(F.col("matched") > 0, total)), F.sum("matched"))
    like = lambda name: F.col("matched") * safe_ratio(F.col(f"Standard_{name}"), F.col("Standard_members"))
    return (
        cohorts.withColumn("matched", matched)
        .groupBy("loyalty_card")
        .agg(
            F.sum("Promotion_members").alias("promotion_members"),
            F.sum("matched").alias("matched_members"),
            mean_of(F.col("Promotion_flights")).alias("promotion_flights"),
            mean_of(like("flights")).alias("standard_flights"),
            (mean_of(F.col("Promotion_stayed")) * 100).alias("promotion_stay_rate"),
            (mean_of(like("stayed")) * 100).alias("standard_stay_rate"),
        )
        .where("promotion_members > 0")
    )
