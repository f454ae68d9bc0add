"""Points as a liability: how it moves, what may expire, and what members are still owed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import month_index, nan_to_null, safe_ratio
from skyledger.functions.keys import index_to_key
from skyledger.operators.prepare import distinct_activity, members
from skyledger.session import cut_lineage


def points_liability_rollforward(activity: DataFrame, history: DataFrame) -> DataFrame:
    """Per card and month: opening balance, points earned and redeemed, adjustments, closing balance.

    A row is booked in the month in which it arrives. It is regular if it reports the
    month before, and else an adjustment. Each member's rows are summed up before they
    meet the member's card, and months without bookings carry the balance forward.
    """
    booked = F.year("loaded_at") * 12 + F.month("loaded_at")
    regular = F.col("booked") == month_index("year", "month") + 1
    earned, redeemed = F.coalesce("points_accumulated", F.lit(0.0)), F.coalesce("points_redeemed", F.lit(0))
    rows = distinct_activity(activity).withColumn("booked", booked)
    per_member = rows.groupBy("loyalty_number", "booked").agg(
        F.sum(F.when(regular, earned).otherwise(0.0)).alias("earned"),
        F.sum(F.when(regular, redeemed).otherwise(0)).alias("redeemed"),
        F.sum(F.when(~regular, earned - redeemed).otherwise(0.0)).alias("adjusted"),
    )
    cards = members(history).select("loyalty_number", "loyalty_card")
    sums = [F.sum(c).alias(c) for c in ("earned", "redeemed", "adjusted")]
    ledger = cut_lineage(per_member.join(cards, "loyalty_number").groupBy("loyalty_card", "booked").agg(*sums), "points_ledger")
    first, last = ledger.agg(F.min("booked"), F.max("booked")).first()  # two numbers
    months = F.explode(F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))).alias("booked")
    empty = ledger.select("loyalty_card").distinct().select("loyalty_card", months)
    empty = empty.select("*", F.lit(0.0).alias("earned"), F.lit(0).cast("bigint").alias("redeemed"), F.lit(0.0).alias("adjusted"))
    monthly = ledger.unionByName(empty).groupBy("loyalty_card", "booked").agg(*sums)
    change = F.col("earned") - F.col("redeemed") + F.col("adjusted")
    order = Window.partitionBy("loyalty_card").orderBy("booked")
    closing = F.sum(change).over(order)
    before = F.coalesce(F.sum(change).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return monthly.select(
        "loyalty_card",
        index_to_key(F.col("booked")).alias("period"),
        before.alias("opening_points"),
        F.col("earned").alias("earned_points"),
        F.col("redeemed").alias("redeemed_points"),
        F.col("adjusted").alias("adjustment_points"),
        closing.alias("closing_points"),
    )


def points_expiry_exposure(joined: DataFrame, as_of: dt.date = dt.date(2025, 1, 1), expiry_months: int = 24) -> DataFrame:
    """Per member: points older than ``expiry_months`` that redemptions, which use up the oldest first, have left.

    Each member also carries the sum over all members with the same card. Cards
    are few and hold most members, so they are summed apart and joined back.
    """
    now = as_of.year * 12 + as_of.month
    idx = month_index("year", "month")
    old = F.when(idx < now - expiry_months, F.col("points_accumulated")).otherwise(0.0)
    per_member = joined.where(idx < now).groupBy("loyalty_number").agg(
        F.any_value("loyalty_card").alias("loyalty_card"),
        F.sum(old).alias("old_points"),
        F.sum("points_redeemed").alias("redeemed_points"),
    )
    exposed = F.greatest(F.col("old_points") - F.col("redeemed_points"), F.lit(0.0))
    per_member = cut_lineage(per_member.withColumn("exposed_points", exposed), "exposed_points")
    cards = per_member.groupBy(F.col("loyalty_card").alias("_card")).agg(F.sum("exposed_points").alias("tier_exposed_points"))
    return per_member.join(cards, F.col("loyalty_card").eqNullSafe(F.col("_card"))).drop("_card")


def missing_points_credit(activity: DataFrame, history: DataFrame) -> DataFrame:
    """Per member: kilometres flown for which no points were recorded, and what they are worth.

    Their worth is what members with the same card earned per kilometre where points
    were recorded. Rows are summed up per member before they meet the member's card.
    """
    points = nan_to_null(F.col("points_accumulated"))
    missing = points.isNull()
    rows = distinct_activity(activity).where("distance > 0")
    per_member = rows.groupBy("loyalty_number").agg(
        F.count_if(missing).alias("uncredited_rows"),
        F.sum(F.when(missing, F.col("distance")).otherwise(0)).alias("uncredited_distance"),
        F.sum(points).alias("credited_points"),
        F.sum(F.when(~missing, F.col("distance"))).alias("credited_distance"),
    )
    cards = members(history).select("loyalty_number", "loyalty_card")
    per_member = cut_lineage(per_member.join(cards, "loyalty_number"), "credited_points")
    rates = per_member.groupBy(F.col("loyalty_card").alias("_card")).agg(
        safe_ratio(F.sum("credited_points"), F.sum("credited_distance")).alias("rate")
    )
    owed = per_member.where("uncredited_rows > 0").join(rates, F.col("loyalty_card").eqNullSafe(F.col("_card")))
    return owed.select(
        "loyalty_number", "loyalty_card", "uncredited_rows", "uncredited_distance",
        (F.col("uncredited_distance") * F.col("rate")).alias("owed_points"),
    )
