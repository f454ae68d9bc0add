"""Monthly retention from the monthly extract.

The batch does not measure retention: it assumes fixed shares of each month's
customers are new and churned. The measured alternative is cohort retention
in :func:`skyledger.operators.activity.cohort_retention`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import RetentionAssumptions
from skyledger.functions import round_mode, year_month_key


def valid_months(trends: DataFrame) -> DataFrame:
    """Months with a known, positive customer count."""
    return trends.where(F.col("unique_customers").isNotNull() & (F.col("unique_customers") > 0))


def monthly_retention(trends: DataFrame, assumptions: RetentionAssumptions = RetentionAssumptions()) -> DataFrame:
    mode = assumptions.rounding
    total = F.col("unique_customers").cast("int")
    churned = round_mode(total * F.lit(assumptions.churn_share), 0, mode).cast("int")
    new = round_mode(total * F.lit(assumptions.new_share), 0, mode).cast("int")
    staged = valid_months(trends).select(
        year_month_key("year", "month").alias("year_month"),
        total.alias("total_customers"),
        total.alias("active_customers"),
        new.alias("new_customers"),
        churned.alias("churned_customers"),
    )
    total_d = F.col("total_customers").cast("double")
    churned_d = F.col("churned_customers").cast("double")
    return staged.select(
        "*",
        round_mode((total_d - churned_d) / total_d * F.lit(100.0), 2, mode).alias("retention_rate"),
        round_mode(churned_d / total_d * F.lit(100.0), 2, mode).alias("churn_rate"),
    )


def active_retention_rate(active: Column, total: Column) -> tuple[Column, Column]:
    """Documented variant: retention = active / total x 100 and churn =
    100 - retention (NULL when total is NULL or 0)."""
    retention = F.try_divide(active.cast("double"), F.when(total != 0, total.cast("double"))) * F.lit(100.0)
    return retention, F.lit(100.0) - retention


def measured_monthly_retention(clean: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """Retention measured from activity instead of assumed. The first and last
    month are looked up in ``months`` (raw rows of members), by default in ``clean``.

    A member is active in a month with flights > 0 in clean activity. For
    every month from the first to the last month present: active members;
    retained (active this month and the month before); new (first active
    month); returning (active again after a gap); lapsed (active the month
    before, not this month); retention and churn rates against the members
    active the month before.

    Member-months are flagged by a union and one aggregate per member-month
    (no join); the first active month comes from a window per member, whose
    partition holds at most two rows per month of the member's history.
    """
    from pyspark.sql import Window

    from skyledger.functions import month_index, round_half_up, safe_ratio
    from skyledger.functions.keys import index_to_key

    idx = month_index("year", "month")
    active = clean.where(F.col("total_flights") > 0).select("loyalty_number", idx.alias("m"))
    flags = (
        active.select("loyalty_number", "m", F.lit(1).alias("now"), F.lit(0).alias("before"))
        .unionByName(active.select("loyalty_number", (F.col("m") + 1).alias("m"), F.lit(0).alias("now"), F.lit(1).alias("before")))
        .groupBy("loyalty_number", "m")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    )
    first = F.min(F.when(F.col("now") == 1, F.col("m"))).over(Window.partitionBy("loyalty_number"))
    flagged = flags.select("m", "now", "before", first.alias("first_m"))
    now, before = F.col("now") == 1, F.col("before") == 1
    monthly = flagged.groupBy("m").agg(
        F.count_if(now).alias("active_members"),
        F.count_if(now & before).alias("retained_members"),
        F.count_if(now & (F.col("m") == F.col("first_m"))).alias("new_members"),
        F.count_if(now & ~before & (F.col("m") > F.col("first_m"))).alias("returning_members"),
        F.count_if(before & ~now).alias("lapsed_members"),
        F.count_if(before).alias("_prior"),
    )
    span = (clean if months is None else months).agg(F.min(idx).alias("lo"), F.max(idx).alias("hi")).first()  # two numbers
    if span["lo"] is None:
        return monthly.limit(0).select(
            F.lit(None).cast("string").alias("year_month"),
            *[F.lit(0).cast("bigint").alias(c) for c in ("active_members", "retained_members", "new_members", "returning_members", "lapsed_members")],
            F.lit(None).cast("double").alias("retention_rate"),
            F.lit(None).cast("double").alias("churn_rate"),
        )
    grid = clean.sparkSession.range(span["lo"], span["hi"] + 1).select(F.col("id").alias("m"))
    counts = ["active_members", "retained_members", "new_members", "returning_members", "lapsed_members", "_prior"]
    joined = grid.join(monthly, on="m", how="left").select("m", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])
    return joined.select(
        index_to_key(F.col("m")).alias("year_month"),
        *counts[:-1],
        round_half_up(safe_ratio(F.col("retained_members"), F.col("_prior")) * 100.0, 2).alias("retention_rate"),
        round_half_up(safe_ratio(F.col("lapsed_members"), F.col("_prior")) * 100.0, 2).alias("churn_rate"),
    )
