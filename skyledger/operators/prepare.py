"""Preparation of the raw tables: clean member-month activity, member
profiles, imputed salaries and the joined member-month dataset.

Skew: one pooled corporate account can hold a large share of all raw rows.
Raw rows are therefore dealt out by all their columns to find repeated ones, and
then by member and month, never by member alone, so the hot account is spread
until it is reduced to one row per month. Joins happen only after that reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import month_start
from skyledger.operators.stats import median_value
from skyledger.schemas import ACTIVITY_MEASURES

ACTIVITY_KEY = ("loyalty_number", "year", "month")

#: Rows that make a task worth starting, and the most that one should hold in memory.
FEW_ROWS, MANY_ROWS = 25_000, 2_000_000
#: Up to so many tasks Spark deals rows out without gathering them in memory first.
UNBUFFERED_TASKS = 200


def fill_missing_points(activity: DataFrame) -> DataFrame:
    """Missing earned points mean none were earned: NULL becomes 0.0."""
    return activity.select(
        *[
            F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c == "points_accumulated" else F.col(c)
            for c in activity.columns
        ]
    )


def distinct_activity(activity: DataFrame) -> DataFrame:
    """Rows that name a member, exact re-deliveries once, with each member-month in one task.

    Rows are dealt out before they are compared: nearly all differ, so a reading task
    would keep all it reads in memory and drop next to none. The number of tasks
    follows the number of rows, which Parquet tables know without being read."""
    rows = activity.count()
    tasks = max(min(rows // FEW_ROWS, UNBUFFERED_TASKS), rows // MANY_ROWS, 1)
    named = activity.where(F.col("loyalty_number").isNotNull())
    return named.repartition(tasks, *activity.columns).dropDuplicates().repartition(tasks, *ACTIVITY_KEY)


def merge_duplicate_activity(activity: DataFrame) -> DataFrame:
    """One row per (member, year, month): exact re-deliveries count once,
    NULL flights and points count as 0, corrections are summed like any row.
    ``source_rows`` is the number of distinct raw rows merged."""
    sums = [
        F.sum(F.coalesce(F.col(m), F.lit(0.0) if m == "points_accumulated" else F.lit(0))).alias(m)
        for m in ACTIVITY_MEASURES
    ]
    return distinct_activity(activity).groupBy(*ACTIVITY_KEY).agg(*sums, F.count(F.lit(1)).alias("source_rows"))


def members(history: DataFrame) -> DataFrame:
    """Member profiles with exact repeated rows counted once."""
    return history.dropDuplicates()


def valid_salary(col):
    return col.isNotNull() & (col > 0)


def salary_median(member_rows: DataFrame) -> float | None:
    """Exact median of the valid salaries (mean of the two middle values for
    an even count), computed distributed; only the number reaches the driver."""
    valid = member_rows.where(valid_salary(F.col("salary"))).select("salary")
    return median_value(valid, "salary")


def impute_salary_median(member_rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Missing or negative salaries replaced by the median of the valid ones;
    ``salary_imputed`` marks the replaced ones. ``keep`` names further member
    columns to carry along, so profiles need a single pass over members."""
    median = salary_median(member_rows)
    ok = valid_salary(F.col("salary"))
    return member_rows.select(
        "loyalty_number",
        *keep,
        F.when(ok, F.col("salary")).otherwise(F.lit(median).cast("double")).alias("salary"),
        (~F.coalesce(ok, F.lit(False))).alias("salary_imputed"),
    )


PROFILE_COLUMNS = ("loyalty_card", "education", "gender", "marital_status", "province")


def member_profiles(history: DataFrame) -> DataFrame:
    """Members with the attributes the joined dataset carries and the
    imputed salary (one row per member, one pass over the members)."""
    return impute_salary_median(members(history), keep=PROFILE_COLUMNS).drop("salary_imputed")


def month_quarters(calendar: DataFrame) -> DataFrame:
    """Calendar rows of first days of months: at most twelve per calendar
    year, so a broadcast of this side has a fixed bound."""
    return calendar.where(F.dayofmonth("date") == 1).select(F.col("date").alias("_month_start"), "quarter")


def join_customer_activity(activity: DataFrame, history: DataFrame, calendar: DataFrame, salary: bool = True) -> DataFrame:
    """The complete joined dataset: clean member-months of known members with
    their profile, imputed salary and calendar quarter. The median salary takes
    a job of its own, which ``salary=False`` spares analyses that do not use it."""
    return join_profiles(merge_duplicate_activity(activity), history, calendar, salary)


def join_profiles(clean: DataFrame, history: DataFrame, calendar: DataFrame, salary: bool = True) -> DataFrame:
    """``join_customer_activity`` for activity that is clean already."""
    profiles = member_profiles(history) if salary else members(history).select("loyalty_number", *PROFILE_COLUMNS)
    quarters = F.broadcast(month_quarters(calendar))
    joined = clean.join(profiles, on="loyalty_number", how="inner").join(
        quarters, on=month_start("year", "month") == F.col("_month_start"), how="left"
    )
    return joined.select(
        "loyalty_number",
        "year",
        "month",
        "quarter",
        *ACTIVITY_MEASURES,
        "loyalty_card",
        "education",
        "gender",
        "marital_status",
        "province",
        *(["salary"] if salary else []),
    )
