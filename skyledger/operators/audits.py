"""Audits of the raw deliveries and of the delivered extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import month_index, month_start
from skyledger.functions.keys import index_to_key
from skyledger.operators.prepare import ACTIVITY_KEY


def late_activity_audit(activity: DataFrame) -> DataFrame:
    """Rows loaded on or after the first day of the second month after their
    activity month; delay counted in whole days from the following month."""
    start = month_start("year", "month")
    next_month = F.add_months(start, 1)
    late = F.col("loaded_at") >= F.add_months(start, 2).cast("timestamp_ntz")
    delay = F.datediff(F.to_date("loaded_at"), next_month)
    return activity.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.coalesce(F.col("total_flights"), F.lit(0)))), F.lit(0)).cast("bigint").alias("late_flights"),
        F.max(F.when(late, delay)).cast("int").alias("max_delay_days"),
    )


def orphan_activity_audit(clean: DataFrame, member_rows: DataFrame) -> DataFrame:
    """Clean activity of member ids without a profile. Activity is reduced
    to one row per member before the anti join, so the join is member-sized."""
    idx = month_index("year", "month")
    per_member = clean.groupBy("loyalty_number").agg(
        F.count(F.lit(1)).alias("member_months"),
        F.sum("total_flights").alias("total_flights"),
        F.min(idx).alias("_first"),
        F.max(idx).alias("_last"),
    )
    known = member_rows.select("loyalty_number").where(F.col("loyalty_number").isNotNull())
    return per_member.join(known, on="loyalty_number", how="left_anti").select(
        "loyalty_number",
        "member_months",
        "total_flights",
        index_to_key(F.col("_first")).alias("first_month"),
        index_to_key(F.col("_last")).alias("last_month"),
    )


def duplicate_activity_audit(activity: DataFrame) -> DataFrame:
    """Member-months delivered more than once: raw rows, distinct rows, exact
    repeats and distinct versions (``loaded_at`` values).

    First phase groups on every column (spreading a hot member-month over
    all partitions); the second reduces the distinct rows per member-month.
    """
    rows = activity.where(F.col("loyalty_number").isNotNull())
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct.groupBy(*ACTIVITY_KEY).agg(
        F.sum("_copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("loaded_at").alias("versions"),
    )
    return per_key.where(F.col("raw_rows") > 1).select(
        *ACTIVITY_KEY,
        "raw_rows",
        "distinct_rows",
        (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "versions",
    )


def customer_summary_reconciliation(extract: DataFrame, built: DataFrame) -> DataFrame:
    """Member-by-member comparison of the delivered extract and the rebuilt
    summary (a full outer join of two member-level tables)."""
    e = extract.where(F.col("loyalty_number").isNotNull()).select(
        "loyalty_number",
        F.col("total_flights_lifetime").alias("flights_extract"),
        F.col("total_distance_km").alias("distance_extract"),
        F.lit(True).alias("_in_e"),
    )
    b = built.select(
        "loyalty_number",
        F.col("total_flights_lifetime").alias("flights_built"),
        F.col("total_distance_km").alias("distance_built"),
        F.lit(True).alias("_in_b"),
    )
    j = e.join(b, on="loyalty_number", how="full_outer")
    equal = (
        F.col("flights_extract").isNotNull()
        & F.col("distance_extract").isNotNull()
        & F.col("flights_built").isNotNull()
        & F.col("distance_built").isNotNull()
        & (F.col("flights_extract") == F.col("flights_built"))
        & (F.col("distance_extract") == F.col("distance_built"))
    )
    status = (
        F.when(F.col("_in_b").isNull(), "extract_only")
        .when(F.col("_in_e").isNull(), "built_only")
        .when(equal, "match")
        .otherwise("mismatch")
    )
    return j.select("loyalty_number", status.alias("status"), "flights_extract", "flights_built", "distance_extract", "distance_built")


# --------------------------------------------------------------------------- #
# Member profile normalisation

_WS = r"\s"


def _collapse_ws(col: Column) -> Column:
    trimmed = F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")
    return F.regexp_replace(trimmed, rf"{_WS}+", " ")


def normalise_country(col: Column) -> Column:
    """Trimmed, each word capitalised and the rest lower case."""
    return F.initcap(F.lower(F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")))


def normalise_postal_code(col: Column) -> Column:
    """Upper case, white space removed, a space after the third character of
    a six-character code."""
    compact = F.upper(F.regexp_replace(col, rf"{_WS}+", ""))
    return F.when(F.length(compact) == 6, F.concat(F.substring(compact, 1, 3), F.lit(" "), F.substring(compact, 4, 3))).otherwise(compact)


POSTAL_CODE_PATTERN = r"^[A-Z][0-9][A-Z] [0-9][A-Z][0-9]$"
CITY_MAX_LENGTH = 100


def clean_member_profiles(member_rows: DataFrame) -> DataFrame:
    city = _collapse_ws(F.col("city"))
    postal = normalise_postal_code(F.col("postal_code"))
    flags = F.array(
        F.when(~F.coalesce(postal.rlike(POSTAL_CODE_PATTERN), F.lit(False)), F.lit("bad_postal_code")),
        F.when(F.length(city) > CITY_MAX_LENGTH, F.lit("city_too_long")),
        F.when(F.col("loyalty_card").isNull(), F.lit("missing_card")),
        F.when(F.col("gender").isNull(), F.lit("missing_gender")),
        F.when(F.col("salary").isNull(), F.lit("missing_salary")),
        F.when(F.col("salary") < 0, F.lit("negative_salary")),
    )
    return member_rows.select(
        "loyalty_number",
        normalise_country(F.col("country")).alias("country"),
        "province",
        F.when(F.length(city) <= CITY_MAX_LENGTH, city).alias("city"),
        postal.alias("postal_code"),
        "gender",
        "education",
        "salary",
        "loyalty_card",
        F.array_sort(F.array_compact(flags)).alias("issues"),
    )


def transformation_audit_trail(activity: DataFrame, history: DataFrame) -> DataFrame:
    """Rows and flights before and after each step from raw activity to the member summary.

    All figures come from one pass: equal rows are counted together, then the rows
    of each member-month, then those of each member, and each level carries on what
    the steps before it saw.
    """
    flights = F.coalesce("total_flights", F.lit(0))
    distinct_rows = activity.groupBy(*activity.columns).agg(F.count("*").alias("copies"))
    months = distinct_rows.groupBy("loyalty_number", "year", "month").agg(
        F.sum("copies").alias("raw"), F.sum(F.col("copies") * flights).alias("raw_flights"),
        F.count("*").alias("distinct"), F.sum(flights).alias("flights"),
    )
    per_member = months.groupBy("loyalty_number").agg(
        *(F.sum(c).alias(c) for c in ("raw", "raw_flights", "distinct", "flights")), F.count("*").alias("months")
    )
    known = history.select("loyalty_number", F.lit(True).alias("known")).distinct()
    rows = per_member.join(known, "loyalty_number", "left")
    total = lambda value, where: F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("bigint")
    member, profile = F.col("loyalty_number").isNotNull(), F.col("known")
    # what goes into the first step, and what comes out of each
    states = [
        (total(F.col("raw"), F.lit(True)), total(F.col("raw_flights"), F.lit(True))),
        (total(F.col("raw"), member), total(F.col("raw_flights"), member)),
        (total(F.col("distinct"), member), total(F.col("flights"), member)),
        (total(F.col("months"), member), total(F.col("flights"), member)),
        (total(F.col("months"), profile), total(F.col("flights"), profile)),
        (total(F.lit(1), profile), total(F.col("flights"), profile)),
    ]
    figures = rows.agg(*(c.alias(f"{name}_{k}") for k, state in enumerate(states) for name, c in zip(("rows", "flights"), state)))
    steps = ("drop_missing_member", "drop_repeats", "merge_member_months", "join_profiles", "summarise_members")
    return figures.select(F.inline(F.array(*(
        F.struct(
            F.lit(k).alias("step_number"), F.lit(step).alias("step"),
            F.col(f"rows_{k - 1}").alias("rows_in"), F.col(f"rows_{k}").alias("rows_out"),
            F.col(f"flights_{k - 1}").alias("flights_in"), F.col(f"flights_{k}").alias("flights_out"),
        )
        for k, step in enumerate(steps, 1)
    ))))
