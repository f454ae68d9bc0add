"""Churn scores as they would have been at past dates, from what was known then.

Deliveries arrive late and are corrected, so a past score cannot be read off
today's activity. The replay covers any number of dates in one pass: a delivered row
counts from the first date at which its month was over and the row had arrived.
Each member-month thus becomes a few changes, each member's changes are summed up
over the dates, and only members, never their activity, are repeated for each date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.config import CRITICAL_RISK, RETENTION_ADVICE, RfmChurnModel
from skyledger.functions import month_index, percent
from skyledger.operators.churn import activity_score, advice, rfm_category
from skyledger.operators.prepare import ACTIVITY_KEY, distinct_activity, members

#: What a change adds to a member's figures at date number ``at`` and later. ``last``
#: is a month with flights, ``last_at`` one that a correction takes back before the
#: next date, and ``flew`` marks a flight in the time after the date.
CHANGE = {"at": "int", "flights": "bigint", "points": "double", "months": "int", "last": "int", "last_at": "int", "flew": "int"}


def _change(**values: Column) -> Column:
    return F.struct(*(values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in CHANGE.items()))


def _changes(activity: DataFrame, dates: list[dt.date], outcome_months: int) -> DataFrame:
    """loyalty_number and CHANGE, at most one row for each member and date."""
    known = F.array(*(F.struct(F.lit(d.year * 12 + d.month).alias("month"), F.lit(d).cast("timestamp_ntz").alias("day")) for d in dates))
    idx = month_index("year", "month")
    unknown = F.size(F.filter(known, lambda d: (d["month"] <= idx) | (d["day"] <= F.col("loaded_at"))))
    versions = (
        distinct_activity(activity)
        .select(*ACTIVITY_KEY, unknown.alias("at"), "total_flights", "points_accumulated")
        .groupBy(*ACTIVITY_KEY, "at")
        .agg(F.sum(F.coalesce("total_flights", F.lit(0))).alias("flights"), F.sum(F.coalesce("points_accumulated", F.lit(0.0))).alias("points"))
    )
    order = Window.partitionBy(*ACTIVITY_KEY).orderBy("at")
    n, at, until = len(dates), F.col("at"), F.col("until")
    versions = versions.select(
        "*",
        idx.alias("idx"),
        F.sum("flights").over(order).alias("so_far"),
        F.lead("at").over(order).alias("until"),
        F.row_number().over(order).alias("version"),
        F.sum("flights").over(Window.partitionBy(*ACTIVITY_KEY)).alias("in_all"),
    )
    none = F.array().cast(f"array<{_struct_type()}>")
    stays = until.isNull() | (until >= n)
    flying, first = F.col("so_far") > 0, F.col("version") == 1
    change = _change(
        at=at, flights=F.col("flights"), points=F.col("points"), months=first, last=F.when(flying & stays, F.col("idx"))
    )
    brief = F.transform(F.sequence(at, until - 1), lambda k: _change(at=k, last_at=F.col("idx")))
    ahead = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.struct(k.alias("k"), F.get(known, k)["month"].alias("month"))),
        lambda d: (d["month"] <= F.col("idx")) & (d["month"] > F.col("idx") - outcome_months),
    )
    changes = F.concat(
        F.when(at < n, F.array(change)).otherwise(none),
        F.when(flying & ~stays, brief).otherwise(none),
        F.when(first & (F.col("in_all") > 0), F.transform(ahead, lambda d: _change(at=d["k"], flew=F.lit(1)))).otherwise(none),
    )
    sums, most = ("flights", "points", "months"), ("last", "last_at", "flew")
    return (
        versions.select("loyalty_number", F.inline(changes))
        .groupBy("loyalty_number", "at")
        .agg(*(F.sum(c).alias(c) for c in sums), *(F.max(c).alias(c) for c in most))
    )


def _struct_type() -> str:
    return "struct<" + ",".join(f"{name}:{kind}" for name, kind in CHANGE.items()) + ">"


def scores_at(
    activity: DataFrame, history: DataFrame, dates: list[dt.date], outcome_months: int = 0, model: RfmChurnModel = RfmChurnModel()
) -> DataFrame:
    """loyalty_number, as_of, churn_category and flew_later for each date and each member scored then.

    A member is scored if activity was known by then and no cancellation month lies
    before the date's month. flew_later tells whether the member had a flight in the
    ``outcome_months`` from the date's month on, by all that is known today.
    """
    dates = sorted(set(dates))
    day = F.array(*(F.lit(d) for d in dates))
    at_day = F.get(day, F.col("at"))
    left = month_index("cancellation_year", "cancellation_month")
    enrolled = left.isNull() | (left >= F.year(at_day) * 12 + F.month(at_day))
    every = members(history).select("loyalty_number", "cancellation_year", "cancellation_month", F.explode(F.sequence(F.lit(0), F.lit(len(dates) - 1))).alias("at"))
    so_far = Window.partitionBy("loyalty_number").orderBy("at")
    total = lambda f, c: f(F.col(c)).over(so_far)
    known = every.join(_changes(activity, dates, outcome_months), ["loyalty_number", "at"], "left").select(
        "loyalty_number",
        at_day.alias("as_of"),
        enrolled.alias("enrolled"),
        total(F.sum, "flights").alias("flights"),
        total(F.sum, "points").alias("points"),
        total(F.sum, "months").alias("months"),
        F.greatest(total(F.max, "last"), "last_at").alias("last"),
        F.coalesce(F.col("flew") == 1, F.lit(False)).alias("flew_later"),
    )
    score = activity_score(F.col("last"), F.col("flights"), F.col("points"), F.col("as_of"), model)
    return known.where("enrolled AND months > 0").select("loyalty_number", "as_of", rfm_category(score, model).alias("churn_category"), "flew_later")


def churn_backtest(activity: DataFrame, history: DataFrame, cutoffs: list[dt.date], outcome_months: int = 6) -> DataFrame:
    """Per cut-off and churn category: members, how many stopped flying, and how that compares with all members."""
    scored = scores_at(activity, history, cutoffs, outcome_months)
    groups = scored.groupBy(F.col("as_of").alias("cutoff"), "churn_category").agg(
        F.count("*").alias("members"), F.count_if(~F.col("flew_later")).alias("churned")
    )
    whole = Window.partitionBy("cutoff")
    rate = percent(F.col("churned"), F.col("members"))
    overall = percent(F.sum("churned").over(whole), F.sum("members").over(whole))
    return groups.select("*", rate.alias("churn_rate"), F.try_divide(rate, overall).alias("lift"))


def churn_change_feed(activity: DataFrame, history: DataFrame, previous: dt.date, current: dt.date) -> DataFrame:
    """Members whose churn category differs between two runs, or who are in only one of them."""
    scored = scores_at(activity, history, [previous, current])
    category = lambda day: F.max(F.when(F.col("as_of") == F.lit(day), F.col("churn_category")))
    both = scored.groupBy("loyalty_number").agg(category(previous).alias("previous_category"), category(current).alias("current_category"))
    before, now = F.col("previous_category"), F.col("current_category")
    change = F.when(before.isNull(), "new").when(now.isNull(), "left").otherwise("changed")
    return both.where(~before.eqNullSafe(now)).select(
        "loyalty_number",
        change.alias("change"),
        "previous_category",
        "current_category",
        F.when(now.isNotNull(), advice(now, RETENTION_ADVICE[CRITICAL_RISK])).alias("retention_recommendation"),
    )
