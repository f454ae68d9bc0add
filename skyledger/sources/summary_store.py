"""The three summary extracts as stored tables that new activity brings up to date.

A refresh reads the newly delivered rows and the extracts, not the history. This works
because every figure is a sum over member-months: a delivery adds its own sums, and a
count of those member-months that were not there before. Repeated deliveries of a row
carry the same arrival time, so they always meet in the same refresh.

Each refresh writes to folders of its own and counts only once it is entered in the
list of runs. One that stops earlier leaves the extracts as they were and can be
repeated; one that is already listed is not done again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import prepare
from skyledger.functions import safe_ratio
from skyledger.session import log
from skyledger.sources import sinks

RUNS = "previous timestamp_ntz, current timestamp_ntz, run string"
SUMS = ("total_flights", "distance", "points_accumulated", "points_redeemed")
MEMBER_MONTHS = "loyalty_number bigint, total_flights bigint, distance bigint, points_accumulated double, points_redeemed bigint, periods int, run string, year int, month int"
MONTH_COLUMNS = {
    "monthly_total_flights": "total_flights", "unique_customers": "periods", "monthly_total_distance": "distance",
    "monthly_points_earned": "points_accumulated", "monthly_points_redeemed": "points_redeemed",
}


def _time(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _total(columns, sign: Column | None = None) -> list[Column]:
    return [F.sum(F.col(c) if sign is None else F.col(c) * sign).alias(c) for c in columns]


class SummaryStore:
    """Extracts in the folder ``root``, and the sums they are made from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def runs(self) -> list[Row]:
        """Refreshes that have ended, the latest last."""
        path = f"{self.root}/runs"
        return self.spark.read.schema(RUNS).parquet(path).orderBy("current").collect() if sinks.exists(self.spark, path) else []

    def read(self, name: str, run: str | None = None) -> DataFrame:
        """customer_summary, monthly_trends or loyalty_card_performance as the latest (or the named) run left it."""
        return self.spark.read.parquet(f"{self.root}/{name}/{run or self.runs()[-1].run}")

    def _write(self, df: DataFrame, name: str, run: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{run}")
        return self.read(name, run)

    def _member_months(self, runs: list[Row]) -> DataFrame:
        """What the given runs added to each member-month; ``periods`` is 1 where it was new."""
        stored = self.spark.read.schema(MEMBER_MONTHS).parquet(f"{self.root}/member_months")
        return stored.where(F.col("run").isin([r.run for r in runs]))

    def refresh(self, activity: DataFrame, history: DataFrame, previous: dt.datetime, current: dt.datetime) -> DataFrame:
        """Add the rows that arrived from ``previous`` until before ``current``.

        Returns the new summary row of each member in the delivery, with
        ``previous_flights`` from before the run. What arrived earlier and is not in the
        extracts yet, as on the first run, is added before.
        """
        if previous >= current:
            raise ValueError(f"nothing can arrive between {previous} and {current}")
        runs = self.runs()
        done = [r for r in runs if (r.previous, r.current) == (previous, current)]
        if done:
            log.info("refresh up to %s was done before", current)
            return self.read("changes", done[0].run)
        until = runs[-1].current if runs else None
        if until and until > previous:
            raise ValueError(f"the extracts hold activity up to {until} already")
        if until != previous:
            self._add(activity, history, runs, until, previous)
            runs = self.runs()
        return self.read("changes", self._add(activity, history, runs, previous, current))

    def _add(self, activity: DataFrame, history: DataFrame, runs: list[Row], previous: dt.datetime | None, current: dt.datetime) -> str:
        run = f"run-{uuid.uuid4().hex}"
        last = runs[-1].run if runs else None
        arrived = activity.where(F.col("loaded_at") < _time(current))
        if previous:
            arrived = arrived.where(F.col("loaded_at") >= _time(previous))
        added = self._add_member_months(arrived, runs, run)

        per_member = added.groupBy("loyalty_number").agg(*_total((*SUMS, "periods")))
        if last:
            per_member = per_member.unionByName(self.read("member_totals", last)).groupBy("loyalty_number").agg(*_total((*SUMS, "periods")))
        totals = self._write(per_member, "member_totals", run)
        summary = self._write(self._customer_summary(totals, history), "customer_summary", run)
        self._write(self._card_performance(summary), "loyalty_card_performance", run)
        self._write(self._monthly_trends(added, summary, runs), "monthly_trends", run)

        before = self.read("customer_summary", last) if last else summary.limit(0)
        before = before.select("loyalty_number", F.col("total_flights_lifetime").alias("previous_flights"))
        touched = summary.join(added.select("loyalty_number").distinct(), "loyalty_number", "left_semi")
        self._write(touched.join(before, "loyalty_number", "left"), "changes", run)
        # from here on the run counts
        start = previous or dt.datetime.min.replace(year=1900)
        self.spark.createDataFrame([(start, current, run)], RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        return run

    def _add_member_months(self, arrived: DataFrame, runs: list[Row], run: str) -> DataFrame:
        """Store what the delivery adds to each member-month. Only months in the delivery are looked up."""
        key = list(prepare.ACTIVITY_KEY)
        added = prepare.merge_duplicate_activity(arrived).select(*key, *SUMS)
        if runs:
            months = [r.year * 12 + r.month for r in arrived.select("year", "month").distinct().collect()]  # twelve a year
            years = sorted({(m - 1) // 12 for m in months})
            known = self._member_months(runs).where(F.col("year").isin(years) & (F.col("year") * 12 + F.col("month")).isin(months))
            known = known.where("periods = 1").select(*key, F.lit(0).alias("periods"))
            added = added.join(known, key, "left").withColumn("periods", F.coalesce("periods", F.lit(1)))
        else:
            added = added.withColumn("periods", F.lit(1))
        path = f"{self.root}/member_months/run={run}"
        added.hint("rebalance", "year", "month").write.mode("errorifexists").partitionBy("year", "month").parquet(path)
        return self._member_months([Row(run=run)])

    def _customer_summary(self, totals: DataFrame, history: DataFrame) -> DataFrame:
        profiles = prepare.member_profiles(history).select("loyalty_number", "loyalty_card", "education", "gender", "salary")
        return totals.join(profiles, "loyalty_number").select(
            "loyalty_number", "loyalty_card", "education", "gender",
            F.col("total_flights").alias("total_flights_lifetime"),
            F.col("distance").cast("double").alias("total_distance_km"),
            F.col("points_accumulated").alias("total_points_earned"),
            F.col("points_redeemed").cast("double").alias("total_points_used"),
            F.col("salary").alias("avg_salary"),
            F.col("periods").alias("total_activity_periods"),
        )

    def _card_performance(self, summary: DataFrame) -> DataFrame:
        per_period = lambda c: safe_ratio(F.sum(c), F.sum("total_activity_periods"))
        return summary.groupBy("loyalty_card").agg(
            F.count(F.lit(1)).alias("unique_customers"),
            per_period("total_flights_lifetime").alias("avg_flights_per_period"),
            per_period("total_points_earned").alias("avg_points_per_period"),
            per_period("total_distance_km").alias("avg_distance_per_period"),
            F.sum("total_flights_lifetime").alias("total_flights"),
            F.sum("total_points_earned").alias("total_points_earned"),
        )

    def _monthly_trends(self, added: DataFrame, summary: DataFrame, runs: list[Row]) -> DataFrame:
        """The months of the last run plus what was added by members with a profile.

        A member whose profile came or went since the last run brings in or takes out
        all earlier activity; only then is the history of those members read.
        """
        names = list(MONTH_COLUMNS)
        as_months = lambda df, sign: df.groupBy("year", "month").agg(*(F.sum(F.col(c) * sign).alias(name) for name, c in MONTH_COLUMNS.items()))
        now = summary.select("loyalty_number")
        parts = [as_months(added.join(now, "loyalty_number", "left_semi"), 1)]
        if runs:
            last = runs[-1].run
            parts.append(self.read("monthly_trends", last).select("year", "month", *names))
            before, stored = self.read("customer_summary", last).select("loyalty_number"), self.read("member_totals", last).select("loyalty_number")
            came = stored.join(now, "loyalty_number", "left_semi").join(before, "loyalty_number", "left_anti")
            for ids, sign in ((came, 1), (before.join(now, "loyalty_number", "left_anti"), -1)):
                if ids.head(1):
                    parts.append(as_months(self._member_months(runs).join(ids, "loyalty_number", "left_semi"), sign))
        months = reduce(DataFrame.unionByName, parts).groupBy("year", "month").agg(*_total(names)).where("unique_customers > 0")
        mean = safe_ratio(F.col("monthly_total_flights"), F.col("unique_customers")).alias("monthly_avg_flights_per_customer")
        return months.select(
            "year", "month", "monthly_total_flights", mean, "unique_customers", F.col("monthly_total_distance").cast("double").alias("monthly_total_distance"),
            "monthly_points_earned", F.col("monthly_points_redeemed").cast("double").alias("monthly_points_redeemed"),
        )
