"""Flight demand of the coming months, with a range that its own past errors give."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import month_index, safe_ratio
from skyledger.functions.keys import index_to_key
from skyledger.session import cut_lineage


def flight_demand_forecast(joined: DataFrame, months: int = 12, coverage: float = 0.8) -> DataFrame:
    """Per card, flights in each of the next ``months`` (12 at most) after the last month on record.

    A month is expected to repeat the flights of a year before, times the growth of the
    last twelve months over the twelve before them. The same forecast is made from
    every past month. How far the flights then were from it, at the same distance,
    gives the range that should hold with probability ``coverage``. The range is NULL
    until there are three years of activity to learn it from. Activity is summed up by card
    and month first, so all that follows works on a few hundred rows.
    """
    monthly = joined.groupBy("loyalty_card", month_index("year", "month").alias("month")).agg(F.sum("total_flights").alias("flights"))
    monthly = cut_lineage(monthly, "monthly_flights")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()  # two numbers
    grid = F.explode(F.sequence(F.lit(first).cast("int"), F.lit(last).cast("int"))).alias("month")
    quiet = monthly.select("loyalty_card").distinct().select("loyalty_card", grid, F.lit(0).cast("bigint").alias("flights"))
    monthly = monthly.unionByName(quiet).groupBy("loyalty_card", "month").agg(F.sum("flights").alias("flights"))

    order = Window.partitionBy("loyalty_card").orderBy("month")
    year = F.when(F.count("*").over(order) >= 12, F.sum("flights").over(order.rowsBetween(-11, 0)))
    series = monthly.select("*", year.alias("year_flights"), F.collect_list("flights").over(order.rowsBetween(-11, 0)).alias("last_year"))
    growth = F.coalesce(safe_ratio(F.col("year_flights"), F.lag("year_flights", 12).over(order)), F.lit(1.0))
    actual = F.collect_list("flights").over(order.rowsBetween(1, 12))  # what came after, as far as known
    made = series.select("loyalty_card", "month", "last_year", growth.alias("growth"), actual.alias("actual")).where(F.size("last_year") == 12)
    steps = F.transform(
        F.sequence(F.lit(1), F.lit(min(months, 12))),
        lambda h: F.struct(h.alias("ahead"), (F.get("last_year", h - 1) * F.col("growth")).alias("expected"), F.get("actual", h - 1).alias("came")),
    )
    made = made.select("loyalty_card", "month", F.inline(steps))
    ratio = safe_ratio(F.col("came"), F.col("expected"))
    by_distance = Window.partitionBy("loyalty_card", "ahead")
    bound = lambda q: F.when(F.count(ratio).over(by_distance) >= 12, F.percentile(ratio, F.lit(q)).over(by_distance) * F.col("expected"))
    tail = (1 - coverage) / 2
    found = made.select("*", bound(tail).alias("low"), bound(1 - tail).alias("high")).where(F.col("month") == F.lit(last))
    return found.select(
        "loyalty_card",
        index_to_key(F.col("month") + F.col("ahead")).alias("year_month"),
        F.col("ahead").alias("months_ahead"),
        F.col("expected").alias("expected_flights"),
        F.col("low").alias("low_flights"),
        F.col("high").alias("high_flights"),
    )
