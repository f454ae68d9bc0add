"""Approximate answers stay within their stated error of the exact ones."""

import math

from pyspark.sql import functions as F

from skyledger.plans import activity


def _rank_ok(values, v, q):
    s = sorted(values)
    n = len(s)
    exact = max(1, math.ceil(q * n))
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and any(abs(r - exact) <= tol for r in ranks)


def test_monthly_active_members_within_5_percent(spark, sf001):
    est = {(r["year"], r["month"]): r["active_members_estimate"] for r in activity.approx_monthly_active_members(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/flight_activity.parquet")
    exact = {
        (r["year"], r["month"]): r["n"]
        for r in raw.groupBy("year", "month")
        .agg(F.count_distinct(F.when(F.col("total_flights") > 0, F.col("loyalty_number"))).alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.05 * n


def test_salary_quantiles_rank_bounds(spark, sf001):
    hist = spark.read.parquet(f"{sf001}/loyalty_history.parquet").distinct()
    valid = hist.where("salary IS NOT NULL AND salary > 0")
    by_level = {}
    for r in valid.select("education", "salary").collect():
        by_level.setdefault(r["education"], []).append(r["salary"])
    for r in activity.approx_salary_quantiles(spark, sf001).collect():
        vals = by_level[r["education"]]
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, r[col], q)


def test_lifetime_flight_percentiles_rank_bounds(spark, sf001):
    summary = activity.build_customer_summary(spark, sf001).collect()
    groups = {}
    for r in summary:
        groups.setdefault(r["loyalty_card"], []).append(float(r["total_flights_lifetime"]))
    for r in activity.approx_lifetime_flight_percentiles(spark, sf001).collect():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(groups[r["loyalty_card"]], r[col], q)
