"""Properties of the batch and its results."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from skyledger.plans import churn, reports


def test_scores_never_fall_as_flights_rise(spark, sf001):
    rows = churn.churn_frequency(spark, sf001).select("total_flights", "churn_risk_score").distinct().collect()
    best = {}
    for r in rows:
        best.setdefault(r["total_flights"], set()).add(r["churn_risk_score"])
    assert all(len(v) == 1 for v in best.values())
    ordered = [best[k].pop() for k in sorted(best)]
    assert ordered == sorted(ordered)


def test_category_counts_sum_to_rows(spark, sf001):
    total = churn.churn_frequency(spark, sf001).count()
    counts = reports.churn_category_counts(spark, sf001).agg(F.sum("customer_count")).first()[0]
    assert counts == total


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from skyledger.plans.activity import build_customer_summary

    before = sorted(build_customer_summary(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(build_customer_summary(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
