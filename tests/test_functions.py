"""Ladders, rounding and keys on, just under and just over every bound."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.config import HALF_EVEN, HALF_UP, RfmChurnModel
from skyledger.functions import at_least, at_most, round_mode, safe_ratio, year_month_key
from skyledger.operators import churn, reports
from skyledger.operators.retention import monthly_retention
from skyledger.config import RetentionAssumptions

FLIGHTS = [1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 14, 15, 19, 20, 29, 30, None]


def _summary(spark, rows):
    return spark.createDataFrame(
        rows,
        "loyalty_number bigint, loyalty_card string, education string, gender string, total_flights_lifetime bigint, "
        "total_distance_km double, total_points_earned double, total_points_used double, avg_salary double, "
        "total_activity_periods bigint",
    )


def test_frequency_ladders(spark):
    rows = [(i + 1, "Vega", "College", "Male", f, 100.0, 800.0, 0.0, None, 1) for i, f in enumerate(FLIGHTS)]
    out = {r["customer_id"]: r for r in churn.churn_frequency(_summary(spark, rows)).collect()}
    expected_score = {1: 30.0, 4: 30.0, 5: 50.0, 9: 50.0, 10: 70.0, 19: 70.0, 20: 90.0, 30: 90.0}
    expected_months = {1: 1, 2: 1, 3: 3, 5: 3, 6: 6, 11: 6, 12: 12, 30: 12}
    for i, f in enumerate(FLIGHTS):
        if f is None:
            assert i + 1 not in out
            continue
        r = out[i + 1]
        if f in expected_score:
            assert r["churn_risk_score"] == expected_score[f]
        if f in expected_months:
            assert r["months_active"] == expected_months[f]
        cat = "LOW_RISK" if f >= 20 else "MEDIUM_RISK" if f >= 10 else "HIGH_RISK"
        assert r["churn_category"] == cat
        assert r["last_flight_date"] == dt.date(2024, 12, 1)


def test_active_filter_drops_null_zero_negative(spark):
    rows = [
        (None, "Vega", "College", "Male", 5, 1.0, 1.0, 0.0, None, 1),
        (2, "Vega", "College", "Male", None, 1.0, 1.0, 0.0, None, 1),
        (3, "Vega", "College", "Male", 0, 1.0, 1.0, 0.0, None, 1),
        (4, "Vega", "College", "Male", -1, 1.0, 1.0, 0.0, None, 1),
        (5, "Vega", "College", "Male", 1, float("nan"), None, 0.0, None, 1),
    ]
    from skyledger.functions.numeric import nan_to_null

    df = _summary(spark, rows).withColumn("total_distance_km", nan_to_null(F.col("total_distance_km")))
    out = churn.churn_frequency(df).collect()
    assert [r["customer_id"] for r in out] == [5]
    assert out[0]["total_distance"] is None and out[0]["avg_points_per_flight"] is None


def test_recency_ladder(spark):
    days = [-1, 30, 31, 90, 91, 180, 181, 365, 366, None]
    model = RfmChurnModel()
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(at_most(F.col("d"), model.recency_steps, model.recency_default)).collect()]
    assert got == [100, 100, 75, 75, 50, 50, 25, 25, 0, 0]


def test_monetary_ladder_on_rounded_ratio(spark):
    model = RfmChurnModel()
    values = [99.99, 99.996, 250.0, 500.0, 1000.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rounded = round_mode(F.col("v"), 2, HALF_UP)
    got = [r[0] for r in df.select(at_least(rounded, model.monetary_steps, model.monetary_default)).collect()]
    assert got == [0, 25, 50, 75, 100, 0]


@pytest.mark.parametrize("num,den,up,even", [(1.0, 8, 0.13, 0.12), (201.0, 200, 1.01, 1.0)])
def test_rounding_modes(spark, num, den, up, even):
    df = spark.createDataFrame([(num, den)], "n double, d bigint")
    ratio = safe_ratio(F.col("n"), F.col("d"))
    r = df.select(round_mode(ratio, 2, HALF_UP).alias("u"), round_mode(ratio, 2, HALF_EVEN).alias("e")).first()
    assert (r["u"], r["e"]) == (up, even)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_year_month_key(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(2017, 3), (2017, 10)], "y int, m int")
        assert [r[0] for r in df.select(year_month_key("y", "m")).collect()] == ["2017-03", "2017-10"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_retention_rounding_modes(spark):
    trends = spark.createDataFrame(
        [(2018, 1, 10, 1.0, 30, 1.0, 1.0, 1.0), (2018, 2, 10, 1.0, 0, 1.0, 1.0, 1.0), (2018, 3, 10, 1.0, None, 1.0, 1.0, 1.0)],
        "year int, month int, monthly_total_flights bigint, monthly_avg_flights_per_customer double, "
        "unique_customers bigint, monthly_total_distance double, monthly_points_earned double, monthly_points_redeemed double",
    )
    up = monthly_retention(trends, RetentionAssumptions(rounding=HALF_UP)).collect()
    even = monthly_retention(trends, RetentionAssumptions(rounding=HALF_EVEN)).collect()
    assert len(up) == 1 and len(even) == 1
    assert up[0]["new_customers"] == 5 and even[0]["new_customers"] == 4
    assert up[0]["year_month"] == "2018-01"
    assert up[0]["retention_rate"] + up[0]["churn_rate"] == pytest.approx(100.0)


def test_ties_go_to_lowest_key(spark):
    churn_rows = spark.createDataFrame(
        [(i, 7, 50.0, "HIGH_RISK", "x") for i in (5, 3, 9, 1)],
        "customer_id bigint, total_flights int, churn_risk_score double, churn_category string, retention_recommendation string",
    )
    top = reports.top_high_risk_customers(churn_rows, 2).collect()
    assert [r["customer_id"] for r in top] == [1, 3]
    retention = spark.createDataFrame([("2018-02", 92.0), ("2018-01", 92.0)], "year_month string, retention_rate double")
    bw = {r["type"]: r["year_month"] for r in reports.best_worst_month(retention).collect()}
    assert bw == {"Best Month": "2018-01", "Worst Month": "2018-01"}


def test_segments_null_card_and_ids(spark):
    from skyledger.operators.segments import loyalty_segments, loyalty_segments_prerounded

    rows = [
        (1, "Vega", "College", "Male", 10, 100.0, 1000.0, 0.0, None, 1),
        (None, "Vega", "College", "Male", 20, 300.0, 3000.0, 0.0, None, 1),
        (3, "Vega", "College", "Male", 0, 200.0, 0.0, 0.0, None, 1),
        (4, None, "College", "Male", 5, 1.0, 1.0, 0.0, None, 1),
    ]
    for fn in (loyalty_segments, loyalty_segments_prerounded):
        out = fn(_summary(spark, rows)).collect()
        assert len(out) == 1
        r = out[0]
        assert r["loyalty_card"] == "Vega" and r["customer_count"] == 2
        assert r["avg_flights_per_customer"] == 10.0
        assert r["total_revenue_estimate"] == 60.0


def test_rounded_mean_is_exact(spark):
    from fractions import Fraction

    from skyledger.functions.numeric import mean_parts, rounded_mean

    # a mean just under a half (117.04995) rounds down, 0.05 exactly rounds up,
    # negatives round away from zero, no values give NULL
    groups = {"a": [117.05] * 9999 + [116.55], "b": [0, 0.1], "c": [-0.05, -0.05, -0.2, -0.1], "d": []}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {
        r["g"]: r["m"]
        for r in df.groupBy("g").agg(*mean_parts(F.col("v"), 2, "v")).select("g", rounded_mean("v", 2, 1).alias("m")).collect()
    }
    exact = (Fraction(11705, 100) * 9999 + Fraction(11655, 100)) / 10000
    assert exact == Fraction(11704995, 100000) and got["a"] == 117.0
    assert got["b"] == 0.1 and got["c"] == -0.1 and got["d"] is None


def test_run_concurrently_waits_for_all_then_raises():
    import time

    from skyledger.session import run_concurrently

    done = []

    def slow():
        time.sleep(0.2)
        done.append("slow")
        return 1

    def failing():
        raise ValueError("bad output")

    assert run_concurrently({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}
    with pytest.raises(ValueError):
        run_concurrently({"slow": slow, "failing": failing})
    assert done == ["slow"]
