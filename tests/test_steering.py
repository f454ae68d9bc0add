"""Replay, scorecard, points, release, audit trail and forecast on small made-up rows."""

import datetime as dt
import os

import pytest

from skyledger.operators import forecast, points, release, replay, scorecard
from skyledger.plans import activity as activity_jobs
from skyledger.plans import steering
from skyledger.schemas import TABLES

LONG_AGO = dt.datetime(2010, 1, 1)


def flown(spark, rows):
    """Activity from (member, year, month, flights, points, redeemed, arrival); equal in all else."""
    full = [(n, y, m, f or 0, 0, f, 100 * (f or 0), float(p), r, 0, at) for n, y, m, f, p, r, at in rows]
    return spark.createDataFrame(full, TABLES["flight_activity"])


def profiles(spark, rows):
    """Profiles from (member, card, province, (joined), (left) or None)."""
    names = TABLES["loyalty_history"].fieldNames()
    full = []
    for n, card, province, joined, left in rows:
        known = {
            "loyalty_number": n, "loyalty_card": card, "province": province, "country": "Canada", "clv": 1.0,
            "enrollment_year": joined[0], "enrollment_month": joined[1],
            "cancellation_year": left and left[0], "cancellation_month": left and left[1],
        }
        full.append(tuple(known.get(c) for c in names))
    return spark.createDataFrame(full, TABLES["loyalty_history"])


def months(spark, first, last):
    days = [dt.date(y, m, 1) for y in range(first, last + 1) for m in range(1, 13)]
    return spark.createDataFrame([(d, d.year, (d.month + 2) // 3, d.month, d, d, d) for d in days], TABLES["calendar"])


def test_activity_after_a_cutoff_changes_no_member(spark):
    day = dt.date(2020, 4, 1)
    history = profiles(spark, [(1, "Vega", "ON", (2019, 1), None), (2, "Vega", "ON", (2019, 1), (2020, 3)), (3, None, "ON", (2019, 1), (2020, 4))])
    known = [
        (1, 2020, 3, 30, 90000, 0, dt.datetime(2020, 3, 31)),
        (2, 2020, 2, 5, 10, 0, LONG_AGO),  # left the month before
        (3, 2020, 1, 1, 10, 0, LONG_AGO),
    ]
    later = [
        (1, 2020, 4, 9, 10, 0, LONG_AGO),  # happened later
        (1, 2020, 1, -40, 10, 0, dt.datetime(2020, 4, 1)),  # arrived on the day
        (3, 2020, 2, 50, 99999, 0, dt.datetime(2020, 5, 1)),
        (4, 2020, 1, 5, 10, 0, LONG_AGO),  # has no profile
    ]
    scores = lambda rows: {r.loyalty_number: (r.churn_category, r.flew_later) for r in replay.scores_at(flown(spark, rows), history, [day], 2).collect()}
    assert {n: c for n, (c, _) in scores(known).items()} == {n: c for n, (c, _) in scores(known + later).items()}
    assert scores(known + later) == {1: ("LOW_RISK", True), 3: ("HIGH_RISK", False)}


def test_a_correction_takes_a_month_back(spark):
    """The only flights of a month are corrected to none between two dates."""
    history = profiles(spark, [(1, "Vega", "ON", (2019, 1), None)])
    rows = [(1, 2020, 1, 2, 500, 0, dt.datetime(2020, 2, 2)), (1, 2020, 1, -2, 0, 0, dt.datetime(2020, 3, 5))]
    days = [dt.date(2020, 2, 1), dt.date(2020, 3, 1), dt.date(2020, 4, 1)]
    got = {r.as_of: r.churn_category for r in replay.scores_at(flown(spark, rows), history, days).collect()}
    assert got == {days[1]: "MEDIUM_RISK", days[2]: "CRITICAL_RISK"}


def test_change_feed_leads_from_one_run_to_the_next(spark, sf0001, tmp_path):
    t = steering.Tables(spark, sf0001)
    previous, current = dt.date(2023, 3, 1), dt.date(2023, 9, 1)
    scored = replay.scores_at(t.flight_activity, t.loyalty_history, [previous, current]).collect()
    state = {day: {r.loyalty_number: r.churn_category for r in scored if r.as_of == day} for day in (previous, current)}
    for _ in range(2):  # a repeated run replaces its feed
        feed = steering.churn_change_feed(spark, sf0001, previous, current, str(tmp_path))
    assert feed.count() and os.listdir(tmp_path) == ["run_date=2023-09-01"]
    replayed = dict(state[previous])
    for r in feed.collect():
        assert replayed.pop(r.loyalty_number, None) == r.previous_category
        if r.change != "left":
            replayed[r.loyalty_number] = r.current_category
    assert replayed == state[current]


def test_scorecard_counts_members_between_joining_and_leaving(spark):
    history = profiles(
        spark,
        [(1, "Vega", "ON", (2015, 1), (2020, 2)), (1, "Vega", "ON", (2015, 1), (2020, 2)), (2, None, "ON", (2020, 2), None),
         (3, "Vega", "BC", (2016, 1), (2017, 1)), (4, "Lyra", "BC", (2021, 1), None)],
    )
    rows = [(1, 2020, 2, 3, 1, 0, LONG_AGO), (1, 2020, 3, 9, 1, 0, LONG_AGO), (2, 2020, 3, 0, 1, 0, LONG_AGO)]
    got = scorecard.retention_scorecard(flown(spark, rows), history, months(spark, 2020, 2020)).collect()
    card = {(r.year_month, r.level, r.loyalty_card, r.province): (r.total_customers, r.active_customers, r.retention_rate, r.total_flights) for r in got}
    assert card["2020-01", "all", None, None] == (1, 0, 0.0, 0)
    assert card["2020-02", "all", None, None] == (2, 1, 50.0, 3)
    assert card["2020-02", "card", None, None] == (1, 0, 0.0, 0)
    assert card["2020-12", "card_province", None, "ON"] == (1, 0, 0.0, 0)
    assert ("2020-03", "card", "Vega", None) not in card and not any(k[3] == "BC" for k in card)


def test_balances_are_carried_forward(spark):
    history = profiles(spark, [(1, "Vega", "ON", (2019, 1), None), (2, None, "ON", (2019, 1), None)])
    rows = [
        (1, 2020, 1, 1, 100, 30, dt.datetime(2020, 2, 3)),
        (1, 2020, 1, 1, 100, 30, dt.datetime(2020, 2, 3)),  # delivered twice
        (1, 2020, 1, 2, 50, 0, dt.datetime(2020, 4, 3)),  # late
        (2, 2020, 3, 1, 7, 0, dt.datetime(2020, 4, 9)),
        (9, 2019, 1, 1, 7, 0, dt.datetime(2019, 4, 9)),  # has no profile
    ]
    got = {(r.loyalty_card, r.period): tuple(r)[2:] for r in points.points_liability_rollforward(flown(spark, rows), history).collect()}
    assert got == {
        ("Vega", "2020-02"): (0, 100, 30, 0, 70), ("Vega", "2020-03"): (70, 0, 0, 0, 70), ("Vega", "2020-04"): (70, 0, 0, 50, 120),
        (None, "2020-02"): (0, 0, 0, 0, 0), (None, "2020-03"): (0, 0, 0, 0, 0), (None, "2020-04"): (0, 7, 0, 0, 7),
    }


def test_last_balance_is_the_liability(spark, sf0001):
    last = {}
    for r in sorted(steering.points_liability_rollforward(spark, sf0001).collect(), key=lambda r: r.period):
        assert r.opening_points == pytest.approx(last.get(r.loyalty_card, 0))
        last[r.loyalty_card] = r.closing_points
    assert last == pytest.approx({r.loyalty_card: r.outstanding_points for r in activity_jobs.points_liability_by_tier(spark, sf0001).collect()})


def test_no_published_group_is_small(spark, sf001):
    joined = steering._member_months(spark, sf001)
    for k in (3, 25, 10**6):
        rows = release.privacy_safe_release(joined, k).collect()
        assert all(r.members >= k for r in rows) and bool(rows) == (k < 10**6)
    assert sum(r.members for r in release.privacy_safe_release(joined, 1).collect()) == joined.select("loyalty_number").distinct().count()


def test_audit_trail_has_no_gaps(spark, sf0001, odd_dir):
    for tables in (sf0001, odd_dir):
        steps = sorted(steering.transformation_audit_trail(spark, tables).collect())
        assert [s.step_number for s in steps] == [1, 2, 3, 4, 5]
        assert all((a.rows_out, a.flights_out) == (b.rows_in, b.flights_in) for a, b in zip(steps, steps[1:]))
        assert all(steps[k].flights_in == steps[k].flights_out for k in (2, 4))


def test_audit_trail_of_nothing(spark):
    from skyledger.operators.audits import transformation_audit_trail

    steps = transformation_audit_trail(flown(spark, []), profiles(spark, [])).collect()
    assert [tuple(s)[2:] for s in steps] == [(0, 0, 0, 0)] * 5


def test_forecast_of_months_held_back(spark, sf001):
    """Forecasts from the ends of several years against the twelve months that followed."""
    joined = steering._member_months(spark, sf001).select("loyalty_card", "year", "month", "total_flights").cache()
    came = {}
    for r in joined.groupBy("loyalty_card", "year", "month").sum("total_flights").collect():
        came[r.loyalty_card, f"{r.year}-{r.month:02d}"] = r[3]
    errors, inside = [], []
    for year in (2022, 2023):
        rows = forecast.flight_demand_forecast(joined.where(f"year <= {year}").where("loyalty_card IS NOT NULL")).collect()
        assert len(rows) == 36 and {r.year_month[:4] for r in rows} == {str(year + 1)}
        for r in rows:
            actual = came[r.loyalty_card, r.year_month]
            errors.append(abs(r.expected_flights - actual) / actual)
            inside.append(r.low_flights <= actual <= r.high_flights)
    joined.unpersist()
    print("median error", sorted(errors)[len(errors) // 2], "range holds", sum(inside) / len(inside))
    assert sorted(errors)[len(errors) // 2] < 0.25
    assert sum(inside) / len(inside) > 0.6


def test_forecast_of_short_history(spark):
    rows = [("Vega", 2020, m, 10 * m) for m in range(1, 13)]
    joined = spark.createDataFrame(rows, "loyalty_card string, year int, month int, total_flights long")
    got = sorted(forecast.flight_demand_forecast(joined, 3).collect(), key=lambda r: r.months_ahead)
    assert [(r.year_month, r.expected_flights, r.low_flights) for r in got] == [("2021-01", 10, None), ("2021-02", 20, None), ("2021-03", 30, None)]
    assert forecast.flight_demand_forecast(joined.where("month > 12")).collect() == []
