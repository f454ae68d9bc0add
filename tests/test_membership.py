"""Survival, campaign impact, owed points, segments, purge and refreshed summaries on small made-up rows."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from skyledger.operators import behaviour, membership, points
from skyledger.plans import activity as activity_jobs
from skyledger.plans import membership as jobs
from skyledger.schemas import TABLES
from skyledger.sources import summary_store
from skyledger.sources.summary_store import SummaryStore
from skyledger.sources.tables import Tables

ARRIVED = dt.datetime(2020, 1, 1)


def table(spark, name, rows):
    """Rows given as dictionaries; what they leave out is 0 for numbers of activity, else NULL."""
    default = {c: 0 for c in TABLES[name].fieldNames()} if name == "flight_activity" else {}
    default |= {"points_accumulated": None, "loaded_at": ARRIVED} if name == "flight_activity" else {}
    return spark.createDataFrame([tuple((default | r).get(c) for c in TABLES[name].fieldNames()) for r in rows], TABLES[name])


def member(number, card, joined, left=(None, None), kind="Standard"):
    return {
        "loyalty_number": number, "loyalty_card": card, "enrollment_type": kind, "enrollment_year": joined[0],
        "enrollment_month": joined[1], "cancellation_year": left[0], "cancellation_month": left[1],
    }


def flown(number, year, month, flights=1, **more):
    return {"loyalty_number": number, "year": year, "month": month, "total_flights": flights} | more


def calendar(spark, year):
    days = [dt.date(year, m, 1) for m in range(1, 13)]
    return spark.createDataFrame([(d, d.year, (d.month + 2) // 3, d.month, d, d, d) for d in days], TABLES["calendar"])


def test_survival_counts_only_observed_months(spark):
    people = [
        member(1, "Vega", (2020, 1), (2020, 2)), member(1, "Vega", (2020, 1), (2020, 2)),  # listed twice
        member(2, "Vega", (2020, 11)),  # seen for two months only
        member(3, "Vega", (2020, 1), (2021, 5)),  # leaves later than anybody has seen
        member(4, "Vega", (2018, 1), (2019, 12)),  # left before
        member(5, None, (2019, 12), (2020, 1)), member(6, None, (2020, 3), (2020, None)),
    ]
    got = {(r.loyalty_card, r.tenure_month): (r.at_risk, r.cancelled, r.survival_rate) for r in
           membership.membership_survival(table(spark, "loyalty_history", people), calendar(spark, 2020)).collect()}
    assert got["Vega", 0] == (3, 0, 100.0)
    assert got["Vega", 1] == (3, 1, pytest.approx(200 / 3))
    assert got["Vega", 2] == (1, 0, pytest.approx(200 / 3)) and ("Vega", 11) in got and ("Vega", 12) not in got
    assert got[None, 0] == (1, 0, 100.0) and got[None, 1] == (2, 1, 50.0)
    assert len(got) == 12 + 10


def test_survival_never_rises(spark, sf001):
    last = {}
    for r in sorted(jobs.membership_survival(spark, sf001).collect(), key=lambda r: r.tenure_month):
        assert r.survival_rate <= last.get(r.loyalty_card, 100.0)
        last[r.loyalty_card] = r.survival_rate


def test_promotion_members_meet_their_like(spark):
    people = [
        member(1, None, (2020, 1), kind="Promotion"), member(2, None, (2020, 1), (2020, 12)), member(3, None, (2020, 1), (2021, 1)),
        member(4, "Vega", (2020, 1), kind="Promotion"),  # nobody like this member
        member(5, "Vega", (2020, 2), kind="Promotion"),  # the first year ends after the calendar
        member(6, "Lyra", (2020, 1)),
    ]
    rows = [flown(1, 2020, 1, 4), flown(1, 2021, 1, 50), flown(2, 2020, 12, 3), flown(2, 2020, 12, 3)]
    got = membership.promotion_campaign_impact(table(spark, "flight_activity", rows), table(spark, "loyalty_history", people), calendar(spark, 2020))
    assert {tuple(r) for r in got.collect()} == {(None, 1, 1, 4.0, 1.5, 100.0, 50.0), ("Vega", 1, 0, None, None, None, None)}


def test_missing_points_are_worth_what_the_card_earns(spark):
    people = [member(1, "Vega", (2019, 1)), member(2, "Vega", (2019, 1)), member(3, None, (2019, 1)), member(3, None, (2019, 1))]
    rows = [
        flown(1, 2020, 1, distance=100), flown(1, 2020, 1, distance=100), flown(1, 2020, 2, distance=50, points_accumulated=math.nan),
        flown(1, 2020, 3, distance=100, points_accumulated=300.0), flown(2, 2020, 1, distance=100, points_accumulated=0.0),
        flown(2, 2020, 2, distance=0), flown(3, 2020, 1, distance=7), flown(9, 2020, 1, distance=7), flown(None, 2020, 1, distance=7),
    ]
    got = points.missing_points_credit(table(spark, "flight_activity", rows), table(spark, "loyalty_history", people))
    assert {tuple(r) for r in got.collect()} == {(1, "Vega", 2, 150, 225.0), (3, None, 1, 7, None)}


def nearest_share(spark, rows):
    """Share of flyers whose own segment's mean is the nearest, on the scaled measures."""
    scaled = behaviour.scaled(rows.where("segment > 0")).collect()
    groups = {}
    for r in scaled:
        groups.setdefault(r.segment, []).append(r.place)
    means = {s: [sum(x) / len(x) for x in zip(*places)] for s, places in groups.items()}
    distance = lambda r, s: math.dist(r.place, means[s])
    return sum(distance(r, r.segment) <= min(distance(r, s) for s in means) for r in scaled) / len(scaled), sorted(groups)


@pytest.mark.parametrize("k", [1, 4, 7])
def test_flyers_are_in_the_nearest_segment(spark, sf001, k):
    rows = jobs.behavioural_segments(spark, sf001, k).cache()
    share, used = nearest_share(spark, rows)
    assert share >= 0.99 and used == list(range(1, k + 1))
    means = [r.m for r in rows.where("segment > 0").groupBy("segment").agg(F.avg("flights_per_month").alias("m")).orderBy("segment").collect()]
    assert means == sorted(means, reverse=True)
    again = behaviour.behavioural_segments(activity_jobs.join_customer_activity(spark, sf001).repartition(13), k)
    assert rows.exceptAll(again).count() == 0
    rows.unpersist()


def test_segments_of_few_members(spark):
    joined = lambda rows: spark.createDataFrame(rows, "loyalty_number long, total_flights long, distance long, flights_with_companions long, points_redeemed long")
    same = [(n, 2, 500, 0, 0) for n in range(5)]
    got = {r.loyalty_number: r.segment for r in behaviour.behavioural_segments(joined([*same, (7, 9, 500, 1, 0), (8, 0, 10, 0, 5), (9, -1, 0, 0, 0)])).collect()}
    assert got == {7: 1, **{n: 2 for n in range(5)}, 8: 0, 9: 0}
    assert [tuple(r) for r in behaviour.behavioural_segments(joined([(8, 0, 10, 0, 5)])).collect()] == [(8, 0.0, None, None, 5.0, 0)]
    assert behaviour.behavioural_segments(joined([])).collect() == []


@pytest.mark.parametrize("scale", ["sf0001", "odd_dir"])
def test_purge_removes_departed_members_only(spark, scale, request, tmp_path):
    tables_dir, out = request.getfixturevalue(scale), str(tmp_path / "purged")
    counts = {r.table_name: r for r in jobs.purge_departed_members(spark, tables_dir, dt.date(2024, 6, 1), 12, out).collect()}
    gone = Tables(spark, tables_dir).loyalty_history.where("cancellation_year * 12 + cancellation_month < 2023 * 12 + 6").select("loyalty_number")
    assert counts.keys() == set(jobs.PURGED_TABLES) and gone.count()
    for name, r in counts.items():
        given, kept = spark.read.parquet(f"{tables_dir}/{name}.parquet"), spark.read.parquet(f"{out}/{name}.parquet")
        assert kept.schema == given.schema and kept.count() == r.rows_after == r.rows_before - r.rows_removed
        removed = given.exceptAll(kept)
        assert removed.count() == r.rows_removed and removed.join(gone, "loyalty_number", "left_anti").count() == 0
        assert kept.join(gone, "loyalty_number", "left_semi").count() == 0
        assert removed.select("loyalty_number").distinct().count() == r.members_removed
    with pytest.raises(Exception, match="(?i)already exists"):  # nothing is ever replaced
        jobs.purge_departed_members(spark, tables_dir, out_dir=out)


EXTRACTS = {
    "customer_summary": activity_jobs.build_customer_summary,
    "monthly_trends": activity_jobs.build_monthly_trends,
    "loyalty_card_performance": activity_jobs.build_card_performance,
}


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def rebuilt(spark, activity, history, calendar_rows, folder):
    """The extracts as a full rebuild from the given rows gives them."""
    for name, df in {"flight_activity": activity, "loyalty_history": history, "calendar": calendar_rows}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return {name: job(spark, str(folder)) for name, job in EXTRACTS.items()}


@pytest.mark.parametrize("scale", ["sf0001", "odd_dir"])
def test_refreshed_extracts_equal_rebuilt_ones(spark, scale, request, tmp_path):
    t = Tables(spark, request.getfixturevalue(scale))
    days = [dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 1), dt.datetime(2022, 5, 1)]
    # a third of the profiles arrive after the first run, and a few are taken back
    early = t.loyalty_history.where("loyalty_number % 3 > 0")
    late = t.loyalty_history.where("loyalty_number % 7 > 0")
    stepwise, at_once = SummaryStore(spark, f"{tmp_path}/steps"), SummaryStore(spark, f"{tmp_path}/once")
    stepwise.refresh(t.flight_activity, early, days[0], days[1])
    changes = stepwise.refresh(t.flight_activity, late, days[1], days[2])
    at_once.refresh(t.flight_activity, late, days[0], days[2])
    known = t.flight_activity.where(F.col("loaded_at") < summary_store._time(days[2]))
    for name, expected in rebuilt(spark, known, late, t.calendar, tmp_path / "tables").items():
        assert stepwise.read(name).dtypes == expected.dtypes
        assert rounded(stepwise.read(name)) == rounded(expected) == rounded(at_once.read(name))
    runs = stepwise.runs()
    assert rounded(stepwise.refresh(t.flight_activity, late, days[1], days[2])) == rounded(changes) and stepwise.runs() == runs
    with pytest.raises(ValueError, match="already"):
        stepwise.refresh(t.flight_activity, late, days[0], dt.datetime(2021, 2, 1))


def test_a_stopped_refresh_can_be_repeated(spark, sf0001, tmp_path, monkeypatch):
    t = Tables(spark, sf0001)
    days = [dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 1), dt.datetime(2021, 4, 1)]
    store, whole = SummaryStore(spark, f"{tmp_path}/a"), SummaryStore(spark, f"{tmp_path}/b")
    store.refresh(t.flight_activity, t.loyalty_history, days[0], days[1])
    before = rounded(store.read("monthly_trends"))
    with monkeypatch.context() as m:
        m.setattr(SummaryStore, "_monthly_trends", lambda *_: 1 / 0)  # stops after most is written
        with pytest.raises(ZeroDivisionError):
            store.refresh(t.flight_activity, t.loyalty_history, days[1], days[2])
    assert rounded(store.read("monthly_trends")) == before
    store.refresh(t.flight_activity, t.loyalty_history, days[1], days[2])
    whole.refresh(t.flight_activity, t.loyalty_history, days[0], days[2])
    for name in EXTRACTS:
        assert rounded(store.read(name)) == rounded(whole.read(name))
    assert os.listdir(f"{tmp_path}/a/runs")
