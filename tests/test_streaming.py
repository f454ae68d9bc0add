"""Streaming jobs on small made-up deliveries: restarts, re-deliveries and
late rows give the same final result as a batch over all rows."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.sources import sinks
from skyledger.streaming import (
    read_latest_snapshot,
    read_target,
    run_incremental_upsert,
    run_stream_dedup,
    run_stream_monthly_totals,
)
from skyledger.streaming import jobs
from skyledger.streaming.jobs import ACTIVITY_COLUMNS


def T(day, hour=0):
    return dt.datetime(2019, 1, 1) + dt.timedelta(days=day, hours=hour)


# made-up activity rows: repeats, a correction, a late row, NULL member and NULL fields
ROWS_1 = [
    (1, 2019, 1, 2, 0, 2, 100, 10.0, 0, 0, T(31)),
    (1, 2019, 1, 2, 0, 2, 100, 10.0, 0, 0, T(31)),
    (2, 2019, 1, 0, 0, 0, 0, None, 0, 0, T(31, 1)),
    (None, 2019, 1, 1, 0, 1, 50, 5.0, 0, 0, T(31, 2)),
    (3, 2019, 2, 1, 1, None, 70, None, 0, 0, T(60)),
]
ROWS_2 = [
    (1, 2019, 1, 3, 0, 3, 150, 15.0, 0, 0, T(45)),  # correction, later loaded_at
    (1, 2019, 1, 2, 0, 2, 100, 10.0, 0, 0, T(31)),  # re-delivery
    (4, 2019, 1, 1, 0, 1, 10, 1.0, 0, 0, T(400)),  # very late row for January
    (3, 2019, 2, 1, 1, 5, 70, None, 0, 0, T(60)),  # same loaded_at, more flights wins
    (3, 2019, 2, 1, 1, 4, 90, None, 0, 0, T(60)),
]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, schemas.FLIGHT_ACTIVITY).coalesce(1).write.mode("append").parquet(landing)


def _all(spark):
    return spark.createDataFrame(ROWS_1 + ROWS_2, schemas.FLIGHT_ACTIVITY)


def test_dedup_restart_and_redelivery(spark, tmp_path):
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, ROWS_1, landing)
    run_stream_dedup(spark, landing, sink, ck)
    _land(spark, ROWS_2, landing)
    run_stream_dedup(spark, landing, sink, ck)
    run_stream_dedup(spark, landing, sink, ck)  # nothing new: emits nothing
    got = sorted(map(tuple, spark.read.parquet(sink).select(*ACTIVITY_COLUMNS).collect()), key=str)
    expected = sorted(map(tuple, _all(spark).distinct().collect()), key=str)
    assert got == expected


def test_monthly_totals_late_rows_and_restart(spark, tmp_path):
    landing, snaps, ck = str(tmp_path / "in"), str(tmp_path / "snap"), str(tmp_path / "ck")
    _land(spark, ROWS_1, landing)
    run_stream_monthly_totals(spark, landing, snaps, ck)
    _land(spark, ROWS_2, landing)
    run_stream_monthly_totals(spark, landing, snaps, ck)
    got = {(r["year"], r["month"]): tuple(r)[2:] for r in read_latest_snapshot(spark, snaps).collect()}
    distinct = _all(spark).distinct()
    expected = {
        (r["year"], r["month"]): (r["a"], r["m"], r["f"], r["d"])
        for r in distinct.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("a"),
            F.count_distinct("loyalty_number").alias("m"),
            F.sum(F.coalesce("total_flights", F.lit(0))).alias("f"),
            F.sum("distance").alias("d"),
        )
        .collect()
    }
    assert got == expected
    assert got[(2019, 1)][1] == 3  # members 1, 2 and the late 4


def test_incremental_upsert_latest_wins(spark, tmp_path):
    args = [str(tmp_path / p) for p in ("in", "target", "quarantine", "ck")]
    _land(spark, ROWS_1, args[0])
    run_incremental_upsert(spark, *args)
    _land(spark, ROWS_2, args[0])
    run_incremental_upsert(spark, *args)
    target = {(r["loyalty_number"], r["year"], r["month"]): r for r in read_target(spark, args[1]).collect()}
    assert set(target) == {(1, 2019, 1), (2, 2019, 1), (3, 2019, 2), (4, 2019, 1)}
    assert target[(1, 2019, 1)]["total_flights"] == 3
    assert target[(3, 2019, 2)]["total_flights"] == 5
    assert spark.read.parquet(args[2]).count() == 1


@pytest.mark.parametrize("where", ["staging", "target"])
def test_upsert_stopped_inside_a_batch(spark, tmp_path, monkeypatch, where):
    """A run that fails before or after months of the target are lost gives the same table when repeated."""
    args = [str(tmp_path / p) for p in ("in", "target", "quarantine", "ck")]
    _land(spark, ROWS_1, args[0])
    run_incremental_upsert(spark, *args)
    _land(spark, ROWS_2, args[0])

    def stop(*_):
        if where == "target":  # as if the writer had removed a month and not yet put the new one there
            shutil.rmtree(tmp_path / "target" / "year=2019" / "month=1")
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(*((jobs, "latest_versions") if where == "staging" else (sinks, "remove_own")), stop)
        with pytest.raises(Exception, match="stopped for the test"):
            run_incremental_upsert(spark, *args)
    run_incremental_upsert(spark, *args)
    best = jobs.latest_versions(_all(spark).where("loyalty_number IS NOT NULL"))
    assert sorted(map(tuple, read_target(spark, args[1]).collect())) == sorted(map(tuple, best.collect()))


def test_upsert_rewrites_only_touched_months(spark, tmp_path):
    args = [str(tmp_path / p) for p in ("in", "target", "quarantine", "ck")]
    _land(spark, ROWS_1, args[0])
    run_incremental_upsert(spark, *args)
    files = lambda month: sorted(p.name for p in (tmp_path / "target" / "year=2019" / f"month={month}").glob("*.parquet"))
    january, february = files(1), files(2)
    _land(spark, [ROWS_2[0]], args[0])
    run_incremental_upsert(spark, *args)
    assert files(2) == february and files(1) != january and len(files(1)) == 1
