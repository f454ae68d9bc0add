"""Exact order statistics against a brute-force computation."""

import random
import statistics

import pytest

from pyspark.sql import functions as F

from skyledger.operators.stats import cumulative_counts, exact_median, lower_median


def _rows(seed, n, groups):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rng.choice(groups)
        # a hot value holding about a third of the rows, plus NULLs
        v = 42.0 if rng.random() < 0.33 else (None if rng.random() < 0.05 else float(rng.randint(-50, 5000)))
        rows.append((g, v))
    return rows


@pytest.mark.parametrize("max_values", [20000, 10])
def test_exact_median_matches_brute_force(spark, max_values):
    rows = _rows(1, 3000, ["a", "b", "c", None])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"], max_values=max_values).collect()}
    for g in ["a", "b", "c", None]:
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g] == statistics.median(vals)
    overall = exact_median(df, "v", max_values=max_values).first()["median"]
    assert overall == statistics.median([v for _, v in rows if v is not None])


@pytest.mark.parametrize("max_values", [20000, 10])
def test_lower_median_and_cumulative_counts(spark, max_values):
    rows = _rows(2, 2001, ["x", "y"])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in lower_median(df, "v", ["g"], max_values=max_values).collect()}
    for g in ["x", "y"]:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        need = (len(vals) + 1) // 2
        assert got[g] == vals[need - 1]
    cc = cumulative_counts(df, "v", ["g"]).collect()
    for r in cc:
        vals = [v for gg, v in rows if gg == r["g"] and v is not None]
        assert r["cum"] == sum(1 for v in vals if v <= r["v"])
        assert r["total"] == len(vals)


def test_single_and_empty_groups(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", None)], "g string, v double")
    for max_values in (20000, 1):
        got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"], max_values=max_values).collect()}
        assert got == {"a": 5.0}
    empty = spark.createDataFrame([], "v double")
    assert exact_median(empty, "v", max_values=0).first()["median"] is None


def test_select_ranks_narrows_to_exact_values(spark):
    import random

    rng = random.Random(7)
    # a hot value held by a third of the rows, many distinct others
    vals = [1000.0 if rng.random() < 0.33 else float(rng.randint(0, 10**6)) for _ in range(30000)]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
    from skyledger.operators.stats import median_value, select_ranks

    s = sorted(vals)
    ranks = [1, 2, 15000, 15001, 29999, 30000]
    got = select_ranks(df, "v", ranks, max_values=500)
    assert got == {r: s[r - 1] for r in ranks}
    assert median_value(df, "v") == statistics.median(vals)
    assert median_value(df.where("v IS NULL"), "v") is None
