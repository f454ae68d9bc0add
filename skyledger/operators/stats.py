"""Exact order statistics without funnelling a group into one task.

When a table has at most ``max_values`` distinct (group, value) pairs, those
pairs are all that reaches the driver and the answer is read off them in one
job. Otherwise, per group: values are first reduced to (value, count) pairs by a two-phase
aggregate, so a value held by a third of all rows is one row. The pairs are
cut into value buckets at approximate quantiles; cumulative counts are a
window inside each bucket plus an offset from the bucket totals. No window
ever spans a whole group, and the driver only sees the bucket cut points.

Whole table: :func:`select_ranks` brackets the wanted ranks with approximate
quantiles and narrows the bracket until it holds at most ``max_values``
distinct values; only those (value, count) pairs reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 64


def _cut_points(counts: DataFrame, value: str, buckets: int) -> list:
    probs = [i / buckets for i in range(1, buckets)]
    row = counts.agg(F.percentile_approx(value, probs, 10000).alias("cuts")).first()
    cuts = row["cuts"] if row is not None and row["cuts"] is not None else []
    return sorted(set(cuts))


def cumulative_counts(
    df: DataFrame, value: str, groups: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Distinct (groups..., value) with ``n`` rows, ``cum`` = rows with a value
    <= this one in the group, and ``total`` = rows in the group.

    NULL values are ignored.
    """
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    cuts = _cut_points(counts, value, buckets)
    # bucket = number of cut points below the value (a sum of comparisons)
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + (F.col(value) > F.lit(c)).cast("int")
    keyed = counts.withColumn("_bucket", bucket)
    totals = keyed.groupBy(*groups, "_bucket").agg(F.sum("n").alias("_bn"))
    # bucket totals: at most (groups x buckets) rows
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_offset"),
        F.sum("_bn").over(Window.partitionBy(*groups)).alias("total"),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    # NULL is a group of its own: group keys are matched null-safely
    cond = F.col("_bucket") == F.col("_o_bucket")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = keyed.join(offsets, on=cond, how="inner")
    return joined.select(
        *groups,
        value,
        "n",
        (F.col("_offset") + F.sum("n").over(within)).alias("cum"),
        "total",
    )


def _value_at_rank(rank: Column, value: str) -> Column:
    """Aggregate: the value whose cumulative range holds ``rank``."""
    hit = ((F.col("cum") - F.col("n")) < rank) & (rank <= F.col("cum"))
    return F.max(F.when(hit, F.col(value)))


def _few_group_pairs(df: DataFrame, value: str, groups: list[str], max_values: int):
    """Sorted (groups..., value, count) pairs if there are at most
    ``max_values`` of them (at most max_values + 1 rows reach the driver)."""
    pairs = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .limit(max_values + 1)
        .collect()
    )
    if len(pairs) > max_values:
        return None
    by_group: dict = {}
    for row in pairs:
        by_group.setdefault(tuple(row[g] for g in groups), []).append((row[value], row["_n"]))
    return {k: sorted(v) for k, v in by_group.items()}


def _group_frame(df: DataFrame, groups: list[str], rows: list) -> DataFrame:
    """One row per group, built from at most max_values groups' results."""
    fields = [df.schema[g] for g in groups]
    schema = T.StructType([*fields, T.StructField("median", T.DoubleType())])
    if not groups and not rows:
        rows = [(None,)]  # a global aggregate over no values is one NULL row
    return df.sparkSession.createDataFrame(rows, schema)


def exact_median(df: DataFrame, value: str, groups: Sequence[str] = (), max_values: int = 20000) -> DataFrame:
    """Exact median per group (mean of the two middle values for even n)."""
    groups = list(groups)
    few = _few_group_pairs(df, value, groups, max_values)
    if few is not None:
        rows = []
        for key, pairs in few.items():
            n = sum(c for _, c in pairs)
            lo, hi = (n + 1) // 2, n // 2 + 1
            picked = _pick(pairs, [lo, hi], 0)
            rows.append((*key, (float(picked[lo]) + float(picked[hi])) / 2.0))
        return _group_frame(df, groups, rows)
    cc = cumulative_counts(df, value, groups)
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1
    return cc.groupBy(*groups).agg(
        ((_value_at_rank(lo, value) + _value_at_rank(hi, value)) / F.lit(2.0)).alias("median")
    )


def lower_median(df: DataFrame, value: str, groups: Sequence[str] = (), max_values: int = 20000) -> DataFrame:
    """Smallest value v such that at least half of the group is <= v."""
    groups = list(groups)
    few = _few_group_pairs(df, value, groups, max_values)
    if few is not None:
        rows = []
        for key, pairs in few.items():
            n = sum(c for _, c in pairs)
            rows.append((*key, float(_pick(pairs, [(n + 1) // 2], 0)[(n + 1) // 2])))
        return _group_frame(df, groups, rows)
    cc = cumulative_counts(df, value, groups)
    return cc.groupBy(*groups).agg(
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col(value))).alias("median")
    )


def select_ranks(df: DataFrame, value: str, ranks: Sequence[int], max_values: int = 20000, accuracy: int = 10000) -> dict:
    """Exact values at 1-based ``ranks`` of the non-NULL ``value`` column.

    Adjacent ranks are selected together, others one by one. Each round is
    one aggregate: while the bracket holds too many distinct values it is
    narrowed with approximate quantiles whose rank error (at most
    n / accuracy) is covered by a margin, so the wanted ranks never leave it;
    the rows below the bracket are counted. The bracket shrinks by a factor
    of about accuracy / 4 per round, so a handful of rounds suffices.
    """
    base = F.col(value)
    rows = df.where(base.isNotNull()).select(base.alias("v"))
    out: dict = {}
    clusters: list[list[int]] = []
    for r in sorted(set(int(r) for r in ranks)):
        if clusters and r - clusters[-1][-1] <= 1:
            clusters[-1].append(r)
        else:
            clusters.append([r])
    for cluster in clusters:
        out.update(_select_cluster(rows, cluster, max_values, accuracy))
    return out


def _value_counts_if_few(sub: DataFrame, max_values: int):
    """The sorted (value, count) pairs of ``sub`` if there are at most
    ``max_values`` of them, else None; never more than max_values + 1 rows
    reach the driver."""
    pairs = sub.groupBy("v").agg(F.count(F.lit(1)).alias("c")).limit(max_values + 1).collect()
    if len(pairs) > max_values:
        return None
    return sorted((row["v"], row["c"]) for row in pairs)


def _pick(pairs, wanted: list[int], below: int) -> dict:
    out, seen, i = {}, 0, 0
    for v, c in pairs:
        seen += c
        while i < len(wanted) and wanted[i] <= seen:
            out[wanted[i] + below] = v
            i += 1
    return out


def _select_cluster(rows: DataFrame, ranks: list[int], max_values: int, accuracy: int) -> dict:
    sub, below = rows, 0
    for _ in range(16):
        pairs = _value_counts_if_few(sub, max_values)
        if pairs is not None:
            return _pick(pairs, [r - below for r in ranks], below)
        n = sub.count()
        wanted = [r - below for r in ranks if 0 < r - below <= n]
        if not wanted:
            return {}
        margin = 2.0 / accuracy
        q_lo = max(0.0, (wanted[0] - 1) / n - margin)
        q_hi = min(1.0, wanted[-1] / n + margin)
        lo, hi = sub.agg(F.percentile_approx("v", [q_lo, q_hi], accuracy).alias("b")).first()["b"]
        below += int(sub.where(F.col("v") < F.lit(lo)).count())
        sub = sub.where(F.col("v").between(F.lit(lo), F.lit(hi)))
    raise RuntimeError("rank selection did not converge")


def median_value(df: DataFrame, value: str, max_values: int = 20000):
    """Exact median of a column (mean of the two middle values for an even
    count); None when there are no values. One job when the column has at
    most ``max_values`` distinct values."""
    rows = df.where(F.col(value).isNotNull()).select(F.col(value).alias("v"))
    pairs = _value_counts_if_few(rows, max_values)
    n = sum(c for _, c in pairs) if pairs is not None else rows.count()
    if n == 0:
        return None
    lo, hi = (n + 1) // 2, n // 2 + 1
    picked = _pick(pairs, [lo, hi], 0) if pairs is not None else select_ranks(rows, "v", [lo, hi], max_values)
    return (picked[lo] + picked[hi]) / 2.0
