"""Null-safe arithmetic helpers (ANSI-safe: no division errors)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN is a value in Spark (and compares greater than everything), so it is
    turned into NULL wherever the data means "missing"."""
    return F.when(~F.isnan(col), col)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is NULL or 0."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def percent(num: Column, den: Column) -> Column:
    """``num / den * 100``, NULL when ``den`` is NULL or 0."""
    return safe_ratio(num, den) * F.lit(100.0)


def mean_parts(col: Column, scale: int, name: str) -> list[Column]:
    """Aggregates for an exact mean of values stored with ``scale`` decimals:
    the sum in integer units of 10**-scale and the count of non-NULL values."""
    units = F.round(col, scale).cast(f"decimal(38,{scale})") * F.lit(10**scale) if scale else F.round(col, 0)
    units = units.cast("long")
    return [F.sum(units).alias(f"_{name}_s"), F.count(units).alias(f"_{name}_n")]


def rounded_mean(name: str, scale: int, digits: int) -> Column:
    """The exact mean from :func:`mean_parts`, rounded half-up (away from zero)
    to ``digits`` decimals with integer arithmetic only, so it is never
    rounded twice; NULL when there are no values."""
    s, n = f"_{name}_s", f"_{name}_n"
    a, b = f"{s} * {10**digits}", f"{n} * {10**scale}"
    q = f"((2 * abs({a}) + {b}) div (2 * {b}))"
    return F.expr(
        f"CASE WHEN {n} = 0 THEN NULL WHEN {s} < 0 THEN -{q} ELSE {q} END / {float(10**digits)}"
    ).cast("double")
