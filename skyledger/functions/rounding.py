"""Rounding modes.

Spark's ``round`` rounds the shortest decimal form of a double half-up; the
scheduled jobs round like NumPy, half-to-even on ``x * 10**d``. Both are kept so
each job reproduces the figures its consumers already know.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.config import HALF_EVEN, HALF_UP


def round_half_up(col: Column, digits: int = 2) -> Column:
    return F.round(col, digits)


def round_half_even(col: Column, digits: int = 2) -> Column:
    """NumPy-style rounding: ``rint(x * 10**d) / 10**d`` on doubles."""
    if digits == 0:
        return F.rint(col)
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def round_mode(col: Column, digits: int, mode: str) -> Column:
    if mode == HALF_UP:
        return round_half_up(col, digits)
    if mode == HALF_EVEN:
        return round_half_even(col, digits)
    raise ValueError(f"unknown rounding mode {mode!r}")
