"""Step ladders: the first matching step wins, bounds are inclusive and a NULL
input falls through to the default."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def _chain(tests: Iterable[tuple[Column, Any]], default: Any) -> Column:
    expr = None
    for test, value in tests:
        expr = F.when(test, F.lit(value)) if expr is None else expr.when(test, F.lit(value))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def at_least(value: Column, steps: Iterable[tuple[float, Any]], default: Any) -> Column:
    """``value >= bound`` ladder, bounds in descending order."""
    return _chain(((value >= bound, out) for bound, out in steps), default)


def at_most(value: Column, steps: Iterable[tuple[float, Any]], default: Any) -> Column:
    """``value <= bound`` ladder, bounds in ascending order."""
    return _chain(((value <= bound, out) for bound, out in steps), default)


def lookup(key: Column, table: Mapping[Any, Any], default: Any = None) -> Column:
    """Equality lookup of a small constant table, as a CASE expression."""
    return _chain(((key == k, v) for k, v in table.items()), default)
