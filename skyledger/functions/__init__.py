"""Column -> Column expressions built from native Spark functions.

Everything here stays inside whole-stage code generation: no Python UDFs.
"""

from skyledger.functions.ladders import at_least, at_most, lookup
from skyledger.functions.rounding import round_half_even, round_half_up, round_mode
from skyledger.functions.keys import month_index, month_start, year_month_key
from skyledger.functions.numeric import nan_to_null, safe_ratio, percent

__all__ = [
    "at_least",
    "at_most",
    "lookup",
    "round_half_even",
    "round_half_up",
    "round_mode",
    "month_index",
    "month_start",
    "year_month_key",
    "nan_to_null",
    "safe_ratio",
    "percent",
]
