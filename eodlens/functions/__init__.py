"""Column expressions shared by every job: numbers, text and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from eodlens.functions.numbers import (
    decimal_or_null,
    finite_or_null,
    lenient_long,
    strict_cast,
    to_hundred_millions,
)
from eodlens.functions.text import strip_ws, remove_ws
from eodlens.functions.dates import (
    compact_date,
    minguo_date,
    slash_date,
    lookback_dates,
    epoch_millis_local,
)

__all__ = [
    "decimal_or_null", "finite_or_null", "lenient_long", "strict_cast",
    "to_hundred_millions", "strip_ws", "remove_ws", "compact_date", "minguo_date",
    "slash_date", "lookback_dates", "epoch_millis_local",
]
