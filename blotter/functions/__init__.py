"""Column expressions built only from Spark's built-in functions (no Python UDFs)."""

from blotter.functions.clock import (
    clock_hour,
    date_part,
    hour_24,
    marker_part,
    strict_date,
    strict_stamp_seconds,
    time_part,
)
from blotter.functions.metrics import per_capita, percent
from blotter.functions.text import (
    is_missing,
    nan_text,
    safe_identifier,
    sanitize,
    token,
    underscore_spaces,
)

__all__ = [
    "clock_hour",
    "date_part",
    "hour_24",
    "is_missing",
    "marker_part",
    "nan_text",
    "per_capita",
    "percent",
    "safe_identifier",
    "sanitize",
    "strict_date",
    "strict_stamp_seconds",
    "time_part",
    "token",
    "underscore_spaces",
]
