"""Column expressions used by the trip jobs.

Every function returns a native ``Column`` so it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from ridelake.functions.columns import (
    NULL_KEY_TEXT,
    calendar_date,
    code_to_label,
    duration_hours,
    duration_minutes,
    fill_default,
    month_start,
    parse_event_time,
    safe_cast,
    surrogate_key,
    trim_space,
    wall_clock,
)

__all__ = [
    "NULL_KEY_TEXT",
    "calendar_date",
    "code_to_label",
    "duration_hours",
    "duration_minutes",
    "fill_default",
    "month_start",
    "parse_event_time",
    "safe_cast",
    "surrogate_key",
    "trim_space",
    "wall_clock",
]
