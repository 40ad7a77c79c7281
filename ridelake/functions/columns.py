"""Scalar column functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part when a surrogate key is built, so that keys
# such as (1, NULL, 2) and (1, 2, NULL) hash differently.  Trip ids built
# elsewhere with the same convention agree with ours only if this text is the
# same.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_INTEGRAL = {"tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte"}


def safe_cast(c: Column | str, data_type: str, strict: bool = False) -> Column:
    """Cast ``c`` to ``data_type``; bad input gives NULL unless ``strict``.

    Integer targets round instead of truncating (half to even), and accept
    numeric text with a fraction: ``'1.0'`` becomes 1 and ``2.7`` becomes 3.
    A strict cast fails the job on bad input, as a plain SQL cast does under
    ANSI mode.
    """
    c = _col(c)
    if data_type.lower() in _INTEGRAL:
        rounded = F.bround(c.try_cast("decimal(38,9)"), 0)
        return rounded.cast(data_type) if strict else rounded.try_cast(data_type)
    return c.cast(data_type) if strict else c.try_cast(data_type)


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``.

    NULL parts are written as :data:`NULL_KEY_TEXT`; ``concat_ws`` alone would
    skip them and make different keys collide.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the minute first, so 10:00:59 to 10:01:01 is
    one minute.  Negative when ``end`` precedes ``start``; NULL if either is.
    """
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", _col(start)), F.date_trunc("minute", _col(end))
    )


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours between two times, from whole epoch seconds."""
    secs_end = F.unix_seconds(_col(end).cast("timestamp"))
    secs_start = F.unix_seconds(_col(start).cast("timestamp"))
    return (secs_end - secs_start) / F.lit(3600.0)


def code_to_label(c: Column | str, mapping: Mapping[object, str]) -> Column:
    """Map codes to labels; a code missing from ``mapping`` gives NULL."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(
            c == F.lit(code), F.lit(label)
        )
    return expr if expr is not None else F.lit(None).cast("string")


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a time, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def fill_default(c: Column | str, value: object) -> Column:
    """Replace NULL with ``value``."""
    return F.coalesce(_col(c), F.lit(value))


def parse_event_time(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text that matches ``pattern`` exactly; anything else is NULL.

    The result is a zoned timestamp (in a UTC session its wall-clock value is
    the text), which is what event-time watermarks require.
    """
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def wall_clock(value: object) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time given as text, date or datetime.

    Built from text so its value never depends on the Python or session time
    zone, and typed like the trip columns so filters on them reach the
    Parquet scan unchanged.
    """
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
