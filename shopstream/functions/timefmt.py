"""Calendar labels from epoch milliseconds, in UTC.

The labels use integer arithmetic instead of a timestamp and the session time
zone, so a job gives the same day, hour and minute labels whatever zone the
session is set to, and a bigint is never squeezed through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000


def floor_div(expr_sql: str, divisor: int) -> Column:
    """``floor(expr / divisor)`` in exact bigint arithmetic (divisor > 0).

    ``expr_sql`` is a column name or a SQL expression.
    """
    if divisor <= 0:
        raise ValueError("divisor must be positive")
    e = f"({expr_sql})"
    return F.expr(
        f"{e} div {divisor} - CASE WHEN pmod({e}, {divisor}) <> 0 AND {e} < 0 THEN 1 ELSE 0 END")


def utc_day(ms_sql: str) -> Column:
    """``yyyy-MM-dd`` of an epoch-millisecond instant, in UTC (null when out of range)."""
    days = floor_div(ms_sql, MS_PER_DAY)
    return F.date_format(F.date_from_unix_date(days.try_cast("int")), "yyyy-MM-dd")


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_hour(ms_sql: str) -> Column:
    """``HH`` (00-23) of an epoch-millisecond instant, in UTC."""
    return _two_digits(F.expr(f"pmod({ms_sql}, {MS_PER_DAY}) div {MS_PER_HOUR}"))


def utc_hour_minute(ms_sql: str) -> Column:
    """``HH:mm`` of an epoch-millisecond instant, in UTC."""
    minute = F.expr(f"pmod({ms_sql}, {MS_PER_HOUR}) div {MS_PER_MINUTE}")
    return F.concat(utc_hour(ms_sql), F.lit(":"), _two_digits(minute))


def utc_millis(text: str) -> Column:
    """Epoch milliseconds of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC (null if it is none)."""
    return F.unix_millis(F.concat(F.trim(text), F.lit("Z")).try_cast("timestamp"))
