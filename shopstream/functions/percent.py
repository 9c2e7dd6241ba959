"""Exact share labels such as ``name:12.34%``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def basis_points_sql(part_sql: str, total_sql: str) -> str:
    """SQL for round_half_even(10000 * part / total) in exact bigint arithmetic.

    Both inputs are non-negative counts and total is positive.  Working on the
    integer counts avoids the double rounding (and the ``-0.00%``) that
    subtracting floating-point shares produces.
    """
    num = f"(CAST({part_sql} AS BIGINT) * 10000)"
    tot = f"CAST({total_sql} AS BIGINT)"
    q = f"({num} div {tot})"
    twice_rem = f"(2 * ({num} % {tot}))"
    return (f"({q} + CASE WHEN {twice_rem} > {tot} "
            f"OR ({twice_rem} = {tot} AND {q} % 2 = 1) THEN 1 ELSE 0 END)")


def percent_text_sql(part_sql: str, total_sql: str) -> str:
    """SQL for the share as text with two decimals, e.g. ``37.50%``."""
    bp = basis_points_sql(part_sql, total_sql)
    return (f"concat(CAST({bp} div 100 AS STRING), '.', "
            f"lpad(CAST({bp} % 100 AS STRING), 2, '0'), '%')")


def share_label(name_sql: str, part_sql: str, total_sql: str) -> Column:
    """``<name>:<100*part/total with two decimals, half to even>%``."""
    return F.expr(f"concat({name_sql}, ':', {percent_text_sql(part_sql, total_sql)})")
