"""Selecting the actions of a user cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.ids import split_ids

ACTION_COLUMNS = [
    "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids",
    "pay_category_ids", "pay_product_ids", "city_id",
]


def _given(values: Sequence | None) -> bool:
    return values is not None and len(values) > 0


def qualifying_users(users: DataFrame, min_age: int | None = None, max_age: int | None = None,
                     professions: Sequence[str] | None = None,
                     genders: Sequence[str] | None = None) -> DataFrame:
    """Ids of users with at least one profile row meeting every given condition.

    The conditions apply to one and the same ``user_info`` row; a null age
    fails any set age bound.  A user registered twice may qualify through
    either row, and still appears once.
    """
    u = users
    if min_age is not None:
        u = u.where(F.col("age") >= F.lit(min_age))
    if max_age is not None:
        u = u.where(F.col("age") <= F.lit(max_age))
    if _given(professions):
        u = u.where(F.col("professional").isin(list(professions)))
    if _given(genders):
        u = u.where(F.col("gender").isin(list(genders)))
    return u.select("user_id")


def category_matches(category_ids: Sequence[str]) -> Column:
    """True when an action's clicked category, or any piece of its order or
    payment category lists, equals one of ``category_ids`` (as text)."""
    wanted = [str(c) for c in category_ids]
    wanted_arr = F.array(*[F.lit(c) for c in wanted])
    click = F.col("click_category_id").cast("string").isin(wanted)
    order = F.arrays_overlap(split_ids("order_category_ids"), wanted_arr)
    pay = F.arrays_overlap(split_ids("pay_category_ids"), wanted_arr)
    return (F.coalesce(click, F.lit(False)) | F.coalesce(order, F.lit(False))
            | F.coalesce(pay, F.lit(False)))


def select_cohort(actions: DataFrame, users: DataFrame,
                  start_date: str | None = None, end_date: str | None = None,
                  min_age: int | None = None, max_age: int | None = None,
                  professions: Sequence[str] | None = None,
                  genders: Sequence[str] | None = None,
                  city_ids: Sequence[int] | None = None,
                  keywords: Sequence[str] | None = None,
                  category_ids: Sequence[str] | None = None) -> DataFrame:
    """Actions in a date range by known users in an age range.

    Dates are ``yyyy-MM-dd`` text compared as text, bounds inclusive; a
    ``None`` bound (or an empty list) is skipped.  Users missing from
    ``users`` are always dropped.  The optional lists narrow the cohort: OR
    within a list, AND between lists.  Output rows are the action rows
    unchanged; repeated actions stay repeated, and repeated profile rows never
    multiply an action (a semi join, which adaptive execution can split when
    one user holds a large share of all actions).
    """
    acts = actions
    if start_date is not None:
        acts = acts.where(F.col("date") >= F.lit(start_date))
    if end_date is not None:
        acts = acts.where(F.col("date") <= F.lit(end_date))
    if _given(city_ids):
        acts = acts.where(F.col("city_id").isin([int(c) for c in city_ids]))
    if _given(keywords):
        acts = acts.where(F.col("search_keyword").isin(list(keywords)))
    if _given(category_ids):
        acts = acts.where(category_matches(category_ids))
    known = qualifying_users(users, min_age, max_age, professions, genders)
    return acts.join(known, on="user_id", how="left_semi").select(*ACTION_COLUMNS)
