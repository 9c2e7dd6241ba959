"""Offline reports over the click-stream warehouse."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopstream import schemas
from shopstream.operators import approx, area_products, categories, cohort, counts, page_flow, searches, together
from shopstream.operators.joins import broadcast_if_small
from shopstream.sources.tables import read_table

# Cohort defaults of the reports: a week of actions by users aged 20 to 50.
DEFAULT_START_DATE = "2025-11-05"
DEFAULT_END_DATE = "2025-11-12"
DEFAULT_MIN_AGE = 20
DEFAULT_MAX_AGE = 50
# The city dimension is small by nature; beyond this it is joined by shuffle.
CITY_BROADCAST_ROWS = 10_000


def run_id(*params: object) -> str:
    """A 32-hex-digit run id derived from the parameters, so a re-run with the
    same parameters tags its rows identically."""
    text = "|".join("" if p is None else str(p) for p in params)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def _cohort_bounds(start_date, end_date, min_age, max_age):
    return dict(start_date=start_date, end_date=end_date, min_age=min_age, max_age=max_age)


def cohort_actions(spark: SparkSession, root: str, start_date: str | None = DEFAULT_START_DATE,
                   end_date: str | None = DEFAULT_END_DATE, min_age: int | None = DEFAULT_MIN_AGE,
                   max_age: int | None = DEFAULT_MAX_AGE) -> DataFrame:
    """Actions in the date range by known users in the age range."""
    return cohort.select_cohort(read_table(spark, root, "user_visit_action"),
                                read_table(spark, root, "user_info"),
                                **_cohort_bounds(start_date, end_date, min_age, max_age))


def cohort_attribute_filters(spark: SparkSession, root: str,
                             start_date: str | None = DEFAULT_START_DATE,
                             end_date: str | None = DEFAULT_END_DATE,
                             min_age: int | None = DEFAULT_MIN_AGE,
                             max_age: int | None = DEFAULT_MAX_AGE,
                             professions: Sequence[str] | None = None,
                             genders: Sequence[str] | None = None,
                             city_ids: Sequence[int] | None = None,
                             keywords: Sequence[str] | None = None,
                             category_ids: Sequence[str] | None = None) -> DataFrame:
    """The cohort narrowed by optional attribute lists (OR within, AND between);
    a list left out (or empty) does not narrow."""
    return cohort.select_cohort(read_table(spark, root, "user_visit_action"),
                                read_table(spark, root, "user_info"),
                                **_cohort_bounds(start_date, end_date, min_age, max_age),
                                professions=professions, genders=genders, city_ids=city_ids,
                                keywords=keywords, category_ids=category_ids)


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Click, order and pay counts per category over all actions."""
    return categories.category_counts(read_table(spark, root, "user_visit_action"))


def top_categories(spark: SparkSession, root: str, start_date: str | None = DEFAULT_START_DATE,
                   end_date: str | None = DEFAULT_END_DATE, min_age: int | None = DEFAULT_MIN_AGE,
                   max_age: int | None = DEFAULT_MAX_AGE, task_id: str | None = None,
                   n: int = 10) -> DataFrame:
    """The ten leading categories of the cohort, tagged with the run id."""
    task_id = task_id or run_id(start_date, end_date, min_age, max_age)
    acts = cohort_actions(spark, root, start_date, end_date, min_age, max_age)
    return categories.top_categories(categories.category_counts(acts), task_id, n)


def category_session_counts(spark: SparkSession, root: str,
                            start_date: str | None = DEFAULT_START_DATE,
                            end_date: str | None = DEFAULT_END_DATE,
                            min_age: int | None = DEFAULT_MIN_AGE,
                            max_age: int | None = DEFAULT_MAX_AGE) -> DataFrame:
    """Clicks per category and session among cohort actions."""
    acts = cohort_actions(spark, root, start_date, end_date, min_age, max_age)
    return categories.category_session_counts(acts)


def top_category_sessions(spark: SparkSession, root: str,
                          start_date: str | None = DEFAULT_START_DATE,
                          end_date: str | None = DEFAULT_END_DATE,
                          min_age: int | None = DEFAULT_MIN_AGE,
                          max_age: int | None = DEFAULT_MAX_AGE, task_id: str | None = None,
                          n: int = 10) -> DataFrame:
    """Per top category, the ten sessions that clicked it most."""
    task_id = task_id or run_id(start_date, end_date, min_age, max_age)
    acts = cohort_actions(spark, root, start_date, end_date, min_age, max_age)
    top = categories.top_categories(categories.category_counts(acts), task_id, n)
    return categories.top_category_sessions(categories.category_session_counts(acts), top,
                                            task_id, n)


def action_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Actions per implied kind."""
    return categories.action_kind_counts(read_table(spark, root, "user_visit_action"))


def id_list_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each id in the order and payment id lists."""
    return categories.id_list_counts(read_table(spark, root, "user_visit_action"))


def _cities(spark: SparkSession, root: str) -> DataFrame:
    return broadcast_if_small(read_table(spark, root, "city_info"), CITY_BROADCAST_ROWS)


def area_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per area and product with the leading cities' shares."""
    return area_products.area_product_counts(read_table(spark, root, "user_visit_action"),
                                             _cities(spark, root))


def area_product_ranks(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Products in each area's top ``k`` dense click ranks."""
    counts = area_products.area_product_counts(read_table(spark, root, "user_visit_action"),
                                               _cities(spark, root))
    return (area_products.area_product_ranks(counts, k)
            .select("area", "product_id", "click_count", "rank_no"))


def area_top_products(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Each area's top-ranked products, named, with city shares."""
    counts = area_products.area_product_counts(read_table(spark, root, "user_visit_action"),
                                               _cities(spark, root))
    return area_products.area_top_products(area_products.area_product_ranks(counts, k),
                                           read_table(spark, root, "product_info"))


def page_flow_conversion(spark: SparkSession, root: str,
                         flow: Sequence[int] = page_flow.DEFAULT_FLOW) -> DataFrame:
    """Single-hop conversion rates along a page flow."""
    return page_flow.page_flow_conversion(read_table(spark, root, "user_visit_action"), flow)


def search_term_results(spark: SparkSession, root: str) -> DataFrame:
    """How often searches for each term lead to a click, an order or a payment."""
    return searches.search_term_results(read_table(spark, root, "user_visit_action"))


def category_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that click, then order, then pay for each category."""
    return categories.category_funnel(read_table(spark, root, "user_visit_action"))


def also_clicked_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For each product, the ``n`` products most alike in the sessions that clicked them."""
    return together.also_clicked(read_table(spark, root, "user_visit_action"), n)


def approx_category_session_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sessions that clicked each category."""
    return approx.category_session_reach(read_table(spark, root, "user_visit_action"))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every input table."""
    return counts.row_counts({name: read_table(spark, root, name)
                              for name in schemas.TABLES})

