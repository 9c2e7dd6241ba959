"""Loading the raw tables into the warehouse, and the stored offline reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators import area_products, categories, cohort, page_flow, profiles
from shopstream.operators.joins import broadcast_if_small
from shopstream.plans import activity, ads, offline
from shopstream.session import job_folder, path_join
from shopstream.sinks.tables import (check_schema, ensure_database, replace_table,
                                     truncate_and_load)
from shopstream.sources.tables import read_table, table_path

WAREHOUSE_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")
REPORT_DATABASE = "shop_reports"
# The tables of the nightly run: where each report's columns go in the common result.
NIGHTLY_REPORTS = {
    "category": ("nightly_categories", None, "category_id", "rank_no", "click_count"),
    "session": ("nightly_category_sessions", "category_id", "session_id", "rank_no", "click_count"),
    "page_flow": ("nightly_page_flow", "from_page", "to_page", None, "moves"),
    "area_product": ("nightly_area_products", "area", "product_id", "rank_no", "click_count"),
}
CATEGORY_TOP10 = ("task_id STRING, category_id STRING, click_count BIGINT, order_count BIGINT, "
                  "pay_count BIGINT, rank_no INT")


def warehouse_table_load(spark: SparkSession, root: str, database: str = "shop_warehouse",
                         location: str | None = None) -> DataFrame:
    """Load the fact and dimension tables under their fixed schemas.

    Each table is checked against its schema before anything is written, so a
    missing column or a different type fails that table and leaves its
    earlier version in place; the others still load.  Rows are stored as they
    are.  Returns one row per table with the number of rows stored.
    """
    location = location or job_folder(spark, "warehouse")
    ensure_database(spark, database, location)
    failures = []
    loaded = []
    for name in WAREHOUSE_TABLES:
        raw = spark.read.parquet(table_path(root, name))
        try:
            bound = check_schema(raw, schemas.struct_of(schemas.TABLES[name]), name)
        except ValueError as err:
            failures.append(str(err))
            continue
        replace_table(bound, f"`{database}`.`{name}`", path_join(location, name))
        loaded.append(name)
    if failures:
        raise ValueError("warehouse load failed for: " + " | ".join(failures))
    counts = [spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows") for name in loaded]
    return reduce(DataFrame.unionByName, counts)


def _report_location(spark: SparkSession, location: str | None) -> str:
    location = location or job_folder(spark, "reports")
    ensure_database(spark, REPORT_DATABASE, location)
    return location


def offline_report_run(spark: SparkSession, root: str,
                       start_date: str | None = offline.DEFAULT_START_DATE,
                       end_date: str | None = offline.DEFAULT_END_DATE,
                       min_age: int | None = offline.DEFAULT_MIN_AGE,
                       max_age: int | None = offline.DEFAULT_MAX_AGE,
                       task_id: str | None = None, with_sessions: bool = False,
                       location: str | None = None) -> DataFrame:
    """The offline report run: cohort once, top ten categories, area report.

    The cohort is cached and shared by the category report (and the session
    report when ``with_sessions``).  The top-ten table is emptied and loaded,
    keeping its definition; the area report table is replaced; every category
    row carries the one run id.  Returns the stored top-ten rows.
    """
    task_id = task_id or offline.run_id(start_date, end_date, min_age, max_age)
    location = _report_location(spark, location)
    actions = read_table(spark, root, "user_visit_action")
    users = read_table(spark, root, "user_info")
    acts = cohort.select_cohort(actions, users, start_date, end_date, min_age, max_age).persist()
    try:
        top = categories.top_categories(categories.category_counts(acts), task_id)
        truncate_and_load(top, f"{REPORT_DATABASE}.category_top10",
                          schemas.struct_of(CATEGORY_TOP10),
                          path_join(location, "category_top10"))
        if with_sessions:
            sessions = categories.top_category_sessions(
                categories.category_session_counts(acts),
                spark.table(f"{REPORT_DATABASE}.category_top10"), task_id)
            replace_table(sessions, f"{REPORT_DATABASE}.category_top10_session_count",
                          path_join(location, "category_top10_session_count"))
    finally:
        acts.unpersist()
    area = offline.area_top_products(spark, root)
    replace_table(area, f"{REPORT_DATABASE}.area_hotproduct_top3",
                  path_join(location, "area_hotproduct_top3"))
    return spark.table(f"{REPORT_DATABASE}.category_top10").where(F.col("task_id") == task_id)


def category_session_report_job(spark: SparkSession, root: str,
                                start_date: str | None = offline.DEFAULT_START_DATE,
                                end_date: str | None = offline.DEFAULT_END_DATE,
                                min_age: int | None = offline.DEFAULT_MIN_AGE,
                                max_age: int | None = offline.DEFAULT_MAX_AGE,
                                task_id: str | None = None,
                                location: str | None = None) -> DataFrame:
    """Store, per top category, its ten most clicking sessions; return them."""
    location = _report_location(spark, location)
    rows = offline.top_category_sessions(spark, root, start_date, end_date, min_age, max_age,
                                         task_id)
    table = f"{REPORT_DATABASE}.category_top10_session_count"
    replace_table(rows, table, path_join(location, "category_top10_session_count"))
    return spark.table(table)


def warehouse_report_run(spark: SparkSession, root: str,
                         start_date: str | None = offline.DEFAULT_START_DATE,
                         end_date: str | None = offline.DEFAULT_END_DATE,
                         min_age: int | None = offline.DEFAULT_MIN_AGE,
                         max_age: int | None = offline.DEFAULT_MAX_AGE,
                         flow: Sequence[int] = page_flow.DEFAULT_FLOW, task_id: str | None = None,
                         database: str = "shop_warehouse", location: str | None = None) -> DataFrame:
    """The nightly run: load the warehouse, then compute all reports from its tables.

    Each report is stored whole, as a table of its own beside the loaded ones, in place of the
    one of the night before.  Every row carries the run id.  Returns the rows of all reports
    in common columns: ``report``, ``parent`` and ``item`` (ids as text), ``rank_no``, ``value``.
    """
    location = location or job_folder(spark, "warehouse")
    warehouse_table_load(spark, root, database, location)
    task_id = task_id or offline.run_id(start_date, end_date, min_age, max_age, *flow)

    def table(name: str) -> DataFrame:
        return spark.table(f"`{database}`.`{name}`")

    def store(report: str, rows: DataFrame) -> None:
        name = NIGHTLY_REPORTS[report][0]
        replace_table(rows.withColumn("task_id", F.lit(task_id)), f"`{database}`.`{name}`", path_join(location, name))

    actions = table("user_visit_action")
    chosen = cohort.select_cohort(actions, table("user_info"), start_date, end_date, min_age, max_age).persist()
    try:
        store("category", categories.top_categories(categories.category_counts(chosen), task_id))
        store("session", categories.top_category_sessions(categories.category_session_counts(chosen),
                                                          table("nightly_categories"), task_id))
    finally:
        chosen.unpersist()
    store("page_flow", page_flow.page_flow_conversion(actions, flow))
    cities = broadcast_if_small(table("city_info"), offline.CITY_BROADCAST_ROWS)
    ranked = area_products.area_product_ranks(area_products.area_product_counts(actions, cities), 3)
    store("area_product", area_products.area_top_products(ranked, table("product_info")))

    def common(report: str, name: str, parent: str | None, item: str, rank: str | None, value: str) -> DataFrame:
        return table(name).select(
            "task_id", F.lit(report).alias("report"), (F.col(parent) if parent else F.lit(None)).cast("string").alias("parent"),
            F.col(item).cast("string").alias("item"), (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank_no"),
            F.col(value).alias("value"))

    return reduce(DataFrame.unionByName, [common(report, *columns) for report, columns in NIGHTLY_REPORTS.items()])


def user_profiles(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """What shop, app, ads and sales know of each user, stored as one table in place of the last."""
    location = _report_location(spark, location)
    rows = profiles.user_profiles(
        read_table(spark, root, "user_info"), read_table(spark, root, "user_visit_action"),
        activity.launch_parse(spark, root), ads.ad_click_parse(spark, root), ads.ad_blacklist(spark, root),
        read_table(spark, root, "sale_detail_raw"))
    table = f"{REPORT_DATABASE}.user_profiles"
    replace_table(rows, table, path_join(location, "user_profiles"))
    return spark.table(table)
