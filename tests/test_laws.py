"""Laws between jobs, checked on the table data and on the odd copy."""

import os

import pytest
from pyspark.sql import functions as F

from shopstream.operators import ads, categories
from shopstream.plans import activity as activity_jobs
from shopstream.plans import ads as ad_jobs
from shopstream.plans import offline
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_gate_laws(spark, root):
    parsed = ad_jobs.ad_click_parse(spark, root)
    gated = ads.gate_clicks(parsed, 20)
    accepted, blocked = ads.accepted_clicks(gated), ads.blocked_clicks(gated)
    assert accepted.count() + blocked.count() == parsed.count()
    by_city = ads.clicks_by_city(accepted)
    assert total(by_city, "click_count") == accepted.count()
    assert total(ads.clicks_by_area(by_city), "click_count") == accepted.count()
    assert total(ads.user_day_counts(accepted), "click_count") == accepted.count()


def test_counts_laws(spark, root):
    actions = spark.read.parquet(os.path.join(root, "user_visit_action.parquet"))
    clicks = actions.where(F.col("click_category_id").isNotNull()
                           & (F.col("click_category_id") != -1)).count()
    assert total(offline.category_counts(spark, root), "click_count") == clicks
    assert total(offline.action_kind_counts(spark, root), "actions") == actions.count()


def test_cohort_widening_never_removes_rows(spark, root):
    narrow = offline.cohort_actions(spark, root, "2025-11-06", "2025-11-08", 25, 40)
    wide = offline.cohort_actions(spark, root, "2025-11-05", "2025-11-12", 20, 50)
    assert narrow.exceptAll(wide).count() == 0


def test_repartitioning_changes_no_result(spark, sf001):
    actions = spark.read.parquet(os.path.join(sf001, "user_visit_action.parquet"))
    a = categories.category_counts(actions)
    b = categories.category_counts(actions.repartition(13, "session_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def exact_vs_estimate(exact, estimate, keys, exact_col, est_col):
    joined = exact.join(estimate, keys, "full")
    rows = joined.collect()
    assert all(r[exact_col] is not None and r[est_col] is not None for r in rows)
    errors = [abs(r[est_col] - r[exact_col]) / r[exact_col] for r in rows]
    within2 = sum(e <= 0.02 for e in errors) / len(errors)
    assert within2 >= 0.95 and max(errors) <= 0.05


def test_estimates_within_bounds(spark, root):
    exact_vs_estimate(activity_jobs.dau_by_day(spark, root),
                      activity_jobs.approx_dau_by_day(spark, root), ["log_date"], "dau",
                      "dau_estimate")
    accepted = ads.accepted_clicks(ads.gate_clicks(ad_jobs.ad_click_parse(spark, root)))
    exact = accepted.groupBy("day", "ad_id").agg(F.countDistinct("user_id").alias("n"))
    exact_vs_estimate(exact, ad_jobs.approx_ad_unique_clickers(spark, root), ["day", "ad_id"],
                      "n", "users_estimate")
    actions = spark.read.parquet(os.path.join(root, "user_visit_action.parquet"))
    exact = (actions.where(F.col("click_category_id").isNotNull()
                           & (F.col("click_category_id") != -1))
             .groupBy(F.col("click_category_id").cast("string").alias("category_id"))
             .agg(F.countDistinct("session_id").alias("n")))
    exact_vs_estimate(exact, offline.approx_category_session_reach(spark, root),
                      ["category_id"], "n", "sessions_estimate")
