"""Physical plans: no Python evaluation, no Cartesian products, filters and
column pruning reach the Parquet scan."""

import importlib

import pytest

from shopstream.plans import activity, ads, offline, sales

BATCH_JOBS = [
    (offline, ["cohort_actions", "cohort_attribute_filters", "category_counts", "top_categories",
               "category_session_counts", "top_category_sessions", "action_kind_counts",
               "id_list_counts", "area_product_counts", "area_product_ranks",
               "area_top_products", "page_flow_conversion", "approx_category_session_reach"]),
    (ads, ["ad_click_parse", "ad_blacklist", "accepted_ad_clicks", "ad_clicks_by_city",
           "area_top_ads_json", "ad_clicks_last_hour", "approx_ad_unique_clickers"]),
    (activity, ["launch_parse", "daily_active_users", "dau_vs_previous_day",
                "approx_dau_by_day"]),
    (sales, ["sale_detail_day", "sale_detail_conform"]),
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, names in BATCH_JOBS for n in names])
def test_no_python_or_cartesian(spark, sf001, module, name):
    text = plan_text(getattr(module, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, f"{name} plans {node}"


def test_date_filter_pushed_into_scan(spark, sf001):
    text = plan_text(offline.cohort_actions(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-11-05)" in text


def test_day_scan_prunes_columns_and_rows(spark, sf001):
    text = plan_text(sales.sale_detail_day(spark, sf001))
    assert "EqualTo(dt,2025-11-09)" in text
    counts = plan_text(offline.action_kind_counts(spark, sf001))
    assert ("ReadSchema: struct<click_category_id:bigint,order_category_ids:string,"
            "pay_category_ids:string>") in counts


def test_clicks_are_gated_without_a_shuffle(spark, sf001):
    text = plan_text(ads.accepted_ad_clicks(spark, sf001, threshold=20))
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_top_k_is_partial_before_shuffle(spark, sf001):
    text = plan_text(offline.top_categories(spark, sf001))
    assert "TakeOrderedAndProject" in text
    sessions = offline.top_category_sessions(spark, sf001)
    sessions.collect()
    final = sessions._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final
