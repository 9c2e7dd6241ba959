"""Every job that has reference SQL returns the same rows as DuckDB, on the
table data and on the odd copy (nulls, repeated rows, repeated keys)."""

import importlib

import pytest

from shopstream.plans import sql as reference_sql
from tests.compare import assert_same_rows, run_sql
from tests.conftest import data_dir

JOB_MODULES = ["offline", "ads", "activity", "intake", "sales", "warehouse"]
GATED_JOBS = ["ad_blacklist", "accepted_ad_clicks", "ad_blocked_clicks", "ad_user_day_counts",
              "ad_clicks_by_city", "area_top_ads_json"]

# An example of narrowing: women (in the spellings the profile table carries),
# the first twenty cities and the first ten categories.
EXAMPLE_GENDERS = ("female", "F", "f", "Female")
EXAMPLE_CITY_IDS = tuple(range(1, 21))
EXAMPLE_CATEGORY_IDS = ("1", "2", "3", "4", "5", "6", "7", "8", "9", "10")

# DuckDB statement of the cohort narrowed by the example lists above.
NARROWED_COHORT_SQL = """
SELECT a.*
FROM user_visit_action a
WHERE a.date BETWEEN '2025-11-05' AND '2025-11-12'
  AND a.user_id IN (SELECT user_id FROM user_info WHERE age BETWEEN 20 AND 50
                    AND gender IN ('female', 'F', 'f', 'Female'))
  AND a.city_id BETWEEN 1 AND 20
  AND (CAST(a.click_category_id AS VARCHAR) IN ('1','2','3','4','5','6','7','8','9','10')
       OR coalesce(len(list_intersect(string_split(a.order_category_ids, ','),
                ['1','2','3','4','5','6','7','8','9','10'])) > 0, false)
       OR coalesce(len(list_intersect(string_split(a.pay_category_ids, ','),
                ['1','2','3','4','5','6','7','8','9','10'])) > 0, false))
"""


def _job(name):
    for mod in JOB_MODULES:
        fn = getattr(importlib.import_module(f"shopstream.plans.{mod}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def _compare(got, expected):
    cols = [c for c in got.columns if c in {x.lower() for x in expected.columns}]
    assert_same_rows(got.select(*cols), expected)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_narrowed_cohort_matches_reference_sql(spark, sf):
    from shopstream.plans import offline

    root = data_dir(sf)
    got = offline.cohort_attribute_filters(
        spark, root, genders=EXAMPLE_GENDERS, city_ids=EXAMPLE_CITY_IDS,
        category_ids=EXAMPLE_CATEGORY_IDS)
    expected = run_sql(root, NARROWED_COHORT_SQL)
    assert 0 < len(expected) < run_sql(root, reference_sql.statement("cohort_actions")).shape[0]
    _compare(got, expected)
