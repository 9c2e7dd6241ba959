"""From a click to a purchase: as-of joins, funnels and products clicked together."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopstream.operators.asof import latest_before
from shopstream.operators.categories import category_funnel
from shopstream.operators.searches import search_term_results
from shopstream.operators.together import also_clicked, shared_sessions
from shopstream.plans import ads as ad_jobs


@pytest.mark.parametrize("slot_ms", [1, 7, 1000])
def test_latest_event_equals_a_search(spark, slot_ms):
    draw = random.Random(1)
    # One user, "hot", has most rows; times are small so that many are equal.
    users = ["hot"] * 8 + ["a", "b", None]
    events = [(draw.choice(users), draw.choice([*range(-20, 60), None]), seq, str(seq)) for seq in range(150)]
    rows = [(draw.choice(users), draw.choice([*range(-20, 90), None]), n) for n in range(150)]
    rows += rows[:5]
    found = latest_before(spark.createDataFrame(rows, "user string, ts long, n int"),
                          spark.createDataFrame(events, "user string, ts long, seq long, ad string"), "user", 10, slot_ms)
    expected = []
    for user, ts, n in rows:
        fits = [e for e in events if None not in (user, ts, e[1]) and e[0] == user and ts - 10 < e[1] <= ts]
        expected.append((user, ts, n, max(fits, key=lambda e: e[1:3])[3] if fits else None))
    assert sorted(map(tuple, found.select("user", "ts", "n", "match.ad").collect()), key=str) == sorted(expected, key=str)


def test_wider_windows_credit_no_fewer_payments(spark, sf001):
    sums = [ad_jobs.ad_purchase_attribution(spark, sf001, hours).agg(F.sum("payment_count")).first()[0]
            for hours in (0.5, 24, 400)]
    assert sums == sorted(sums) and sums[0] < sums[-1]


def actions(spark, rows):
    """Rows of session, time and a click, order list or payment list."""
    return spark.createDataFrame(rows, "session_id string, action_time string, click_category_id long, "
                                       "order_category_ids string, pay_category_ids string")


def test_funnel_follows_the_order_of_steps(spark):
    rows = [("early order", "10:00", None, "1", None), ("early order", "10:05", 1, None, None),
            ("early order", "10:10", None, None, "1"),
            ("whole", "10:00", 1, None, None), ("whole", "10:00", None, "2,1", None), ("whole", "10:00", None, None, "1"),
            ("paid first", "09:00", 1, None, None), ("paid first", "09:30", None, None, "1"),
            ("paid first", "10:00", None, "1", None), ("no click", "10:00", None, "3", None),
            ("click only", "10:00", 4, None, None)]
    expected = {"1": (3, 2, 1, 2 / 3, 0.5), "4": (1, 0, 0, 0.0, None)}
    for table in (rows, rows[::-1] + rows):
        assert {r[0]: tuple(r)[1:] for r in category_funnel(actions(spark, table)).collect()} == expected


def test_products_of_a_large_session_meet_once(spark):
    draw = random.Random(2)
    sessions = {"large": set(range(90)), "b": {1, 2, 3}, "c": {2, 3}, "single": {5}}
    sessions |= {f"s{i}": set(draw.sample(range(100), 12)) for i in range(20)}
    clicked = spark.createDataFrame([(s, p) for s, ps in sessions.items() for p in ps], "session_id string, product_id long")
    expected = {}
    for products in sessions.values():
        for pair in combinations(sorted(products), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for block in (8, 1000):
        assert {(r.a, r.b): r.shared for r in shared_sessions(clicked, block).collect()} == expected


def test_similarity_is_symmetric_and_ignores_repeats(spark):
    clicks = [("x", 1), ("x", 2), ("y", 1), ("y", 2), ("z", 1), ("z", 3), ("z", -1), ("z", None), ("w", 0)]
    table = spark.createDataFrame(clicks, "session_id string, click_product_id long")
    expected = [(1, 2, 2, 2 / 3, 1), (1, 3, 1, 1 / 3, 2), (2, 1, 2, 2 / 3, 1), (3, 1, 1, 1 / 3, 1)]
    for rows in (table, table.union(table)):
        assert sorted(map(tuple, also_clicked(rows).collect())) == expected
    assert [tuple(r) for r in also_clicked(table, n=1).where("product_id = 1").collect()] == expected[:1]


def test_pairs_are_evened_out_before_they_are_ranked(spark):
    table = spark.createDataFrame([("x", 1), ("x", 2)], "session_id string, click_product_id long")
    plan = also_clicked(table)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("WindowGroupLimit") < plan.index("RebalancePartitions") < plan.index("Aggregate")


def test_searches_last_until_the_next_one(spark):
    rows = [("a", "10:00", "Red  Shoes", None), ("a", "10:05", None, 1), ("a", "10:10", " red shoes ", None),
            ("a", "10:10", "hat", None), ("a", "10:15", "  ", None), ("a", "10:20", None, 2), ("a", "10:30", "hat", None),
            ("b", "09:00", None, 1), ("b", "10:00", "hat", None), ("b", None, "hat", None), ("b", None, None, 1)]
    expected = {("red shoes", 2, 2, 0, 0, 1.0), ("hat", 4, 1, 0, 0, 0.25)}
    for table in (rows, rows[::-1] + rows):
        found = spark.createDataFrame(table, "session_id string, action_time string, search_keyword string, "
                                             "click_category_id long") \
            .selectExpr("*", "string(null) order_category_ids", "string(null) pay_category_ids")
        assert set(map(tuple, search_term_results(found).collect())) == expected
