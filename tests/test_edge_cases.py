"""Hand-worked cases on small rows built by the tests."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopstream.operators import ads, area_products, categories, cohort, sales
from shopstream.operators.page_flow import page_flow_conversion

ACTION_DDL = ("date STRING, user_id BIGINT, session_id STRING, page_id BIGINT, "
              "action_time STRING, search_keyword STRING, click_category_id BIGINT, "
              "click_product_id BIGINT, order_category_ids STRING, order_product_ids STRING, "
              "pay_category_ids STRING, pay_product_ids STRING, city_id BIGINT")
USER_DDL = "user_id BIGINT, username STRING, name STRING, age INT, professional STRING, gender STRING"


def action(user=1, session="s", page=1, time="2025-11-05 10:00:00", keyword=None, click_cat=-1,
           click_prod=-1, order_cats=None, pay_cats=None, city=1, date="2025-11-05"):
    return (date, user, session, page, time, keyword, click_cat, click_prod, order_cats, None,
            pay_cats, None, city)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, ACTION_DDL)


def users_df(spark, rows):
    return spark.createDataFrame(rows, USER_DDL)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# -- cohort ------------------------------------------------------------------

def test_cohort_age_bounds_inclusive_and_unknown_users_dropped(spark):
    acts = actions_df(spark, [action(user=u) for u in (19, 20, 50, 51, 99)])
    users = users_df(spark, [(u, f"u{u}", None, u, "x", "M") for u in (19, 20, 50, 51)]
                     + [(20, "u20b", None, 20, "y", "F")])  # a re-registered user
    kept = cohort.select_cohort(acts, users, min_age=20, max_age=50)
    assert collect(kept, "user_id") == [(20,), (50,)]
    unbounded = cohort.select_cohort(acts, users)
    assert collect(unbounded, "user_id") == [(19,), (20,), (50,), (51,)]


def test_cohort_null_age_fails_a_set_bound_and_attribute_lists(spark):
    acts = actions_df(spark, [action(user=1, city=3), action(user=2, city=4),
                              action(user=2, city=None)])
    users = users_df(spark, [(1, "a", None, None, "student", "F"),
                             (2, "b", None, 30, "student", "F")])
    assert collect(cohort.select_cohort(acts, users, min_age=20), "user_id") == [(2,), (2,)]
    narrowed = cohort.select_cohort(acts, users, genders=["F"], city_ids=[3, 4])
    assert collect(narrowed, "user_id", "city_id") == [(1, 3), (2, 4)]
    assert cohort.select_cohort(acts, users, genders=["f"]).count() == 0


def test_category_filter_matches_click_or_any_list_piece(spark):
    acts = actions_df(spark, [action(click_cat=4), action(order_cats="1, 4"),
                              action(pay_cats="7,4,"), action(order_cats=" 4")])
    users = users_df(spark, [(1, "a", None, 30, "x", "M")])
    got = cohort.select_cohort(acts, users, category_ids=["4"])
    assert got.count() == 2  # the click and the payment; ' 4' is not '4'


# -- category counts and top-k ------------------------------------------------

def test_category_counts_kinds_and_pieces(spark):
    acts = actions_df(spark, [
        action(click_cat=1, order_cats="2,3"),   # a click: its order list is ignored
        action(order_cats="2,2,3,"),             # repeated piece counts twice
        action(keyword="boots"),                 # a search counts nothing
        action(pay_cats=" 4,,4"),                # pieces kept as written
        action(click_cat=None, order_cats="5"),  # null click id is not a click
    ])
    counts = categories.category_counts(acts)
    assert collect(counts, "category_id", "click_count", "order_count", "pay_count") == [
        (" 4", 0, 0, 1), ("1", 1, 0, 0), ("2", 0, 2, 0), ("3", 0, 1, 0), ("4", 0, 0, 1),
        ("5", 0, 1, 0)]
    kinds = categories.action_kind_counts(acts)
    assert collect(kinds, "kind", "actions") == [("click", 1), ("none", 1), ("order", 2),
                                                 ("pay", 1)]


def test_top_categories_is_lexicographic_not_weighted(spark):
    counts = spark.createDataFrame(
        [("a", 5, 0, 0), ("b", 4, 9, 9), ("c", 5, 1, 0)],
        "category_id STRING, click_count BIGINT, order_count BIGINT, pay_count BIGINT")
    top = categories.top_categories(counts, "run1")
    assert [(r.category_id, r.rank_no, r.task_id) for r in top.orderBy("rank_no").collect()] == [
        ("c", 1, "run1"), ("a", 2, "run1"), ("b", 3, "run1")]


def test_top_sessions_cut_ties_by_session_id(spark):
    counts = spark.createDataFrame([("7", f"s{i:02d}", 3) for i in range(11)],
                                   "category_id STRING, session_id STRING, click_count BIGINT")
    top = spark.createDataFrame([("7",)], "category_id STRING")
    got = categories.top_category_sessions(counts, top, "t")
    assert [r.session_id for r in got.orderBy("rank_no").collect()] == [
        f"s{i:02d}" for i in range(10)]


def test_id_list_counts_every_column_every_kind(spark):
    rows = [("2025-11-05", 1, "s", 1, "t", None, 3, 3, "1,1,", "9", None, ",2")]
    acts = spark.createDataFrame([r + (1,) for r in rows], ACTION_DDL)
    got = categories.id_list_counts(acts)
    assert collect(got, "list_name", "id", "occurrences") == [
        ("order_category_ids", "1", 2), ("order_product_ids", "9", 1),
        ("pay_product_ids", "2", 1)]


# -- regional products ----------------------------------------------------------

CITY_DDL = "city_id BIGINT, city_name STRING, area STRING"


def test_remark_shares_and_dense_ranks(spark):
    cities = spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (3, "C", "X"), (4, "D", None)],
                                   CITY_DDL)
    rows = ([action(click_prod=10, city=1)] * 5 + [action(click_prod=10, city=2)] * 3
            + [action(click_prod=10, city=3)] * 2
            + [action(click_prod=11, city=1)] * 4 + [action(click_prod=11, city=2)]
            + [action(click_prod=0, city=4)] + [action(click_prod=12, city=None)]
            + [action(click_prod=-2, city=1)])
    counts = area_products.area_product_counts(actions_df(spark, rows), cities)
    got = {(r.area, r.product_id): (r.click_count, r.city_remark) for r in counts.collect()}
    assert got == {
        ("X", 10): (10, "A:50.00%, B:30.00%, 其他:20.00%"),
        ("X", 11): (5, "A:80.00%, B:20.00%, 其他:0.00%"),
        (None, 0): (1, "D:100.00%, 其他:0.00%"),
    }


def test_percent_rounds_half_to_even(spark):
    cities = spark.createDataFrame([(i, f"c{i:02d}", "X") for i in range(1, 5)], CITY_DDL)
    # 32 clicks: 1 in c01 (3.125% -> 3.12%), 3 in c02 (9.375% -> 9.38%), 28 in c03.
    rows = ([action(click_prod=1, city=1)] + [action(click_prod=1, city=2)] * 3
            + [action(click_prod=1, city=3)] * 28)
    counts = area_products.area_product_counts(actions_df(spark, rows), cities)
    assert counts.first().city_remark == "c03:87.50%, c02:9.38%, 其他:3.12%"


def test_dense_rank_keeps_ties_and_names_after_ranking(spark):
    counts = spark.createDataFrame(
        [("X", p, n, "r") for p, n in [(1, 9), (2, 9), (3, 7), (4, 5), (5, 5), (6, 1)]],
        "area STRING, product_id BIGINT, click_count BIGINT, city_remark STRING")
    ranks = area_products.area_product_ranks(counts, 3)
    assert collect(ranks, "product_id", "rank_no") == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 3)]
    products = spark.createDataFrame([(p, f"p{p}", None) for p in (3, 4, 5)],
                                     "product_id BIGINT, product_name STRING, extend_info STRING")
    named = area_products.area_top_products(ranks, products)
    assert min(r.rank_no for r in named.collect()) == 2


# -- page flow ---------------------------------------------------------------------

def test_page_flow_orders_by_time_then_page_and_counts_repeats(spark):
    rows = [action(session="a", page=p, time=t) for p, t in
            [(2, "2025-11-05 10:00:02"), (1, "2025-11-05 10:00:01"), (2, "2025-11-05 10:00:01"),
             (3, "2025-11-05 10:00:03"), (3, "2025-11-05 10:00:03")]]
    rows += [action(session="b", page=1, time="2025-11-05 09:00:00"),
             action(session="b", page=None, time="2025-11-05 09:00:01"),
             action(session="b", page=2, time="2025-11-05 09:00:02")]
    got = page_flow_conversion(actions_df(spark, rows), [1, 2, 3, 9])
    res = {(r.from_page, r.to_page): (r.moves, r.visits, r.rate) for r in got.collect()}
    # a: 1,2 | 2 | 3,3 -> moves 1->2, 2->2, 2->3, 3->3 ; b: 1 -> 2 (null page dropped)
    assert res == {(1, 2): (2, 2, 1.0), (2, 3): (1, 3, 1 / 3), (3, 9): (0, 2, 0.0)}


# -- ad clicks ------------------------------------------------------------------

LINE_DDL = "arrival_seq BIGINT, value STRING"


def lines_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), LINE_DDL)


def test_ad_line_parsing_and_rejects(spark):
    # Click lines made up for the test, most of them deliberately malformed.
    values = ["1,a,b,u,ad,extra", "x,a,b,u,ad", "1,a", "", "1.5,a,b,u,ad", "-7,,c,u,1",
              "99999999999999999999,a,b,u,1", "1\n,a,b,u,1"]
    lines = lines_df(spark, values)
    parsed = ads.parse_ad_clicks(lines)
    assert collect(parsed, "arrival_seq", "ts", "area", "ad_id") == [(0, 1, "a", "ad"),
                                                                      (5, -7, "", "1")]
    rejects = ads.ad_click_rejects(lines)
    assert sorted(r.arrival_seq for r in rejects.collect()) == [1, 2, 3, 4, 6, 7]


def click(ts, user="u", ad="1", area="X", city="c"):
    return f"{ts},{area},{city},{user},{ad}"


DAY = 1_762_732_800_000  # 2025-11-10 00:00:00 UTC


def gate(spark, values, threshold):
    return ads.gate_clicks(ads.parse_ad_clicks(lines_df(spark, values)), threshold)


def test_no_ban_when_counts_split_over_ads_or_midnight(spark):
    split_ads = [click(DAY + 10, ad="1"), click(DAY + 20, ad="1"),
                 click(DAY + 30, ad="2"), click(DAY + 40, ad="2")]
    assert ads.ban_batches(ads.parse_ad_clicks(lines_df(spark, split_ads)), 2).count() == 0
    midnight = [click(DAY - 20), click(DAY - 10), click(DAY + 10), click(DAY + 20)]
    assert ads.ban_batches(ads.parse_ad_clicks(lines_df(spark, midnight)), 2).count() == 0


def test_crossing_batch_still_counts_later_batches_blocked(spark):
    b0, b1 = DAY, DAY + 3000
    values = [click(b0), click(b0 + 1), click(b1), click(b1 + 1), click(b1 + 2),
              click(DAY + 86_400_000, ad="2")]
    gated = gate(spark, values, 2)
    bans = ads.ban_batches(ads.parse_ad_clicks(lines_df(spark, values)), 2)
    assert collect(bans, "user_id", "ban_batch") == [("u", b1 // 3000)]
    assert ads.accepted_clicks(gated).count() == 5
    assert ads.blocked_clicks(gated).count() == 1


def test_rankings_json_and_colon_keys(spark):
    values = ([click(DAY, ad="1", city="c1")] * 2 + [click(DAY, ad="1", city="c2")] * 3
              + [click(DAY, ad="2", city="c1")] * 3 + [click(DAY, ad="3", area="Port:X")])
    by_city = ads.clicks_by_city(ads.accepted_clicks(gate(spark, values, 1000)))
    ranked = ads.top_ads(ads.clicks_by_area(by_city), 3)
    rankings = {r.area: r.ranking for r in ads.top_ads_json(ranked).collect()}
    assert rankings == {"X": '[{"1":5},{"2":3}]', "Port:X": '[{"3":1}]'}
    keys = collect(ads.city_count_keys(by_city), "kv_key", "click_count")
    assert ("2025-11-10:Port:X:c:3", 1) in keys


def test_last_hour_window_is_half_open(spark):
    eleven = DAY + 11 * 3_600_000
    values = [click(eleven - 3_600_001), click(eleven - 3_600_000), click(eleven - 1),
              click(eleven)]
    accepted = ads.accepted_clicks(gate(spark, values, 1000))
    got = ads.clicks_last_hour(accepted, eleven)
    assert collect(got, "minute_label", "click_count") == [("10:00", 1), ("10:59", 1)]


def test_upsert_keeps_untouched_keys_and_is_idempotent(spark):
    ddl = "k STRING, v BIGINT"
    stored = spark.createDataFrame([("a", 1), ("b", 2)], ddl)
    updates = spark.createDataFrame([("b", 5), ("c", 7)], ddl)
    once = ads.upsert_by_key(stored, updates, ["k"])
    twice = ads.upsert_by_key(once, updates, ["k"])
    assert collect(once, "k", "v") == collect(twice, "k", "v") == [("a", 1), ("b", 5), ("c", 7)]


# -- launches and DAU -------------------------------------------------------------

def launch(ts, uid='"u1"', mid='"m1"', extra=""):
    return f'{{"type":"startup","mid":{mid},"uid":{uid},"ts":{ts}{extra}}}'


# -- intake -----------------------------------------------------------------------


# -- sales -------------------------------------------------------------------------

SALE_DDL = ", ".join(f"{c} {'BIGINT' if c == 'sku_num' else 'DECIMAL(16,2)' if c in ('order_price', 'order_amount') else 'STRING'}"
                     for c in sales.SALE_COLUMNS)


def sale_rows(spark, *changes):
    base = dict.fromkeys(sales.SALE_COLUMNS, "1") | {"order_price": None, "sku_num": 1, "order_amount": None, "dt": "2025-11-09"}
    return spark.createDataFrame([tuple((base | c)[k] for k in sales.SALE_COLUMNS) for c in changes], SALE_DDL)


def test_every_different_sale_has_its_own_document(spark):
    rows = sale_rows(spark, {"order_amount": Decimal("1.10")}, {"order_amount": Decimal("2.20")},
                     {"order_amount": Decimal("2.20"), "user_age": " 1"})
    ids = [[r.doc_id for r in sales.sale_documents(sales.conform(df)).orderBy("order_amount").collect()]
           for df in (rows, rows.orderBy(F.desc("order_amount")))]
    assert ids[0] == ids[1] and len(set(ids[0])) == 2 and all(i.startswith("2025-11-09_1_1") for i in ids[0])


def test_buyer_groups_are_exact_to_the_cent(spark):
    large = Decimal("99999999999999.99")
    rows = sale_rows(spark, {"user_gender": " M", "user_age": "37.9", "order_amount": large},
                     {"user_gender": "male", "user_age": "30", "order_amount": large, "user_id": "2"},
                     {"user_gender": "male", "user_age": "30.0", "order_amount": large, "user_id": "2"},
                     {"user_gender": None, "user_age": None, "order_amount": Decimal("0.03")},
                     {"sku_category1_id": None, "order_amount": Decimal("0.00"), "user_age": "-3"})
    found = {(r.sku_category1_id, r.gender, r.age_from): (r.buyers, r.units, r.amount, r.amount_share)
             for r in sales.buyer_groups(rows).collect()}
    assert found[None, "unknown", -10] == (1, 1, Decimal("0.00"), None)
    assert found["1", "male", 30][:3] == (2, 2, 2 * large) and found["1", "unknown", None][2] == Decimal("0.03")



def test_sale_conform_casts(spark):
    cols = sales.SALE_COLUMNS
    base = {c: "x" for c in cols}
    base.update(order_price=None, sku_num=1, order_amount=None, dt="2025-11-09")
    ages = ["25", "25.7", " 31", "", "unknown", None, "-3.9"]
    rows = []
    for a in ages:
        r = dict(base, user_age=a, order_count="2.0")
        rows.append(tuple(r[c] for c in cols))
    ddl = ", ".join(f"{c} {'BIGINT' if c == 'sku_num' else 'DECIMAL(16,2)' if c in ('order_price', 'order_amount') else 'STRING'}"
                    for c in cols)
    got = sales.conform(spark.createDataFrame(rows, ddl)).collect()
    assert [r.user_age for r in got] == [25, 25, 31, None, None, None, -3]
    assert {r.order_price for r in got} == {0.0} and {r.order_count for r in got} == {2}


def test_attribute_lists_match_the_row_that_meets_the_age_bounds(spark):
    acts = actions_df(spark, [action(user=1), action(user=2)])
    # User 1 registered twice: a 30-year-old student and a 60-year-old engineer.
    users = users_df(spark, [(1, "a", None, 30, "student", "M"),
                             (1, "a2", None, 60, "engineer", "M"),
                             (2, "b", None, 40, "engineer", None)])
    got = cohort.select_cohort(acts, users, min_age=20, max_age=50, professions=["engineer"])
    assert collect(got, "user_id") == [(2,)]
    either = cohort.select_cohort(acts, users, professions=["engineer"])
    assert collect(either, "user_id") == [(1,), (2,)]
    assert cohort.select_cohort(acts, users, genders=["M"], keywords=[]).count() == 1
