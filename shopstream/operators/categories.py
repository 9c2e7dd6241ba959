"""Category counts, the top categories and their top sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.actions import action_kind, is_click
from shopstream.functions.ids import split_ids

ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids",
                   "pay_product_ids"]


def category_events(actions: DataFrame, *keep: str) -> DataFrame:
    """``kind`` and ``category_id`` (text) of every category that an action touches.

    A click touches its category; an order (payment) touches every non-empty piece of its
    order (payment) category list, pieces kept exactly as written.
    """
    kind = action_kind()
    ids = (F.when(kind == "click", F.array(F.col("click_category_id").cast("string")))
           .when(kind == "order", split_ids("order_category_ids"))
           .when(kind == "pay", split_ids("pay_category_ids")))
    return actions.select(*keep, kind.alias("kind"), F.explode(ids).alias("category_id"))


def category_counts(actions: DataFrame) -> DataFrame:
    """Click, order and pay counts per category id (text), in one pass.

    Each action yields its category ids through one ``explode``, and a single aggregation
    with map-side partial counts does the rest.
    """
    return (category_events(actions).groupBy("category_id")
            .agg(F.count_if(F.col("kind") == "click").alias("click_count"),
                 F.count_if(F.col("kind") == "order").alias("order_count"),
                 F.count_if(F.col("kind") == "pay").alias("pay_count")))


def top_categories(counts: DataFrame, task_id: str, n: int = 10) -> DataFrame:
    """The first ``n`` categories by clicks, then orders, then payments.

    Ties fall to the smaller category id as text.  This is a lexicographic
    order, not a weighted score.  Spark plans ``orderBy().limit()`` as a
    distributed top-k, so only ``n`` rows per task reach the final merge.
    """
    order = [F.col("click_count").desc(), F.col("order_count").desc(),
             F.col("pay_count").desc(), F.col("category_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.lit(task_id).alias("task_id"), "category_id", "click_count", "order_count", "pay_count",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"))


def category_session_counts(actions: DataFrame) -> DataFrame:
    """Clicks per (category id as text, session)."""
    return (actions.where(is_click())
            .groupBy(F.col("click_category_id").cast("string").alias("category_id"),
                     "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_category_sessions(session_counts: DataFrame, top: DataFrame, task_id: str,
                          n: int = 10) -> DataFrame:
    """For each top category, its ``n`` sessions with most clicks.

    Ties are cut by session id.  ``top`` has at most a handful of rows (the
    top-k list), so it is broadcast; the per-category ``row_number`` filter is
    planned with a partial group limit before the shuffle, so a category with
    millions of sessions ships only ``n`` rows per task.
    """
    w = Window.partitionBy("category_id").orderBy(F.col("click_count").desc(),
                                                  F.col("session_id").asc())
    keep = F.broadcast(top.select("category_id").distinct())
    return (session_counts.join(keep, "category_id", "left_semi")
            .withColumn("rank_no", F.row_number().over(w).cast("int"))
            .where(F.col("rank_no") <= n)
            .select(F.lit(task_id).alias("task_id"), "category_id", "session_id",
                    "click_count", "rank_no"))


def action_kind_counts(actions: DataFrame) -> DataFrame:
    """Number of actions of each implied kind."""
    return (actions.groupBy(action_kind().alias("kind"))
            .agg(F.count(F.lit(1)).alias("actions")))


def id_list_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of every id in the four comma-joined id lists."""
    lists = F.array(*[F.struct(F.lit(c).alias("list_name"), split_ids(c).alias("ids"))
                      for c in ID_LIST_COLUMNS])
    any_list = F.lit(False)
    for c in ID_LIST_COLUMNS:
        any_list = any_list | F.col(c).isNotNull()
    return (actions.where(any_list)
            .select(F.explode(lists).alias("l"))
            .select("l.list_name", F.explode("l.ids").alias("id"))
            .groupBy("list_name", "id")
            .agg(F.count(F.lit(1)).alias("occurrences")))


def category_funnel(actions: DataFrame) -> DataFrame:
    """For each clicked category: the sessions that click it, then order it, then pay for it.

    A session orders a category if it does so at or after its first click on it, and pays if
    it does so at or after the first such order.  Times compare as text.

    One shuffle by session and category brings the first click together with the distinct
    times of orders and payments, so repeated rows are gone before it.
    """
    def times(kind: str) -> Column:
        return F.collect_set(F.when(F.col("kind") == kind, F.col("action_time")))

    steps = (category_events(actions, "session_id", "action_time").groupBy("session_id", "category_id")
             .agg(F.min(F.when(F.col("kind") == "click", F.col("action_time"))).alias("clicked"),
                  times("order").alias("orders"), times("pay").alias("pays"))
             .where(F.col("clicked").isNotNull()))
    ordered = F.array_min(F.filter("orders", lambda t: t >= F.col("clicked")))
    paid = F.exists("pays", lambda t: t >= F.col("ordered"))
    return (steps.withColumn("ordered", ordered).withColumn("paid", paid).groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("click_sessions"), F.count("ordered").alias("order_sessions"),
                 F.count_if("paid").alias("pay_sessions"))
            .withColumns({"order_rate": F.col("order_sessions") / F.col("click_sessions"),
                          "pay_rate": F.when(F.col("order_sessions") > 0,
                                             F.col("pay_sessions") / F.col("order_sessions"))}))
