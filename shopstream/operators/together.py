"""Products that the same sessions click."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.joins import stored_side

# Up to so many products of a session are paired in one row.
BLOCK_PRODUCTS = 128


def shared_sessions(clicked: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """``a``, ``b`` (a < b) and ``shared``: the sessions that clicked both products.

    ``clicked`` has distinct pairs of ``session_id`` and ``product_id``.  The products of a
    session are gathered in blocks, and each pair of blocks is a row of its own, so the many
    pairs of a session with very many products are made by many tasks.  Nothing is left out.
    """
    sizes = clicked.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_products)
    # Few sessions need more than one block.
    blocks = F.ceil(F.coalesce("n", F.lit(1)) / block_products).cast("int")
    placed = clicked.join(stored_side(sizes), "session_id", "left").withColumn("blocks", blocks) \
        .withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    whole = placed.where("blocks = 1").groupBy("session_id").agg(F.collect_list("product_id").alias("left")) \
        .select("left", F.col("left").alias("right"), F.lit(False).alias("apart"))
    # A block meets every other one, and itself, under a key of their two numbers.
    met = placed.where("blocks > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).groupBy("session_id", "i", "j") \
        .agg(F.collect_list(F.when(F.col("block") == F.col("i"), F.col("product_id"))).alias("left"),
             F.collect_list(F.when(F.col("block") == F.col("j"), F.col("product_id"))).alias("right"))
    return whole.unionByName(met.select("left", "right", (F.col("i") < F.col("j")).alias("apart"))) \
        .select(F.explode("left").alias("x"), "right", "apart").select("x", F.explode("right").alias("y"), "apart") \
        .where("apart OR x < y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")) \
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def also_clicked(actions: DataFrame, n: int = 10, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product the ``n`` most similar others, by the sessions that clicked both.

    Similarity is the share of the sessions that clicked either product that clicked both.
    Ties go to more shared sessions, then to the smaller product id.
    """
    clicked = actions.where("click_product_id > -1") \
        .select("session_id", F.col("click_product_id").alias("product_id")).distinct()
    totals = clicked.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    pairs = shared_sessions(clicked, block_products)
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("product_id").alias(side), F.col("sessions").alias(f"{side}_sessions")), side)
    alike = pairs.withColumn("similarity", F.col("shared") / (F.col("a_sessions") + F.col("b_sessions") - F.col("shared")))
    both = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("shared_sessions"), "other_product_id")
    # Ranking sorts all pairs of a task; evened out, tasks grow in number with the pairs, not in size.
    return alike.hint("rebalance").select(both.alias("p"), F.col("shared").alias("shared_sessions"), "similarity") \
        .select("p.*", "shared_sessions", "similarity") \
        .withColumn("rank_no", F.row_number().over(best).cast("int")).where(F.col("rank_no") <= n)
