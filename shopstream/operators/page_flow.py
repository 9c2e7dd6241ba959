"""Single-hop page conversion along a page flow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream import schemas

DEFAULT_FLOW = (1, 2, 3, 4, 5, 6, 7)


def flow_pairs(spark: SparkSession, flow: Sequence[int]) -> DataFrame:
    """The distinct adjacent pairs of a flow, as a tiny literal table (built
    in the JVM from literals, so no Python data is shipped)."""
    pairs = sorted({(int(a), int(b)) for a, b in zip(flow, flow[1:])})
    rows = [F.struct(F.lit(a).cast("bigint").alias("from_page"),
                     F.lit(b).cast("bigint").alias("to_page")) for a, b in pairs]
    if not rows:
        return schemas.empty_frame(spark, "from_page BIGINT, to_page BIGINT")
    return spark.range(1).select(F.inline(F.array(*rows)))


def page_flow_conversion(actions: DataFrame, flow: Sequence[int] = DEFAULT_FLOW) -> DataFrame:
    """Moves a->b between consecutive actions of a session, over visits to a.

    Actions are ordered within a session by ``action_time`` text, then page, repeats kept.
    One shuffle by session finds each action's next page.  What is counted then, pages of the
    flow by next page, is a small table that gives both the moves and the visits.  ``rate``
    is null when the page has no visits.
    """
    pairs = flow_pairs(actions.sparkSession, flow)
    pages = sorted({int(p) for p in flow})
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    hops = (actions.where(F.col("page_id").isNotNull())
            .select(F.col("page_id").alias("from_page"), F.lead("page_id").over(w).alias("next_page"))
            .where(F.col("from_page").isin(pages))
            .groupBy("from_page", "next_page").agg(F.count(F.lit(1)).alias("n")))
    moved = F.when(F.col("next_page") == F.col("to_page"), F.col("n"))
    return (pairs.join(hops, "from_page", "left").groupBy("from_page", "to_page")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
                   for c, name in ((moved, "moves"), (F.col("n"), "visits"))])
            .withColumn("rate", F.when(F.col("visits") > 0, F.col("moves") / F.col("visits"))))
