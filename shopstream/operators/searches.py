"""What searches lead to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.actions import action_kind

KINDS = ("click", "order", "pay")


def search_term(keyword: str = "search_keyword") -> Column:
    """The keyword in lower case, with single spaces for white space inside and none around it."""
    return F.trim(F.regexp_replace(F.lower(keyword), r"(?U)\s+", " "))


def search_term_results(actions: DataFrame) -> DataFrame:
    """For each term: its searches, and those followed by a click, an order or a payment.

    A search lasts until the next later time at which its session searches.  Actions at the
    very time of a search count for it.  Equal searches of one session and time are one, and
    blank ones are ignored.  A search without a time leads to nothing.

    Actions are first combined by session and second, so even a session with very many
    actions brings no more than one row a second, and one per search, into the window.
    """
    told = actions.select("session_id", "action_time", F.nullif(search_term(), F.lit("")).alias("term"),
                          action_kind().alias("kind"))
    moments = (told.where(F.col("term").isNotNull() | F.col("kind").isin(*KINDS))
               .groupBy("session_id", "action_time", "term")
               .agg(*[F.max(F.col("kind") == k).alias(k) for k in KINDS]))
    # The searches of one time share a stretch, named after that time, with all that follows.
    up_to_now = Window.partitionBy("session_id").orderBy("action_time")
    began = F.last(F.when(F.col("term").isNotNull(), F.col("action_time")), ignorenulls=True).over(up_to_now)
    stretch = Window.partitionBy("session_id", "began")
    timed = F.col("action_time").isNotNull()
    found = moments.withColumn("began", began).select(
        "term", *[(F.max(k).over(stretch) & timed).alias(k) for k in KINDS])
    return (found.where("term IS NOT NULL").groupBy("term")
            .agg(F.count(F.lit(1)).alias("searches"), *[F.count_if(k).alias(f"{k}_searches") for k in KINDS])
            .withColumn("click_rate", F.col("click_searches") / F.col("searches")))
