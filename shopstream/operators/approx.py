"""Approximate distinct counts for sizes where exact distinct counting
would need a shuffle of every distinct value.

Each group keeps a fixed-size HyperLogLog sketch (``hll_sketch_agg``), merged
map-side, so the shuffle carries one sketch per group and task whatever the
number of distinct values.  With ``lg_k`` 15 (32,768 buckets, about 16 KB
per sketch) the relative standard error is about 0.6%, so 2% is more than
three standard errors; small counts are kept nearly exact by the sketch's
list mode.  The sketch is a single binary buffer, which keeps code
generation small (the older ``approx_count_distinct`` turns every register
word into its own buffer column).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.actions import is_click

DEFAULT_LG_K = 15


def distinct_estimate(df: DataFrame, keys: list[str], value: str, name: str,
                      lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per group of ``keys``, the estimated number of distinct ``value``s.

    The sketch ignores empty strings, so every value gets a one-character
    prefix first: an empty text is a distinct value, a null is none.
    """
    marked = F.concat(F.lit("#"), F.col(value).cast("string"))
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_k)).cast("double").alias(name))


def category_session_reach(actions: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct sessions per clicked category id (text)."""
    clicks = actions.where(is_click()).select(
        F.col("click_category_id").cast("string").alias("category_id"), "session_id")
    return distinct_estimate(clicks, ["category_id"], "session_id", "sessions_estimate", lg_k)
