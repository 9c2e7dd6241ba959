"""The kind of a user action, implied by which columns are filled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_click(click_category_id: str = "click_category_id") -> Column:
    """A click has a category id that is neither null nor the -1 placeholder."""
    c = F.col(click_category_id)
    return c.isNotNull() & (c != F.lit(-1))


def action_kind() -> Column:
    """'click', 'order', 'pay' or 'none'; the first match wins."""
    return (F.when(is_click(), F.lit("click"))
            .when(F.col("order_category_ids").isNotNull(), F.lit("order"))
            .when(F.col("pay_category_ids").isNotNull(), F.lit("pay"))
            .otherwise(F.lit("none")))
