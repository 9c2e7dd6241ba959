"""Column expressions shared by the operators.

Everything here builds a :class:`pyspark.sql.Column` from built-in functions,
so it stays inside the JVM and whole-stage code generation.
"""

from shopstream.functions.actions import action_kind, is_click
from shopstream.functions.ids import split_ids
from shopstream.functions.keys import colon_key
from shopstream.functions.percent import share_label
from shopstream.functions.ranking import ranking_json
from shopstream.functions.timefmt import floor_div, utc_day, utc_hour, utc_hour_minute

__all__ = [
    "action_kind", "is_click", "split_ids", "colon_key", "share_label", "ranking_json",
    "floor_div", "utc_day", "utc_hour", "utc_hour_minute",
]
