"""Joining each row to the latest earlier event of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timefmt import floor_div


def latest_before(rows: DataFrame, events: DataFrame, key: str, window_ms: int,
                  slot_ms: int = 600_000) -> DataFrame:
    """``rows`` with ``match``: the latest event of their key in the ``window_ms`` up to them.

    Both tables have ``key`` and ``ts`` (epoch milliseconds); an event at the very time of a
    row counts, one exactly ``window_ms`` earlier does not.  Among events of equal time the
    one with the largest ``seq`` wins.  ``match`` is a struct with the event's columns, null
    where there is none.  Rows stay as often as they occur, and without a key or time they
    match nothing.

    Time is cut into slots of ``slot_ms``.  Keys are sorted slot by slot, so a key with very
    many rows spreads over its slots.  What crosses from one slot to the next is a single
    event, found over one summary row per key and slot.
    """
    def slotted(df: DataFrame, is_row: bool) -> DataFrame:
        others = F.struct(*[F.col(c) for c in df.columns])
        return df.select(F.col(key).alias("k"), floor_div("ts", slot_ms).alias("slot"), "ts",
                         F.lit(is_row).alias("is_row"), others.alias("row" if is_row else "event"))

    order = F.struct("ts", "seq")
    last = slotted(events.where(F.col(key).isNotNull() & F.col("ts").isNotNull()), False) \
        .withColumn("seq", F.col("event.seq"))
    asked = slotted(rows, True)
    # The last event before each slot that has rows.
    slots = last.groupBy("k", "slot").agg(F.max_by("event", order).alias("event")) \
        .unionByName(asked.select("k", "slot").distinct(), allowMissingColumns=True) \
        .groupBy("k", "slot").agg(F.first("event", ignorenulls=True).alias("event"))
    earlier = Window.partitionBy("k").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select("k", "slot", F.last("event", ignorenulls=True).over(earlier).alias("event")) \
        .where("event IS NOT NULL") \
        .select("k", "slot", F.col("event.ts").alias("ts"), F.lit(False).alias("is_row"), "event",
                F.col("event.seq").alias("seq"))
    timeline = last.unionByName(carried).unionByName(asked, allowMissingColumns=True)
    up_to_now = Window.partitionBy("k", "slot").orderBy("ts", "is_row", "seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("match", F.last("event", ignorenulls=True).over(up_to_now)).where("is_row")
    in_window = F.col("match.ts") > F.col("ts") - F.lit(window_ms)
    return found.select("row.*", F.when(in_window, F.col("match")).alias("match"))
