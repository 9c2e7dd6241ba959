"""Devices that many accounts use, a sign of fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timefmt import MS_PER_HOUR, floor_div, utc_day

DEFAULT_WINDOW_MS = 24 * MS_PER_HOUR
DEFAULT_ACCOUNTS = 3


def shared_devices(events: DataFrame, window_ms: int = DEFAULT_WINDOW_MS, accounts: int = DEFAULT_ACCOUNTS,
                   slot_ms: int = 600_000) -> DataFrame:
    """Per device (``mid``) and day, the first event at which ``accounts`` or more used it.

    At an event, the accounts (``uid``) with an event on the device in the ``window_ms`` up to
    it use the device; one exactly ``window_ms`` earlier does not count.  Repeated events
    change nothing.  Returns ``alert_ts`` and ``uid_count``, the accounts at that time.

    An account joins a device with its first event and leaves it ``window_ms`` after its last,
    so the users at any time are a running sum of those who joined and left.  It is taken
    slot by slot, with one row carried into each, so a device with very many events spreads
    over its slots.
    """
    slot_ms = min(slot_ms, window_ms)
    # Within a slot an account can't leave: only its first and last event there matter.
    stays = (events.groupBy("mid", "uid", floor_div("ts", slot_ms).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    account = Window.partitionBy("mid", "uid").orderBy("slot")
    stays = stays.withColumns({"joined": F.coalesce(F.col("first") - F.lag("last").over(account) >= window_ms, F.lit(True)),
                               "left": F.coalesce(F.lead("first").over(account) - F.col("last") >= window_ms, F.lit(True))})
    steps = stays.select("mid", F.inline(F.array(
        F.struct(F.col("first").alias("ts"), F.col("joined").cast("long").alias("step")),
        F.struct((F.col("last") + window_ms).alias("ts"), (-F.col("left").cast("long")).alias("step")))))
    moments = (steps.withColumn("is_event", F.lit(False))
               .unionByName(events.select("mid", "ts", F.lit(0).cast("long").alias("step"), F.lit(True).alias("is_event")))
               .groupBy("mid", floor_div("ts", slot_ms).alias("slot"), "ts")
               .agg(F.sum("step").alias("step"), F.max("is_event").alias("is_event")))
    earlier = Window.partitionBy("mid").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("mid", "slot").agg(F.sum("step").alias("step"))
               .select("mid", "slot", (F.col("slot") * slot_ms).alias("ts"), F.sum("step").over(earlier).alias("step"),
                       F.lit(False).alias("is_event")))
    # The frame takes in all rows of equal time.
    until_now = Window.partitionBy("mid", "slot").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (moments.unionByName(carried).withColumn("users", F.sum("step").over(until_now))
            .where(F.col("is_event") & (F.col("users") >= accounts))
            .groupBy("mid", utc_day("ts").alias("log_date"))
            .agg(F.min("ts").alias("alert_ts"), F.min_by("users", "ts").alias("uid_count")))
