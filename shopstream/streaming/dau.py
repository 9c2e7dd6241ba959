"""The real-time DAU job: each user's first launch per day, stored once.

Per micro-batch: parse the launch lines (rejects set aside), keep the
earliest launch per (day, user) within the batch, drop pairs already stored
by an earlier micro-batch (the seen set, checked by the record's own date)
and append the rest to a table partitioned by day.  The first micro-batch
that sees a user on a day wins, even if an earlier launch arrives later, so
the stored rows can differ from the batch DAU table while the keys, and so
the daily counts, always agree.

With ``interval_lines`` the same rule holds for intervals of so many numbers of
``arrival_seq`` within a micro-batch.  A backlog can then be taken in a few large
micro-batches and leaves the rows that one micro-batch per interval would have left,
provided that no interval is split between two of them.

The seen check reads only the days present in the micro-batch (partition
pruning), so its cost follows the batch, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream import schemas
from shopstream.operators import activity
from shopstream.streaming.ads import static_plans
from shopstream.streaming.state import BATCH_ID, StateTable

DEFAULT_INTERVAL = "5 seconds"


class DailyActiveUserStream:
    """State and micro-batch logic of the real-time DAU job."""

    def __init__(self, state_dir: str, compact_every: int = 10, interval_lines: int | None = None):
        cols = [f for f in schemas.STARTUP_LOG.split(", ") if not f.startswith("log_date ")]
        # Stored (day, user) pairs never repeat across micro-batches, so a
        # snapshot is simply all rows so far.
        self.dau = StateTable(state_dir, "dau", ", ".join(cols) + ", log_date STRING",
                              ("log_date",), merge=lambda rows: rows)
        self.compact_every = compact_every
        self.interval_lines = interval_lines
        self.rejects = StateTable(state_dir, "rejects",
                                  "arrival_seq BIGINT, value STRING, reason STRING")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        classified = activity.classify_launch_lines(lines).persist()
        try:
            self.rejects.write(classified.where(F.col("reason").isNotNull())
                               .select("arrival_seq", "value", "reason"), batch_id)
            launches = (classified.where(F.col("reason").isNull())
                        .select(*activity.LAUNCH_COLUMNS))
            firsts = activity.daily_active_users(launches, self.interval_lines).persist()
            try:
                days = [r["log_date"] for r in firsts.select("log_date").distinct().collect()]
                seen = (self.dau.read(spark, before=batch_id)
                        .where(F.col("log_date").isin(days) if days else F.lit(False))
                        .select("log_date", "uid"))
                new = firsts.join(seen, ["log_date", "uid"], "left_anti")
                self.dau.write(new, batch_id)
            finally:
                firsts.unpersist()
        finally:
            classified.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.dau.compact(spark, batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        """The stored DAU rows (launch columns)."""
        return self.dau.read(spark).drop(BATCH_ID).select(*activity.LAUNCH_COLUMNS)

    def start(self, lines: DataFrame, checkpoint_dir: str, trigger: dict | None = None
              ) -> StreamingQuery:
        return (lines.writeStream.foreachBatch(static_plans(self.process, lines.sparkSession))
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or {"processingTime": DEFAULT_INTERVAL}))
                .start())
