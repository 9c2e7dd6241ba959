"""Daily ad clicks, published once when the day is over.

A running total keeps every day in its state, in case a late click changes it.  Here a
day closes with the first click, by order of arrival, that is ``lateness`` or more past
the day's end.  Its counts are then published, never revised, and leave the state; clicks
of the day that arrive later are set aside.  So the state holds the counts of the days
still open, however long the stream runs.

What is late follows from the order of arrival alone, not from where a micro-batch ends.

Tables under ``state_dir``:

``open_0``, ``open_1``
    Counts of the open days after the last micro-batch and after the one before.  Each
    micro-batch reads one and replaces the other, so it can be repeated after a crash.
``closed_0``, ``closed_1``
    The first day that is still open, kept in the same way.
``published``, ``late``, ``rejects``
    Counts of closed days, clicks that came too late, and malformed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream import schemas
from shopstream.functions.timefmt import MS_PER_DAY, MS_PER_HOUR, floor_div, utc_day
from shopstream.operators import ads
from shopstream.operators.joins import broadcast_if_small
from shopstream.session import path_join
from shopstream.sinks.files import write_partitioned
from shopstream.streaming.ads import static_plans
from shopstream.streaming.state import StateTable

KEYS = ["day", "area", "city", "ad_id"]
COUNTS = "day_no BIGINT, day STRING, area STRING, city STRING, ad_id STRING, click_count BIGINT"
LONG_MIN = -(1 << 63)


def closing_places(clicks: DataFrame) -> DataFrame:
    """For each ``day_no`` of ``clicks``, the ``arrival_seq`` that closes it, null if none does.

    ``opens`` is the first day that a click leaves open.  There is one row per day before
    the window, which therefore needs no partitions.
    """
    marks = clicks.groupBy("opens").agg(F.min("arrival_seq").alias("place")) \
        .select("opens", "place", F.lit(None).cast("bigint").alias("day_no")) \
        .unionByName(clicks.select((F.col("day_no") + 1).alias("opens"), F.lit(None).cast("bigint").alias("place"),
                                   "day_no").distinct())
    later = Window.partitionBy(F.lit(0)).orderBy(F.col("opens").desc())  # Days of equal rank count as well.
    return marks.withColumn("closed_by", F.min("place").over(later)).where("day_no IS NOT NULL").select("day_no", "closed_by")


class AdDayCloseStream:
    """State and micro-batch logic of the daily click counts; lines must come in order of arrival."""

    def __init__(self, state_dir: str, lateness_ms: int = MS_PER_HOUR):
        if lateness_ms < 0:
            raise ValueError("lateness_ms must not be negative")
        self.state_dir = state_dir
        self.lateness_ms = lateness_ms
        self.published = StateTable(state_dir, "published", COUNTS)
        self.late = StateTable(state_dir, "late", "arrival_seq BIGINT, ts BIGINT, day STRING, area STRING, city STRING, "
                                                  "user_id STRING, ad_id STRING")
        self.rejects = StateTable(state_dir, "rejects", "arrival_seq BIGINT, value STRING, reason STRING")

    def _slot(self, name: str, batch_id: int) -> str:
        return path_join(self.state_dir, f"{name}_{batch_id % 2}")

    def _read_slot(self, spark: SparkSession, name: str, batch_id: int, ddl: str) -> DataFrame:
        schema = schemas.struct_of(ddl)
        if batch_id < 0:
            return schemas.empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(self._slot(name, batch_id))

    def open_counts(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The counts of days still open after micro-batch ``batch_id``, one of the last two."""
        return self._read_slot(spark, "open", batch_id, COUNTS)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        classified = ads.classify_ad_lines(lines).persist()
        try:
            self.rejects.write(classified.where("reason IS NOT NULL"), batch_id)
            # A click ``lateness`` or more past the end of a day leaves only later days open.
            reach = f"greatest(ts, {LONG_MIN + 1 + self.lateness_ms}) - {self.lateness_ms}"
            clicks = classified.where("reason IS NULL").withColumns(
                {"day": utc_day("ts"), "day_no": floor_div("ts", MS_PER_DAY), "opens": floor_div(reach, MS_PER_DAY)})
            opened = self._read_slot(spark, "closed", batch_id - 1, "first_open BIGINT").first()
            before = opened.first_open if opened else None
            newest = clicks.agg(F.max("opens")).first()[0]
            first_open = max((n for n in (before, newest) if n is not None), default=None)

            was_closed = F.lit(False) if before is None else F.col("day_no") < before
            placed = clicks.join(broadcast_if_small(closing_places(clicks)), "day_no") \
                .withColumn("is_late", was_closed | F.coalesce(F.col("arrival_seq") > F.col("closed_by"), F.lit(False)))
            self.late.write(placed.where("is_late"), batch_id)

            on_time = placed.where("NOT is_late").withColumn("click_count", F.lit(1).cast("bigint"))
            columns = ["day_no", *KEYS]
            counts = self.open_counts(spark, batch_id - 1).unionByName(on_time.select(*columns, "click_count")) \
                .groupBy(*columns).agg(F.sum("click_count").alias("click_count")).persist()
            try:
                is_closed = F.lit(False) if first_open is None else F.col("day_no") < first_open
                self.published.write(counts.where(is_closed), batch_id)
                write_partitioned(counts.where(~is_closed), self._slot("open", batch_id), [])
            finally:
                counts.unpersist()
            write_partitioned(spark.range(1).select(F.lit(first_open).cast("bigint").alias("first_open")),
                              self._slot("closed", batch_id), [])
        finally:
            classified.unpersist()

    def start(self, lines: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return (lines.writeStream.foreachBatch(static_plans(self.process, lines.sparkSession))
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or {"processingTime": "1 minute"}))
                .start())

    def closed_days(self, spark: SparkSession) -> DataFrame:
        """Per closed day, area, city and ad: the published clicks beside those that came late."""
        published = self.published.read(spark).select(*KEYS, "click_count", F.lit(0).cast("bigint").alias("late_count"))
        late = self.late.read(spark).select(*KEYS, F.lit(0).cast("bigint").alias("click_count"),
                                            F.lit(1).cast("bigint").alias("late_count"))
        return published.unionByName(late).groupBy(*KEYS).agg(
            F.sum("click_count").alias("click_count"), F.sum("late_count").alias("late_count"))
