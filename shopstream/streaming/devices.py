"""Alerts on devices that many accounts use, raised while app logs come in.

A micro-batch looks again at the devices it holds, on the days its events can change, so
alerts do not depend on the order of events or on where a micro-batch ends.  A late event
can only move an alert of its day to an earlier time or raise its number of accounts; the
stored alert is then replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.timefmt import MS_PER_DAY, floor_div
from shopstream.operators import intake
from shopstream.operators.devices import DEFAULT_ACCOUNTS, DEFAULT_WINDOW_MS, shared_devices
from shopstream.session import path_join
from shopstream.sinks.keyed import KeyedTable
from shopstream.streaming.ads import static_plans
from shopstream.streaming.state import StateTable


def device_events(raw: DataFrame) -> DataFrame:
    """Device, account, time and day number of the in-app events that name both."""
    events = intake.parse_events(intake.stamp_and_route(intake.classify_bodies(raw)))
    return (events.where((F.col("mid") != "") & (F.col("uid") != ""))
            .select("mid", "uid", "ts", floor_div("ts", MS_PER_DAY).alias("day_no")))


class DeviceAlertStream:
    """State and micro-batch logic of the device alerts.

    ``events`` holds the distinct events by day, ``alerts`` one row per device and day.
    """

    def __init__(self, state_dir: str, window_ms: int = DEFAULT_WINDOW_MS, accounts: int = DEFAULT_ACCOUNTS,
                 compact_every: int = 10):
        self.window_ms = window_ms
        self.accounts = accounts
        self.compact_every = compact_every
        self.events = StateTable(state_dir, "events", "mid STRING, uid STRING, ts BIGINT, day_no BIGINT", ("day_no",),
                                 merge=lambda rows: rows.select("mid", "uid", "ts", "day_no").distinct())
        self.alerts = KeyedTable(path_join(state_dir, "alerts"), ["mid", "log_date"],
                                 "mid STRING, log_date STRING, alert_ts BIGINT, uid_count BIGINT", ("log_date",),
                                 compact_every=compact_every)

    def process(self, raw: DataFrame, batch_id: int) -> None:
        spark = raw.sparkSession
        self.events.write(device_events(raw).distinct(), batch_id)
        new = self.events.read_log(spark, batch_id)
        days = {r.day_no for r in new.select("day_no").distinct().collect()}
        reach = -(-self.window_ms // MS_PER_DAY)
        changed = {day + n for day in days for n in range(reach + 1)}
        needed = {day - n for day in changed for n in range(reach + 1)}
        known = self.events.read(spark, upto=batch_id).where(F.col("day_no").isin(sorted(needed)) if days else F.lit(False))
        # The search for shared devices goes through the events twice.
        touched = known.join(new.select("mid").distinct(), "mid", "left_semi").persist()
        try:
            found = shared_devices(touched, self.window_ms, self.accounts)
            day_no = floor_div("alert_ts", MS_PER_DAY)
            self.alerts.upsert(found.where(day_no.isin(sorted(changed)) if days else F.lit(False)), batch_id)
        finally:
            touched.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.events.compact(spark, batch_id)

    def start(self, raw: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        return (raw.writeStream.foreachBatch(static_plans(self.process, raw.sparkSession))
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**(trigger or {"processingTime": "10 seconds"}))
                .start())

    def table(self, spark: SparkSession) -> DataFrame:
        """The alerts so far."""
        return self.alerts.read(spark)
