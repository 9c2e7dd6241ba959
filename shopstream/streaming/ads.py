"""The real-time ad job: gate, ban list, running per-city totals, rankings.

One ``foreachBatch`` query feeds every result.  The gate uses event-time
batches (``floor(ts / batch_ms)``), so the final tables equal the batch
reports over the same lines whatever the micro-batch boundaries and however
late a line arrives.  A late click can move a user's ban to an earlier
batch; the clicks that the earlier ban now blocks are then taken back out of
the totals they were counted in.

State, under ``state_dir`` (see :class:`shopstream.streaming.state.StateTable`):

``clicks``
    Click counts per (user, day, ad, area, city, batch, pane, minute): the
    per-day counters the ban is decided on and the history a retraction reads.
    A micro-batch logs each click as a count of one, since hardly two share all
    of these; a compaction adds up those that do.  Batch, pane and minute follow
    from the time of the newest click and are not stored.
``bans``
    A log of (user, ban batch) whenever a ban appears or moves earlier; the
    current ban is the smallest logged batch, so bans never expire.
``city_totals``
    A log of the new total of every (day, area, city, ad) a micro-batch
    changed: the running totals, emitted per micro-batch.
``rankings``
    A log of the top-n ranking (JSON and rows) of every (day, area) touched.
``window_state``, ``publications``, ``progress``
    The clicks of the last hour (per user, ad, event-time batch and slide
    pane), the last-hour counts per ad and minute
    published for the newest slide end, and that slide end.  Each
    micro-batch writes a new window snapshot from the previous one and its
    own clicks, dropping panes that fell out of the window, so this state
    stays bounded; snapshots this run wrote are removed once two newer ones
    exist.
``rejects``
    Malformed lines.

Per micro-batch the work is bounded by what it touches: the click history of
the days and (user, day, ad) groups it changed, the full history only of
users whose ban moved, and the totals of the keys it changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions.ranking import ranking_json
from shopstream.functions.timefmt import MS_PER_DAY, MS_PER_MINUTE, floor_div, utc_day, utc_hour_minute
from shopstream.operators import ads
from shopstream.operators.joins import DEFAULT_BROADCAST_ROWS
from shopstream.streaming.state import BATCH_ID, StateTable, latest_per_key

CITY_KEY = ["day", "area", "city", "ad_id"]
GROUP_KEY = ["user_id", "day", "ad_id"]
DEFAULT_SLIDE_MS = 6_000
# Stands in the state for the day of a click whose time lies beyond the calendar: unlike
# null it equals itself in joins and filters.
NO_DAY = "undated"
HOUR_MS = 3_600_000
ROWS_PER_PARTITION = 10_000
LEAST_PARTITIONS = 3
ROWS_PER_FILE = 50_000


class AdClickStream:
    """State and micro-batch logic of the real-time ad job.

    ``publish_last_hour`` keeps the last-hour publication up to date after
    every micro-batch; without it the last-hour counts are still available
    from the state on demand (:meth:`last_hour_at`, :meth:`final_last_hour`).
    """

    def __init__(self, state_dir: str, threshold: int = ads.DEFAULT_THRESHOLD,
                 batch_ms: int = ads.DEFAULT_BATCH_MS, top_n: int = ads.DEFAULT_TOP_N,
                 slide_ms: int = DEFAULT_SLIDE_MS, window_ms: int = HOUR_MS,
                 publish_last_hour: bool = True, compact_every: int = 10):
        self.state_dir = state_dir
        self.compact_every = compact_every
        self.publish_last_hour = publish_last_hour
        self._own_snapshots: list[int] = []
        self.threshold = threshold
        self.batch_ms = batch_ms
        self.top_n = top_n
        self.slide_ms = slide_ms
        self.window_ms = window_ms
        self.clicks = StateTable(
            state_dir, "clicks",
            "user_id STRING, ad_id STRING, area STRING, city STRING, n BIGINT, max_ts BIGINT, day STRING",
            ("day",), merge=self._sum_clicks)
        self.bans = StateTable(state_dir, "bans", "user_id STRING, ban_batch BIGINT",
                               merge=_earliest_ban)
        self.city_totals = StateTable(
            state_dir, "city_totals",
            "area STRING, city STRING, ad_id STRING, click_count BIGINT, day STRING", ("day",),
            merge=latest_per_key(CITY_KEY, ["click_count"]))
        self.rankings = StateTable(
            state_dir, "rankings",
            "area STRING, ranking STRING, "
            "entries ARRAY<STRUCT<rank_no: INT, ad_id: STRING, click_count: BIGINT>>, "
            "day STRING", ("day",),
            merge=latest_per_key(["day", "area"], ["ranking", "entries"]))
        self.publications = StateTable(
            state_dir, "publications",
            "as_of_ms BIGINT, ad_id STRING, minute TIMESTAMP, minute_label STRING, "
            "click_count BIGINT")
        self.window_state = StateTable(
            state_dir, "window_state",
            "user_id STRING, ad_id STRING, batch BIGINT, pane BIGINT, minute_ms BIGINT, "
            "n BIGINT, max_ts BIGINT")
        self.progress = StateTable(state_dir, "progress", "as_of_ms BIGINT, has_state BOOLEAN")
        self.rejects = StateTable(state_dir, "rejects",
                                  "arrival_seq BIGINT, value STRING, reason STRING")

    # -- micro-batch --------------------------------------------------------

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of lines (``arrival_seq``, ``value``)."""
        spark = lines.sparkSession
        # Each line is split once; the clicks and the malformed lines are both taken from here.
        found = self._classified(lines).persist()
        bans = None
        try:
            usable = F.col("reason").isNull()
            info = found.agg(F.collect_set(F.when(usable, F.col("day"))).alias("days"),
                             F.count_if(usable).alias("rows")).first()
            delta = self._timed(found.where(usable))
            self.rejects.write(found.where(~usable), batch_id)
            # Gathered by day, so that later micro-batches read a few files of it and not one a task and day.
            piece = F.pmod("arrival_seq", F.lit(info["rows"] // ROWS_PER_FILE + 1))
            self.clicks.write(delta.repartition("day", piece), batch_id)
            bans, known, changes = self._bans(spark, delta, info["days"], info["rows"], batch_id)
            gate = broadcast_up_to(bans.select("user_id", "ban_batch"), known)
            changed = broadcast_up_to(bans.where("moved"), changes) if changes else None
            self._update_totals(spark, delta, info["days"], changed, gate, batch_id)
            if self.publish_last_hour:
                self._publish_last_hour(spark, delta, gate, batch_id)
            if changes:
                # Last, as the kept bans are read from the folder that this writes to.
                self.bans.write(in_one_task_if_few(bans.where("moved"), known), batch_id)
        finally:
            found.unpersist()
            if bans is not None:
                bans.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            for table in (self.clicks, self.bans, self.city_totals, self.rankings):
                table.compact(spark, batch_id)

    def _classified(self, lines: DataFrame) -> DataFrame:
        """The lines as rows of the click state, each a count of one, or with the ``reason`` why not."""
        return ads.with_batch_and_day(ads.classify_ad_lines(lines), self.batch_ms).select(
            "arrival_seq", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason",
            "user_id", "ad_id", "area", "city", F.lit(1).cast("bigint").alias("n"), F.col("ts").alias("max_ts"),
            F.coalesce("day", F.lit(NO_DAY)).alias("day"))

    def _timed(self, clicks: DataFrame) -> DataFrame:
        """Add the batch, slide pane and minute of rows of the click state."""
        return clicks.withColumns({
            "batch": floor_div("max_ts", self.batch_ms),
            "pane": floor_div("max_ts", self.slide_ms),
            "minute_ms": floor_div("max_ts", MS_PER_MINUTE) * F.lit(MS_PER_MINUTE),
        })

    def _history(self, spark: SparkSession, before: int | None = None, upto: int | None = None) -> DataFrame:
        return self._timed(self.clicks.read(spark, before=before, upto=upto))

    def _sum_clicks(self, rows: DataFrame) -> DataFrame:
        return (self._timed(rows)
                .groupBy("user_id", "day", "ad_id", "area", "city", "batch", "pane", "minute_ms")
                .agg(F.sum("n").alias("n"), F.max("max_ts").alias("max_ts")))

    def current_bans(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        return (self.bans.read(spark, upto=upto).groupBy("user_id")
                .agg(F.min("ban_batch").alias("ban_batch")))

    def _bans(self, spark: SparkSession, delta: DataFrame, days: list, rows: int,
              batch_id: int) -> tuple[DataFrame, int, int]:
        """The ban of each banned user (``ban_batch``), beside the one before this micro-batch
        (``old_ban``) and whether it ``moved``: a kept frame, its rows and those that moved.

        Only the groups this micro-batch touched can change a ban, and of these only the ones
        of users with more clicks than the threshold, so the running sums see few clicks.
        """
        none = F.lit(None).cast("bigint")
        bans = self.current_bans(spark, upto=batch_id - 1).select(
            "user_id", F.col("ban_batch").alias("old_ban"), none.alias("new_ban"))
        history = (self._history(spark, upto=batch_id)
                   .where(F.col("day").isin(days) if days else F.lit(False)))
        if rows <= DEFAULT_BROADCAST_ROWS:
            # A larger micro-batch touches much of its days; looking at all their groups
            # takes less than sorting out the others, whose bans stay as they are.
            history = history.join(F.broadcast(delta.select(*GROUP_KEY)), GROUP_KEY, "left_semi")
        busy = (history.groupBy("user_id").agg(F.sum("n").alias("total"))
                .where(F.col("total") > self.threshold).select("user_id").persist())
        try:
            count = busy.count()
            if count:
                found = ads.ban_batches_from_counts(
                    history.join(broadcast_up_to(busy, count), "user_id", "left_semi")
                    .groupBy(*GROUP_KEY, "batch").agg(F.sum("n").alias("n")), self.threshold)
                bans = bans.unionByName(found.select("user_id", none.alias("old_ban"),
                                                     F.col("ban_batch").alias("new_ban")))
            bans = (bans.groupBy("user_id").agg(F.min("old_ban").alias("old_ban"), F.min("new_ban").alias("new_ban"))
                    .select("user_id", "old_ban", F.least("old_ban", "new_ban").alias("ban_batch"),
                            (F.col("old_ban").isNull() | (F.col("new_ban") < F.col("old_ban"))).alias("moved"))
                    .persist())
            return (bans, *bans.agg(F.count(F.lit(1)), F.count_if("moved")).first())
        finally:
            busy.unpersist()

    def _update_totals(self, spark: SparkSession, delta: DataFrame, days: list,
                       changed: DataFrame | None, bans: DataFrame, batch_id: int) -> None:
        """Log the new total of every key whose count changed, and the new ranking of its
        (day, area).

        Stored totals and changes are added up in one aggregation, from which both are written.
        """
        none = F.lit(None).cast("bigint")
        change = self._accepted(delta, bans).select(*CITY_KEY, F.col("n").alias("change"))
        minus = None
        if changed is not None:
            # Clicks counted before this micro-batch whose user is now banned earlier.
            minus = (self._history(spark, before=batch_id)
                     .join(changed, "user_id")
                     .where((F.col("batch") > F.col("ban_batch"))
                            & (F.col("old_ban").isNull()
                               | (F.col("batch") <= F.col("old_ban"))))
                     .groupBy(*CITY_KEY).agg((-F.sum("n")).alias("change")).persist())
            days = {*days, *(r["day"] for r in minus.select("day").distinct().collect())}
            change = change.unionByName(minus)
        stored = (self.city_totals.read(spark, before=batch_id)
                  .where(F.col("day").isin(sorted(days)) if days else F.lit(False)))
        totals = (stored.select(*CITY_KEY, "click_count", BATCH_ID, none.alias("change"))
                  .unionByName(change.select(*CITY_KEY, none.alias("click_count"), none.alias(BATCH_ID), "change"))
                  .groupBy(*CITY_KEY)
                  .agg(F.max_by("click_count", BATCH_ID).alias("old"), F.sum("change").alias("change"))
                  .select(*CITY_KEY, (F.coalesce("old", F.lit(0)) + F.coalesce("change", F.lit(0)))
                          .cast("bigint").alias("click_count"),
                          (F.coalesce("change", F.lit(0)) != 0).alias("changed"))
                  .persist())
        try:
            rows = in_one_task_if_few(totals, totals.count())
            # The totals go last: they are read from the folder that this writes to.
            self._update_rankings(rows, batch_id)
            self.city_totals.write(rows.where("changed"), batch_id)
        finally:
            totals.unpersist()
            if minus is not None:
                minus.unpersist()

    def _update_rankings(self, totals: DataFrame, batch_id: int) -> None:
        """Re-rank every (day, area) with a changed total; ``totals`` has all keys of its day."""
        touched = totals.where("changed").select("day", "area").distinct()
        ranked = ads.top_ads(ads.clicks_by_area(totals.where(F.col("click_count") > 0)), self.top_n)
        entries = (ranked.groupBy("day", "area")
                   .agg(F.array_sort(F.collect_list(F.struct("rank_no", "ad_id", "click_count")))
                        .alias("entries")))
        rows = (touched.join(entries, ["day", "area"], "left")
                .withColumn("ranking", F.when(F.col("entries").isNotNull(),
                                              ranking_json("entries", "ad_id", "click_count"))))
        self.rankings.write(rows, batch_id)

    def _publish_last_hour(self, spark: SparkSession, delta: DataFrame, bans: DataFrame,
                           batch_id: int) -> None:
        """Advance the bounded window state and publish the last-hour counts.

        The slide end is the last one not after the newest accepted click.
        Panes before its window are dropped from the new snapshot.  A late line
        can ban the user of the newest clicks and so move the slide end back;
        the window is then rebuilt from the full click state.
        """
        cols = ["user_id", "ad_id", "batch", "pane", "minute_ms"]
        prev = (self.progress.read(spark, before=batch_id)
                .agg(F.max_by(F.struct("as_of_ms", "has_state", BATCH_ID), BATCH_ID).alias("p"))
                .first()["p"])
        parts = [delta.select(*cols, "n", "max_ts")]
        if prev is not None and prev["has_state"]:
            parts.append(self.window_state.read_log(spark, prev[BATCH_ID])
                         .select(*cols, "n", "max_ts"))
        combined = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        as_of = self._slide_end(combined, bans)
        if prev is not None and (as_of is None or as_of < prev["as_of_ms"]):
            combined = self._history(spark, upto=batch_id).select(*cols, "n", "max_ts")
            as_of = self._slide_end(combined, bans)
        if as_of is None:
            if prev is None:
                return
            as_of = prev["as_of_ms"]
        lower = (as_of - self.window_ms) // self.slide_ms
        window = (combined.where(F.col("pane") >= lower).groupBy(*cols)
                  .agg(F.sum("n").alias("n"), F.max("max_ts").alias("max_ts")).persist())
        try:
            count = window.count()
            snapshot = in_one_task_if_few(window, count)
            self.publications.write(
                self._last_hour(self._accepted(snapshot, bans), as_of)
                .withColumn("as_of_ms", F.lit(as_of).cast("bigint")), batch_id)
            # After the publication, as the window is read from the folder that this writes to.
            self.window_state.write(snapshot, batch_id)
        finally:
            window.unpersist()
        self.progress.write(spark.range(0, 1, 1, 1).select(F.lit(as_of).cast("bigint").alias("as_of_ms"),
                                                  F.lit(count > 0).alias("has_state")), batch_id)
        self._drop_old_snapshots(spark, batch_id)

    def _slide_end(self, rows: DataFrame, bans: DataFrame) -> int | None:
        """The last slide end not after the newest accepted click of ``rows``."""
        newest = self._accepted(rows, bans).agg(F.max("max_ts")).first()[0]
        return None if newest is None else newest // self.slide_ms * self.slide_ms

    def _drop_old_snapshots(self, spark: SparkSession, batch_id: int) -> None:
        """Remove window snapshots this run wrote, keeping the newest two."""
        self._own_snapshots = sorted(set(self._own_snapshots) | {batch_id})
        stale, self._own_snapshots = self._own_snapshots[:-2], self._own_snapshots[-2:]
        self.window_state.drop_batches(spark, self.window_state.path, set(stale))

    @staticmethod
    def _accepted(rows: DataFrame, bans: DataFrame) -> DataFrame:
        return (rows.join(bans, "user_id", "left")
                .where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch"))))

    def _last_hour(self, accepted: DataFrame, as_of_ms: int) -> DataFrame:
        lo, hi = (as_of_ms - self.window_ms) // self.slide_ms, as_of_ms // self.slide_ms
        recent = accepted.where((F.col("pane") >= lo) & (F.col("pane") < hi))
        return (recent.groupBy("ad_id", "minute_ms").agg(F.sum("n").alias("click_count"))
                .select("ad_id", F.timestamp_micros(F.try_multiply("minute_ms", F.lit(1000)))
                        .alias("minute"),
                        utc_hour_minute("minute_ms").alias("minute_label"),
                        F.col("click_count").cast("bigint")))

    def latest_publication(self, spark: SparkSession) -> DataFrame:
        """The newest last-hour publication (ad_id, minute, minute_label, click_count)."""
        pubs = self.publications.read(spark)
        newest = self.progress.read(spark).agg(F.max(BATCH_ID).alias("b")).first()["b"]
        if newest is None:
            return pubs.select("ad_id", "minute", "minute_label", "click_count").limit(0)
        return (pubs.where(F.col(BATCH_ID) == newest)
                .select("ad_id", "minute", "minute_label", "click_count"))

    # -- results ------------------------------------------------------------

    def accepted_counts(self, spark: SparkSession, upto: int | None = None,
                        bans: DataFrame | None = None) -> DataFrame:
        """Click-state rows that pass the gate with the current bans."""
        if bans is None:
            bans = self.current_bans(spark, upto=upto)
        return (self._history(spark, upto=upto).join(bans, "user_id", "left")
                .where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch"))))

    def last_hour_at(self, spark: SparkSession, as_of_ms: int, upto: int | None = None,
                     bans: DataFrame | None = None) -> DataFrame:
        """Accepted clicks per ad and minute with ``as_of - window <= ts < as_of``,
        recomputed from the full click state.

        Exact when ``as_of`` and the window are multiples of the slide (the
        state keeps clicks per slide pane).
        """
        lo, hi = (as_of_ms - self.window_ms) // self.slide_ms, as_of_ms // self.slide_ms
        instants = [*range(lo * self.slide_ms, hi * self.slide_ms, MS_PER_DAY), hi * self.slide_ms]
        days = [F.coalesce(utc_day(str(ms)), F.lit(NO_DAY)) for ms in instants]
        recent = (self.accepted_counts(spark, upto, bans)
                  .where(F.col("day").isin(days) & (F.col("pane") >= lo) & (F.col("pane") < hi)))
        return self._last_hour(recent, as_of_ms)

    def final_last_hour(self, spark: SparkSession) -> DataFrame:
        """The publication for the last slide end not after the newest accepted click."""
        as_of = self._slide_end(self._history(spark), self.current_bans(spark))
        if as_of is None:
            return self.publications.read(spark).select(
                "ad_id", "minute", "minute_label", "click_count").limit(0)
        return self.last_hour_at(spark, as_of)

    def totals(self, spark: SparkSession) -> DataFrame:
        """Current per-city totals, one row per key with accepted clicks."""
        return (self.city_totals.latest(spark, CITY_KEY, ["click_count"])
                .where(F.col("click_count") > 0)
                .select(_real_day(), *CITY_KEY[1:], "click_count"))

    def ban_table(self, spark: SparkSession) -> DataFrame:
        return self.current_bans(spark)

    def ranking_table(self, spark: SparkSession) -> DataFrame:
        """Current JSON ranking per (day, area)."""
        return (self.rankings.latest(spark, ["day", "area"], ["ranking"])
                .where(F.col("ranking").isNotNull())
                .select(_real_day(), "area", "ranking"))

    def ranking_rows(self, spark: SparkSession) -> DataFrame:
        """Current rankings as rows (day, area, rank_no, ad_id, click_count)."""
        latest = self.rankings.latest(spark, ["day", "area"], ["entries"])
        return (latest.select(_real_day(), "area", F.explode("entries").alias("e"))
                .select("day", "area", "e.rank_no", "e.ad_id", "e.click_count"))

    # -- running ------------------------------------------------------------

    def start(self, lines: DataFrame, checkpoint_dir: str, trigger: dict | None = None,
              query_name: str | None = None) -> StreamingQuery:
        """Start the streaming query over a stream of lines."""
        writer = (lines.writeStream.foreachBatch(static_plans(self.process, lines.sparkSession))
                  .option("checkpointLocation", checkpoint_dir)
                  .trigger(**(trigger or {"processingTime": f"{self.batch_ms} milliseconds"})))
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()


def broadcast_up_to(df: DataFrame, count: int) -> DataFrame:
    """Mark a frame of ``count`` rows for broadcast if that is no more than a broadcast takes."""
    return F.broadcast(df) if count <= DEFAULT_BROADCAST_ROWS else df


def in_one_task_if_few(df: DataFrame, count: int) -> DataFrame:
    """Gather a kept frame of ``count`` rows in one partition if that is no more than a broadcast takes.

    A few rows over many partitions cost a task in each later stage and a file per day each.
    """
    return df.coalesce(1) if count <= DEFAULT_BROADCAST_ROWS else df


def _real_day() -> Column:
    return F.nullif(F.col("day"), F.lit(NO_DAY)).alias("day")


def _earliest_ban(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.min("ban_batch").alias("ban_batch"))


def static_plans(process: Callable[[DataFrame, int], None], spark: SparkSession) -> Callable[[DataFrame, int], None]:
    """Wrap a micro-batch function to plan its queries without adaptive execution.

    A streaming query runs its micro-batches in its own copy of the session,
    so the settings stay with this query.  Micro-batch inputs and state reads
    are small and their sizes are known from the files, so static plans pick
    the same broadcasts, while re-planning after every shuffle stage would
    cost more than the stages themselves.

    The number of shuffle partitions follows the lines of the micro-batch, up to the
    setting of ``spark``: each partition costs a task per stage and a file per day of a
    state table, which later micro-batches must read.
    """
    # Taken here, as a restarted query begins with the settings of its last micro-batch.
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(lines: DataFrame, batch_id: int) -> None:
        conf = lines.sparkSession.conf
        conf.set("spark.sql.adaptive.enabled", "false")
        # State tables have one folder per day and micro-batch; list them in
        # the driver rather than with a Spark job per read.
        conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        rows = lines.count()
        partitions = shuffle_partitions(rows, most)
        conf.set("spark.sql.shuffle.partitions", str(partitions))
        # A backlog can come in a single file; its lines are parsed by all partitions.
        process(lines.repartition(partitions, "arrival_seq") if rows > ROWS_PER_PARTITION else lines, batch_id)

    return run


def shuffle_partitions(rows: int, most: int) -> int:
    """One partition for every ``ROWS_PER_PARTITION`` lines, but a few for the state they meet."""
    return min(most, max(LEAST_PARTITIONS, -(-rows // ROWS_PER_PARTITION)))
