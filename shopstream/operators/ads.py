"""Ad clicks: parsing, the blacklist gate, counters and rankings.

The gate replays the streaming ban rule over a table without recursion.
Each click gets an event-time batch ``floor(ts / batch_ms)`` and a UTC day.
Per (user, day, ad) the clicks are counted per batch and summed in batch
order; a user's ban batch is the first batch in which any running sum
exceeds the threshold.  A click is accepted when its user has no ban batch or
its batch is at or before it, so the batch that crosses the threshold still
counts and later clicks of the user, on any ad or day, do not.

Scale notes: only a user with more clicks than the threshold can be banned, so
clicks are counted per user first (combined before the shuffle) and the running
sums see the clicks of those few users alone.  The ban table, one row per banned
user, is stored and broadcast after a check of its size, so the clicks
themselves are not shuffled to be gated; a ban table beyond the bound is joined
by a shuffle, where adaptive execution splits the partition of a hot user.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.keys import colon_key
from shopstream.operators.approx import DEFAULT_LG_K, distinct_estimate
from shopstream.operators.asof import latest_before
from shopstream.operators.joins import stored_side
from shopstream.functions.ranking import ranking_json
from shopstream.functions.timefmt import MS_PER_MINUTE, floor_div, utc_day, utc_hour_minute

DEFAULT_THRESHOLD = 1000
DEFAULT_BATCH_MS = 3000
DEFAULT_TOP_N = 3
CLICK_COLUMNS = ["arrival_seq", "ts", "area", "city", "user_id", "ad_id"]

# An optionally signed run of ASCII digits, nothing else (\A and \z anchor the
# whole text, so a trailing newline is not accepted).
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _ad_line_reason(parts: Column, first: Column) -> Column:
    return (F.when(F.col("value").isNull(), F.lit("null line"))
            .when(F.size(parts) < 5, F.lit("fewer than five fields"))
            .when(~first.rlike(_INTEGER_TEXT), F.lit("time is not an integer"))
            .when(first.try_cast("bigint").isNull(), F.lit("time does not fit a bigint")))


def classify_ad_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Split each CSV line ``ts,area,city,user_id,ad_id`` into typed fields.

    Adds ``reason`` (null for a usable line) beside the parsed fields.  Fields
    after the fifth are ignored; text fields are kept as written.  With
    ``strict`` the job fails on the first malformed line instead.
    """
    parts = F.split(F.col("value"), ",", -1)
    first = F.get(parts, 0)
    reason = _ad_line_reason(parts, first)
    if strict:
        reason = F.when(reason.isNotNull(),
                        F.raise_error(F.concat(F.lit("malformed ad click line "),
                                               F.col("arrival_seq").cast("string"))))
    return lines.select(
        "arrival_seq", "value", reason.alias("reason"),
        first.try_cast("bigint").alias("ts"),
        F.get(parts, 1).alias("area"), F.get(parts, 2).alias("city"),
        F.get(parts, 3).alias("user_id"), F.get(parts, 4).alias("ad_id"))


def parse_ad_clicks(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed clicks of the usable lines, one row per line (redeliveries too)."""
    return (classify_ad_lines(lines, strict).where(F.col("reason").isNull())
            .select(*CLICK_COLUMNS))


def ad_click_rejects(lines: DataFrame) -> DataFrame:
    """The unusable lines, unchanged, with a free-text reason."""
    return (classify_ad_lines(lines).where(F.col("reason").isNotNull())
            .select("arrival_seq", "value", "reason"))


def with_batch_and_day(clicks: DataFrame, batch_ms: int = DEFAULT_BATCH_MS) -> DataFrame:
    """Add the event-time ``batch`` and the UTC ``day`` (yyyy-MM-dd) of each click."""
    return clicks.withColumns({"batch": floor_div("ts", batch_ms), "day": utc_day("ts")})


def batch_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (user, day, ad, batch): the counters the ban is decided on."""
    return (clicks.groupBy("user_id", "day", "ad_id", "batch")
            .agg(F.count(F.lit(1)).alias("n")))


def ban_batches_from_counts(counts: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Ban batch per user from per-batch counters ``(user_id, day, ad_id, batch, n)``."""
    w = (Window.partitionBy("user_id", "day", "ad_id").orderBy("batch")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counts.withColumn("running", F.sum("n").over(w))
            .where(F.col("running") > threshold)
            .groupBy("user_id").agg(F.min("batch").alias("ban_batch")))


def ban_batches(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                batch_ms: int = DEFAULT_BATCH_MS) -> DataFrame:
    """One row per banned user: ``user_id`` and ``ban_batch``."""
    busy = (clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > threshold).select("user_id"))
    suspects = clicks.join(stored_side(busy), "user_id", "left_semi")
    return ban_batches_from_counts(batch_counts(with_batch_and_day(suspects, batch_ms)), threshold)


def gate_clicks(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                batch_ms: int = DEFAULT_BATCH_MS, bans: DataFrame | None = None) -> DataFrame:
    """Parsed clicks with ``batch``, ``day``, ``ban_batch`` and ``accepted``."""
    staged = with_batch_and_day(clicks, batch_ms)
    if bans is None:
        bans = stored_side(ban_batches(clicks, threshold, batch_ms))
    return (staged.join(bans, "user_id", "left")
            .withColumn("accepted", F.col("ban_batch").isNull()
                        | (F.col("batch") <= F.col("ban_batch"))))


def accepted_clicks(gated: DataFrame) -> DataFrame:
    return gated.where(F.col("accepted"))


def blocked_clicks(gated: DataFrame) -> DataFrame:
    return gated.where(~F.col("accepted"))


def user_day_counts(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per (day, user, ad)."""
    return (accepted.groupBy("day", "user_id", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def clicks_by_city(accepted: DataFrame) -> DataFrame:
    """Accepted clicks per (day, area, city, ad); names as written in the line."""
    return (accepted.groupBy("day", "area", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def clicks_by_area(by_city: DataFrame) -> DataFrame:
    """Per-city totals summed over the cities of each (day, area, ad)."""
    return (by_city.groupBy("day", "area", "ad_id")
            .agg(F.sum("click_count").cast("bigint").alias("click_count")))


def top_ads(by_area: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` most clicked ads per (day, area), ties by ad id as text."""
    w = Window.partitionBy("day", "area").orderBy(F.col("click_count").desc(),
                                                  F.col("ad_id").asc())
    return (by_area.withColumn("rank_no", F.row_number().over(w).cast("int"))
            .where(F.col("rank_no") <= n)
            .select("day", "area", "rank_no", "ad_id", "click_count"))


def top_ads_json(ranked: DataFrame) -> DataFrame:
    """One JSON ranking per (day, area), e.g. ``[{"1":5},{"2":3}]``.

    Each group holds at most the top-n rows, so collecting it is bounded.
    """
    return (ranked.groupBy("day", "area")
            .agg(F.array_sort(F.collect_list(F.struct("rank_no", "ad_id", "click_count")))
                 .alias("entries"))
            .select("day", "area", ranking_json("entries", "ad_id", "click_count")
                    .alias("ranking")))


def city_count_keys(by_city: DataFrame) -> DataFrame:
    """Per-city totals as ``day:area:city:ad`` keys, the key-value store layout."""
    return by_city.select(colon_key("day", "area", "city", "ad_id").alias("kv_key"),
                          "click_count")


def epoch_ms(instant: str | datetime) -> int:
    """Epoch milliseconds of a UTC instant given as text or a datetime."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return int(instant.timestamp() * 1000)


def clicks_last_hour(accepted: DataFrame, as_of_ms: int, window_ms: int = 3_600_000
                     ) -> DataFrame:
    """Accepted clicks per ad and minute with ``as_of - window <= ts < as_of``."""
    minute_ms = floor_div("ts", MS_PER_MINUTE) * F.lit(MS_PER_MINUTE)
    recent = accepted.where((F.col("ts") >= F.lit(as_of_ms - window_ms))
                            & (F.col("ts") < F.lit(as_of_ms)))
    return (recent.withColumn("minute_ms", minute_ms)
            .groupBy("ad_id", "minute_ms")
            .agg(F.count(F.lit(1)).alias("click_count"))
            .select("ad_id", F.timestamp_millis("minute_ms").alias("minute"),
                    utc_hour_minute("minute_ms").alias("minute_label"), "click_count"))


def purchase_attribution(accepted: DataFrame, payments: DataFrame, window_ms: int) -> DataFrame:
    """Clicks of each ad beside the payments credited to it.

    A payment (``user_id`` as text, ``ts``) is credited to the latest accepted click of its
    user in the ``window_ms`` up to it, and to none if there is no such click.
    """
    clicks = accepted.select("user_id", "ts", F.col("arrival_seq").alias("seq"), "ad_id")
    credited = (latest_before(payments, clicks, "user_id", window_ms).where("match IS NOT NULL")
                .groupBy(F.col("match.ad_id").alias("ad_id"), "user_id")
                .agg(F.count(F.lit(1)).alias("n"))
                .groupBy("ad_id").agg(F.sum("n").alias("payment_count"), F.count(F.lit(1)).alias("paying_users")))
    shown = accepted.groupBy("ad_id").agg(F.count(F.lit(1)).alias("click_count"))
    # One row per ad on both sides.
    return (shown.join(credited, "ad_id", "left")
            .select("ad_id", "click_count", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                              for c in ("payment_count", "paying_users")])
            .withColumn("rate", F.col("payment_count") / F.col("click_count")))


def unique_clickers_estimate(accepted: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct users per (day, ad) with a fixed-size sketch per group."""
    return distinct_estimate(accepted, ["day", "ad_id"], "user_id", "users_estimate", lg_k)


def upsert_by_key(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Keys present in ``updates`` take its row; other stored keys keep theirs.

    Applying the same updates twice gives the same table.  Null is a key value like any other.
    """
    changed = updates.select(*[F.col(k).alias(f"changed_{k}") for k in keys])
    kept = stored.join(changed, [F.col(k).eqNullSafe(F.col(f"changed_{k}")) for k in keys], "left_anti")
    return kept.unionByName(updates.select(*stored.columns))
