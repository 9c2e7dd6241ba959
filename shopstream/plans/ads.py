"""Ad-click reports over the table of received click lines.

All reports share one pipeline: parse the lines, replay the blacklist gate by
event-time batch, then count what was accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.actions import action_kind
from shopstream.functions.timefmt import MS_PER_HOUR, utc_millis
from shopstream.operators import ads
from shopstream.sources.tables import read_table

DEFAULT_AS_OF = "2025-11-10 12:00:00"


def _gated(spark: SparkSession, root: str, threshold: int, batch_ms: int) -> DataFrame:
    clicks = ads.parse_ad_clicks(read_table(spark, root, "ad_click_lines"))
    return ads.gate_clicks(clicks, threshold, batch_ms)


def ad_click_parse(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Typed clicks of the usable lines."""
    return ads.parse_ad_clicks(read_table(spark, root, "ad_click_lines"), strict)


def ad_click_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines that cannot be parsed, with a reason."""
    return ads.ad_click_rejects(read_table(spark, root, "ad_click_lines"))


def ad_blacklist(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                 batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Banned users and the batch of their ban."""
    clicks = ads.parse_ad_clicks(read_table(spark, root, "ad_click_lines"))
    return ads.ban_batches(clicks, threshold, batch_ms)


def accepted_ad_clicks(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                       batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Clicks that pass the gate."""
    return (ads.accepted_clicks(_gated(spark, root, threshold, batch_ms))
            .select(*ads.CLICK_COLUMNS, "batch"))


def ad_blocked_clicks(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                      batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Clicks dropped because their user was banned in an earlier batch."""
    return (ads.blocked_clicks(_gated(spark, root, threshold, batch_ms))
            .select(*ads.CLICK_COLUMNS, "batch"))


def ad_user_day_counts(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                       batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Accepted clicks per day, user and ad."""
    return ads.user_day_counts(ads.accepted_clicks(_gated(spark, root, threshold, batch_ms)))


def ad_clicks_by_city(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                      batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Accepted clicks per day, area, city and ad."""
    return ads.clicks_by_city(ads.accepted_clicks(_gated(spark, root, threshold, batch_ms)))


def ad_clicks_by_area(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                      batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Accepted clicks per day, area and ad."""
    return ads.clicks_by_area(ad_clicks_by_city(spark, root, threshold, batch_ms))


def area_top_ads(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                 batch_ms: int = ads.DEFAULT_BATCH_MS, n: int = ads.DEFAULT_TOP_N) -> DataFrame:
    """The three most clicked ads per day and area, as ranked rows."""
    return ads.top_ads(ad_clicks_by_area(spark, root, threshold, batch_ms), n)


def area_top_ads_json(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                      batch_ms: int = ads.DEFAULT_BATCH_MS,
                      n: int = ads.DEFAULT_TOP_N) -> DataFrame:
    """The per-area top-three ranking as one JSON text per (day, area)."""
    return ads.top_ads_json(area_top_ads(spark, root, threshold, batch_ms, n))


def ad_city_count_keys(spark: SparkSession, root: str, threshold: int = ads.DEFAULT_THRESHOLD,
                       batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Per-city totals under colon-joined keys."""
    return ads.city_count_keys(ad_clicks_by_city(spark, root, threshold, batch_ms))


def ad_clicks_last_hour(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        threshold: int = ads.DEFAULT_THRESHOLD,
                        batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Accepted clicks per ad and minute in the hour before ``as_of`` (UTC)."""
    accepted = ads.accepted_clicks(_gated(spark, root, threshold, batch_ms))
    return ads.clicks_last_hour(accepted, ads.epoch_ms(as_of))


def approx_ad_unique_clickers(spark: SparkSession, root: str,
                              threshold: int = ads.DEFAULT_THRESHOLD,
                              batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Estimated distinct clickers per day and ad."""
    return ads.unique_clickers_estimate(
        ads.accepted_clicks(_gated(spark, root, threshold, batch_ms)))


def ad_purchase_attribution(spark: SparkSession, root: str, window_hours: float = 24,
                            threshold: int = ads.DEFAULT_THRESHOLD,
                            batch_ms: int = ads.DEFAULT_BATCH_MS) -> DataFrame:
    """Which ads lead to purchases: payments credited to the ad their user last clicked."""
    accepted = ads.accepted_clicks(_gated(spark, root, threshold, batch_ms))
    payments = (read_table(spark, root, "user_visit_action").where(action_kind() == "pay")
                .select(F.col("user_id").cast("string").alias("user_id"), utc_millis("action_time").alias("ts")))
    return ads.purchase_attribution(accepted, payments, int(window_hours * MS_PER_HOUR))
