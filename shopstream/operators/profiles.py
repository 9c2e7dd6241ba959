"""One row per user from everything known of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.actions import action_kind, is_click
from shopstream.functions.timefmt import utc_day
from shopstream.operators.sales import SALE_COLUMNS, conform

COUNTS = ("sessions", "clicks", "payments", "launch_days", "ad_clicks")


def user_profiles(users: DataFrame, actions: DataFrame, launches: DataFrame, clicks: DataFrame,
                  bans: DataFrame, sales: DataFrame) -> DataFrame:
    """A profile of each user in ``users``, however often they are listed there.

    ``launches`` and ``clicks`` are parsed lines, ``bans`` the banned users.  Those tables and
    ``sales`` hold ids as text, which must be the decimal number exactly.  Sales that are equal
    once conformed count once; the amount is exact to the cent.

    Every source is summed up by user first, so what is brought together in the end is a few
    rows for each user.
    """
    shop_user = F.col("user_id").cast("string").alias("uid")
    known = users.where("user_id IS NOT NULL").select("user_id", shop_user)
    # By session first: a user with very many actions is summed up by many tasks.
    sessions = (actions.groupBy(shop_user, "session_id")
                .agg(F.count_if(action_kind() == "click").alias("clicks"),
                     F.count_if(action_kind() == "pay").alias("payments"), F.max("date").alias("last_seen"))
                .groupBy("uid").agg(F.count("session_id").alias("sessions"), F.sum("clicks").alias("clicks"),
                                    F.sum("payments").alias("payments"), F.max("last_seen").alias("last_seen")))
    favourites = (actions.where(is_click()).groupBy(shop_user, "click_category_id")
                  .agg(F.count(F.lit(1)).alias("n")).groupBy("uid")
                  .agg(F.min_by("click_category_id", F.struct(-F.col("n"), "click_category_id")).alias("top_category")))
    days = (launches.select("uid", "log_date").distinct().groupBy("uid")
            .agg(F.count(F.lit(1)).alias("launch_days"), F.max("log_date").alias("last_seen")))
    ads = (clicks.groupBy(F.col("user_id").alias("uid"))
           .agg(F.count(F.lit(1)).alias("ad_clicks"), F.max("ts").alias("ts"))
           .withColumn("last_seen", utc_day("ts")).drop("ts"))
    banned = bans.select(F.col("user_id").alias("uid"), F.lit(True).alias("banned"))
    spent = (conform(sales, F.col("order_amount").alias("cents")).dropDuplicates(SALE_COLUMNS)
             .groupBy(F.col("user_id").alias("uid")).agg(F.sum("cents").cast("decimal(26,2)").alias("amount")))

    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                   [known, sessions, favourites, days, ads, banned, spent])
    # Each source has one row per user, so the largest value is the only one.
    merged = parts.groupBy("uid").agg(*[F.max(c).alias(c) for c in parts.columns if c != "uid"]) \
        .where("user_id IS NOT NULL")
    zero = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in COUNTS}
    zero |= {"banned": F.coalesce("banned", F.lit(False)), "amount": F.coalesce("amount", F.lit(0).cast("decimal(26,2)"))}
    return merged.withColumns(zero).select("user_id", "sessions", "clicks", "payments", "top_category", "launch_days",
                                           "ad_clicks", "banned", "amount", "last_seen")
