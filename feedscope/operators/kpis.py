"""KPI aggregates of the feed and messenger logs at any grain.

Distinct counts are planned as two-level aggregates: events collapse to one row per
(grain, user) or (grain, post) with map-side partial aggregation, so a hot key (one crawler
account holds a tenth of the feed, one post 4%) is reduced inside each task before any
shuffle. Several distinct counts share a single scan and a single two-way ``Expand`` instead
of the one-way-per-distinct-column expansion Spark would otherwise plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions import count_action, ctr, ctr_percent


def feed_kpis(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Per grain ``keys``: dau_feed, likes, views, ctr, ios, android and posts.

    ``feed`` must already hold the key columns. ``ios`` and ``android`` count distinct users
    with a row whose os is exactly ``'iOS'`` or ``'Android'``; ``posts`` counts distinct
    non-null post ids; likes and views count rows whose action is exactly 'like' or 'view'.
    """
    keys = list(keys)
    slim = feed.select(*keys, "user_id", "post_id", "action", "os")
    per_member = (
        slim.groupingSets([[*keys, "user_id"], [*keys, "post_id"]], *keys, "user_id", "post_id")
        .agg(
            F.grouping("post_id").alias("_user_row"),
            count_action("like").alias("likes"),
            count_action("view").alias("views"),
            F.max((F.col("os") == "iOS").cast("int")).alias("_ios"),
            F.max((F.col("os") == "Android").cast("int")).alias("_android"),
        )
    )
    user_row = F.col("_user_row") == 1
    out = per_member.groupBy(*keys).agg(
        F.count_if(user_row).alias("dau_feed"),
        F.coalesce(F.sum(F.when(user_row, F.col("likes"))), F.lit(0)).alias("likes"),
        F.coalesce(F.sum(F.when(user_row, F.col("views"))), F.lit(0)).alias("views"),
        F.count_if(user_row & (F.col("_ios") == 1)).alias("ios"),
        F.count_if(user_row & (F.col("_android") == 1)).alias("android"),
        F.count_if(~user_row & F.col("post_id").isNotNull()).alias("posts"),
    )
    return out.withColumn("ctr", ctr("likes", "views"))


def feed_activity(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Per grain: distinct users (any action), likes and views, without post counts."""
    keys = list(keys)
    per_user = feed.groupBy(*keys, "user_id").agg(
        count_action("like").alias("likes"), count_action("view").alias("views"))
    return per_user.groupBy(*keys).agg(
        F.count("*").alias("dau"),
        F.sum("likes").alias("likes"),
        F.sum("views").alias("views"),
    )


def message_kpis(msgs: DataFrame, keys: list[str]) -> DataFrame:
    """Per grain: dau_msgs (distinct senders), messages (rows), ios and android senders."""
    keys = list(keys)
    per_sender = msgs.groupBy(*keys, "user_id").agg(
        F.count("*").alias("messages"),
        F.max((F.col("os") == "iOS").cast("int")).alias("_ios"),
        F.max((F.col("os") == "Android").cast("int")).alias("_android"),
    )
    return per_sender.groupBy(*keys).agg(
        F.count("*").alias("dau_msgs"),
        F.sum("messages").alias("messages"),
        F.count_if(F.col("_ios") == 1).alias("ios"),
        F.count_if(F.col("_android") == 1).alias("android"),
    )


def service_use(feed: DataFrame, msgs: DataFrame, keys: list[str]) -> DataFrame:
    """Per grain: users of the feed only, of the messenger only (as senders), and of both.

    Both logs are tagged and unioned, so one aggregation (with partial aggregation on each
    side) replaces two distincts and a join.
    """
    keys = list(keys)
    tagged = (feed.select(*keys, "user_id", F.lit(1).alias("_f"), F.lit(0).alias("_m"))
              .unionByName(msgs.select(*keys, "user_id", F.lit(0).alias("_f"),
                                       F.lit(1).alias("_m"))))
    per_user = tagged.groupBy(*keys, "user_id").agg(
        F.max("_f").alias("_f"), F.max("_m").alias("_m"))
    f_used = F.col("_f") == 1
    m_used = F.col("_m") == 1
    return per_user.groupBy(*keys).agg(
        F.count_if(f_used & ~m_used).alias("feed_only"),
        F.count_if(~f_used & m_used).alias("messages_only"),
        F.count_if(f_used & m_used).alias("both"),
    )


def feed_bucket_kpis(feed: DataFrame, bucket: str = "ts") -> DataFrame:
    """Per bucket: dau_feed (distinct users in the bucket), views, likes, ctr in percent."""
    out = feed.groupBy(bucket).agg(
        F.count_distinct("user_id").alias("dau_feed"),
        count_action("view").alias("views"),
        count_action("like").alias("likes"),
    )
    return out.withColumn("ctr", ctr_percent("likes", "views")).select(
        bucket, "dau_feed", "views", "likes", "ctr")


def message_bucket_kpis(msgs: DataFrame, bucket: str = "ts") -> DataFrame:
    """Per bucket: dau_msgs (distinct senders) and messages (rows)."""
    return msgs.groupBy(bucket).agg(
        F.count_distinct("user_id").alias("dau_msgs"),
        F.count("*").alias("messages"),
    )


def app_kpis(feed: DataFrame, msgs: DataFrame, keys: list[str]) -> DataFrame:
    """Feed and messenger KPIs per grain from one scan of each log and one shuffle.

    Both logs are tagged and unioned; a grouping-sets aggregate collapses them to one row
    per (grain, user) and per (grain, post), then a small final aggregate counts per grain:
    dau_feed, ios, android, views, likes, ctr (unrounded), posts, dau_msgs, msgs_ios,
    msgs_android, messages and users_both (feed row and sent message in the same grain).
    """
    keys = list(keys)
    zero, one = F.lit(0), F.lit(1)
    f = feed.select(
        *keys, "user_id", "post_id", one.alias("_feed"),
        (F.col("action") == "like").cast("int").alias("_like"),
        (F.col("action") == "view").cast("int").alias("_view"),
        (F.col("os") == "iOS").cast("int").alias("_f_ios"),
        (F.col("os") == "Android").cast("int").alias("_f_android"),
        zero.alias("_msg"), zero.alias("_m_ios"), zero.alias("_m_android"))
    m = msgs.select(
        *keys, "user_id", F.lit(None).cast("long").alias("post_id"), zero.alias("_feed"),
        zero.alias("_like"), zero.alias("_view"), zero.alias("_f_ios"), zero.alias("_f_android"),
        one.alias("_msg"),
        (F.col("os") == "iOS").cast("int").alias("_m_ios"),
        (F.col("os") == "Android").cast("int").alias("_m_android"))
    tagged = f.unionByName(m)
    per_member = tagged.groupingSets(
        [[*keys, "user_id"], [*keys, "post_id"]], *keys, "user_id", "post_id").agg(
        F.grouping("post_id").alias("_user_row"),
        F.sum("_feed").alias("_feed"), F.sum("_like").alias("likes"),
        F.sum("_view").alias("views"), F.max("_f_ios").alias("_f_ios"),
        F.max("_f_android").alias("_f_android"), F.sum("_msg").alias("_msg"),
        F.max("_m_ios").alias("_m_ios"), F.max("_m_android").alias("_m_android"))
    user = F.col("_user_row") == 1
    fed = user & (F.col("_feed") > 0)
    sent = user & (F.col("_msg") > 0)
    out = per_member.groupBy(*keys).agg(
        F.count_if(fed).alias("dau_feed"),
        F.count_if(fed & (F.col("_f_ios") == 1)).alias("ios"),
        F.count_if(fed & (F.col("_f_android") == 1)).alias("android"),
        F.coalesce(F.sum(F.when(user, F.col("views"))), F.lit(0)).alias("views"),
        F.coalesce(F.sum(F.when(user, F.col("likes"))), F.lit(0)).alias("likes"),
        F.count_if(~user & F.col("post_id").isNotNull() & (F.col("_feed") > 0)).alias("posts"),
        F.count_if(sent).alias("dau_msgs"),
        F.count_if(sent & (F.col("_m_ios") == 1)).alias("msgs_ios"),
        F.count_if(sent & (F.col("_m_android") == 1)).alias("msgs_android"),
        F.coalesce(F.sum(F.when(user, F.col("_msg"))), F.lit(0)).alias("messages"),
        F.count_if(fed & (F.col("_msg") > 0)).alias("users_both"),
    )
    return out.withColumn("ctr", ctr("likes", "views"))
