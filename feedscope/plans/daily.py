"""Daily and weekly dashboard metrics over the whole logs.

Each job reads the raw tables under ``data_dir`` and returns a DataFrame; nothing is
collected. The SQL constants beside the jobs state the same results in plain SQL over
views named after the tables (used by the test suite against DuckDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions import (
    count_action, ctr, rounded_ctr, utc_bucket_start, utc_day, utc_week_start,
)
from feedscope.operators.kpis import (
    feed_bucket_kpis, feed_kpis, message_bucket_kpis, message_kpis, service_use,
)
from feedscope.sources import read_feed, read_messages, timed


def _feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed(read_feed(spark, data_dir)).withColumn("day", utc_day("time"))


def _message_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed(read_messages(spark, data_dir)).withColumn("day", utc_day("time"))


def daily_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: DAU, likes, views, unrounded CTR, iOS and Android users, active posts."""
    out = feed_kpis(_feed_days(spark, data_dir), ["day"])
    return out.select("day", "dau_feed", "likes", "views", "ctr", "ios", "android", "posts")


DAILY_FEED_KPIS_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day,
       count(DISTINCT user_id) AS dau_feed,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like')
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0)::DOUBLE AS ctr,
       count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS ios,
       count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS android,
       count(DISTINCT post_id) AS posts
FROM feed_actions WHERE time IS NOT NULL GROUP BY 1
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct feed users, any action (odd dates such as 1970-01-01 included)."""
    return (_feed_days(spark, data_dir).groupBy("day")
            .agg(F.count_distinct("user_id").alias("dau")))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(DISTINCT user_id) AS dau
FROM feed_actions WHERE time IS NOT NULL GROUP BY 1
"""


def approx_daily_active_users(spark: SparkSession, data_dir: str,
                              relative_error: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct feed users (1% standard error).

    One pass with fixed-size sketches per day and no shuffle of user ids, for dashboards
    that scan the full log cheaply.
    """
    return (_feed_days(spark, data_dir).groupBy("day")
            .agg(F.approx_count_distinct("user_id", relative_error).alias("dau")))


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and action value as stored (null, 'Like' and 'VIEW ' kept apart): events."""
    return (_feed_days(spark, data_dir).groupBy("day", "action")
            .agg(F.count("*").alias("events")))


DAILY_ACTION_COUNTS_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, action, count(*) AS events
FROM feed_actions WHERE time IS NOT NULL GROUP BY 1, 2
"""


def daily_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: likes over views rounded to 4 decimals, halves to even."""
    per_day = _feed_days(spark, data_dir).groupBy("day").agg(
        count_action("like").alias("likes"), count_action("view").alias("views"))
    return per_day.select("day", rounded_ctr("likes", "views").alias("ctr"))


DAILY_CTR_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day,
       round_even(10000 * count(*) FILTER (WHERE action = 'like')
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0)::DOUBLE, 0) / 10000 AS ctr
FROM feed_actions WHERE time IS NOT NULL GROUP BY 1
"""


def daily_message_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct senders, messages, and distinct iOS and Android senders."""
    out = message_kpis(_message_days(spark, data_dir), ["day"])
    return out.select("day", "dau_msgs", "messages", "ios", "android")


DAILY_MESSAGE_KPIS_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day,
       count(DISTINCT user_id) AS dau_msgs, count(*) AS messages,
       count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS ios,
       count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS android
FROM message_actions WHERE time IS NOT NULL GROUP BY 1
"""


def daily_cross_service_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct users who both used the feed and sent a message that day."""
    use = service_use(_feed_days(spark, data_dir), _message_days(spark, data_dir), ["day"])
    return use.where(F.col("both") > 0).select("day", F.col("both").alias("users_both"))


DAILY_CROSS_SERVICE_USERS_SQL = """
WITH f AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id
           FROM feed_actions WHERE time IS NOT NULL),
     m AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id
           FROM message_actions WHERE time IS NOT NULL)
SELECT f.day, count(*) AS users_both FROM f JOIN m USING (day, user_id) GROUP BY 1
"""


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: users of the feed only, of the messenger only (senders), and of both."""
    use = service_use(_feed_days(spark, data_dir), _message_days(spark, data_dir), ["day"])
    return use.select("day", "feed_only", "messages_only", "both")


SERVICE_OVERLAP_SQL = """
WITH f AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id, 1 AS f, 0 AS m
           FROM feed_actions WHERE time IS NOT NULL),
     m AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id, 0 AS f, 1 AS m
           FROM message_actions WHERE time IS NOT NULL),
     u AS (SELECT day, user_id, max(f) AS f, max(m) AS m
           FROM (SELECT * FROM f UNION ALL SELECT * FROM m) GROUP BY 1, 2)
SELECT day, count(*) FILTER (WHERE f = 1 AND m = 0) AS feed_only,
       count(*) FILTER (WHERE f = 0 AND m = 1) AS messages_only,
       count(*) FILTER (WHERE f = 1 AND m = 1) AS both
FROM u GROUP BY 1
"""


GRAINS = {"day": "day", "week": "week_start", "month": "month_start"}


def feed_dashboard(spark: SparkSession, data_dir: str, grain: str = "week",
                   dims: tuple[str, ...] = ("os",)) -> DataFrame:
    """Feed KPIs per UTC day, Monday week or month and any feed columns, values as stored.

    active_users counts distinct users with a row in the group (a user in two groups counts
    in both); likes, views, CTR and distinct non-null posts as in the daily KPIs.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    day = utc_day("time")
    period = {"day": day, "week": utc_week_start("time"), "month": F.trunc(day, "month")}[grain]
    name = GRAINS[grain]
    feed = timed(read_feed(spark, data_dir)).withColumn(name, period)
    out = feed_kpis(feed, [name, *dims])
    return out.select(name, *dims, F.col("dau_feed").alias("active_users"),
                      "likes", "views", "ctr", "posts")


def feed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Monday-started UTC week and os value as stored: active users, likes, views, CTR, posts."""
    return feed_dashboard(spark, data_dir, "week", ("os",))


FEED_OVERVIEW_SQL = """
SELECT CAST(date_trunc('week', CAST(timezone('UTC', time) AS DATE)) AS DATE) AS week_start, os,
       count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like')
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0)::DOUBLE AS ctr,
       count(DISTINCT post_id) AS posts
FROM feed_actions WHERE time IS NOT NULL GROUP BY 1, 2
"""


def feed_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 15-minute UTC bucket of the whole feed log: users, views, likes, CTR in percent."""
    feed = timed(read_feed(spark, data_dir)).withColumn("ts", utc_bucket_start("time"))
    return feed_bucket_kpis(feed)


def feed_bucket_sql(where: str) -> str:
    """SQL of the feed bucket metrics over the rows matching ``where`` (used in tests)."""
    return f"""
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS ts,
       count(DISTINCT user_id) AS dau_feed,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       round_even(100.0 * count(*) FILTER (WHERE action = 'like')
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 100, 0) / 100 AS ctr
FROM feed_actions WHERE {where} GROUP BY 1
"""


FEED_BUCKET_METRICS_SQL = feed_bucket_sql("time IS NOT NULL")


def message_bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 15-minute UTC bucket of the whole message log: distinct senders and messages."""
    msgs = timed(read_messages(spark, data_dir)).withColumn("ts", utc_bucket_start("time"))
    return message_bucket_kpis(msgs)


MESSAGE_BUCKET_METRICS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS ts,
       count(DISTINCT user_id) AS dau_msgs, count(*) AS messages
FROM message_actions WHERE time IS NOT NULL GROUP BY 1
"""
