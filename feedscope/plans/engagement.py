"""What users do and how posts fare: sessions over both logs, and the life of each post.

Both jobs first collapse events into short time slots. That happens inside each scan task, so a
crawler account or a viral post sends a few rows per slot instead of one per event, and no later
step orders all events of one user or post.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions import between_instants, count_action, ctr, day_start, parse_day, utc_bucket_start
from feedscope.sources import read_feed, read_messages, timed

SESSION_GAP_MINUTES = 30
FIRST_DAY = "2026-02-23"
LAST_DAY = "2026-04-05"


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of each user over feed and messenger: start, end, views, likes and messages sent.

    A pause of more than ``gap_minutes`` ends a session. Events in one slot of that length are
    always in one session, so sessions are found among slots: their number per user is bounded by
    the time covered, however many events the user has.
    """
    events = timed(read_feed(spark, data_dir)).select("user_id", "time", "action").unionByName(
        timed(read_messages(spark, data_dir)).select("user_id", "time", F.lit("message sent").alias("action")))
    slots = events.groupBy("user_id", utc_bucket_start("time", gap_minutes).alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), count_action("view").alias("views"),
        count_action("like").alias("likes"), count_action("message sent").alias("messages"))
    order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.coalesce(pause > gap_minutes * 60_000_000, F.lit(True))
    return (slots.withColumn("begins", begins)
            .withColumn("session", F.count_if("begins").over(order))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 *[F.sum(c).alias(c) for c in ("views", "likes", "messages")])
            .drop("session"))


USER_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, timezone('UTC', time) AS t, coalesce(action = 'view', false) AS v,
         coalesce(action = 'like', false) AS l, false AS m
  FROM feed_actions WHERE time IS NOT NULL
  UNION ALL
  SELECT user_id, timezone('UTC', time), false, false, true FROM message_actions WHERE time IS NOT NULL),
b AS (SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY t)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY t) AS session FROM b)
SELECT user_id, min(t), max(t), count(*) FILTER (WHERE v), count(*) FILTER (WHERE l),
       count(*) FILTER (WHERE m)
FROM s GROUP BY user_id, session
"""


def post_performance(spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY,
                     last_day: str = LAST_DAY) -> DataFrame:
    """Per post: first event, viewers, views, likes, CTR, views of its first 24 hours, and half-life.

    ``half_views_at`` is the time by which half of the post's views had come. Running sums over
    15-minute slots tell in which slot that view lies and in which the first 24 hours end; only
    these slots' views are read one by one.
    """
    start = day_start(parse_day(first_day))
    end = day_start(parse_day(last_day) + dt.timedelta(days=1))
    events = (read_feed(spark, data_dir).where(between_instants("time", start, end) & F.col("post_id").isNotNull())
              .select("post_id", "user_id", "action", "time", utc_bucket_start("time").alias("slot")))
    slots = events.groupBy("post_id", "slot").agg(
        F.min("time").alias("first"), count_action("view").alias("n"), count_action("like").alias("likes"))
    post = Window.partitionBy("post_id")
    so_far = post.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    placed = slots.select(
        "*", F.min("first").over(post).alias("first_seen"), F.sum("n").over(post).alias("views"),
        (F.sum("n").over(so_far) - F.col("n")).alias("before"))
    day_end = F.col("first_seen") + F.expr("INTERVAL 24 HOURS")
    wanted = F.ceil(F.col("views") / 2) - F.col("before")
    marked = placed.select(
        "*", day_end.alias("day_end"), F.when(wanted.between(1, F.col("n")), wanted).alias("nth"),
        (F.col("slot") == utc_bucket_start(day_end)).alias("day_ends"))
    whole = marked.groupBy("post_id").agg(
        F.min("first_seen").alias("first_seen"), F.sum("n").alias("views"), F.sum("likes").alias("likes"),
        F.sum(F.when((F.col("slot") < F.col("day_end")) & ~F.col("day_ends"), F.col("n")).otherwise(0)).alias("early"))
    edges = marked.where("n > 0 and (nth is not null or day_ends)").select("post_id", "slot", "nth", "day_ends", "day_end")
    views = events.where("action = 'view'")
    nth = F.row_number().over(Window.partitionBy("post_id", "slot").orderBy("time"))
    single = (views.select("post_id", "slot", "time").join(edges, ["post_id", "slot"]).withColumn("place", nth)
              .groupBy("post_id").agg(
                  F.max(F.when(F.col("place") == F.col("nth"), F.col("time"))).alias("half_views_at"),
                  F.count_if(F.col("day_ends") & (F.col("time") < F.col("day_end"))).alias("late")))
    viewers = views.select("post_id", "user_id").distinct().groupBy("post_id").agg(F.count("*").alias("viewers"))
    return (whole.join(single, "post_id", "left").join(viewers, "post_id", "left").select(
        "post_id", "first_seen", F.coalesce("viewers", F.lit(0)).alias("viewers"), "views", "likes", ctr().alias("ctr"),
        (F.col("early") + F.coalesce("late", F.lit(0))).alias("first_day_views"), "half_views_at"))


POST_PERFORMANCE_SQL = """
WITH e AS (
  SELECT post_id, user_id, action, timezone('UTC', time) AS t,
         min(timezone('UTC', time)) OVER (PARTITION BY post_id) AS first_seen
  FROM feed_actions
  WHERE post_id IS NOT NULL AND CAST(timezone('UTC', time) AS DATE) BETWEEN '2026-02-23' AND '2026-04-05'),
v AS (SELECT post_id, t, row_number() OVER (PARTITION BY post_id ORDER BY t) AS i,
             count(*) OVER (PARTITION BY post_id) AS n FROM e WHERE action = 'view')
SELECT post_id, first_seen, count(DISTINCT user_id) FILTER (WHERE action = 'view'),
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       likes / NULLIF(views, 0)::DOUBLE,
       count(*) FILTER (WHERE action = 'view' AND t < first_seen + INTERVAL 24 HOUR),
       (SELECT min(t) FROM v WHERE v.post_id = e.post_id AND i = (n + 1) // 2)
FROM e GROUP BY post_id, first_seen
"""
