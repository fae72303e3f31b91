"""What new users do on their first day, and whether that goes with staying."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions import between_instants, count_action, day_start, parse_day, safe_ratio, utc_day
from feedscope.session import cut_lineage
from feedscope.sources import bounded_broadcast, read_feed, read_messages

LOG_STARTS, LOG_ENDS = "2026-02-23", "2026-04-06"
FIRST_JOINED, LAST_JOINED = "2026-03-02", "2026-03-23"
HABITS = ["views", "likes", "posts", "messages_sent", "users_sent"]
MOST = 20
# A newcomer's id and day are under 50 bytes: up to 500,000 (25 MB) are broadcast.
NEWCOMERS = 500_000


def activation_habits(spark: SparkSession, data_dir: str, first_joined: str = FIRST_JOINED,
                      last_joined: str = LAST_JOINED) -> DataFrame:
    """Retention of new feed users who did something at least 1 to 20 times on day 0, and of the others.

    A user joins on their first day in the feed and is retained if back in it 7 to 13 days later.
    """
    inside = between_instants("time", day_start(parse_day(LOG_STARTS)), day_start(parse_day(LOG_ENDS)))
    first, last = parse_day(first_joined), parse_day(last_joined)
    joining = between_instants("time", day_start(first), day_start(last + dt.timedelta(days=1)))
    by_day = read_feed(spark, data_dir).where(inside).groupBy("user_id", utc_day("time").alias("day")).agg(
        count_action("view").alias("views"), count_action("like").alias("likes"))
    users = by_day.groupBy("user_id").agg(F.min(F.struct("day", "views", "likes")).alias("start"), F.collect_list("day").alias("days"))
    back = F.exists("days", lambda day: F.datediff(day, F.col("start.day")).between(7, 13))
    new = cut_lineage(spark, users.where(F.col("start.day").between(F.lit(first), F.lit(last)))
                      .select("user_id", "start.*", back.alias("retained")))
    day_0 = bounded_broadcast(new.select("user_id", "day"), NEWCOMERS)
    on_day_0 = lambda log: log.where(joining).withColumn("day", utc_day("time")).join(day_0, ["user_id", "day"]).groupBy("user_id")
    posts = on_day_0(read_feed(spark, data_dir).where("post_id is not null")).agg(F.count_distinct("post_id").alias("posts"))
    sent = on_day_0(read_messages(spark, data_dir)).agg(
        F.count("*").alias("messages_sent"), F.count_distinct("reciever_id").alias("users_sent"))
    counts = new.join(posts, "user_id", "left").join(sent, "user_id", "left").fillna(0, HABITS)
    cells = (counts.unpivot(["retained"], HABITS, "habit", "n").groupBy("habit", "retained", F.least("n", F.lit(MOST)).alias("n"))
             .agg(F.count("*").alias("users")))
    levels = spark.range(1, MOST + 1).select(F.col("id").cast("int").alias("at_least"),
                                             F.explode(F.array(*map(F.lit, HABITS))).alias("habit"))
    has = F.col("n") >= F.col("at_least")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("users"))), F.lit(0))
    return levels.join(cells, "habit", "left").groupBy("habit", "at_least").agg(
        total(has).alias("users"), total(has & F.col("retained")).alias("retained"),
        total(~has).alias("others"), total(~has & F.col("retained")).alias("others_retained")).select(
        "habit", "at_least", "users", "retained", safe_ratio("retained", "users").alias("rate"),
        "others", "others_retained", safe_ratio("others_retained", "others").alias("others_rate"))


ACTIVATION_HABITS_SQL = """
WITH f AS (SELECT user_id, post_id, action, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
n AS (SELECT user_id, min(day) AS day FROM f WHERE day BETWEEN '2026-02-23' AND '2026-04-05'
      GROUP BY 1 HAVING min(day) BETWEEN '2026-03-02' AND '2026-03-23'),
r AS (SELECT *, EXISTS (FROM f WHERE f.user_id = n.user_id AND f.day BETWEEN n.day + 7 AND n.day + 13) AS back FROM n),
c AS (SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
             count(DISTINCT post_id) AS posts FROM f JOIN n USING (user_id, day) GROUP BY 1),
m AS (SELECT n.user_id, count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
      FROM message_actions a JOIN n ON n.user_id = a.user_id AND n.day = CAST(timezone('UTC', time) AS DATE) GROUP BY 1),
h AS (SELECT back, x.habit, coalesce(x.n, 0) AS n FROM r LEFT JOIN c USING (user_id) LEFT JOIN m USING (user_id),
      LATERAL (VALUES ('views', views), ('likes', likes), ('posts', posts),
                      ('messages_sent', messages_sent), ('users_sent', users_sent)) x(habit, n))
SELECT k.habit, i, count(*) FILTER (WHERE n >= i) AS u, count(*) FILTER (WHERE n >= i AND back) AS ur, ur / NULLIF(u, 0)::DOUBLE,
       count(*) FILTER (WHERE n < i) AS o, count(*) FILTER (WHERE n < i AND back) AS r, r / NULLIF(o, 0)::DOUBLE
FROM (VALUES ('views'), ('likes'), ('posts'), ('messages_sent'), ('users_sent')) k(habit), range(1, 21) l(i)
LEFT JOIN h ON h.habit = k.habit GROUP BY 1, 2
"""
