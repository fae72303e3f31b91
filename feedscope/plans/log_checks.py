"""Checks of the logs themselves: incomplete or repeated rows, and accounts that no person runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions import between_instants, count_action, ctr, day_start, parse_day, utc_bucket_start, utc_day, utc_week_start
from feedscope.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE
from feedscope.session import cut_lineage, job_dir
from feedscope.sources import read_feed, read_messages, table_path
from feedscope.sources.tables import replace_days

FIRST_DAY = "2026-02-23"
LAST_DAY = "2026-04-05"
PAUSE_HOURS = 4


def _problem_rows(log: DataFrame, name: str, unexpected: dict[str, Column]) -> DataFrame:
    """Rows with each problem by day. Equal rows are brought together once; all counts come from that."""
    rows = log.groupBy(*log.columns).agg(F.count("*").alias("copies"))
    marks = {f"missing {c}": F.col(c).isNull() for c in log.columns} | unexpected
    counts = {problem: F.sum(F.when(mark, F.col("copies")).otherwise(0)) for problem, mark in marks.items()}
    counts["repeated row"] = F.sum(F.col("copies") - 1)
    by_day = rows.groupBy(utc_day("time").alias("event_date")).agg(
        F.sum("copies").alias("all_rows"), *[count.alias(problem) for problem, count in counts.items()])
    return (by_day.unpivot(["event_date", "all_rows"], list(counts), "problem", "problem_rows").where("problem_rows > 0")
            .select(F.lit(name).alias("log"), "event_date", "problem", "problem_rows", "all_rows"))


def log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and day, how many rows are incomplete, repeated or hold unexpected values.

    Meant to run before the nightly ETL. Only problems that occur have a row; rows without a time
    are counted under a null date.
    """
    attributes = {"unexpected os": ~F.col("os").isin("iOS", "Android"), "unexpected gender": ~F.col("gender").isin(0, 1)}
    feed = _problem_rows(read_feed(spark, data_dir), "feed_actions",
                         attributes | {"unexpected action": ~F.col("action").isin("view", "like")})
    return feed.unionByName(_problem_rows(read_messages(spark, data_dir), "message_actions",
                                          attributes | {"message to self": F.col("reciever_id") == F.col("user_id")}))


def _log_quality_sql(log: str, columns: list[str], unexpected: dict[str, str]) -> str:
    marks = {f"missing {c}": f"{c} IS NULL" for c in columns} | unexpected | {"repeated row": "copy > 1"}
    return "\nUNION ALL\n".join(f"""
SELECT '{log}' AS log, day, '{problem}' AS problem, count(*) FILTER (WHERE {mark}) AS problem_rows, count(*)
FROM (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day, row_number() OVER (PARTITION BY {", ".join(columns)}) AS copy
      FROM {log}) GROUP BY day HAVING problem_rows > 0""" for problem, mark in marks.items())


_ATTRIBUTES_SQL = {"unexpected os": "os NOT IN ('iOS', 'Android')", "unexpected gender": "gender NOT IN (0, 1)"}
LOG_QUALITY_SQL = _log_quality_sql(
    "feed_actions", ["user_id", "post_id", "action", "time", "gender", "age", "os", "exp_group"],
    _ATTRIBUTES_SQL | {"unexpected action": "action NOT IN ('view', 'like')"}) + "\nUNION ALL\n" + _log_quality_sql(
    "message_actions", ["user_id", "reciever_id", "time", "gender", "age", "os"],
    _ATTRIBUTES_SQL | {"message to self": "reciever_id = user_id"})


def automated_traffic(spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY, last_day: str = LAST_DAY,
                      accounts_dir: str | None = None) -> DataFrame:
    """Each day's metrics with and without accounts that never paused for four hours in that week.

    A pause also counts from the week's start to the first event and from the last one to its end.
    Events in one slot of four hours can't be that far apart, so pauses are found between slots: at
    most 42 a week for each account, however busy it is. The automated accounts are written to the
    table ``accounts_dir`` (user_id, and the week's Monday as event_date), which replaces an earlier list.
    """
    start, end = day_start(parse_day(first_day)), day_start(parse_day(last_day) + dt.timedelta(days=1))
    inside = between_instants("time", start, end)
    events = (read_feed(spark, data_dir).where(inside).select("user_id", "time", "action", F.lit(True).alias("feed"))
              .unionByName(read_messages(spark, data_dir).where(inside)
                           .select("user_id", "time", F.lit(None).cast("string").alias("action"), F.lit(False).alias("feed"))))
    slots = events.groupBy("user_id", utc_bucket_start("time", PAUSE_HOURS * 60).alias("slot")).agg(
        F.unix_micros(F.min("time")).alias("first"), F.unix_micros(F.max("time")).alias("last"),
        F.count_if("feed").alias("feed_rows"), count_action("view").alias("views"), count_action("like").alias("likes"),
        F.count_if(~F.col("feed")).alias("messages"))
    week = Window.partitionBy("user_id", "week")
    begins = F.unix_date("week").cast("long") * MICROS_PER_DAY
    paused = F.col("first") - F.coalesce(F.lag("last").over(week.orderBy("slot")), begins)
    longest = F.greatest(F.max("paused").over(week), begins + 7 * MICROS_PER_DAY - F.max("last").over(week))
    marked = cut_lineage(spark, slots.withColumn("week", utc_week_start("slot")).withColumn("paused", paused)
                         .withColumn("automated", longest < PAUSE_HOURS * 60 * MICROS_PER_MINUTE))
    accounts = marked.where("automated").select("user_id", F.col("week").alias("event_date")).distinct()
    replace_days(accounts, accounts_dir or f"{job_dir(spark, 'tables', table_path(data_dir, 'feed_actions'))}/automated_accounts")
    measures = ["feed_rows", "views", "likes", "messages"]
    by_user = marked.groupBy(utc_day("slot").alias("event_date"), "user_id", "automated").agg(*[F.sum(m).alias(m) for m in measures])
    person = ~F.col("automated")
    sums = [s for m in measures[1:] for s in (
        F.sum(m).alias(m), F.sum(F.when(person, F.col(m)).otherwise(0)).alias(f"{m}_clean"))]
    users = [s for name, m in (("dau_feed", "feed_rows"), ("dau_msgs", "messages")) for s in (
        F.count_if(F.col(m) > 0).alias(name), F.count_if(person & (F.col(m) > 0)).alias(f"{name}_clean"))]
    return by_user.groupBy("event_date").agg(F.count_if("automated").alias("automated_accounts"), *users, *sums).select(
        "event_date", "automated_accounts", "dau_feed", "dau_feed_clean", "views", "views_clean", "likes", "likes_clean",
        ctr().alias("ctr"), ctr("likes_clean", "views_clean").alias("ctr_clean"),
        "dau_msgs", "dau_msgs_clean", "messages", "messages_clean")


AUTOMATED_TRAFFIC_SQL = """
WITH e AS (
  SELECT user_id, timezone('UTC', time) AS t, action, true AS feed FROM feed_actions
  UNION ALL SELECT user_id, timezone('UTC', time), NULL, false FROM message_actions),
w AS (SELECT *, CAST(t AS DATE) AS day, date_trunc('week', t) AS week FROM e
      WHERE t >= TIMESTAMP '2026-02-23' AND t < TIMESTAMP '2026-04-06'),
g AS (SELECT user_id, week, t - coalesce(lag(t) OVER o, week) AS before, coalesce(lead(t) OVER o, week + INTERVAL 7 DAY) - t AS after
      FROM w WINDOW o AS (PARTITION BY user_id, week ORDER BY t)),
a AS (SELECT user_id, week, max(before) < INTERVAL 4 HOUR AND max(after) < INTERVAL 4 HOUR AS automated FROM g GROUP BY 1, 2)
SELECT day, count(DISTINCT user_id) FILTER (WHERE automated),
       count(DISTINCT user_id) FILTER (WHERE feed), count(DISTINCT user_id) FILTER (WHERE feed AND NOT automated),
       count(*) FILTER (WHERE action = 'view') AS v, count(*) FILTER (WHERE action = 'view' AND NOT automated) AS vc,
       count(*) FILTER (WHERE action = 'like') AS l, count(*) FILTER (WHERE action = 'like' AND NOT automated) AS lc,
       l / NULLIF(v, 0)::DOUBLE, lc / NULLIF(vc, 0)::DOUBLE,
       count(DISTINCT user_id) FILTER (WHERE NOT feed), count(DISTINCT user_id) FILTER (WHERE NOT feed AND NOT automated),
       count(*) FILTER (WHERE NOT feed), count(*) FILTER (WHERE NOT feed AND NOT automated)
FROM w JOIN a USING (user_id, week) GROUP BY day
"""
