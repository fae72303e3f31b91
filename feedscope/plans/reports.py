"""Morning reports: yesterday's KPIs, seven-day chart series and the chat message.

The reported day D is the UTC day before ``as_of``'s date. Each report scans the seven days
D-6..D once, keeps that seven-row series (checkpointed, so the scan is not repeated), and
derives from it the report row, the chart points and the outbox message.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions import rounded_ctr, utc_day
from feedscope.functions.time import between_instants, day_start, parse_instant
from feedscope.operators.charts import series_range
from feedscope.operators.kpis import app_kpis, feed_activity
from feedscope.session import cut_lineage, job_dir
from feedscope.sources import (
    overwrite_partitions, read_feed, read_messages, read_notifications, table_path,
)
from feedscope.sources.outbox import merge_into_outbox

FEED_REPORT_AS_OF = "2026-04-01 08:00"
MERGE_AS_OF = "2026-04-06 08:00"
WINDOW_DAYS = 7


def report_day(as_of: str | dt.datetime) -> dt.date:
    """The reported day: the UTC day before the date of ``as_of``."""
    return parse_instant(as_of).date() - dt.timedelta(days=1)


def _days_of(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows with time in the UTC days first..last (a pushed-down range), with their day."""
    start, end = day_start(first), day_start(last + dt.timedelta(days=1))
    return df.where(between_instants("time", start, end)).withColumn("day", utc_day("time"))


def _feed_series(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    per_day = feed_activity(_days_of(read_feed(spark, data_dir), first, last), ["day"])
    return per_day.select("day", "dau", "views", "likes",
                          rounded_ctr("likes", "views").alias("ctr"))


def _app_series(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    feed = _days_of(read_feed(spark, data_dir), first, last)
    msgs = _days_of(read_messages(spark, data_dir), first, last)
    return app_kpis(feed, msgs, ["day"])


def feed_report_series(spark: SparkSession, data_dir: str,
                       as_of: str = FEED_REPORT_AS_OF) -> DataFrame:
    """Daily dau, views, likes and CTR (4 decimals) for the seven days before as_of's date."""
    d = report_day(as_of)
    return _feed_series(spark, data_dir, d - dt.timedelta(days=WINDOW_DAYS - 1), d)


FEED_REPORT_SERIES_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       round_even(10000 * count(*) FILTER (WHERE action = 'like')
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0)::DOUBLE, 0) / 10000 AS ctr
FROM feed_actions
WHERE time >= TIMESTAMPTZ '2026-03-25 00:00:00+00' AND time < TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1
"""


def _feed_row(series: DataFrame, d: dt.date) -> DataFrame:
    spark = series.sparkSession
    base = spark.range(1).select(F.lit(d).alias("report_date"))
    row = base.join(series.where(F.col("day") == F.lit(d)),
                    F.col("report_date") == F.col("day"), "left")
    return row.select("report_date",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("dau", "views", "likes")], "ctr")


def _report_text(kind: str, row: DataFrame, fields: list[str]) -> DataFrame:
    title = "Feed report" if kind == "feed_report" else "App report"
    lines = [F.concat(F.lit(f"{title} for "), F.date_format("report_date", "yyyy-MM-dd"))]
    for name in fields:
        value = F.col(name)
        if name == "ctr":
            text = F.coalesce(F.format_string("%.2f%%", value * F.lit(100.0)), F.lit("n/a"))
        else:
            text = value.cast("string")
        lines.append(F.concat(F.lit(f"{name}: "), text))
    return row.select(
        F.lit(kind).alias("kind"), F.lit(None).cast("string").alias("metric"),
        F.timestamp_seconds(F.unix_date("report_date").cast("long") * F.lit(86400))
        .alias("bucket_ts"),
        F.concat_ws("\n", *lines).alias("text"))


def _write_series(spark: SparkSession, data_dir: str, report: str, d: dt.date,
                  series: DataFrame, columns: list[str], series_dir: str | None) -> None:
    path = series_dir or f"{job_dir(spark, 'tables', table_path(data_dir, 'feed_actions'))}/report_series"
    long = series.unpivot("day", columns, "series", "value").select(
        F.lit(report).alias("report"), F.lit(d).alias("report_date"), "series", "day",
        F.col("value").cast("double").alias("value"))
    overwrite_partitions(long, path, ["report", "report_date"])
    ranges = series_range(long, ["report", "report_date", "series"])
    overwrite_partitions(ranges, f"{path}_axis", ["report", "report_date"])


def _outbox_dir(spark: SparkSession, data_dir: str, job: str, outbox_dir: str | None) -> str:
    return outbox_dir or f"{job_dir(spark, 'outbox', table_path(data_dir, 'notifications'))}/{job}"


def feed_report(spark: SparkSession, data_dir: str, as_of: str = FEED_REPORT_AS_OF,
                outbox_dir: str | None = None, series_dir: str | None = None) -> DataFrame:
    """Yesterday's feed DAU, views, likes and CTR; queues its message and chart series."""
    d = report_day(as_of)
    series = cut_lineage(
        spark, _feed_series(spark, data_dir, d - dt.timedelta(days=WINDOW_DAYS - 1), d))
    row = _feed_row(series, d)
    _write_series(spark, data_dir, "feed_report", d, series, ["dau", "views", "likes", "ctr"],
                  series_dir)
    merge_into_outbox(spark, _report_text("feed_report", row, ["dau", "views", "likes", "ctr"]),
                      read_notifications(spark, data_dir),
                      _outbox_dir(spark, data_dir, "feed_report", outbox_dir))
    return row


FEED_REPORT_SQL = """
WITH s AS (""" + FEED_REPORT_SERIES_SQL + """)
SELECT DATE '2026-03-31' AS report_date, coalesce(s.dau, 0) AS dau, coalesce(s.views, 0) AS views,
       coalesce(s.likes, 0) AS likes, s.ctr
FROM (SELECT 1) one LEFT JOIN s ON s.day = DATE '2026-03-31'
"""

APP_COLUMNS = ["dau_feed", "ios", "android", "views", "likes", "ctr", "posts", "dau_msgs",
               "messages", "users_both"]


def _app_row(series: DataFrame, d: dt.date) -> DataFrame:
    spark = series.sparkSession
    base = spark.range(1).select(F.lit(d).alias("report_date"))
    row = base.join(series.where(F.col("day") == F.lit(d)),
                    F.col("report_date") == F.col("day"), "left")
    counts = [c for c in APP_COLUMNS if c != "ctr"]
    out = row.select("report_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                      for c in counts], F.col("ctr"))
    return out.select("report_date", *[F.col(c) if c != "ctr"
                                       else rounded_ctr("likes", "views").alias("ctr")
                                       for c in APP_COLUMNS])


def app_report_series(spark: SparkSession, data_dir: str,
                      as_of: str = FEED_REPORT_AS_OF) -> DataFrame:
    """Daily feed KPIs, messenger KPIs and users of both, for the seven days before as_of."""
    d = report_day(as_of)
    series = _app_series(spark, data_dir, d - dt.timedelta(days=WINDOW_DAYS - 1), d)
    return series.where("dau_feed > 0").select("day", "dau_feed", "ios", "android", "views", "likes", "ctr", "posts",
                         "dau_msgs", "msgs_ios", "msgs_android", "messages", "users_both")


_APP_DAYS_SQL = """
WITH f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
           WHERE time >= TIMESTAMPTZ '2026-03-25 00:00:00+00'
             AND time < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
     m AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM message_actions
           WHERE time >= TIMESTAMPTZ '2026-03-25 00:00:00+00'
             AND time < TIMESTAMPTZ '2026-04-01 00:00:00+00'),
fk AS (SELECT day, count(DISTINCT user_id) AS dau_feed,
              count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS ios,
              count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS android,
              count(*) FILTER (WHERE action = 'view') AS views,
              count(*) FILTER (WHERE action = 'like') AS likes,
              count(*) FILTER (WHERE action = 'like')
                / NULLIF(count(*) FILTER (WHERE action = 'view'), 0)::DOUBLE AS ctr,
              count(DISTINCT post_id) AS posts FROM f GROUP BY 1),
mk AS (SELECT day, count(DISTINCT user_id) AS dau_msgs,
              count(DISTINCT user_id) FILTER (WHERE os = 'iOS') AS msgs_ios,
              count(DISTINCT user_id) FILTER (WHERE os = 'Android') AS msgs_android,
              count(*) AS messages FROM m GROUP BY 1),
bk AS (SELECT day, count(*) AS users_both FROM
         (SELECT DISTINCT day, user_id FROM f) JOIN (SELECT DISTINCT day, user_id FROM m)
         USING (day, user_id) GROUP BY 1)
SELECT day, dau_feed, ios, android, views, likes, ctr, posts,
       coalesce(dau_msgs, 0) AS dau_msgs, coalesce(msgs_ios, 0) AS msgs_ios,
       coalesce(msgs_android, 0) AS msgs_android, coalesce(messages, 0) AS messages,
       coalesce(users_both, 0) AS users_both
FROM fk {join} JOIN mk USING (day) LEFT JOIN bk USING (day)
"""
APP_REPORT_SERIES_SQL = _APP_DAYS_SQL.replace("{join}", "LEFT")

APP_REPORT_SQL = """
WITH s AS (""" + _APP_DAYS_SQL.replace("{join}", "FULL") + """)
SELECT DATE '2026-03-31' AS report_date,
       coalesce(dau_feed, 0) AS dau_feed, coalesce(ios, 0) AS ios,
       coalesce(android, 0) AS android, coalesce(views, 0) AS views,
       coalesce(likes, 0) AS likes, round_even(10000 * likes / NULLIF(views, 0)::DOUBLE, 0) / 10000 AS ctr,
       coalesce(posts, 0) AS posts, coalesce(dau_msgs, 0) AS dau_msgs,
       coalesce(messages, 0) AS messages, coalesce(users_both, 0) AS users_both
FROM (SELECT 1) one LEFT JOIN s ON s.day = DATE '2026-03-31'
"""

CHART_SERIES = {"posts": "posts", "senders_ios": "msgs_ios",
                "senders_android": "msgs_android", "messages": "messages",
                "users_both": "users_both"}


def _chart_points(series: DataFrame) -> DataFrame:
    wide = series.where("dau_feed > 0").select("day", *[F.col(src).cast("double").alias(name)
                                  for name, src in CHART_SERIES.items()])
    return wide.unpivot("day", list(CHART_SERIES), "series", "value").select(
        "series", "day", "value")


def report_chart_series(spark: SparkSession, data_dir: str,
                        as_of: str = FEED_REPORT_AS_OF) -> DataFrame:
    """Points of the app report's charts: one row per series and day of the seven days."""
    d = report_day(as_of)
    return _chart_points(_app_series(spark, data_dir, d - dt.timedelta(days=WINDOW_DAYS - 1), d))


REPORT_CHART_SERIES_SQL = (
    "WITH s AS (" + APP_REPORT_SERIES_SQL + """)
SELECT 'posts' AS series, day, posts::DOUBLE AS value FROM s
UNION ALL SELECT 'senders_ios', day, msgs_ios::DOUBLE FROM s
UNION ALL SELECT 'senders_android', day, msgs_android::DOUBLE FROM s
UNION ALL SELECT 'messages', day, messages::DOUBLE FROM s
UNION ALL SELECT 'users_both', day, users_both::DOUBLE FROM s
""")


def app_report(spark: SparkSession, data_dir: str, as_of: str = FEED_REPORT_AS_OF,
               outbox_dir: str | None = None, series_dir: str | None = None) -> DataFrame:
    """Yesterday's whole-app KPIs; queues its message and the four chart series."""
    d = report_day(as_of)
    series = cut_lineage(
        spark, _app_series(spark, data_dir, d - dt.timedelta(days=WINDOW_DAYS - 1), d))
    row = _app_row(series, d)
    wide = series.where("dau_feed > 0").select("day", *[F.col(src).alias(name) for name, src in CHART_SERIES.items()])
    _write_series(spark, data_dir, "app_report", d, wide, list(CHART_SERIES), series_dir)
    merge_into_outbox(spark, _report_text("app_report", row, APP_COLUMNS),
                      read_notifications(spark, data_dir),
                      _outbox_dir(spark, data_dir, "app_report", outbox_dir))
    return row


def report_outbox_merge(spark: SparkSession, data_dir: str, as_of: str = MERGE_AS_OF,
                        outbox_dir: str | None = None) -> DataFrame:
    """Queue both morning reports of the reported day unless already recorded; return added rows."""
    d = report_day(as_of)
    feed_row = _feed_row(_feed_series(spark, data_dir, d, d), d)
    app_row = _app_row(_app_series(spark, data_dir, d, d), d)
    candidates = (_report_text("feed_report", feed_row, ["dau", "views", "likes", "ctr"])
                  .unionByName(_report_text("app_report", app_row, APP_COLUMNS)))
    return merge_into_outbox(spark, candidates, read_notifications(spark, data_dir),
                             _outbox_dir(spark, data_dir, "reports", outbox_dir))
