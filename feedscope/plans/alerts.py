"""Fifteen-minute anomaly alerts on six app metrics, their backtest and chart data.

The alert job reads yesterday 00:00 up to the last closed bucket before ``as_of`` (at most
192 buckets), builds the bucket series of feed and messenger metrics, and judges the last
row of each metric against the smoothed sigma band of the preceding rows. Alerts go to the
notification outbox once per metric and bucket; chart points go to a series table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions import utc_bucket_start
from feedscope.functions.time import between_instants, day_start, floor_to_bucket, parse_instant
from feedscope.operators.anomaly import VERDICT_COLUMNS, latest_per_key, sigma_bands, to_long
from feedscope.operators.kpis import feed_bucket_kpis, message_bucket_kpis
from feedscope.plans.daily import feed_bucket_sql
from feedscope.session import cut_lineage, job_dir
from feedscope.sources import (
    overwrite_partitions, read_feed, read_messages, read_notifications, table_path, timed,
)
from feedscope.sources.outbox import merge_into_outbox

ALERT_AS_OF = "2026-04-02 02:20"
INTRADAY_AS_OF = "2026-04-02 12:10"
METRICS = ["dau_feed", "views", "likes", "ctr", "dau_msgs", "messages"]
BUCKET_MINUTES = 15


def alert_window(as_of: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """[yesterday 00:00, start of the bucket holding as_of): the closed buckets to judge."""
    moment = parse_instant(as_of)
    start = day_start(moment.date() - dt.timedelta(days=1))
    return start, floor_to_bucket(moment, BUCKET_MINUTES)


def build_bucket_series(feed: DataFrame, msgs: DataFrame) -> DataFrame:
    """Per bucket with at least one feed row: feed metrics plus messenger metrics (0 if none)."""
    f = feed_bucket_kpis(feed.withColumn("ts", utc_bucket_start("time", BUCKET_MINUTES)))
    m = message_bucket_kpis(msgs.withColumn("ts", utc_bucket_start("time", BUCKET_MINUTES)))
    joined = f.join(m, "ts", "left").fillna(0, ["dau_msgs", "messages"])
    return joined.select("ts", "dau_feed", "views", "likes", "ctr", "dau_msgs", "messages")


def _series_between(spark: SparkSession, data_dir: str, start: dt.datetime,
                    end: dt.datetime) -> DataFrame:
    feed = read_feed(spark, data_dir).where(between_instants("time", start, end))
    msgs = read_messages(spark, data_dir).where(between_instants("time", start, end))
    return build_bucket_series(feed, msgs)


def bucket_series(spark: SparkSession, data_dir: str, as_of: str = ALERT_AS_OF) -> DataFrame:
    """The alert job's input: bucket metrics from yesterday 00:00 to the last closed bucket."""
    start, end = alert_window(as_of)
    return _series_between(spark, data_dir, start, end)


def bucket_series_sql(where: str) -> str:
    """SQL of the bucket series over the log rows matching ``where`` (used in tests)."""
    return f"""
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS ts,
         count(DISTINCT user_id) AS dau_feed,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes,
         round_even(100.0 * count(*) FILTER (WHERE action = 'like')
           / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) * 100, 0) / 100 AS ctr
  FROM feed_actions WHERE {where} GROUP BY 1),
m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', time)) AS ts,
         count(DISTINCT user_id) AS dau_msgs, count(*) AS messages
  FROM message_actions WHERE {where} GROUP BY 1)
SELECT f.ts, dau_feed, views, likes, ctr, coalesce(dau_msgs, 0) AS dau_msgs,
       coalesce(messages, 0) AS messages
FROM f LEFT JOIN m USING (ts)
"""


BUCKET_SERIES_SQL = bucket_series_sql(
    "time >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND time < TIMESTAMPTZ '2026-04-02 02:15:00+00'")


def fill_gaps(spark: SparkSession, series: DataFrame, start: dt.datetime,
              end: dt.datetime) -> DataFrame:
    """Add a zero row (ctr null) for every missing bucket in [start, end)."""
    count = int((end - start) / dt.timedelta(minutes=BUCKET_MINUTES))
    step = BUCKET_MINUTES * 60
    grid = spark.range(0, count).select(
        F.timestamp_seconds(F.lit(int(start.timestamp())) + F.col("id") * F.lit(step)).alias("ts"))
    full = grid.join(series, "ts", "left").fillna(0, [m for m in METRICS if m != "ctr"])
    return full.select("ts", *METRICS)


def _verdicts_at_last_bucket(long: DataFrame) -> DataFrame:
    return latest_per_key(sigma_bands(long)).select(*VERDICT_COLUMNS)


def alert_text(verdicts: DataFrame) -> DataFrame:
    alerts = verdicts.where("is_anomaly")
    text = F.format_string(
        "%s left its expected range: now %.2f (%s against the bucket before)",
        F.col("metric"), F.col("value"),
        F.coalesce(F.format_string("%.2f%%", F.col("change") * F.lit(100.0)), F.lit("from zero")))
    return alerts.select(F.lit("alert").alias("kind"), "metric", F.col("ts").alias("bucket_ts"),
                         text.alias("text"))


def _outbox_dir(spark: SparkSession, data_dir: str, job: str, outbox_dir: str | None) -> str:
    return outbox_dir or f"{job_dir(spark, 'outbox', table_path(data_dir, 'notifications'))}/{job}"


def _write_chart(spark: SparkSession, data_dir: str, as_of: dt.datetime, long: DataFrame,
                 series_dir: str | None) -> None:
    path = series_dir or f"{job_dir(spark, 'tables', table_path(data_dir, 'feed_actions'))}/alert_series"
    points = sigma_bands(long).select(
        F.lit(as_of).alias("as_of"), "metric", "ts", "value",
        F.col("chart_low").alias("low"), F.col("chart_up").alias("up"))
    overwrite_partitions(points.withColumn("as_of_bucket", F.date_format("as_of", "yyyyMMddHHmm")),
                         path, ["as_of_bucket"])


def _checked_alerts(spark: SparkSession, data_dir: str, as_of: str, gaps: bool,
                    outbox_dir: str | None, series_dir: str | None, job: str) -> DataFrame:
    start, end = alert_window(as_of)
    series = _series_between(spark, data_dir, start, end)
    if gaps:
        series = fill_gaps(spark, series, start, end)
    long = cut_lineage(spark, to_long(series, METRICS))
    verdicts = _verdicts_at_last_bucket(long)
    _write_chart(spark, data_dir, parse_instant(as_of), long, series_dir)
    merge_into_outbox(spark, alert_text(verdicts), read_notifications(spark, data_dir),
                      _outbox_dir(spark, data_dir, job, outbox_dir))
    return verdicts


def metric_alerts(spark: SparkSession, data_dir: str, as_of: str = ALERT_AS_OF,
                  outbox_dir: str | None = None, series_dir: str | None = None) -> DataFrame:
    """Judge the last closed bucket of each metric; queue alerts and write chart points."""
    return _checked_alerts(spark, data_dir, as_of, False, outbox_dir, series_dir, "alerts")


def metric_alerts_fill_gaps(spark: SparkSession, data_dir: str, as_of: str = ALERT_AS_OF,
                            outbox_dir: str | None = None,
                            series_dir: str | None = None) -> DataFrame:
    """As metric_alerts with empty buckets filled as zero activity, so an outage can alert."""
    return _checked_alerts(spark, data_dir, as_of, True, outbox_dir, series_dir,
                           "alerts_fill_gaps")


def alert_outbox_merge(spark: SparkSession, data_dir: str, as_of: str = ALERT_AS_OF,
                       outbox_dir: str | None = None) -> DataFrame:
    """Add the current alerts to the outbox unless recorded for that metric and bucket."""
    start, end = alert_window(as_of)
    long = to_long(_series_between(spark, data_dir, start, end), METRICS)
    return merge_into_outbox(spark, alert_text(_verdicts_at_last_bucket(long)),
                             read_notifications(spark, data_dir),
                             _outbox_dir(spark, data_dir, "alert_merge", outbox_dir))


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert rule replayed over the whole history: a verdict per metric and bucket."""
    feed = timed(read_feed(spark, data_dir))
    msgs = timed(read_messages(spark, data_dir))
    long = to_long(build_bucket_series(feed, msgs), METRICS)
    return sigma_bands(long).select(*VERDICT_COLUMNS)


def anomaly_bands(spark: SparkSession, data_dir: str, as_of: str = ALERT_AS_OF) -> DataFrame:
    """Chart data: each metric's values with the centred smoothed band over the alert window."""
    start, end = alert_window(as_of)
    long = to_long(_series_between(spark, data_dir, start, end), METRICS)
    return sigma_bands(long).select("metric", "ts", "value", F.col("chart_low").alias("low"),
                                    F.col("chart_up").alias("up"))


def feed_intraday(spark: SparkSession, data_dir: str, as_of: str = INTRADAY_AS_OF) -> DataFrame:
    """Today's feed metrics per closed 15-minute bucket, for the operational dashboard."""
    moment = parse_instant(as_of)
    start, end = day_start(moment.date()), floor_to_bucket(moment, BUCKET_MINUTES)
    feed = read_feed(spark, data_dir).where(between_instants("time", start, end))
    return feed_bucket_kpis(feed.withColumn("ts", utc_bucket_start("time", BUCKET_MINUTES)))


FEED_INTRADAY_SQL = feed_bucket_sql(
    "time >= TIMESTAMPTZ '2026-04-02 00:00:00+00' AND time < TIMESTAMPTZ '2026-04-02 12:00:00+00'")


def bands_sql(series_sql: str, last_only: bool = False, centred: bool = False,
              alerts_only: bool = False) -> str:
    """SQL of the sigma-band rule over a bucket series given as SQL (used in tests)."""
    metrics = ", ".join(f"('{m}', CAST(s.{m} AS DOUBLE))" for m in METRICS)
    shown = """
  , CASE WHEN count(low_raw) OVER c >= 5 THEN avg(low_raw) OVER c END AS low
  , CASE WHEN count(up_raw) OVER c >= 5 THEN avg(up_raw) OVER c END AS up"""
    judged = """
  , CASE WHEN count(low_raw) OVER j = 5 THEN avg(low_raw) OVER j END AS low
  , CASE WHEN count(up_raw) OVER j = 5 THEN avg(up_raw) OVER j END AS up"""
    out = f"""
WITH s AS ({series_sql}),
l AS (SELECT m.metric, s.ts, m.value FROM s,
      LATERAL (VALUES {metrics}) AS m(metric, value)),
r AS (SELECT metric, ts, value,
        lag(value) OVER w AS previous,
        CASE WHEN count(value) OVER h = 9 THEN avg(value) OVER h - 3.5 * stddev_samp(value) OVER h END AS low_raw,
        CASE WHEN count(value) OVER h = 9 THEN avg(value) OVER h + 3.5 * stddev_samp(value) OVER h END AS up_raw
      FROM l
      WINDOW w AS (PARTITION BY metric ORDER BY ts),
             h AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)),
b AS (SELECT metric, ts, value, previous {shown if centred else judged}
      FROM r
      WINDOW j AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
             c AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING))
"""
    if centred:
        return out + "SELECT metric, ts, value, low, up FROM b"
    verdict = """
, v AS (SELECT metric, ts, value, low, up,
          abs(1 - value / NULLIF(previous, 0)) AS change,
          coalesce(low IS NOT NULL AND up IS NOT NULL AND value IS NOT NULL
                   AND (value < low OR value > up)
                   AND (abs(1 - value / NULLIF(previous, 0)) > 0.3
                        OR (previous = 0 AND value <> 0)), false) AS is_anomaly
        FROM b)
"""
    if alerts_only:
        return out + verdict + "SELECT metric, ts, value, low, up, change FROM v WHERE is_anomaly"
    verdict += "SELECT metric, ts, value, low, up, change, is_anomaly FROM v"
    if last_only:
        verdict += " WHERE ts = (SELECT max(ts) FROM s)"
    return out + verdict


METRIC_ALERTS_SQL = bands_sql(BUCKET_SERIES_SQL, last_only=True)
ANOMALY_BACKTEST_SQL = bands_sql(bucket_series_sql("time IS NOT NULL"))
ANOMALY_BANDS_SQL = bands_sql(BUCKET_SERIES_SQL, centred=True)


METRIC_ALERTS_FILL_GAPS_SQL = bands_sql(f"""
WITH grid AS (
  SELECT generate_series AS ts FROM generate_series(TIMESTAMP '2026-04-01 00:00:00',
                                                   TIMESTAMP '2026-04-02 02:00:00',
                                                   INTERVAL 15 MINUTE)),
series AS ({BUCKET_SERIES_SQL})
SELECT grid.ts, coalesce(dau_feed, 0) AS dau_feed, coalesce(views, 0) AS views,
       coalesce(likes, 0) AS likes, ctr, coalesce(dau_msgs, 0) AS dau_msgs,
       coalesce(messages, 0) AS messages
FROM grid LEFT JOIN series USING (ts)""", last_only=True)


def alert_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and UTC day of the whole history: buckets judged, alerts raised, their share.

    The rule replayed over every bucket, summed by day: the input for tuning the sigma and
    change thresholds (too many alerts on ordinary days, or none on an outage day).
    """
    verdicts = anomaly_backtest(spark, data_dir).withColumn(
        "day", F.date_from_unix_date(F.floor(F.unix_seconds("ts") / F.lit(86400)).cast("int")))
    judged = F.col("low").isNotNull() & F.col("up").isNotNull() & F.col("value").isNotNull()
    out = verdicts.groupBy("metric", "day").agg(
        F.count("*").alias("buckets"), F.count_if(judged).alias("judged"),
        F.count_if("is_anomaly").alias("alerts"))
    return out.withColumn("alert_rate", F.try_divide(F.col("alerts").cast("double"),
                                                     F.col("judged").cast("double")))


ALERT_RATE_DAILY_SQL = """
WITH v AS (""" + ANOMALY_BACKTEST_SQL + """)
SELECT metric, CAST(ts AS DATE) AS day, count(*) AS buckets,
       count(*) FILTER (WHERE low IS NOT NULL AND up IS NOT NULL AND value IS NOT NULL) AS judged,
       count(*) FILTER (WHERE is_anomaly) AS alerts,
       count(*) FILTER (WHERE is_anomaly)
         / NULLIF(count(*) FILTER (WHERE low IS NOT NULL AND up IS NOT NULL
                                   AND value IS NOT NULL), 0)::DOUBLE AS alert_rate
FROM v GROUP BY 1, 2
"""
