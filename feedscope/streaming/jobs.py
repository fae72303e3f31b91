"""Streaming jobs: bucket metrics, the intraday dashboard and anomaly alerts.

Each job drains the log files available now (``availableNow`` trigger) and returns the
table it keeps; in production the same handlers run with a processing-time trigger. All
state (checkpoint, partials, bucket table, outbox) lives under one folder per job and
source, so a restart resumes from saved progress without double counting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.time import day_start, parse_day
from feedscope.operators.anomaly import sigma_bands, to_long
from feedscope.plans.alerts import alert_text, bands_sql, bucket_series_sql
from feedscope.plans.daily import feed_bucket_sql
from feedscope.session import job_dir
from feedscope.sources import path_exists, read_notifications, stream_path, table_path
from feedscope.sources.outbox import merge_into_outbox
from feedscope.sources.schemas import NOTIFICATIONS
from feedscope.streaming.buckets import BUCKET_MINUTES, BucketTable, event_stream, run_bucket_stream

FIRST_DAY = "2026-02-23"
END_DAY = "2026-04-06"
METRICS = ["dau_feed", "views", "likes", "ctr", "dau_msgs", "messages"]
JUDGED = "until timestamp"
VERDICT_ROWS = 13  # rows before a bucket that its verdict depends on: nine for a band, four more to smooth it
ALERT_COLUMNS = ["metric", "ts", "value", "low", "up", "change"]


def _base(spark: SparkSession, data_dir: str, job: str, base_dir: str | None) -> str:
    return base_dir or job_dir(spark, "streams", stream_path(data_dir, "feed_actions"), job)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run(spark: SparkSession, data_dir: str, handler: BucketTable, base: str,
         first_day: str, end_day: str, with_messages: bool) -> None:
    start, end = day_start(parse_day(first_day)), day_start(parse_day(end_day))
    events = event_stream(spark, stream_path(data_dir, "feed_actions"),
                          stream_path(data_dir, "message_actions") if with_messages else None,
                          start, end)
    _drain(run_bucket_stream(spark, events, handler, f"{base}/_checkpoint"))


def stream_bucket_metrics(spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY,
                          end_day: str = END_DAY, base_dir: str | None = None) -> DataFrame:
    """Feed and messenger metrics per 15-minute bucket kept by a stream; returns the table."""
    base = _base(spark, data_dir, "bucket_metrics", base_dir)
    handler = BucketTable(f"{base}/state", f"{base}/buckets", with_messages=True)
    _run(spark, data_dir, handler, base, first_day, end_day, True)
    return handler.read(spark)


def stream_feed_intraday(spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY,
                         end_day: str = END_DAY, base_dir: str | None = None) -> DataFrame:
    """Real-time feed dashboard: users, views, likes and CTR per bucket, kept current."""
    base = _base(spark, data_dir, "feed_intraday", base_dir)
    handler = BucketTable(f"{base}/state", f"{base}/buckets", with_messages=False)
    _run(spark, data_dir, handler, base, first_day, end_day, False)
    return handler.read(spark)


def _alerts(series: DataFrame) -> DataFrame:
    return sigma_bands(to_long(series, METRICS)).where("is_anomaly")


class AlertNotifier:
    """After each batch, judge the buckets it changed or closed and queue alerts not yet recorded.

    A bucket is judged once its end has passed ``as_of`` (by default the time of the batch) and
    both logs have come to it: while one log lags, its metrics are not zero but unknown. How far the
    buckets are judged is kept in ``judged_dir``; without it, all of them are judged again. The
    outbox keeps every alert once, so a restarted batch queues nothing twice.
    """

    def __init__(self, handler: BucketTable, history: DataFrame, outbox_dir: str, judged_dir: str,
                 as_of: dt.datetime | None = None):
        self.handler = handler
        self.history = history
        self.outbox_dir = outbox_dir
        self.judged_dir = judged_dir
        self.as_of = as_of

    def _judged_until(self, spark: SparkSession) -> dt.datetime | None:
        if not path_exists(spark, f"{self.judged_dir}/_SUCCESS"):
            return None
        return spark.read.schema(JUDGED).parquet(self.judged_dir).first()["until"]

    def __call__(self, spark: SparkSession, batch_id: int, touched: list[dt.datetime]) -> None:
        reached = self.handler.reached(spark)
        if reached is None:
            return
        ended = (self.as_of or dt.datetime.now(dt.timezone.utc)) - dt.timedelta(minutes=BUCKET_MINUTES)
        last = min(reached.astimezone(dt.timezone.utc), ended.astimezone(dt.timezone.utc))
        until = self._judged_until(spark)
        first = min([*touched, until]).astimezone(dt.timezone.utc) if until else None
        series = self.handler.read_from(spark, first, VERDICT_ROWS)
        closed = sigma_bands(to_long(series, METRICS)).where(F.col("ts") <= F.lit(last))
        if first:
            closed = closed.where(F.col("ts") >= F.lit(first))
        merge_into_outbox(spark, alert_text(closed), self.history, self.outbox_dir,
                          owner=f"batch {batch_id} of {self.handler.table_dir}")
        if until is None or last > until.astimezone(dt.timezone.utc):
            spark.createDataFrame([(last,)], JUDGED).coalesce(1).write.mode("overwrite").parquet(self.judged_dir)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY,
                          end_day: str = END_DAY, base_dir: str | None = None,
                          outbox_dir: str | None = None,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Judge every closed bucket of six metrics as the streams update them; notify once each.

    Returns the alerts of the rule over the final bucket series.
    """
    base = _base(spark, data_dir, "anomaly_alerts", base_dir)
    handler = BucketTable(f"{base}/state", f"{base}/buckets", with_messages=True)
    if path_exists(spark, table_path(data_dir, "notifications")):
        history = read_notifications(spark, data_dir)
    else:
        history = spark.createDataFrame([], NOTIFICATIONS)
    handler.on_update = AlertNotifier(handler, history, outbox_dir or f"{base}/outbox", f"{base}/judged", as_of)
    _run(spark, data_dir, handler, base, first_day, end_day, True)
    return _alerts(handler.read(spark)).select(*ALERT_COLUMNS)


STREAM_RANGE_SQL = ("time >= TIMESTAMPTZ '2026-02-23 00:00:00+00' "
                    "AND time < TIMESTAMPTZ '2026-04-06 00:00:00+00'")
STREAM_BUCKET_METRICS_SQL = bucket_series_sql(STREAM_RANGE_SQL)
STREAM_FEED_INTRADAY_SQL = feed_bucket_sql(STREAM_RANGE_SQL)
STREAM_ANOMALY_ALERTS_SQL = bands_sql(STREAM_BUCKET_METRICS_SQL, alerts_only=True)
