"""Nightly ETL: per-user activity of one day, summed by gender, OS and age into a stored table.

The slice table is Parquet partitioned by ``event_date``. A day is written with dynamic
partition overwrite, so a rerun replaces that day only and never duplicates it. The backfill
job computes many days in one plan (the day is part of every key, so days never mix) and
writes them in chunks, skipping days already committed, so a stopped run resumes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.time import between_instants, day_start, parse_day
from feedscope.operators.activity import (
    slice_sums, user_day_activity as merge_user_day, user_feed_counts, user_received_counts,
    user_sent_counts,
)
from feedscope.session import cut_lineage, job_dir
from feedscope.sources import (
    ensure_table, path_exists, read_feed, read_messages, table_path, timed,
)
from feedscope.sources.schemas import SLICE_TABLE
from feedscope.sources.tables import replace_days

DEFAULT_DAY = "2026-03-31"


def _logs_between(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date):
    start, end = day_start(first), day_start(last + dt.timedelta(days=1))
    feed = read_feed(spark, data_dir).where(between_instants("time", start, end))
    msgs = read_messages(spark, data_dir).where(between_instants("time", start, end))
    return feed, msgs


def user_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user key over the whole feed log: likes and views."""
    return user_feed_counts(timed(read_feed(spark, data_dir)))


USER_FEED_DAILY_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id,
       CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender, age, os,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions WHERE time IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""


def user_messages_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender key over the whole message log: messages sent and distinct receivers."""
    return user_sent_counts(timed(read_messages(spark, data_dir)))


USER_MESSAGES_SENT_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id,
       CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender, age, os,
       count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
FROM message_actions WHERE time IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""


def user_messages_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver and day over the whole message log: messages and distinct senders."""
    return user_received_counts(timed(read_messages(spark, data_dir)))


USER_MESSAGES_RECEIVED_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, reciever_id AS receiver_id,
       count(*) AS messages_received, count(DISTINCT user_id) AS users_received
FROM message_actions WHERE time IS NOT NULL AND reciever_id IS NOT NULL GROUP BY 1, 2
"""


def user_day_activity(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The merged user-day table of one day (feed and messenger counts per user key)."""
    d = parse_day(day)
    feed, msgs = _logs_between(spark, data_dir, d, d)
    return merge_user_day(feed, msgs)


def _activity_sql(first: str, last: str, keep_all_receivers: bool = False) -> str:
    """SQL of the merged user-day table for every day from ``first`` to ``last``."""
    in_range = (f"CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'")
    return f"""
WITH k_feed AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id,
         CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender, age, os,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE {in_range} GROUP BY 1, 2, 3, 4, 5),
k_sent AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, user_id,
         CASE WHEN gender = 1 THEN 'male' ELSE 'female' END AS gender, age, os,
         count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
  FROM message_actions WHERE {in_range} GROUP BY 1, 2, 3, 4, 5),
recv AS (
  SELECT CAST(timezone('UTC', time) AS DATE) AS event_date, reciever_id AS user_id,
         count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM message_actions WHERE {in_range} AND reciever_id IS NOT NULL GROUP BY 1, 2),
sent AS (
  SELECT s.*, coalesce(r.messages_received, 0) AS messages_received,
         coalesce(r.users_received, 0) AS users_received
  FROM k_sent s LEFT JOIN recv r USING (event_date, user_id)),
recv_ns AS (
  SELECT * FROM recv r WHERE NOT EXISTS (
    SELECT 1 FROM k_sent s WHERE s.event_date = r.event_date AND s.user_id = r.user_id)),
extra AS (
  SELECT f.event_date, f.user_id, f.gender, f.age, f.os, r.messages_received, r.users_received
  FROM recv_ns r JOIN k_feed f USING (event_date, user_id)
  UNION ALL
  SELECT r.event_date, r.user_id, 'unknown', NULL, NULL, r.messages_received, r.users_received
  FROM recv_ns r WHERE NOT EXISTS (
    SELECT 1 FROM k_feed f WHERE f.event_date = r.event_date AND f.user_id = r.user_id)
  {"" if keep_all_receivers else "LIMIT 0"})
SELECT event_date, user_id, gender, age, os,
       sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(messages_received)::BIGINT AS messages_received,
       sum(messages_sent)::BIGINT AS messages_sent,
       sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent
FROM (
  SELECT event_date, user_id, gender, age, os, likes, views, 0 AS messages_received,
         0 AS messages_sent, 0 AS users_received, 0 AS users_sent FROM k_feed
  UNION ALL
  SELECT event_date, user_id, gender, age, os, 0, 0, messages_received, messages_sent,
         users_received, users_sent FROM sent
  UNION ALL
  SELECT event_date, user_id, gender, age, os, 0, 0, messages_received, 0,
         users_received, 0 FROM extra)
GROUP BY 1, 2, 3, 4, 5
"""


def _slices_sql(activity_sql: str) -> str:
    """SQL of the gender, OS and age slice sums over a user-day table given as SQL."""
    sums = ("sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views, "
            "sum(messages_received)::BIGINT AS messages_received, "
            "sum(messages_sent)::BIGINT AS messages_sent, "
            "sum(users_received)::BIGINT AS users_received, sum(users_sent)::BIGINT AS users_sent")
    labels = ["'gender - ' || gender", "'os - ' || coalesce(os, 'unknown')",
              "'age - ' || coalesce(CAST(age AS VARCHAR), 'unknown')"]
    parts = [f"SELECT event_date, {label} AS metrics, {sums} FROM a GROUP BY 1, 2"
             for label in labels]
    return f"WITH a AS ({activity_sql})\n" + "\nUNION ALL\n".join(parts)


USER_DAY_ACTIVITY_SQL = _activity_sql(DEFAULT_DAY, DEFAULT_DAY)


BACKFILL_NOTE = "noted_at timestamp, done_until date"


def _slice_table(spark: SparkSession, data_dir: str, name: str, path: str | None) -> str:
    return path or f"{job_dir(spark, 'tables', table_path(data_dir, 'feed_actions'))}/{name}"


def _read_slices(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    cols = [f.name for f in SLICE_TABLE.fields]
    return (spark.read.schema(SLICE_TABLE).parquet(path)
            .where(F.col("event_date").between(F.lit(first), F.lit(last)))
            .select(*cols))


def _write_days(spark: SparkSession, rows: DataFrame, path: str, days: list[dt.date]) -> None:
    """Replace the partitions of ``days``; a day whose events are gone loses its old slices."""
    slices = cut_lineage(spark, rows.select(*SLICE_TABLE.names))  # a few hundred rows a day
    replace_days(slices, path, [str(d) for d in days])


def compute_daily_slices(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date,
                         keep_all_receivers: bool = False) -> DataFrame:
    """Slice rows of every day from ``first`` to ``last`` (inclusive), computed in one plan."""
    feed, msgs = _logs_between(spark, data_dir, first, last)
    return slice_sums(merge_user_day(feed, msgs, keep_all_receivers=keep_all_receivers))


def daily_slice_metrics(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY,
                        slice_table: str | None = None) -> DataFrame:
    """Write one day's slices to the slice table (creating it if missing) and return them."""
    d = parse_day(day)
    path = _slice_table(spark, data_dir, "slice_metrics", slice_table)
    ensure_table(spark, path, SLICE_TABLE, ["event_date"])
    _write_days(spark, compute_daily_slices(spark, data_dir, d, d), path, [d])
    return _read_slices(spark, path, d, d)


DAILY_SLICE_METRICS_SQL = _slices_sql(USER_DAY_ACTIVITY_SQL)


DAILY_SLICE_METRICS_ALL_RECEIVERS_SQL = _slices_sql(
    _activity_sql(DEFAULT_DAY, DEFAULT_DAY, keep_all_receivers=True))


def daily_slice_metrics_all_receivers(spark: SparkSession, data_dir: str,
                                      day: str = DEFAULT_DAY,
                                      slice_table: str | None = None) -> DataFrame:
    """Variant keeping received counts of users who received but sent nothing that day."""
    d = parse_day(day)
    path = _slice_table(spark, data_dir, "slice_metrics_all_receivers", slice_table)
    ensure_table(spark, path, SLICE_TABLE, ["event_date"])
    rows = compute_daily_slices(spark, data_dir, d, d, keep_all_receivers=True)
    _write_days(spark, rows, path, [d])
    return _read_slices(spark, path, d, d)


def daily_slice_metrics_backfill(spark: SparkSession, data_dir: str,
                                 first_day: str = "2026-02-23", last_day: str = "2026-04-05",
                                 slice_table: str | None = None,
                                 days_per_write: int = 7) -> DataFrame:
    """Fill the slice table for every day of a range, resuming after a stop.

    Days are computed in chunks of ``days_per_write``, each one Spark job. A chunk is noted as
    done after its write has been committed. A run that stopped is resumed after its last such
    note; once a range is finished, the next run computes all of its days anew, late rows included.
    """
    first, last = parse_day(first_day), parse_day(last_day)
    path = _slice_table(spark, data_dir, "slice_metrics", slice_table)
    ensure_table(spark, path, SLICE_TABLE, ["event_date"])
    notes = f"{path}_backfill/{first}_{last}"
    past = (spark.read.schema(BACKFILL_NOTE).parquet(notes).orderBy(F.desc("noted_at")).first()
            if path_exists(spark, notes) else None)
    start = past["done_until"] + dt.timedelta(days=1) if past and past["done_until"] < last else first
    while start <= last:
        end = min(start + dt.timedelta(days=days_per_write - 1), last)
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        _write_days(spark, compute_daily_slices(spark, data_dir, start, end), path, days)
        note = [(dt.datetime.now(dt.timezone.utc), end)]
        spark.createDataFrame(note, BACKFILL_NOTE).coalesce(1).write.mode("append").parquet(notes)
        start = end + dt.timedelta(days=1)
    return _read_slices(spark, path, first, last)


DAILY_SLICE_METRICS_BACKFILL_SQL = _slices_sql(_activity_sql("2026-02-23", "2026-04-05"))
