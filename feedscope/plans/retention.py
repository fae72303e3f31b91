"""Retention, weekly cohorts and weekly user flows of the feed over a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedscope.functions.time import between_instants, day_start, parse_day
from feedscope.operators.cohorts import active_days, cohort_table, flows, retention, weeks_of
from feedscope.sources import read_feed

FIRST_DAY = "2026-02-23"
LAST_DAY = "2026-04-05"


def _days(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    feed = read_feed(spark, data_dir).where(
        between_instants("time", day_start(first), day_start(last + dt.timedelta(days=1))))
    return active_days(feed, first, last)


def retention_curve(spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY,
                    last_day: str = LAST_DAY) -> DataFrame:
    """Day-k retention: share of observable users active exactly k days after their first day."""
    first, last = parse_day(first_day), parse_day(last_day)
    return retention(_days(spark, data_dir, first, last), last, (last - first).days)


RETENTION_CURVE_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
           WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2026-02-23' AND DATE '2026-04-05'),
f AS (SELECT user_id, min(day) AS first FROM d GROUP BY 1),
ks AS (SELECT range::INTEGER AS k FROM range(0, 42)),
obs AS (SELECT k, count(f.user_id) AS observable_users FROM ks
        LEFT JOIN f ON f.first + k <= DATE '2026-04-05' GROUP BY 1),
act AS (SELECT (d.day - f.first)::INTEGER AS k, count(*) AS active_users
        FROM d JOIN f USING (user_id) GROUP BY 1)
SELECT obs.k, observable_users, coalesce(active_users, 0) AS active_users,
       coalesce(active_users, 0) / NULLIF(observable_users, 0)::DOUBLE AS retention
FROM obs LEFT JOIN act USING (k)
"""


def cohort_matrix(spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY,
                  last_day: str = LAST_DAY) -> DataFrame:
    """Weekly cohorts: per first-activity week and later week, active users, size and rate."""
    first, last = parse_day(first_day), parse_day(last_day)
    last_week = last - dt.timedelta(days=last.weekday())
    return cohort_table(weeks_of(_days(spark, data_dir, first, last)), last_week)


COHORT_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT user_id,
                  CAST(date_trunc('week', CAST(timezone('UTC', time) AS DATE)) AS DATE) AS week
           FROM feed_actions
           WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2026-02-23' AND DATE '2026-04-05'),
c AS (SELECT user_id, min(week) AS cohort_week FROM d GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT cohort_week, cohort_size, o::INTEGER AS week_offset FROM sizes,
         range(0, (DATE '2026-03-30' - cohort_week) // 7 + 1) t(o)),
cells AS (SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
                 count(*) AS active_users FROM d JOIN c USING (user_id) GROUP BY 1, 2)
SELECT cohort_week, week_offset, cohort_size, coalesce(active_users, 0) AS active_users,
       coalesce(active_users, 0) / cohort_size::DOUBLE AS rate
FROM grid LEFT JOIN cells USING (cohort_week, week_offset)
"""


def churn_flows(spark: SparkSession, data_dir: str, first_day: str = FIRST_DAY,
                last_day: str = LAST_DAY) -> DataFrame:
    """Weekly flows: active, new, retained, returned and lost users."""
    first, last = parse_day(first_day), parse_day(last_day)
    first_week = first - dt.timedelta(days=first.weekday())
    last_week = last - dt.timedelta(days=last.weekday())
    return flows(weeks_of(_days(spark, data_dir, first, last)), first_week, last_week)


CHURN_FLOWS_SQL = """
WITH d AS (SELECT DISTINCT user_id,
                  CAST(date_trunc('week', CAST(timezone('UTC', time) AS DATE)) AS DATE) AS week
           FROM feed_actions
           WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2026-02-23' AND DATE '2026-04-05'),
f AS (SELECT user_id, min(week) AS first FROM d GROUP BY 1),
weeks AS (SELECT CAST(DATE '2026-02-23' + 7 * range::INTEGER AS DATE) AS week_start FROM range(0, 6)),
x AS (SELECT w.week_start,
        count(*) FILTER (WHERE cur.user_id IS NOT NULL) AS active_users,
        count(*) FILTER (WHERE cur.user_id IS NOT NULL AND f.first = w.week_start) AS new_users,
        count(*) FILTER (WHERE cur.user_id IS NOT NULL AND prev.user_id IS NOT NULL) AS retained_users,
        count(*) FILTER (WHERE cur.user_id IS NOT NULL AND prev.user_id IS NULL
                         AND f.first < w.week_start) AS returned_users,
        count(*) FILTER (WHERE cur.user_id IS NULL AND prev.user_id IS NOT NULL) AS lost_users
      FROM weeks w CROSS JOIN f
      LEFT JOIN d cur ON cur.user_id = f.user_id AND cur.week = w.week_start
      LEFT JOIN d prev ON prev.user_id = f.user_id AND prev.week = w.week_start - 7
      GROUP BY 1)
SELECT week_start, active_users, new_users, retained_users, returned_users, lost_users FROM x
"""
