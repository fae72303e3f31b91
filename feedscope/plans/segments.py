"""Which user slices are behind a change: in an alerted metric, or in an experiment.

A slice is a gender, an operating system or an age, as in the nightly slice table. Rows are first
summed by user and attributes; only these sums are multiplied into slices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions import (
    between_instants, count_action, ctr, ctr_percent, gender_label, label_or_unknown, utc_bucket_start,
)
from feedscope.operators.experiments import experiment_events
from feedscope.operators.significance import welch_test
from feedscope.plans.experiments import ARMS_SQL, few_units_p_sql, welch_sql
from feedscope.session import cut_lineage
from feedscope.sources import bounded_broadcast, read_experiments, read_feed, read_messages, read_notifications

ATTRIBUTES = ["gender", "os", "age"]
FEED_METRICS = ["dau_feed", "views", "likes", "ctr"]
MESSAGE_METRICS = ["dau_msgs", "messages"]
# An alert's buckets are under 100 bytes: up to 100,000 (10 MB) are broadcast.
ALERT_BUCKETS = 100_000


def _slices() -> Column:
    """The three slices that a row's attributes put it in."""
    return F.array(F.concat(F.lit("gender - "), gender_label()),
                   *[F.concat(F.lit(f"{c} - "), label_or_unknown(c)) for c in ATTRIBUTES[1:]])


def _before_and_after(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Per instant of ``starts`` and slice: users, views, likes and rows of the 15 minutes from it and before it."""
    quarter = dt.timedelta(minutes=15)
    first, last = starts.agg(F.min("bucket_ts"), F.max("bucket_ts")).first()
    near = between_instants("time", first - quarter, last + quarter) if first else F.lit(False)
    until = F.col("bucket_ts") + F.lit(quarter)
    touched = F.sequence(utc_bucket_start(F.col("bucket_ts") - F.lit(quarter)), until, F.lit(quarter))
    buckets = bounded_broadcast(starts.select("bucket_ts", F.explode(touched).alias("bucket")), ALERT_BUCKETS)
    rows = (log.where(near).withColumn("bucket", utc_bucket_start("time")).join(buckets, "bucket")
            .where((F.col("time") >= F.col("bucket_ts") - F.lit(quarter)) & (F.col("time") < until)))
    now = F.col("time") >= F.col("bucket_ts")
    sums = {f"{name}_{side}": F.count_if(when & of) for side, when in (("now", now), ("before", ~now))
            for name, of in (("rows", F.lit(True)), ("views", F.col("action") == "view"), ("likes", F.col("action") == "like"))}
    users = rows.groupBy("bucket_ts", "user_id", *ATTRIBUTES).agg(*[s.alias(n) for n, s in sums.items()])
    users = (users.withColumn("slice", F.explode(_slices())).groupBy("bucket_ts", "slice", "user_id")
             .agg(*[F.sum(n).alias(n) for n in sums]))
    return users.groupBy("bucket_ts", "slice").agg(
        *[F.count_if(F.col(f"rows_{side}") > 0).alias(f"users_{side}") for side in ("now", "before")],
        *[F.sum(n).alias(n) for n in sums])


def alert_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every alert sent, the metric by user slice in its 15 minutes and in the 15 before."""
    alerts = cut_lineage(spark, read_notifications(spark, data_dir)
                         .where((F.col("kind") == "alert") & F.col("metric").isin(FEED_METRICS + MESSAGE_METRICS)
                                & F.col("bucket_ts").isNotNull()).select("metric", "bucket_ts").distinct())

    def moves(log: DataFrame, values: dict) -> DataFrame:
        of_log = alerts.where(F.col("metric").isin(list(values)))
        both = [F.struct(F.lit(m).alias("metric"), value("now").cast("double").alias("value"),
                         value("before").cast("double").alias("previous")) for m, value in values.items()]
        slices = _before_and_after(log, of_log.select("bucket_ts").distinct())
        return (slices.select("bucket_ts", "slice", F.inline(F.array(*both)))
                .join(bounded_broadcast(of_log, ALERT_BUCKETS), ["metric", "bucket_ts"]))

    count = lambda name: lambda side: F.col(f"{name}_{side}")
    feed = moves(read_feed(spark, data_dir), dict(zip(FEED_METRICS, (
        count("users"), count("views"), count("likes"), lambda side: ctr_percent(f"likes_{side}", f"views_{side}")))))
    messages = moves(read_messages(spark, data_dir).withColumn("action", F.lit(None).cast("string")),
                     dict(zip(MESSAGE_METRICS, (count("users"), count("rows")))))
    return feed.unionByName(messages).select(
        "metric", "bucket_ts", "slice", "value", "previous", (F.col("value") - F.col("previous")).alias("change"))


_SLICES_SQL = """unnest(['gender - ' || CASE WHEN gender = 1 THEN 'male' ELSE 'female' END,
                'os - ' || coalesce(os, 'unknown'), 'age - ' || coalesce(age::VARCHAR, 'unknown')])"""

ALERT_DRIVERS_SQL = f"""
WITH a AS (SELECT DISTINCT metric, timezone('UTC', bucket_ts) AS b FROM notifications WHERE kind = 'alert'),
e AS (SELECT 'feed' AS log, user_id, action, timezone('UTC', time) AS t, {_SLICES_SQL} AS slice FROM feed_actions
      UNION ALL SELECT 'messages', user_id, NULL, timezone('UTC', time), {_SLICES_SQL} FROM message_actions),
r AS (SELECT metric, b, slice, user_id, action, t >= b AS now
      FROM a JOIN e ON t >= b - INTERVAL 15 MINUTE AND t < b + INTERVAL 15 MINUTE
       AND log = CASE WHEN metric IN ('dau_feed', 'views', 'likes', 'ctr') THEN 'feed'
                      WHEN metric IN ('dau_msgs', 'messages') THEN 'messages' END),
c AS (SELECT metric, b, slice, s.now, count(DISTINCT user_id) FILTER (WHERE r.now = s.now) AS users,
             count(*) FILTER (WHERE r.now = s.now) AS n, count(*) FILTER (WHERE r.now = s.now AND action = 'view') AS views,
             count(*) FILTER (WHERE r.now = s.now AND action = 'like') AS likes
      FROM r, (VALUES (true), (false)) s(now) GROUP BY 1, 2, 3, 4),
v AS (SELECT metric, b, slice, now, CAST(CASE metric WHEN 'views' THEN views WHEN 'likes' THEN likes WHEN 'messages' THEN n
               WHEN 'ctr' THEN round_even(likes * 10000 / NULLIF(views, 0)::DOUBLE, 0) / 100 ELSE users END AS DOUBLE) AS x FROM c)
SELECT metric, b, slice, n.x, p.x, n.x - p.x
FROM (FROM v WHERE now) n JOIN (FROM v WHERE NOT now) p USING (metric, b, slice)
"""


def experiment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment and user slice: CTR of both groups, and whether the treatment changed it.

    Units are a group's users with views in the slice. The Welch tests of one experiment are
    corrected together by Holm's method, as some slice would else seem to differ by chance.
    """
    events = experiment_events(read_feed(spark, data_dir), read_experiments(spark, data_dir), keep=ATTRIBUTES)
    unit = ["exp_id", "role", "user_id"]
    counts = events.groupBy(*unit, *ATTRIBUTES).agg(count_action("like").alias("likes"), count_action("view").alias("views"))
    units = (counts.withColumn("slice", F.explode(_slices())).groupBy(*unit, "slice")
             .agg(ctr(F.sum("likes"), F.sum("views")).alias("ctr")).where("ctr is not null"))
    tests = welch_test(units, ["exp_id", "slice"], "role", "ctr", "treatment", "control")
    by_p = Window.partitionBy("exp_id").orderBy(F.col("p_value").asc_nulls_last(), "slice")
    left = F.count("p_value").over(Window.partitionBy("exp_id")) - F.row_number().over(by_p) + 1
    raised = F.max("scaled").over(by_p.rowsBetween(Window.unboundedPreceding, 0))
    return tests.withColumn("scaled", left * F.col("p_value")).select(
        "exp_id", "slice", F.col("n_b").alias("users_control"), F.col("n_a").alias("users_treatment"),
        F.col("mean_b").alias("ctr_control"), F.col("mean_a").alias("ctr_treatment"), "p_value",
        F.when(F.col("p_value").isNotNull(), F.least(raised, F.lit(1.0))).alias("p_adjusted"))


EXPERIMENT_SEGMENTS_SQL = ARMS_SQL + f""",
e AS (SELECT *, {_SLICES_SQL} AS slice FROM feed_actions),
u AS (SELECT exp_id, role AS arm, user_id, slice,
             count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0)::DOUBLE AS v
      FROM e JOIN arms a ON e.exp_group = a.exp_group AND CAST(timezone('UTC', time) AS DATE) BETWEEN start_date AND end_date
      GROUP BY 1, 2, 3, 4),
w AS ({welch_sql("(FROM u WHERE v IS NOT NULL)", "exp_id, slice", "treatment", "control", few_units_p_sql)}),
h AS (SELECT *, p_value * (count(p_value) OVER (PARTITION BY exp_id) + 1
                           - row_number() OVER (PARTITION BY exp_id ORDER BY p_value NULLS LAST)) AS scaled FROM w)
SELECT exp_id, slice, n_b, n_a, mean_b, mean_a, p_value, CASE WHEN p_value IS NOT NULL THEN
       least(1, max(scaled) OVER (PARTITION BY exp_id ORDER BY p_value NULLS LAST)) END
FROM h
"""
