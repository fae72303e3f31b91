"""The alert thresholds and their history: which rule raised an alert, and what a change did.

A rule version holds for its metric from ``valid_from`` until the metric's next version; of versions
with equal ``valid_from`` the one with the greatest id counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.operators.anomaly import to_long
from feedscope.plans.alerts import METRICS, bucket_series_sql, build_bucket_series
from feedscope.sources import bounded_broadcast, read_feed, read_messages, read_notifications, read_table, timed

OTHER = "(no such metric)"
# A rule's period is under 100 bytes: up to 100,000 (10 MB) are broadcast.
RULES = 100_000


def alert_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each alert sent, the rule version recorded for it, and whether that version was in force.

    Versions become periods first, so that an alert meets one of them and not all earlier ones.
    """
    alerts = (read_notifications(spark, data_dir).where("kind = 'alert'")
              .select("notification_id", "metric", "bucket_ts").dropDuplicates(["notification_id"]))
    rules = read_table(spark, data_dir, "alert_rules")
    uses = read_table(spark, data_dir, "alert_rule_uses").dropDuplicates(["notification_id"])
    until = F.lead("valid_from").over(Window.partitionBy("of").orderBy("valid_from"))
    periods = (rules.groupBy(F.col("metric").alias("of"), "valid_from").agg(F.max("rule_id").alias("rule_in_force"))
               .withColumn("until", until))
    in_force = ((F.col("metric") == F.col("of")) & (F.col("valid_from") <= F.col("bucket_ts"))
                & (F.col("until").isNull() | (F.col("bucket_ts") < F.col("until"))))
    verdict = (F.when(F.col("rule_id").isNull(), "unrecorded")
               .when(F.col("rule_id") == F.col("rule_in_force"), "in_force").otherwise("other"))
    return (alerts.join(uses, "notification_id", "left").join(rules.select("rule_id", "sigma", "min_change"), "rule_id", "left")
            .join(bounded_broadcast(periods, RULES), in_force, "left")
            .select("notification_id", "metric", "bucket_ts", "rule_id", "sigma", "min_change", "rule_in_force",
                    verdict.alias("verdict")))


ALERT_RULE_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT notification_id, metric, bucket_ts FROM notifications WHERE kind = 'alert'),
u AS (SELECT DISTINCT notification_id, rule_id FROM alert_rule_uses),
f AS (SELECT notification_id, max_by(rule_id, (valid_from, rule_id)) AS in_force
      FROM a JOIN alert_rules v ON v.metric = a.metric AND v.valid_from <= a.bucket_ts GROUP BY 1)
SELECT notification_id, a.metric, timezone('UTC', a.bucket_ts), u.rule_id, r.sigma, r.min_change, in_force,
       CASE WHEN u.rule_id IS NULL THEN 'unrecorded' WHEN u.rule_id = in_force THEN 'in_force' ELSE 'other' END
FROM a LEFT JOIN u USING (notification_id) LEFT JOIN alert_rules r ON r.rule_id = u.rule_id
LEFT JOIN f USING (notification_id)
"""


def _periods(rules: DataFrame) -> DataFrame:
    """Adds to each rule its period (null until: open) and the parameters in force before it."""
    in_force = rules.groupBy("metric", "valid_from").agg(F.max(F.struct("rule_id", "sigma", "min_change")).alias("winner"))
    order = Window.partitionBy("metric").orderBy("valid_from")
    spans = in_force.select("metric", "valid_from", F.col("winner.rule_id").alias("winner"),
                            F.lead("valid_from").over(order).alias("until"), F.lag("winner").over(order).alias("previous"))
    return rules.join(spans, ["metric", "valid_from"])


def _outside(sigma: Column, min_change: Column) -> Column:
    """Whether a row's value leaves the band of these parameters and changed by more than allowed."""
    edge = lambda sign: F.aggregate("history", F.lit(0.0), lambda total, h: total + (
        h["mean"] + F.lit(sign) * sigma * h["std"])) / F.size("history")
    moved = (F.abs(1 - F.try_divide("value", "before")) > min_change) | ((F.col("before") == 0) & (F.col("value") != 0))
    return F.coalesce((F.size("history") == 5) & ((F.col("value") < edge(-1.0)) | (F.col("value") > edge(1.0))) & moved,
                      F.lit(False))


def alert_rule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule version: buckets while it held, alerts it raises there, and alerts of the version before.

    The whole history is replayed, so that each change of thresholds shows what it added or
    silenced. A version replaced at its own start never held and has no buckets. Series rows are
    few (96 a day), whatever the size of the logs.
    """
    series = build_bucket_series(timed(read_feed(spark, data_dir)), timed(read_messages(spark, data_dir)))
    values = to_long(series.withColumn(OTHER, F.lit(None).cast("double")), [*METRICS, OTHER])
    order = Window.partitionBy("metric").orderBy("ts")
    nine = order.rowsBetween(-9, -1)
    band = F.when(F.count("value").over(nine) == 9, F.struct(
        F.avg("value").over(nine).alias("mean"), F.stddev_samp("value").over(nine).alias("std")))
    judged = (values.select("metric", "ts", "value", F.lag("value").over(order).alias("before"), band.alias("band"))
              .withColumn("history", F.collect_list("band").over(order.rowsBetween(-4, 0)))
              .withColumnRenamed("metric", "judged"))
    rules = _periods(read_table(spark, data_dir, "alert_rules"))
    name = F.when(F.col("metric").isin(METRICS), F.col("metric")).otherwise(OTHER)
    held = ((F.col("judged") == name) & (F.col("rule_id") == F.col("winner")) & (F.col("ts") >= F.col("valid_from"))
            & (F.col("until").isNull() | (F.col("ts") < F.col("until"))))
    before = F.count_if(_outside(F.col("previous.sigma"), F.col("previous.min_change")))
    return (rules.join(judged, held, "left").groupBy("rule_id", "metric", "valid_from", "previous")
            .agg(F.count("ts").alias("buckets"), F.count_if(_outside(F.col("sigma"), F.col("min_change"))).alias("alerts"),
                 before.alias("alerts_before"))
            .select("rule_id", "metric", "valid_from", "buckets", "alerts",
                    F.when(F.col("previous").isNotNull(), F.col("alerts_before")).alias("alerts_before")))


ALERT_RULE_REPLAY_SQL = f"""
WITH s AS ({bucket_series_sql("time IS NOT NULL")}),
l AS (SELECT m.metric, s.ts, m.value
      FROM s, LATERAL (VALUES {", ".join(f"('{m}', CAST(s.{m} AS DOUBLE))" for m in METRICS)}) AS m(metric, value)),
h AS (SELECT *, lag(value) OVER w AS previous, CASE WHEN count(value) OVER n = 9 THEN avg(value) OVER n END AS mean,
             CASE WHEN count(value) OVER n = 9 THEN stddev_samp(value) OVER n END AS std
      FROM l WINDOW w AS (PARTITION BY metric ORDER BY ts),
                    n AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING)),
b AS (SELECT *, CASE WHEN count(mean) OVER j = 5 THEN avg(mean) OVER j END AS middle,
             CASE WHEN count(std) OVER j = 5 THEN avg(std) OVER j END AS width
      FROM h WINDOW j AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
r AS (SELECT rule_id, metric, timezone('UTC', valid_from) AS since, sigma, min_change FROM alert_rules),
f AS (SELECT *, lead(since) OVER w AS until FROM r a
      WHERE NOT EXISTS (FROM r o WHERE o.metric = a.metric AND o.since = a.since AND o.rule_id > a.rule_id)
      WINDOW w AS (PARTITION BY metric ORDER BY since)),
p AS (SELECT r.rule_id, o.sigma, o.min_change FROM r JOIN f o ON o.metric = r.metric AND o.until = r.since),
j AS (SELECT r.rule_id, b.ts, (b.value < middle - r.sigma * width OR b.value > middle + r.sigma * width)
               AND (abs(1 - b.value / NULLIF(previous, 0)) > r.min_change OR (previous = 0 AND b.value <> 0)) AS own,
             (b.value < middle - p.sigma * width OR b.value > middle + p.sigma * width)
               AND (abs(1 - b.value / NULLIF(previous, 0)) > p.min_change OR (previous = 0 AND b.value <> 0)) AS other
      FROM f r LEFT JOIN p USING (rule_id)
      JOIN b ON b.metric = r.metric AND b.ts >= r.since AND (r.until IS NULL OR b.ts < r.until))
SELECT r.rule_id, r.metric, r.since, count(j.ts), count(*) FILTER (WHERE j.own),
       CASE WHEN r.rule_id IN (SELECT rule_id FROM p) THEN count(*) FILTER (WHERE j.other) END
FROM r LEFT JOIN j USING (rule_id) GROUP BY 1, 2, 3
"""
