"""Before and after an experiment: what it can detect, and whether it drove users away."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions import between_instants, count_action, ctr, day_start, parse_day, utc_day
from feedscope.sources import bounded_broadcast, read_experiments, read_feed, timed

PLANNED_START = "2026-04-06"
LONGEST_TEST = 28
DETECTABLE = 2.801585  # normal quantiles at 97.5% and 80%, added: 5% two-sided, 80% power
LOG_ENDS = "2026-04-06"
# An experiment's day is under 100 bytes: up to 100,000 (10 MB) are broadcast.
EXPERIMENT_DAYS = 100_000


def ab_test_plan(spark: SparkSession, data_dir: str, start: str = PLANNED_START,
                 longest: int = LONGEST_TEST) -> DataFrame:
    """Smallest relative CTR change that a test of 1 to ``longest`` days can detect, by group.

    The baseline of a duration is as many days just before ``start``. A user's likes and views are
    summed once, from the newest day back; each sum holds until the next older active day.
    """
    first, end = parse_day(start) - dt.timedelta(days=longest), parse_day(start)
    feed = read_feed(spark, data_dir).where(between_instants("time", day_start(first), day_start(end)))
    unit = ["exp_group", "user_id"]
    back = F.datediff(F.lit(end), utc_day("time")).alias("back")
    by_day = feed.where("exp_group is not null and action in ('like', 'view')").groupBy(*unit, back).agg(
        count_action("like").alias("likes"), count_action("view").alias("views"))
    order = Window.partitionBy(*unit).orderBy("back")
    sums = by_day.select(
        "exp_group", "back", (F.lead("back", 1, longest + 1).over(order) - 1).alias("until"),
        ctr(F.sum("likes").over(order), F.sum("views").over(order)).alias("ctr"))
    groups = (sums.where("ctr is not null").select("exp_group", "ctr", F.explode(F.sequence("back", "until")).alias("days"))
              .groupBy("days", "exp_group").agg(F.count("*").alias("users"), F.avg("ctr").alias("mean_ctr"),
                                                F.stddev_samp("ctr").alias("sd_ctr")))
    return groups.select("days", "exp_group", "users", "mean_ctr", "sd_ctr", F.try_divide(
        DETECTABLE * F.col("sd_ctr") * F.sqrt(2 / F.col("users")), F.col("mean_ctr")).alias("mde"))


AB_TEST_PLAN_SQL = """
WITH u AS (
  SELECT d.days, exp_group, user_id, count(*) FILTER (WHERE action = 'like')
           / NULLIF(count(*) FILTER (WHERE action = 'view'), 0)::DOUBLE AS ctr
  FROM feed_actions, (SELECT range::INTEGER AS days FROM range(1, 29)) d
  WHERE exp_group IS NOT NULL AND timezone('UTC', time) < TIMESTAMP '2026-04-06'
    AND timezone('UTC', time) >= TIMESTAMP '2026-04-06' - to_days(d.days)
  GROUP BY 1, 2, 3)
SELECT days, exp_group, count(*) AS users, avg(ctr) AS mean_ctr, stddev_samp(ctr) AS sd_ctr,
       2.801585 * sd_ctr * sqrt(2 / users) / NULLIF(mean_ctr, 0)
FROM u WHERE ctr IS NOT NULL GROUP BY 1, 2
"""


def experiment_churn(spark: SparkSession, data_dir: str, log_ends: str = LOG_ENDS) -> DataFrame:
    """Users of each experiment group by how their CTR responded, and how many left afterwards.

    An experiment of n days is compared with the n days before it; a user is lost without a feed
    row in the n days after it. Experiments whose days after are not all before ``log_ends`` are
    left out. The feed is reduced to user-days before it meets the experiments.
    """
    length = F.datediff("end_date", "start_date") + 1
    registry = (read_experiments(spark, data_dir)
                .select("exp_id", "start_date", "end_date", "control_group", "treatment_group", length.alias("n"))
                .where((F.col("n") > 0) & (F.date_add("end_date", F.col("n")) < F.lit(parse_day(log_ends)))))
    days = registry.select("*", F.explode(F.sequence(
        F.date_sub("start_date", F.col("n")), F.date_add("end_date", F.col("n")))).alias("day"))
    span = days.agg(F.min("day"), F.max("day")).first()
    feed = timed(read_feed(spark, data_dir))
    if span[0]:
        feed = feed.where(between_instants("time", day_start(span[0]), day_start(span[1] + dt.timedelta(days=1))))
    by_day = feed.groupBy("user_id", "exp_group", utc_day("time").alias("day")).agg(
        count_action("like").alias("likes"), count_action("view").alias("views"))
    before, after = F.col("day") < F.col("start_date"), F.col("day") > F.col("end_date")

    def in_group(column: str):
        mine = ~before & ~after & (F.col("exp_group") == F.col(column))
        return F.struct(F.max(column).alias("exp_group"), F.count_if(mine).alias("days"),
                        F.sum(F.when(mine, F.col("likes"))).alias("likes"), F.sum(F.when(mine, F.col("views"))).alias("views"))

    users = by_day.join(bounded_broadcast(days, EXPERIMENT_DAYS), "day").groupBy("exp_id", "user_id").agg(
        ctr(F.sum(F.when(before, F.col("likes"))), F.sum(F.when(before, F.col("views")))).alias("ctr_before"),
        (F.count_if(after) == 0).alias("lost"),
        F.array_distinct(F.array(in_group("control_group"), in_group("treatment_group"))).alias("groups"))
    units = users.select("exp_id", "ctr_before", "lost", F.explode("groups").alias("g")).where("g.days > 0")
    change = ctr("g.likes", "g.views") - F.col("ctr_before")
    response = (F.when(change > 0, "up").when(change < 0, "down").when(change == 0, "same").otherwise("unknown"))
    return (units.groupBy("exp_id", "g.exp_group", response.alias("response"))
            .agg(F.count("*").alias("users"), F.count_if("lost").alias("lost_users"))
            .withColumn("churn", F.col("lost_users") / F.col("users")))


EXPERIMENT_CHURN_SQL = """
WITH f AS (SELECT user_id, exp_group, action, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
x AS (SELECT *, end_date - start_date + 1 AS n FROM experiments
      WHERE end_date + (end_date - start_date + 1)::INTEGER < DATE '2026-04-06'),
arms AS (SELECT exp_id, control_group AS exp_group, start_date, end_date, n FROM x
         UNION SELECT exp_id, treatment_group, start_date, end_date, n FROM x),
during AS (SELECT a.exp_id, a.exp_group, f.user_id, count(*) FILTER (WHERE action = 'like')
                    / NULLIF(count(*) FILTER (WHERE action = 'view'), 0)::DOUBLE AS ctr
           FROM arms a JOIN f ON f.exp_group = a.exp_group AND f.day BETWEEN start_date AND end_date GROUP BY 1, 2, 3),
before AS (SELECT x.exp_id, f.user_id, count(*) FILTER (WHERE action = 'like')
                    / NULLIF(count(*) FILTER (WHERE action = 'view'), 0)::DOUBLE AS ctr_before
           FROM x JOIN f ON f.day >= start_date - n::INTEGER AND f.day < start_date GROUP BY 1, 2),
after AS (SELECT DISTINCT x.exp_id, f.user_id, true AS stayed
          FROM x JOIN f ON f.day > end_date AND f.day <= end_date + n::INTEGER)
SELECT exp_id, exp_group, CASE WHEN ctr > ctr_before THEN 'up' WHEN ctr < ctr_before THEN 'down'
                               WHEN ctr = ctr_before THEN 'same' ELSE 'unknown' END AS response,
       count(*) AS users, count(*) FILTER (WHERE stayed IS NULL) AS lost, lost / users::DOUBLE
FROM during LEFT JOIN before USING (exp_id, user_id) LEFT JOIN after USING (exp_id, user_id)
GROUP BY 1, 2, 3
"""
