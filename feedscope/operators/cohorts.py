"""Retention, cohorts and user flows from per-user activity days.

Activity is reduced first to one row per user holding the sorted set of active days in the
range. The set's size is bounded by the number of days in the range (not by the events),
and partial aggregation builds it inside each task, so the crawler account with a tenth of
all events contributes one small array per task. Everything after that is per-user array
arithmetic followed by small aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions import utc_day


def active_days(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per user: ``days``, the sorted distinct UTC dates with activity in [first, last]."""
    day = utc_day("time")
    return (events.select("user_id", day.alias("_d"))
            .where(F.col("_d").between(F.lit(first), F.lit(last))).distinct()
            .groupBy("user_id").agg(F.array_sort(F.collect_set("_d")).alias("days")))


def retention(days: DataFrame, last: dt.date, horizon: int) -> DataFrame:
    """Per k in 0..horizon: observable users, users active k days after their first, share."""
    per_user = days.select(F.col("days")[0].alias("_first"), "days")
    active = (per_user.select(F.explode(F.transform(
        "days", lambda d: F.datediff(d, F.col("_first")))).alias("k"))
              .groupBy("k").agg(F.count("*").alias("active_users")))
    # a user whose first day is r days before ``last`` is observable for k = 0..r; reaches
    # beyond the horizon are clipped to it so that they count for every k
    reach = (per_user.select(F.least(F.datediff(F.lit(last), F.col("_first")), F.lit(horizon))
                             .alias("_reach"))
             .groupBy("_reach").agg(F.count("*").alias("_n")))
    spark = days.sparkSession
    ks = spark.range(0, horizon + 1).select(F.col("id").cast("int").alias("k"))
    # one row per k (a window over horizon + 1 rows): observable(k) = users with reach >= k
    from_top = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    observable = (ks.join(reach, ks.k == reach._reach, "left")
                  .select("k", F.coalesce("_n", F.lit(0)).alias("_n"))
                  .select("k", F.sum("_n").over(from_top).alias("observable_users")))
    out = observable.join(active, "k", "left").fillna(0, ["active_users"])
    return out.select("k", F.col("observable_users").cast("long"),
                      F.col("active_users").cast("long"),
                      F.try_divide(F.col("active_users").cast("double"),
                                   F.col("observable_users").cast("double")).alias("retention"))


def weeks_of(days: DataFrame) -> DataFrame:
    """Per user: sorted distinct Monday week starts of the active days."""
    return days.select("user_id", F.array_sort(F.array_distinct(F.transform(
        "days", lambda d: F.trunc(d, "week")))).alias("weeks"))


def cohort_table(weeks: DataFrame, last_week: dt.date) -> DataFrame:
    """Per cohort week and offset 0..(last week - cohort week): active users, size and rate."""
    per_user = weeks.select(F.col("weeks")[0].alias("cohort_week"), "weeks")
    cells = (per_user.select("cohort_week", F.explode(F.transform(
        "weeks", lambda w: (F.datediff(w, F.col("cohort_week")) / 7).cast("int")))
        .alias("week_offset"))
             .groupBy("cohort_week", "week_offset").agg(F.count("*").alias("active_users")))
    sizes = per_user.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    grid = sizes.withColumn("week_offset", F.explode(F.sequence(
        F.lit(0), (F.datediff(F.lit(last_week), F.col("cohort_week")) / 7).cast("int"))))
    out = grid.join(cells, ["cohort_week", "week_offset"], "left").fillna(0, ["active_users"])
    return out.select("cohort_week", F.col("week_offset").cast("int"), "cohort_size",
                      "active_users",
                      (F.col("active_users") / F.col("cohort_size")).alias("rate"))


def flows(weeks: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Per week: active, new, retained, returned and lost users."""
    per_user = weeks.select(F.col("weeks")[0].alias("_first"), "weeks")
    present = per_user.select(
        "_first", "weeks", F.explode("weeks").alias("week_start")).select(
        "week_start",
        (F.col("week_start") == F.col("_first")).alias("_new"),
        F.array_contains("weeks", F.date_sub("week_start", 7)).alias("_prev"))
    active = present.groupBy("week_start").agg(
        F.count("*").alias("active_users"),
        F.count_if("_new").alias("new_users"),
        F.count_if(F.col("_prev")).alias("retained_users"),
        F.count_if(~F.col("_new") & ~F.col("_prev")).alias("returned_users"))
    lost = (per_user.select("weeks", F.explode("weeks").alias("_w"))
            .select("weeks", F.date_add("_w", 7).alias("week_start"))
            .where(~F.array_contains("weeks", F.col("week_start"))
                   & (F.col("week_start") <= F.lit(last_week)))
            .groupBy("week_start").agg(F.count("*").alias("lost_users")))
    spark = weeks.sparkSession
    n = (last_week - first_week).days // 7
    grid = spark.range(0, n + 1).select(
        F.date_add(F.lit(first_week), (F.col("id") * 7).cast("int")).alias("week_start"))
    counts = ["active_users", "new_users", "retained_users", "returned_users", "lost_users"]
    out = (grid.join(active, "week_start", "left").join(lost, "week_start", "left")
           .fillna(0, counts))
    return out.select("week_start", *[F.col(c).cast("long") for c in counts])
