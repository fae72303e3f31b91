"""Next week's daily metrics, forecast from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions import between_instants, count_action, day_start, parse_day, utc_day
from feedscope.sources import read_feed, read_messages

CUTOFF = "2026-03-30"
WEEKS = 4
METRICS = ["dau_feed", "views", "likes", "dau_msgs", "messages"]


def kpi_forecast(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, lasting: float = 0.85) -> DataFrame:
    """Expected daily users, views, likes and messages of the seven days from ``cutoff``.

    A metric's last week grows or shrinks as the weeks before did, recent changes counting more; of
    that trend the share ``lasting`` is taken to go on, since trends flatten. The week's total is dealt
    to its days by their mean share in up to four past weeks. Without events in the last week the forecast is 0.
    """
    end = parse_day(cutoff)
    recent = between_instants("time", day_start(end - dt.timedelta(weeks=WEEKS)), day_start(end))
    by_user = lambda log: log.where(recent).groupBy(utc_day("time").alias("day"), "user_id")
    feed = by_user(read_feed(spark, data_dir)).agg(count_action("view").alias("views"), count_action("like").alias("likes"))
    messages = by_user(read_messages(spark, data_dir)).agg(F.count("*").alias("messages"))
    long = lambda days, metrics: days.unpivot(["day"], metrics, "metric", "value")
    days = long(feed.groupBy("day").agg(F.count("*").alias("dau_feed"), F.sum("views").alias("views"), F.sum("likes").alias("likes")),
                METRICS[:3]).unionByName(
        long(messages.groupBy("day").agg(F.count("*").alias("dau_msgs"), F.sum("messages").alias("messages")), METRICS[3:]))
    back = F.datediff(F.lit(end), "day") - 1
    week = Window.partitionBy("metric", "back")
    days = (days.withColumn("back", F.floor(back / 7)).withColumn("ahead", (6 - back % 7).cast("int"))
            .withColumn("total", F.sum("value").over(week)).where("total > 0"))
    order = Window.partitionBy("metric").orderBy("back")
    change = F.when(F.lead("back").over(order) == F.col("back") + 1, F.ln(F.col("total") / F.lead("total").over(order)))
    weight = F.pow(F.lit(0.5), F.col("back"))
    levels = days.select("metric", "back", "total").distinct().withColumn("change", change).groupBy("metric").agg(
        F.count("*").alias("weeks"), F.max(F.when(F.col("back") == 0, F.col("total"))).alias("last"),
        F.try_divide(F.sum(F.col("change") * weight), F.sum(F.when(F.col("change").isNotNull(), weight))).alias("trend"))
    shares = days.groupBy("metric", "ahead").agg(F.sum(F.col("value") / F.col("total")).alias("shares"))
    grid = spark.range(7).select(F.col("id").cast("int").alias("ahead"), F.explode(F.array(*map(F.lit, METRICS))).alias("metric"))
    expected = F.col("last") * F.exp(lasting * F.coalesce("trend", F.lit(0.0))) * F.col("shares") / F.col("weeks")
    return (grid.join(shares, ["metric", "ahead"], "left").join(levels, "metric", "left")
            .select(F.date_add(F.lit(end), F.col("ahead")).alias("day"), "metric", F.coalesce(expected, F.lit(0.0)).alias("forecast")))
