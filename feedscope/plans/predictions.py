"""Predictions for single users, learned from the logs: who may leave, and what to show next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions import between_instants, day_start, parse_day, utc_day
from feedscope.sources import read_feed, read_messages

CHURN_CUTOFF = "2026-03-30"
HISTORY_DAYS = 28
ABSENCE_DAYS = 7
RECOMMEND_CUTOFF = "2026-04-04"
RECOMMEND_DAYS = 7
POSTS = 10
SPARE_POSTS = 20
TIE_PARTS = 64


def _habits(spark: SparkSession, data_dir: str, cutoff: dt.date) -> DataFrame:
    """Feed users of the four weeks before a day, with the groups that their habits put them in."""
    start, end = day_start(cutoff - dt.timedelta(days=HISTORY_DAYS)), day_start(cutoff)
    back = F.datediff(F.lit(cutoff), utc_day("time")).alias("back")
    days = lambda log: log.where(between_instants("time", start, end)).select("user_id", back)
    both = (days(read_feed(spark, data_dir)).withColumn("feed", F.lit(True))
            .unionByName(days(read_messages(spark, data_dir)).withColumn("feed", F.lit(False))).distinct())
    recent = F.col("back") <= ABSENCE_DAYS
    users = both.groupBy("user_id").agg(
        F.min(F.when(F.col("feed"), F.col("back"))).alias("since"),
        F.count_if("feed").alias("days"), F.count_if(F.col("feed") & recent).alias("recent"),
        F.coalesce(F.bool_or(~F.col("feed") & recent), F.lit(False)).alias("writes"))
    return users.where("since is not null").select(
        "user_id", F.least("recent", F.lit(5)).alias("recent"),
        F.ceil(F.log2(F.col("days") + 0.0)).alias("often"),
        F.least(F.ceil(F.col("since") / 3), F.lit(5)).alias("since"), "writes")


def churn_risk(spark: SparkSession, data_dir: str, cutoff: str = CHURN_CUTOFF, weight: float = 20.0) -> DataFrame:
    """Probability that a feed user of the last four weeks stays away for the next seven days.

    The same users are looked at as of a week earlier, when it is known who stayed away. Users are
    grouped by active days of the last week, then also by active days in all, by the time since the
    last one, and by use of the messenger. A group's share is drawn towards that of the wider group
    as if ``weight`` more users had behaved like the latter, so small groups don't mislead. Without
    any earlier user the risk is one half.
    """
    day = parse_day(cutoff)
    earlier = day - dt.timedelta(days=ABSENCE_DAYS)
    seen = read_feed(spark, data_dir).where(between_instants("time", day_start(earlier), day_start(day)))
    known = _habits(spark, data_dir, earlier).join(
        seen.select("user_id", F.lit(0).alias("left")).distinct(), "user_id", "left").fillna(1, ["left"])
    levels = [["recent"], ["recent", "often"], ["recent", "often", "since"], ["recent", "often", "since", "writes"]]
    result = _habits(spark, data_dir, day)
    cells = known.groupBy(*levels[-1]).agg(F.count("*").alias("n"), F.sum("left").alias("left"))
    total = cells.agg(((F.coalesce(F.sum("left"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("risk"))
    result = result.withColumn("risk", F.lit(total.first()["risk"]))
    for keys in levels:  # at most a few hundred groups each
        level = cells.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("left").alias("left"))
        result = result.join(F.broadcast(level), keys, "left").withColumn("risk", F.coalesce(
            (F.col("left") + weight * F.col("risk")) / (F.col("n") + weight), "risk")).drop("n", "left")
    return result.select("user_id", "risk")


def _ranked(scores: DataFrame) -> DataFrame:
    """Adds place, from 1, by falling score (a whole number); no task sorts all posts."""
    part = F.pmod(F.xxhash64("post_id"), F.lit(TIE_PARTS))
    parts = scores.withColumn("part", part)
    sizes = parts.groupBy("score", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(F.desc("score"), "part")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("score", "part").orderBy("post_id"))
    return parts.join(sizes.withColumn("before", before), ["score", "part"]).select(
        "post_id", "score", (F.col("before") + own).alias("place"))


def post_recommendations(spark: SparkSession, data_dir: str, cutoff: str = RECOMMEND_CUTOFF) -> DataFrame:
    """Ten posts for each feed user that they haven't seen, best first.

    Posts are ranked by their readers, recent ones counting more. A user who has seen s posts finds
    enough new ones among the first s + 30 of that ranking, whoever they are. These are then
    reordered by what the readers of the user's favourite post read: the share of them that saw a
    post, drawn towards the share of all users. The favourite is the latest post liked, or else seen.
    """
    end = parse_day(cutoff)
    seen = (read_feed(spark, data_dir)
            .where(between_instants("time", day_start(end - dt.timedelta(days=RECOMMEND_DAYS)), day_start(end)))
            .where("post_id is not null and action in ('view', 'like')")
            .groupBy("user_id", "post_id").agg(F.max("time").alias("last"), F.bool_or(F.col("action") == "like").alias("liked")))
    age = F.datediff(F.lit(end), utc_day("last"))
    scores = seen.groupBy("post_id").agg(F.sum(F.pow(F.lit(2.0), RECOMMEND_DAYS - age)).cast("long").alias("score"))
    ranking = _ranked(scores)
    users = seen.groupBy("user_id").agg(F.count("*").alias("n"), F.max(F.struct("liked", "last", "post_id"))["post_id"].alias("favourite"))
    readers = users.groupBy("favourite").agg(F.count("*").alias("readers"))
    alike = (seen.join(users.select("user_id", "favourite"), "user_id").groupBy("favourite", "post_id")
             .agg(F.count("*").alias("common")))
    asked = users.select("user_id", "favourite", F.explode(F.sequence(F.lit(1), F.col("n") + POSTS + SPARE_POSTS)).alias("place"))
    new = asked.join(ranking, "place").join(seen.select("user_id", "post_id"), ["user_id", "post_id"], "left_anti")
    count = users.count() or 1
    share = F.col("score") / (2.0 ** (RECOMMEND_DAYS - 1) * count)
    fit = (F.coalesce("common", F.lit(0)) + 100 * share) / (F.col("readers") + 100)
    best = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("fit"), "place"))
    return (new.join(alike, ["favourite", "post_id"], "left").join(readers, "favourite").withColumn("fit", fit)
            .withColumn("rank", best).where(F.col("rank") <= POSTS).select("user_id", "rank", "post_id"))
