"""Per-user daily activity and the slice sums of the nightly ETL.

A user key is ``(event_date, user_id, gender label, age, os)``; a user whose attributes change
during a day has several keys. Feed and messenger counts are merged by a union and one
grouping on the key instead of a full outer join: grouping treats null ``age`` or ``os`` as
equal, which is exactly the null-matching the merge needs, and it costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions import count_action, gender_label, label_or_unknown, utc_day
from feedscope.session import cut_lineage
from feedscope.sources.schemas import SLICE_MEASURES

USER_KEY = ["event_date", "user_id", "gender", "age", "os"]
RECEIVED = ["messages_received", "users_received"]
SENT = ["messages_sent", "users_sent"]


def keyed(df: DataFrame) -> DataFrame:
    """Add ``event_date`` (UTC date of time) and replace gender by its label."""
    return (df.withColumn("event_date", utc_day("time"))
            .withColumn("gender", gender_label("gender")))


def user_feed_counts(feed: DataFrame) -> DataFrame:
    """Per user key: likes and views (action exactly 'like' / 'view'); other actions give 0."""
    return keyed(feed).groupBy(*USER_KEY).agg(
        count_action("like").alias("likes"), count_action("view").alias("views"))


def sender_receiver_pairs(msgs: DataFrame) -> DataFrame:
    """Messages per (sender key, receiver): the one aggregate both message counts derive from.

    A bulk sender's rows spread over the receivers' hashes.
    """
    return keyed(msgs).groupBy(*USER_KEY, "reciever_id").agg(F.count("*").alias("_n"))


def user_sent_counts(msgs: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per sender key: messages_sent (rows) and users_sent (distinct non-null receivers)."""
    pairs = pairs if pairs is not None else sender_receiver_pairs(msgs)
    return pairs.groupBy(*USER_KEY).agg(
        F.sum("_n").alias("messages_sent"), F.count("reciever_id").alias("users_sent"))


def user_received_counts(msgs: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per receiver and day: messages_received (rows) and users_received (distinct senders)."""
    pairs = pairs if pairs is not None else sender_receiver_pairs(msgs)
    return (pairs.where(F.col("reciever_id").isNotNull())
            .groupBy("event_date", F.col("reciever_id").alias("receiver_id"))
            .agg(F.sum("_n").alias("messages_received"),
                 F.count_distinct("user_id").alias("users_received")))


def user_day_activity(feed: DataFrame, msgs: DataFrame,
                      keep_all_receivers: bool = False) -> DataFrame:
    """Merged user-day table with likes, views, sent and received counts per user key.

    Received counts go to every sender key of the receiver. By default a user who received
    but sent nothing that day loses them. With ``keep_all_receivers`` they go to each of the
    user's feed keys that day, or to one key labelled unknown when there is none; both logs'
    aggregates are then stored, as several branches need them.
    """
    feed_keys = user_feed_counts(feed)
    pairs = sender_receiver_pairs(msgs)
    if keep_all_receivers:
        feed_keys, pairs = (cut_lineage(df.sparkSession, df) for df in (feed_keys, pairs))
    sent = user_sent_counts(msgs, pairs)
    received = user_received_counts(msgs, pairs).withColumnRenamed("receiver_id", "user_id")
    on_senders = sent.join(received, ["event_date", "user_id"], "left").fillna(0, RECEIVED)
    parts = [feed_keys, on_senders]
    if keep_all_receivers:
        sender_days = sent.select("event_date", "user_id").distinct()
        not_senders = received.join(sender_days, ["event_date", "user_id"], "left_anti")
        feed_user_keys = feed_keys.select(*USER_KEY)
        on_feed_keys = not_senders.join(feed_user_keys, ["event_date", "user_id"], "inner")
        orphans = (not_senders
                   .join(feed_user_keys.select("event_date", "user_id").distinct(),
                         ["event_date", "user_id"], "left_anti")
                   .withColumn("gender", F.lit("unknown"))
                   .withColumn("age", F.lit(None).cast("int"))
                   .withColumn("os", F.lit(None).cast("string")))
        parts += [on_feed_keys, orphans]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    merged = merged.fillna(0, SLICE_MEASURES)
    out = merged.groupBy(*USER_KEY).agg(*[F.sum(m).alias(m) for m in SLICE_MEASURES])
    return out.select(*USER_KEY, "likes", "views", "messages_received", "messages_sent",
                      "users_received", "users_sent")


def slice_sums(activity: DataFrame, dims: tuple[str, ...] = ("gender", "os", "age")) -> DataFrame:
    """Sum the six measures by date and each dimension in one grouping-sets pass.

    ``metrics`` is ``'<dimension> - <value>'`` (``'os - iOS'``, ``'age - 25'``); null values
    show as ``'unknown'``.
    """
    sets = [["event_date", d] for d in dims]
    grouped = activity.groupingSets(sets, "event_date", *dims).agg(
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
        *[F.sum(m).alias(m) for m in SLICE_MEASURES])
    label = None
    for d in dims:
        text = F.concat(F.lit(f"{d} - "), label_or_unknown(d))
        cond = F.col(f"_g_{d}") == 0
        label = F.when(cond, text) if label is None else label.when(cond, text)
    return grouped.select("event_date", label.alias("metrics"),
                          *[F.col(m).cast("long").alias(m) for m in SLICE_MEASURES])
