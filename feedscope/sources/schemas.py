"""Declared schemas of the inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

# The source log spells the receiver column "reciever_id"; loaders rename it.
MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("reciever_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("exp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("treatment_group", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("notes", T.StringType()),
])

NOTIFICATIONS = T.StructType([
    T.StructField("notification_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("bucket_ts", T.TimestampType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

ALERT_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("metric", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("min_change", T.DoubleType()),
    T.StructField("note", T.StringType()),
])

ALERT_RULE_USES = T.StructType([
    T.StructField("notification_id", T.LongType()),
    T.StructField("rule_id", T.LongType()),
])

LOADED_FEED = T.StructType(FEED_ACTIONS.fields + [T.StructField("event_date", T.DateType())])

LOADED_MESSAGES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("event_date", T.DateType()),
])

SLICE_MEASURES = ["likes", "views", "messages_received", "messages_sent",
                  "users_received", "users_sent"]

SLICE_TABLE = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("metrics", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in SLICE_MEASURES])

# Rows this package adds to the notification outbox.
OUTBOX = T.StructType([
    T.StructField("notification_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("bucket_ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("queued_at", T.TimestampType()),
])

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "experiments": EXPERIMENTS,
    "notifications": NOTIFICATIONS,
    "alert_rules": ALERT_RULES,
    "alert_rule_uses": ALERT_RULE_USES,
}
