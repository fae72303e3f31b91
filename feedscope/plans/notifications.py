"""Delivery history of chat notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.sources import read_notifications
from feedscope.sources.outbox import dedup_history


def outbox_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message (kind, metric, bucket_ts) with attempts and whether any succeeded."""
    return dedup_history(read_notifications(spark, data_dir))


OUTBOX_DEDUP_SQL = """
SELECT kind, metric, timezone('UTC', bucket_ts) AS bucket_ts,
       count(DISTINCT notification_id) AS attempts,
       timezone('UTC', min(sent_at)) AS first_sent_at,
       timezone('UTC', max(sent_at)) AS last_sent_at,
       coalesce(bool_or(status = 'sent'), false) AS delivered,
       count(DISTINCT chat_id) AS chats
FROM notifications GROUP BY 1, 2, 3
"""
