"""Load the raw logs into typed tables partitioned by event day.

The schema of every source file is checked against the declared one before anything is read, so a
changed upstream type or a lacking column fails the load instead of silently casting. Rows with an event time
go to the table, partitioned by their UTC date, with values kept exactly as received
(repeats stay repeated, odd spellings and 1970 times stay). Rows without a time go to a
quarantine table with their original columns. A table holds the rows of one source: loading
again replaces every day, and days that the source no longer has are left empty.

The quarantine pass filters ``time IS NULL`` in the Parquet scan; row groups whose
statistics show no nulls are skipped, so it reads little beyond the rows it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions import utc_day
from feedscope.session import digest, job_dir
from feedscope.sources import check_schema, table_path
from feedscope.sources.tables import replace_days
from feedscope.sources.schemas import (
    FEED_ACTIONS, LOADED_FEED, LOADED_MESSAGES, MESSAGE_ACTIONS,
)


def _load(spark: SparkSession, source: str, declared, loaded_schema, rename: dict[str, str],
          table_dir: str, quarantine_dir: str) -> DataFrame:
    check_schema(spark, source, declared)
    raw = spark.read.schema(declared).parquet(source)
    typed = raw.withColumnsRenamed(rename) if rename else raw
    cols = [f.name for f in loaded_schema.fields]
    rows = typed.where(F.col("time").isNotNull()).withColumn("event_date", utc_day("time"))
    replace_days(rows.select(*cols), table_dir)
    (raw.where(F.col("time").isNull()).write.mode("overwrite")
     .parquet(f"{quarantine_dir}/load_id={digest(source)}"))
    return spark.read.schema(loaded_schema).parquet(table_dir).select(*cols)


def _dirs(spark: SparkSession, source: str, name: str, table_dir: str | None,
          quarantine_dir: str | None) -> tuple[str, str]:
    base = job_dir(spark, "tables", source)
    return table_dir or f"{base}/{name}", quarantine_dir or f"{base}/{name}_quarantine"


def load_feed_actions(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Load the feed log into a table partitioned by event_date; return the loaded table."""
    source = table_path(data_dir, "feed_actions")
    table, quarantine = _dirs(spark, source, "feed_actions", table_dir, quarantine_dir)
    return _load(spark, source, FEED_ACTIONS, LOADED_FEED, {}, table, quarantine)


def load_message_actions(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                         quarantine_dir: str | None = None) -> DataFrame:
    """Load the message log (``reciever_id`` renamed ``receiver_id``); return the loaded table."""
    source = table_path(data_dir, "message_actions")
    table, quarantine = _dirs(spark, source, "message_actions", table_dir, quarantine_dir)
    return _load(spark, source, MESSAGE_ACTIONS, LOADED_MESSAGES,
                 {"reciever_id": "receiver_id"}, table, quarantine)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rows set aside by the loads, with their original columns and the load they came from."""
    return spark.read.parquet(quarantine_dir)


LOAD_FEED_ACTIONS_SQL = """
SELECT user_id, post_id, action, timezone('UTC', time) AS time, gender, age, os, exp_group,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM feed_actions WHERE time IS NOT NULL
"""

LOAD_MESSAGE_ACTIONS_SQL = """
SELECT user_id, reciever_id AS receiver_id, timezone('UTC', time) AS time, gender, age, os,
       CAST(timezone('UTC', time) AS DATE) AS event_date
FROM message_actions WHERE time IS NOT NULL
"""
