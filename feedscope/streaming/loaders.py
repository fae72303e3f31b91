"""Continuous loads of arriving log files into the typed, day-partitioned tables.

Two streaming queries share the file source: one appends rows with an event time to the
table partitioned by ``event_date``, the other appends rows without one to the quarantine.
Both use the Parquet file sink, whose commit log makes every micro-batch exactly-once: a
restarted or retried batch never loads a row twice, and readers of the table see only
committed files. Progress lives in the checkpoint folder, so a stopped load resumes with
the files it has not yet read. Late rows land in their own day whenever they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions import utc_day
from feedscope.session import job_dir
from feedscope.sources import check_schema, stream_path
from feedscope.sources.schemas import (
    FEED_ACTIONS, LOADED_FEED, LOADED_MESSAGES, MESSAGE_ACTIONS,
)


def start_load(spark: SparkSession, source: str, declared, loaded_schema,
               rename: dict[str, str], table_dir: str, quarantine_dir: str,
               checkpoint_dir: str, available_now: bool = True, max_files: int = 1000):
    """Start the table and quarantine streams of one log; return both streaming queries."""
    check_schema(spark, source, declared)
    stream = (spark.readStream.schema(declared).option("maxFilesPerTrigger", max_files)
              .parquet(source))
    typed = stream.withColumnsRenamed(rename) if rename else stream
    cols = [f.name for f in loaded_schema.fields]
    rows = typed.where(F.col("time").isNotNull()).withColumn("event_date", utc_day("time"))

    def sink(df: DataFrame, path: str, name: str, partition: list[str]):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        if partition:
            writer = writer.partitionBy(*partition)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute")
        return writer.start(path)

    return [sink(rows.select(*cols), table_dir, "table", ["event_date"]),
            sink(stream.where(F.col("time").isNull()), quarantine_dir, "quarantine", [])]


def _drain(queries) -> None:
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _run(spark: SparkSession, data_dir: str, name: str, declared, loaded_schema,
         rename: dict[str, str], base_dir: str | None) -> DataFrame:
    source = stream_path(data_dir, name)
    base = base_dir or job_dir(spark, "streams", source, name)
    table, quarantine = f"{base}/{name}", f"{base}/{name}_quarantine"
    _drain(start_load(spark, source, declared, loaded_schema, rename, table, quarantine,
                      f"{base}/_checkpoints"))
    return spark.read.schema(loaded_schema).parquet(table).select(
        *[f.name for f in loaded_schema.fields])


def stream_load_feed_actions(spark: SparkSession, data_dir: str,
                             base_dir: str | None = None) -> DataFrame:
    """Load every feed log file available now into the feed table; return the table."""
    return _run(spark, data_dir, "feed_actions", FEED_ACTIONS, LOADED_FEED, {}, base_dir)


def stream_load_message_actions(spark: SparkSession, data_dir: str,
                                base_dir: str | None = None) -> DataFrame:
    """Load every message log file available now into the message table; return the table."""
    return _run(spark, data_dir, "message_actions", MESSAGE_ACTIONS, LOADED_MESSAGES,
                {"reciever_id": "receiver_id"}, base_dir)
