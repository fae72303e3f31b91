"""Streaming 15-minute bucket metrics that stay exact under late data and restarts.

Distinct users per bucket cannot be merged from per-bucket counts, and streaming
aggregation would drop rows behind a watermark. Instead each micro-batch is reduced to
per-(bucket, source, user) partials, written to ``partials/day=D/batch_id=N`` (a retried
batch overwrites its own folders, so nothing is counted twice). The buckets that the batch
touched are then recomputed from the partials of their days, and replace their rows in the
bucket table, however late their events came.

A day with many batches gets its partials merged into ``merged/day=D/upto=N``, which stands
for all batches up to N; later ones are added to it. So a batch reads a bounded number of
folders, and only those of the days that it touches. Folders that a merge stands for are no
longer read; the handler deletes those that it has written itself since it was made. What an
earlier run left, at most a merge and the batches since for each day, stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions import ctr_percent, utc_bucket_start, utc_day
from feedscope.functions.time import between_instants
from feedscope.session import cut_lineage
from feedscope.sources import overwrite_partitions, path_exists
from feedscope.sources.tables import delete_folders, ensure_table, written_partitions
from feedscope.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS

BUCKET_MINUTES = 15
MERGE_FROM = 32
PARTIAL = "ts timestamp, src string, user_id bigint, rows bigint, likes bigint, views bigint"
FEED_COLUMNS = ["ts", "dau_feed", "views", "likes", "ctr"]
SERIES_COLUMNS = FEED_COLUMNS + ["dau_msgs", "messages"]


def _feed_events(stream: DataFrame) -> DataFrame:
    return stream.select(
        utc_day("time").alias("day"), utc_bucket_start("time", BUCKET_MINUTES).alias("ts"),
        F.lit("feed").alias("src"), "user_id",
        (F.col("action") == "like").cast("int").alias("likes"),
        (F.col("action") == "view").cast("int").alias("views"))


def _message_events(stream: DataFrame) -> DataFrame:
    return stream.select(
        utc_day("time").alias("day"), utc_bucket_start("time", BUCKET_MINUTES).alias("ts"),
        F.lit("msg").alias("src"), "user_id", F.lit(0).alias("likes"), F.lit(0).alias("views"))


def event_stream(spark: SparkSession, feed_source: str, message_source: str | None,
                 start: dt.datetime, end: dt.datetime, max_files: int = 1000) -> DataFrame:
    """Tagged stream of both logs restricted to [start, end), one row per event."""
    def read(path, schema):
        return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
                .parquet(path).where(between_instants("time", start, end)))

    events = _feed_events(read(feed_source, FEED_ACTIONS))
    if message_source:
        events = events.unionByName(_message_events(read(message_source, MESSAGE_ACTIONS)))
    return events


def bucket_metrics_from_partials(partials: DataFrame, with_messages: bool) -> DataFrame:
    """Bucket rows (with at least one feed event) from (ts, src, user_id) partials."""
    per_user = partials.groupBy("ts", "src", "user_id").agg(
        F.sum("rows").alias("rows"), F.sum("likes").alias("likes"),
        F.sum("views").alias("views"))
    feed = (per_user.where(F.col("src") == "feed").groupBy("ts").agg(
        F.count("*").alias("dau_feed"), F.sum("views").alias("views"),
        F.sum("likes").alias("likes"))
        .withColumn("ctr", ctr_percent("likes", "views")))
    if not with_messages:
        return feed.select(*FEED_COLUMNS)
    msgs = per_user.where(F.col("src") == "msg").groupBy("ts").agg(
        F.count("*").alias("dau_msgs"), F.sum("rows").alias("messages"))
    out = feed.join(msgs, "ts", "left").fillna(0, ["dau_msgs", "messages"])
    return out.select(*SERIES_COLUMNS)


class BucketTable:
    """The micro-batch handler that keeps a bucket table current from partials."""

    def __init__(self, state_dir: str, table_dir: str, with_messages: bool, on_update=None):
        self.state_dir = state_dir
        self.table_dir = table_dir
        self.with_messages = with_messages
        self.on_update = on_update
        self.written: dict[str, list[str]] = {}  # folders of each day, by this handler

    @property
    def columns(self) -> list[str]:
        return SERIES_COLUMNS if self.with_messages else FEED_COLUMNS

    @property
    def schema(self) -> T.StructType:
        types = {"ts": T.TimestampType(), "ctr": T.DoubleType()}
        return T.StructType([T.StructField(c, types.get(c, T.LongType())) for c in self.columns]
                            + [T.StructField("day", T.DateType())])

    def _folders(self, spark: SparkSession, day: object) -> tuple[list[str], int]:
        """Folders that hold each partial of a day once, and how many of them are batches."""
        merged, batches = f"{self.state_dir}/merged/day={day}", f"{self.state_dir}/partials/day={day}"
        done = [int(n) for n in written_partitions(spark, merged, "upto")
                if path_exists(spark, f"{merged}/upto={n}/_SUCCESS")]
        last = max(done, default=-1)
        later = [n for n in written_partitions(spark, batches, "batch_id") if int(n) > last]
        return ([f"{merged}/upto={last}"] if done else []) + [f"{batches}/batch_id={n}" for n in later], len(later)

    def _partials(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(PARTIAL).parquet(*folders)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # the partial is small (one row per bucket, source and user); cached for two uses
        partial = batch.groupBy("day", "ts", "src", "user_id").agg(
            F.count("*").alias("rows"), F.sum("likes").alias("likes"),
            F.sum("views").alias("views")).cache()
        try:
            overwrite_partitions(partial.withColumn("batch_id", F.lit(batch_id)),
                                 f"{self.state_dir}/partials", ["day", "batch_id"])
            touched = partial.select("day", "ts").distinct().collect()  # at most 96 a day
        finally:
            partial.unpersist()
        for day in {str(r["day"]) for r in touched}:
            self.written.setdefault(day, []).append(f"{self.state_dir}/partials/day={day}/batch_id={batch_id}")
        if touched:
            self._update(spark, touched, batch_id)
        if touched and self.on_update is not None:
            self.on_update(spark, batch_id, [r["ts"] for r in touched])

    def _update(self, spark: SparkSession, touched: list, batch_id: int) -> None:
        days = sorted({r["day"] for r in touched})
        folders = []
        for day in days:
            parts, batches = self._folders(spark, day)
            if batches > MERGE_FROM:
                merged = f"{self.state_dir}/merged/day={day}/upto={batch_id}"
                (self._partials(spark, parts).groupBy("ts", "src", "user_id")
                 .agg(*[F.sum(c).alias(c) for c in ("rows", "likes", "views")])
                 .write.mode("overwrite").parquet(merged))
                parts = [merged]
                replaced = self.written.pop(str(day), [])
                delete_folders(spark, [f for f in replaced if f != merged])
                self.written[str(day)] = [merged]
            folders += parts
        buckets = F.broadcast(spark.createDataFrame([(r["ts"],) for r in touched], "ts timestamp"))
        mine = self._partials(spark, folders).join(buckets, "ts", "left_semi")
        ensure_table(spark, self.table_dir, self.schema, ["day"])
        others = (spark.read.schema(self.schema).parquet(self.table_dir).where(F.col("day").isin(days))
                  .join(buckets, "ts", "left_anti"))
        rows = bucket_metrics_from_partials(mine, self.with_messages).withColumn("day", utc_day("ts"))
        overwrite_partitions(cut_lineage(spark, rows.unionByName(others)).coalesce(1), self.table_dir, ["day"])

    def read(self, spark: SparkSession) -> DataFrame:
        ensure_table(spark, self.table_dir, self.schema, ["day"])
        return spark.read.schema(self.schema).parquet(self.table_dir).select(*self.columns)

    def read_from(self, spark: SparkSession, first: dt.datetime | None, rows_before: int) -> DataFrame:
        """The buckets from ``first`` on, with at least ``rows_before`` earlier ones if there are as many.

        Reads whole days; each stored day has a row at least.
        """
        if first is None:
            return self.read(spark)
        days = written_partitions(spark, self.table_dir, "day")
        earlier = [d for d in days if d < str(first.date())][-rows_before:]
        start = min([*earlier, str(first.date())])
        return (spark.read.schema(self.schema).parquet(self.table_dir)
                .where(F.col("day") >= F.lit(start).cast("date")).select(*self.columns))

    def reached(self, spark: SparkSession) -> dt.datetime | None:
        """Start of the newest bucket that every log has come to; None while one has no events."""
        days = written_partitions(spark, f"{self.state_dir}/partials", "day")
        for some in (days[-1:], days):  # the newest day alone nearly always tells
            if not some:
                return None
            folders = [f for day in some for f in self._folders(spark, day)[0]]
            newest = self._partials(spark, folders).groupBy("src").agg(F.max("ts").alias("ts")).collect()
            if len(newest) == 1 + self.with_messages:
                return min(r["ts"] for r in newest)
        return None


def run_bucket_stream(spark: SparkSession, events: DataFrame, handler: BucketTable,
                      checkpoint_dir: str, available_now: bool = True):
    """Start the micro-batch query that feeds ``handler``; return the streaming query."""
    writer = (events.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
