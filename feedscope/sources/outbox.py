"""The notification outbox: messages queued for team chats, each sent at most once.

The history of past deliveries is the ``notifications`` table (read-only input). Rows added
by jobs go to an outbox table of their own, partitioned by merge run and bucket date. A message is
identified by ``(kind, metric, bucket_ts)`` with null metric matching null metric; a merge
adds a candidate only when neither the history nor the outbox holds that message, whatever
its delivery status. Its notification id is a
hash of that key, so different messages never share one, whichever job queued them.

Merges can run at once. Each claims a message by creating a file that only one of them can create,
and adds only what it has claimed. A claim names its owner, so that the retry of a stopped job
finds its own. If nothing has come of a claim within an hour, another merge may claim the message.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions.time import day_start, utc_day
from feedscope.session import cut_lineage
from feedscope.sources.schemas import OUTBOX
from feedscope.sources.tables import create_file, path_exists, read_file

CLAIMS = "_claims"  # Spark reads no folder whose name begins so
CLAIM_SECONDS = 3600
MESSAGE_KEY = ["kind", "metric", "bucket_ts"]
OWN_IDS = 1 << 62  # ids from here on are hashes of queued messages; delivered ones are small


OUTBOX_TABLE = T.StructType(OUTBOX.fields + [T.StructField("bucket_date", T.DateType()),
                                              T.StructField("run_id", T.StringType())])


def read_outbox(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """All rows added to an outbox so far (empty when it does not exist yet).

    The outbox is partitioned by merge run and by the UTC date of the message's bucket, so
    a merge reads only the days its candidates fall on.
    """
    if not path_exists(spark, outbox_dir):
        return spark.createDataFrame([], OUTBOX_TABLE)
    return spark.read.schema(OUTBOX_TABLE).parquet(outbox_dir)


def _claimed(spark: SparkSession, folder: str, ident: int, owner: str) -> bool:
    """Whether ``owner`` holds the claim on a message, now or from before."""
    number = 0
    while True:
        path, now = f"{folder}/{ident}-{number}", dt.datetime.now(dt.timezone.utc).timestamp()
        if create_file(spark, path, f"{now} {owner}"):
            return True
        since, _, holder = read_file(spark, path).partition(" ")
        if holder == owner:
            return True
        if not since or now - float(since) < CLAIM_SECONDS:
            return False
        number += 1


def _unrecorded(spark: SparkSession, messages: DataFrame, history: DataFrame, outbox_dir: str,
                days: list[dt.date]) -> DataFrame:
    """The messages that neither the history nor the outbox holds; reads only the given bucket dates."""
    lo, hi = day_start(min(days)), day_start(max(days) + dt.timedelta(days=1))
    past = history.where((F.col("bucket_ts") >= F.lit(lo)) & (F.col("bucket_ts") < F.lit(hi)))
    queued = read_outbox(spark, outbox_dir).where(F.col("bucket_date").isin(days))
    seen = past.select(*MESSAGE_KEY).unionByName(queued.select(*MESSAGE_KEY)).distinct().alias("k")
    cond = ((F.col("c.kind") == F.col("k.kind")) & F.col("c.metric").eqNullSafe(F.col("k.metric"))
            & (F.col("c.bucket_ts") == F.col("k.bucket_ts")))
    return messages.alias("c").join(seen, cond, "left_anti")


def merge_into_outbox(spark: SparkSession, candidates: DataFrame, history: DataFrame,
                      outbox_dir: str, owner: str | None = None) -> DataFrame:
    """Append candidates ``(kind, metric, bucket_ts, text)`` not yet recorded; return them.

    The added rows are written under a new run id and read back by it, so the returned
    DataFrame stays the same however often it is evaluated, and a second merge right after
    finds every message recorded and adds nothing. Of merges that run at once, one adds a message.
    A job that repeats a merge after a stop gives both the same ``owner``. Candidates must be few,
    as messages to people are: each new one is claimed by a file of its own.
    """
    ident = F.xxhash64(F.col("kind"), F.coalesce("metric", F.lit("")), F.col("bucket_ts"))
    cand = cut_lineage(spark, candidates.select(*MESSAGE_KEY, "text").dropDuplicates(MESSAGE_KEY)
                       .withColumn("bucket_date", utc_day("bucket_ts"))
                       .withColumn("notification_id", ident.bitwiseAND(F.lit(OWN_IDS - 1)).bitwiseOR(F.lit(OWN_IDS))))
    days = [r[0] for r in cand.select("bucket_date").distinct().collect()]
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    mine = []
    if days:
        added = _unrecorded(spark, cand, history, outbox_dir, days).select("notification_id", "bucket_date").collect()
        mine = [r["notification_id"] for r in added
                if _claimed(spark, f"{outbox_dir}/{CLAIMS}/{r['bucket_date']}", r["notification_id"], owner or run_id)]
    if mine:
        # What was claimed before may have been added since the outbox was read.
        rows = _unrecorded(spark, cand.where(F.col("notification_id").isin(mine)), history, outbox_dir, days)
        rows = (rows.withColumn("queued_at", F.lit(dt.datetime.now(dt.timezone.utc)))
                .withColumn("run_id", F.lit(run_id))
                .select(*[f.name for f in OUTBOX_TABLE.fields]))
        # Merges at once would clear each other's temporary files in a common folder.
        rows.drop("run_id").write.partitionBy("bucket_date").parquet(f"{outbox_dir}/run_id={run_id}")
    out = read_outbox(spark, outbox_dir).where(F.col("run_id") == F.lit(run_id))
    if days:
        out = out.where(F.col("bucket_date").isin(days))
    return out.select("kind", "metric", "bucket_ts", "text")


def dedup_history(notifications: DataFrame) -> DataFrame:
    """One row per message of the delivery history, with attempts and delivery outcome.

    attempts counts distinct notification ids (a row written twice counts once);
    delivered is true when any attempt has status exactly 'sent'; chats counts distinct
    non-null chat ids.
    """
    return notifications.groupBy(*MESSAGE_KEY).agg(
        F.count_distinct("notification_id").alias("attempts"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.coalesce(F.max(F.col("status") == "sent"), F.lit(False)).alias("delivered"),
        F.count_distinct("chat_id").alias("chats"),
    )
