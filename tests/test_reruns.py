"""Reruns follow the data, and small exact cases with values written by hand (made-up events)."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from feedscope.functions import ctr_percent, rounded_ctr
from feedscope.plans import etl, reports
from feedscope.sources.outbox import merge_into_outbox
from feedscope.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, OUTBOX

UTC = dt.timezone.utc


def write(spark, folder, feed, messages):
    """Logs of (user, action, time) and (sender, receiver, time)."""
    feed = [(u, 1, a, t, 1, 30, "iOS", 0) for u, a, t in feed]
    messages = [(u, r, t, 1, 30, "iOS") for u, r, t in messages]
    for name, rows, schema in (("feed_actions", feed, FEED_ACTIONS), ("message_actions", messages, MESSAGE_ACTIONS)):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_exact_halves_round_to_even(spark):
    df = spark.createDataFrame([(23, 160), (17, 800), (1, 0)], "likes long, views long")
    got = df.select(ctr_percent("likes", "views").alias("p"), rounded_ctr("likes", "views").alias("r")).collect()
    assert (got[0]["p"], got[1]["r"], got[2]["p"]) == (14.38, 0.0212, None)


def test_slices_follow_removed_and_late_events(spark, tmp_path):
    folder, table = str(tmp_path / "logs"), str(tmp_path / "slices")
    at = lambda day: dt.datetime(2026, 3, day, 9, tzinfo=UTC)
    write(spark, folder, [(1, "view", at(1)), (1, "view", at(2))], [])
    run = lambda: etl.daily_slice_metrics_backfill(spark, folder, "2026-03-01", "2026-03-02", slice_table=table)
    views = lambda df: sorted((r["event_date"].day, r["views"]) for r in df.where("metrics like 'gender%'").collect())
    assert views(run()) == [(1, 1), (2, 1)]
    write(spark, folder, [(1, "view", at(2)), (2, "view", at(2))], [])
    assert views(run()) == [(2, 2)]
    assert spark.read.parquet(table).where("metrics is null").count() == 0
    write(spark, folder, [(1, "view", at(1))], [])
    assert etl.daily_slice_metrics(spark, folder, "2026-03-02", slice_table=table).count() == 0


def test_app_report_counts_messages_without_feed_rows(spark, tmp_path):
    folder = str(tmp_path / "logs")
    at = dt.datetime(2026, 3, 31, 9, tzinfo=UTC)
    write(spark, folder, [], [(1, 2, at), (3, 2, at)])
    spark.createDataFrame([], spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "notifications.parquet")).schema
                          ).write.parquet(f"{folder}/notifications.parquet")
    row = reports.app_report(spark, folder, outbox_dir=str(tmp_path / "o"), series_dir=str(tmp_path / "s")).first()
    assert (row["dau_feed"], row["dau_msgs"], row["messages"]) == (0, 2, 2)
    assert reports.app_report_series(spark, folder).count() == 0


def test_queued_messages_never_share_an_id(spark, sf_small, tmp_path):
    history = spark.read.parquet(f"{sf_small}/notifications.parquet")
    at = dt.datetime(2030, 1, 1, tzinfo=UTC)
    for i, kind in enumerate(("alert", "feed_report")):
        df = spark.createDataFrame([(kind, None, at, "made up")], "kind string, metric string, bucket_ts timestamp, text string")
        assert merge_into_outbox(spark, df, history, str(tmp_path / str(i))).count() == 1
    ids = [r[0] for i in (0, 1) for r in spark.read.parquet(str(tmp_path / str(i))).select(OUTBOX.names[0]).collect()]
    assert len(set(ids)) == 2 and min(ids) > history.agg(F.max("notification_id")).first()[0]


def test_session_keeps_the_given_master_and_needs_no_checkpoint_folder():
    code = ("from feedscope.session import build_session, cut_lineage, work_dir\n"
            "s = build_session()\n"
            "print(s.sparkContext.master, cut_lineage(s, s.range(3)).count(), work_dir(s) == work_dir(s))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], env=env, cwd=root, capture_output=True, text=True, timeout=300)
    assert out.stdout.split() == ["local[2]", "3", "True"], out.stderr[-2000:]
