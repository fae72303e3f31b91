"""Streaming jobs equal their batch counterparts, survive reruns and handle late files."""

import datetime as dt
import os

import pytest

from feedscope.plans import alerts, daily, loaders
from feedscope.streaming import jobs
from feedscope.streaming.loaders import stream_load_feed_actions, stream_load_message_actions
from tests.conftest import normalize


def _rows(df):
    return normalize(df.collect())


@pytest.mark.parametrize("kind", ["feed", "messages"])
def test_stream_load_equals_batch(spark, odd_dir, tmp_path, kind):
    if kind == "feed":
        streamed = stream_load_feed_actions(spark, odd_dir, str(tmp_path / "s"))
        batch = loaders.load_feed_actions(spark, odd_dir, str(tmp_path / "t"), str(tmp_path / "q"))
    else:
        streamed = stream_load_message_actions(spark, odd_dir, str(tmp_path / "s"))
        batch = loaders.load_message_actions(spark, odd_dir, str(tmp_path / "t"), str(tmp_path / "q"))
    got = _rows(streamed)
    assert got == _rows(batch)
    # a second run over the same files loads nothing again
    if kind == "feed":
        again = stream_load_feed_actions(spark, odd_dir, str(tmp_path / "s"))
    else:
        again = stream_load_message_actions(spark, odd_dir, str(tmp_path / "s"))
    assert again.count() == len(got)


def _in_range(df):
    start = dt.datetime(2026, 2, 23, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    return df.where((df.ts >= start) & (df.ts < end))


def test_stream_buckets_equal_batch(spark, odd_dir, tmp_path):
    streamed = jobs.stream_bucket_metrics(spark, odd_dir, base_dir=str(tmp_path / "b"))
    feed = spark.read.parquet(f"{odd_dir}/feed_actions.parquet")
    msgs = spark.read.parquet(f"{odd_dir}/message_actions.parquet")
    start = dt.datetime(2026, 2, 23, tzinfo=dt.timezone.utc)
    end = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    batch = alerts.build_bucket_series(feed.where((feed.time >= start) & (feed.time < end)),
                                       msgs.where((msgs.time >= start) & (msgs.time < end)))
    assert _rows(streamed) == _rows(batch)
    intraday = jobs.stream_feed_intraday(spark, odd_dir, base_dir=str(tmp_path / "i"))
    assert _rows(intraday) == _rows(_in_range(daily.feed_bucket_metrics(spark, odd_dir)))


def test_late_file_updates_buckets(spark, tmp_path):
    # Two made-up arrivals of feed files; the second holds a late row for an old bucket.
    from feedscope.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
    src = tmp_path / "src"
    os.makedirs(src)
    t0 = dt.datetime(2026, 3, 1, 10, 5, tzinfo=dt.timezone.utc)
    first = [(1, 1, "view", t0, 1, 20, "iOS", 0), (2, 1, "like", t0, 0, 30, "iOS", 1)]
    spark.createDataFrame(first, FEED_ACTIONS).write.parquet(str(src / "feed_actions.parquet"))
    spark.createDataFrame([(1, 2, t0, 1, 20, "iOS")], MESSAGE_ACTIONS).write.parquet(
        str(src / "message_actions.parquet"))
    base = str(tmp_path / "job")
    out = jobs.stream_bucket_metrics(spark, str(src), base_dir=base).collect()
    assert [(r.dau_feed, r.views, r.likes, r.dau_msgs) for r in out] == [(2, 1, 1, 1)]
    late = [(3, 1, "view", t0 + dt.timedelta(minutes=2), 1, 20, "iOS", 0)]
    spark.createDataFrame(late, FEED_ACTIONS).write.mode("append").parquet(
        str(src / "feed_actions.parquet"))
    out = jobs.stream_bucket_metrics(spark, str(src), base_dir=base).collect()
    assert [(r.dau_feed, r.views, r.likes, r.dau_msgs) for r in out] == [(3, 2, 1, 1)]


def test_stream_alerts_equal_backtest(spark, odd_dir, tmp_path):
    got = jobs.stream_anomaly_alerts(spark, odd_dir, base_dir=str(tmp_path / "a"))
    backtest = alerts.anomaly_backtest(spark, odd_dir)
    start = dt.datetime(2026, 2, 23, tzinfo=dt.timezone.utc)
    feed = spark.read.parquet(f"{odd_dir}/feed_actions.parquet")
    msgs = spark.read.parquet(f"{odd_dir}/message_actions.parquet")
    end = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    series = alerts.build_bucket_series(feed.where((feed.time >= start) & (feed.time < end)),
                                        msgs.where((msgs.time >= start) & (msgs.time < end)))
    from feedscope.operators.anomaly import sigma_bands, to_long
    want = sigma_bands(to_long(series, alerts.METRICS)).where("is_anomaly").select(
        *jobs.ALERT_COLUMNS)
    assert _rows(got) == _rows(want)
    assert backtest.count() > 0
    queued = spark.read.parquet(str(tmp_path / "a" / "outbox"))
    keys = [(r.metric, r.bucket_ts) for r in queued.collect()]
    assert len(keys) == len(set(keys))


def test_retried_batch_counts_once(spark, tmp_path):
    from feedscope.streaming.buckets import BucketTable, _feed_events, _message_events
    from feedscope.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS

    # Made-up events; the same micro-batch is handed over twice, as after a failed commit.
    t0 = dt.datetime(2026, 3, 2, 9, 1, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(1, 1, "view", t0, 1, 20, "iOS", 0),
                                  (1, 1, "view", t0, 1, 20, "iOS", 0),
                                  (2, 1, "like", t0, 0, 30, "iOS", 1)], FEED_ACTIONS)
    msgs = spark.createDataFrame([(2, 1, t0, 0, 30, "iOS")], MESSAGE_ACTIONS)
    batch = _feed_events(feed).unionByName(_message_events(msgs))
    handler = BucketTable(str(tmp_path / "state"), str(tmp_path / "table"), with_messages=True)
    handler(batch, 0)
    first = _rows(handler.read(spark))
    handler(batch, 0)
    assert _rows(handler.read(spark)) == first
    assert [(r[1], r[2], r[3], r[5], r[6]) for r in first] == [(2, 2, 1, 1, 1)]
    handler(batch, 1)
    doubled = handler.read(spark).first()
    assert (doubled.views, doubled.likes, doubled.messages) == (4, 2, 2)


def test_many_batches_are_merged_and_count_once(spark, tmp_path, monkeypatch):
    from feedscope.sources.schemas import FEED_ACTIONS
    from feedscope.streaming import buckets

    # Made-up events: one user looks at a post in every batch, in two buckets by turns.
    monkeypatch.setattr(buckets, "MERGE_FROM", 2)
    t0 = dt.datetime(2026, 3, 2, 9, 1, tzinfo=dt.timezone.utc)
    table = buckets.BucketTable(str(tmp_path / "state"), str(tmp_path / "table"), with_messages=False)
    for n in range(6):
        at = t0 + dt.timedelta(minutes=15 * (n % 2))
        batch = buckets._feed_events(spark.createDataFrame([(n // 4, 1, "view", at, 1, 20, "iOS", 0)], FEED_ACTIONS))
        table(batch, n)
        table(batch, n)
    assert os.path.exists(tmp_path / "state" / "merged")
    assert [(r.dau_feed, r.views) for r in table.read(spark).orderBy("ts").collect()] == [(2, 3), (2, 3)]
    folders, _ = table._folders(spark, "2026-03-02")
    assert len(folders) <= 3
    kept = [p for kind in ("merged", "partials") for p in (tmp_path / "state" / kind / "day=2026-03-02").iterdir() if p.is_dir()]
    assert len(kept) <= 4


def test_alerts_wait_for_both_logs(spark, tmp_path):
    from feedscope.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS

    # Made-up logs: the feed comes first, the messages of the same hours later; both end in a spike.
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    at = lambda n: t0 + dt.timedelta(minutes=15 * n)
    users = lambda n: 40 if n == 19 else 4 + n % 2
    feed = [(u, 1, "view", at(n), 1, 20, "iOS", 0) for n in range(20) for u in range(users(n))]
    msgs = [(u, 2, at(n), 1, 20, "iOS") for n in range(20) for u in range(users(n))]
    put = lambda rows, schema, name: (spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
                                      .parquet(str(tmp_path / "src" / f"{name}.parquet")))
    run = lambda: {(r.metric, r.ts) for r in jobs.stream_anomaly_alerts(
        spark, str(tmp_path / "src"), base_dir=str(tmp_path / "job")).collect()}
    queued = lambda: [(r.metric, r.bucket_ts) for r in spark.read.parquet(str(tmp_path / "job" / "outbox")).collect()]
    put(feed, FEED_ACTIONS, "feed_actions")
    put(msgs[:4], MESSAGE_ACTIONS, "message_actions")
    run()
    put(msgs[4:], MESSAGE_ACTIONS, "message_actions")
    alerts_now = run()
    assert {m for m, _ in alerts_now} == {"dau_feed", "views", "dau_msgs", "messages"}
    assert sorted(queued()) == sorted(alerts_now)


def test_alerts_judge_changed_buckets_only(spark, tmp_path, monkeypatch):
    from feedscope.operators.anomaly import sigma_bands
    from feedscope.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS

    # Made-up logs of forty days with a few buckets each, loaded day by day at the end; some rows come two days late.
    t0 = dt.datetime(2026, 2, 23, tzinfo=dt.timezone.utc)
    at = lambda n: t0 + dt.timedelta(days=n // 3, minutes=15 * (n % 3))
    users = lambda n: 60 if n in (60, 100, 118) else 4 + n % 2
    put = lambda rows, schema, name: (spark.createDataFrame(rows, schema).coalesce(1).write.mode("append")
                                      .parquet(str(tmp_path / "src" / f"{name}.parquet")))
    judged = []
    monkeypatch.setattr(jobs, "sigma_bands", lambda long: judged.append(long.select("ts").distinct().count()) or sigma_bands(long))
    late = range(112, 114)
    for ns in ([n for n in range(114) if n not in late], [114, 115, 116], [*late, 117, 118, 119]):
        put([(u, 1, "view", at(n), 1, 20, "iOS", 0) for n in ns for u in range(users(n))], FEED_ACTIONS, "feed_actions")
        put([(u, 2, at(n), 1, 20, "iOS") for n in ns for u in range(5)], MESSAGE_ACTIONS, "message_actions")
        alerts_now = jobs.stream_anomaly_alerts(spark, str(tmp_path / "src"), base_dir=str(tmp_path / "job"))
        final = {(r.metric, r.ts) for r in alerts_now.collect()}
    assert judged[0::2][0] == 112 and max(judged[0::2][1:]) <= 3 * (13 + 3)
    queued = [(r.metric, r.bucket_ts) for r in spark.read.parquet(str(tmp_path / "job" / "outbox")).collect()]
    assert len(queued) == len(set(queued)) and set(queued) >= final and len(final) == 6
