"""Batch loaders: multiset law, quarantine, schema check and idempotent reruns."""

import os

import pytest

from feedscope.plans import loaders


def _multiset(rows):
    from collections import Counter
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("name", ["feed_actions", "message_actions"])
def test_load_law_and_rerun(spark, odd_dir, tmp_path, name):
    job = loaders.load_feed_actions if name == "feed_actions" else loaders.load_message_actions
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    loaded = job(spark, odd_dir, table, quarantine)
    src = spark.read.parquet(f"{odd_dir}/{name}.parquet")
    cols = src.columns
    loaded_rows = loaded.drop("event_date").collect()
    q_rows = loaders.read_quarantine(spark, quarantine).select(*cols).collect()
    assert _multiset(loaded_rows) + _multiset(q_rows) == _multiset(src.collect())
    assert all(r.time is None for r in q_rows)
    bad_days = loaded.where("event_date <> to_date(time)").count()
    assert bad_days == 0
    again = job(spark, odd_dir, table, quarantine)
    assert again.count() == len(loaded_rows)
    assert loaders.read_quarantine(spark, quarantine).count() == len(q_rows)
    if name == "message_actions":
        assert "receiver_id" in loaded.columns and "reciever_id" not in loaded.columns


def test_schema_mismatch_fails(spark, tmp_path):
    folder = str(tmp_path / "bad")
    os.makedirs(folder)
    df = spark.createDataFrame([(1, "x")], "user_id string, action string")
    df.write.parquet(f"{folder}/feed_actions.parquet")
    with pytest.raises(ValueError):
        loaders.load_feed_actions(spark, folder, str(tmp_path / "t"), str(tmp_path / "q"))


def test_files_without_a_column_fail_the_load(spark, tmp_path):
    from feedscope.sources.schemas import FEED_ACTIONS

    # Made-up rows with extreme values: only the file that lacks a column is at fault.
    source = str(tmp_path / "feed_actions.parquet")
    rows = [(-9223372036854775807, None, chr(0x10FFFF), None, -2147483647, None, None, None), (1, 1, "view", None, 1, 30, "iOS", 0)]
    spark.createDataFrame(rows, FEED_ACTIONS).write.parquet(source)
    load = lambda: loaders.load_feed_actions(spark, str(tmp_path), str(tmp_path / "t"), str(tmp_path / "q"))
    assert load().count() == 0
    spark.createDataFrame(rows[1:], FEED_ACTIONS).drop("age").write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="are missing in"):
        load()


def test_reload_follows_a_source_that_shrank(spark, tmp_path):
    # Made-up events: a day and a row without a time that are gone when the source is loaded again.
    import datetime as dt

    from feedscope.sources.schemas import FEED_ACTIONS

    at = lambda day: dt.datetime(2026, 3, day, 9, tzinfo=dt.timezone.utc)
    for times in ([at(1), at(2), None], [at(2)]):
        rows = [(1, 1, "view", t, 1, 30, "iOS", 0) for t in times]
        spark.createDataFrame(rows, FEED_ACTIONS).write.mode("overwrite").parquet(str(tmp_path / "feed_actions.parquet"))
        table = loaders.load_feed_actions(spark, str(tmp_path), str(tmp_path / "t"), str(tmp_path / "q"))
        assert sorted(r.event_date.day for r in table.collect()) == [t.day for t in times if t]
        assert loaders.read_quarantine(spark, str(tmp_path / "q")).count() == times.count(None)
    assert len(list((tmp_path / "t" / "event_date=2026-03-02").glob("*.parquet"))) == 1
