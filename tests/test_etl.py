"""Nightly ETL: user keys, merges, slice sums, stored table behaviour."""

import datetime as dt

import pytest

from feedscope.plans import etl
from tests.conftest import assert_same_rows, duckdb_rows, utc, write_tables

CASES = [
    (etl.user_feed_daily, etl.USER_FEED_DAILY_SQL),
    (etl.user_messages_sent, etl.USER_MESSAGES_SENT_SQL),
    (etl.user_messages_received, etl.USER_MESSAGES_RECEIVED_SQL),
    (etl.user_day_activity, etl.USER_DAY_ACTIVITY_SQL),
    (etl.daily_slice_metrics, etl.DAILY_SLICE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, job, sql, which, odd_dir, sf_mid):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


def _small_day(spark, user1_os_for_user3="iOS"):
    # Four made-up users on 2024-01-29 with known slice sums.
    d = "2024-01-29 "
    feed = [
        (1, 10, "view", utc(d + "10:00:00"), 1, 25, "iOS", 0),
        (1, 11, "view", utc(d + "10:01:00"), 1, 25, "iOS", 0),
        (1, 10, "like", utc(d + "10:02:00"), 1, 25, "iOS", 0),
        (1, 12, "view", utc("2024-01-28 23:59:59"), 1, 25, "iOS", 0),
        (2, 10, "view", utc(d + "11:00:00"), 0, 30, "Android", 1),
        (4, 10, "view", utc("2024-01-30 00:00:00"), 0, 25, "iOS", 1),
    ]
    msgs = [
        (1, 2, utc(d + "12:00:00"), 1, 25, "iOS"),
        (1, 2, utc(d + "12:01:00"), 1, 25, "iOS"),
        (1, 3, utc(d + "12:02:00"), 1, 25, user1_os_for_user3),
        (3, 1, utc(d + "13:00:00"), 0, 25, "Android"),
    ]
    return write_tables(spark, {"feed_actions": feed, "message_actions": msgs})


def _as_map(df):
    return {r.metrics: (r.likes, r.views, r.messages_received, r.messages_sent,
                        r.users_received, r.users_sent) for r in df.collect()}


def test_known_slices(spark):
    data_dir = _small_day(spark)
    got = _as_map(etl.daily_slice_metrics(spark, data_dir, day="2024-01-29"))
    assert got == {
        "gender - female": (0, 1, 1, 1, 1, 1),
        "gender - male": (1, 2, 1, 3, 1, 2),
        "os - Android": (0, 1, 1, 1, 1, 1),
        "os - iOS": (1, 2, 1, 3, 1, 2),
        "age - 25": (1, 2, 2, 4, 2, 3),
        "age - 30": (0, 1, 0, 0, 0, 0),
    }


def test_two_attribute_sets_repeat_received(spark):
    data_dir = _small_day(spark, user1_os_for_user3="Android")
    got = _as_map(etl.daily_slice_metrics(spark, data_dir, day="2024-01-29"))
    assert got["gender - male"][2] == 2 and got["gender - male"][4] == 2


def test_rerun_keeps_one_copy(spark, tmp_path):
    data_dir = _small_day(spark)
    table = str(tmp_path / "slices")
    first = sorted(map(tuple, etl.daily_slice_metrics(spark, data_dir, "2024-01-29", table).collect()))
    second = sorted(map(tuple, etl.daily_slice_metrics(spark, data_dir, "2024-01-29", table).collect()))
    assert first == second and len(first) == 6


def test_all_receivers_keeps_receiver_counts(spark):
    data_dir = _small_day(spark)
    got = _as_map(etl.daily_slice_metrics_all_receivers(spark, data_dir, day="2024-01-29"))
    # user 2 received two messages from user 1, sent none, and viewed from Android.
    assert got["os - Android"][2] == 1 + 2 and got["os - Android"][4] == 1 + 1
    total = sum(v[2] for k, v in got.items() if k.startswith("gender"))
    assert total == 4


def test_backfill_equals_single_days_and_resumes(spark, sf_mid, tmp_path):
    table = str(tmp_path / "slices")
    days = ["2026-03-30", "2026-03-31", "2026-04-01"]
    singles = []
    for d in days:
        singles += [tuple(r) for r in etl.compute_daily_slices(
            spark, sf_mid, dt.date.fromisoformat(d), dt.date.fromisoformat(d)).collect()]
    # a first run that covers only the first day, then the full range resumes from it
    etl.daily_slice_metrics_backfill(spark, sf_mid, days[0], days[0], slice_table=table)
    full = etl.daily_slice_metrics_backfill(spark, sf_mid, days[0], days[-1], slice_table=table,
                                            days_per_write=1)
    assert sorted(map(tuple, full.collect())) == sorted(singles)
    again = etl.daily_slice_metrics_backfill(spark, sf_mid, days[0], days[-1], slice_table=table)
    assert again.count() == len(singles)
