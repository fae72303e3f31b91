"""Log checks, user slices, newcomers, contacts and forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedscope.plans import contacts, daily, forecasts, log_checks, newcomers, segments
from tests.conftest import assert_same_rows, duckdb_rows, utc, write_tables

CASES = [
    (log_checks.log_quality, log_checks.LOG_QUALITY_SQL),
    (log_checks.automated_traffic, log_checks.AUTOMATED_TRAFFIC_SQL),
    (segments.alert_drivers, segments.ALERT_DRIVERS_SQL),
    (segments.experiment_segments, segments.EXPERIMENT_SEGMENTS_SQL),
    (newcomers.activation_habits, newcomers.ACTIVATION_HABITS_SQL),
    (contacts.contact_suggestions, contacts.CONTACT_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, job, sql, which, odd_dir, sf_mid):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


def _view(user, time, os="iOS", group=1):
    return (user, 7, "view", time, 1, 30, os, group)


def _message(sender, receiver, time="2026-03-01 10:00"):
    return (sender, receiver, utc(time), 1, 30, "iOS")


def test_a_pause_of_exactly_four_hours_is_a_pause(spark, tmp_path):
    monday, hours = utc("2026-03-02"), lambda h: dt.timedelta(hours=h)
    steady = [_view(1, monday + hours(3.9 * i)) for i in range(1, 43)] + [_view(1, monday + hours(167))]
    at_the_end = [_view(2, monday + hours(2 * i)) for i in range(83)]  # the last event is four hours before the week's end
    in_between = [_view(3, monday + hours(i)) for i in range(168) if i not in (50, 51, 52)]
    folder = write_tables(spark, {"feed_actions": steady + at_the_end + in_between, "message_actions": []})
    first = log_checks.automated_traffic(spark, folder, accounts_dir=str(tmp_path / "accounts")).orderBy("event_date").first()
    assert (first.automated_accounts, first.dau_feed, first.dau_feed_clean) == (1, 3, 2)
    listed = spark.read.parquet(str(tmp_path / "accounts")).collect()
    assert [(r.user_id, str(r.event_date)) for r in listed] == [(1, "2026-03-02")]


def test_busy_accounts_share_no_contacts(spark):
    rows = [_message(1, 2), _message(3, 2), _message(2, 3), _message(4, 4), _message(5, None)]
    rows += [_message(9, other) for other in (1, 4, 5, 6)]
    folder = write_tables(spark, {"message_actions": rows})
    found = contacts.contact_suggestions(spark, folder, most_contacts=3).orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 1), (3, 1, 1, 1)]


def test_more_contacts_take_more_tasks(spark):
    folder = write_tables(spark, {"message_actions": [_message(i, (i + 1) % 20) for i in range(20)]})
    found = contacts.contact_suggestions(spark, folder, per_task=2)  # twenty users reach four people each, themselves included
    assert found.rdd.getNumPartitions() == 40
    assert {(r.user_id, r.suggested_id, r.shared) for r in found.collect()} == {
        (i, (i + step) % 20, 1) for i in range(20) for step in (2, -2)}


def test_forecast_beats_last_week_and_ignores_later_rows(spark, sf_mid):
    feed, messages = daily.daily_feed_kpis(spark, sf_mid), daily.daily_message_kpis(spark, sf_mid)
    actual = {}
    for rows, names in ((feed, {"dau_feed": "dau_feed", "views": "views", "likes": "likes"}),
                        (messages, {"dau_msgs": "dau_msgs", "messages": "messages"})):
        for r in rows.collect():
            actual.update({(r[0], metric): r[column] for metric, column in names.items()})
    for cutoff in ("2026-03-23", "2026-03-30"):
        rows = forecasts.kpi_forecast(spark, sf_mid, cutoff).collect()
        assert len(rows) == 35 and len({(r.day, r.metric) for r in rows}) == 35
        error = sum(abs(r.forecast / actual[r.day, r.metric] - 1) for r in rows)
        repeated = sum(abs(actual[r.day - dt.timedelta(days=7), r.metric] / actual[r.day, r.metric] - 1) for r in rows)
        assert error <= 0.9 * repeated


@pytest.mark.parametrize("rows", [[], [_view(1, utc("2026-03-10")), _view(1, utc("2026-03-30"))], [_view(1, utc("2026-03-29"))]])
def test_forecast_from_little_history(spark, rows):
    folder = write_tables(spark, {"feed_actions": rows, "message_actions": []})
    found = forecasts.kpi_forecast(spark, folder).collect()
    assert len(found) == 35 and all(r.forecast >= 0 for r in found)
    assert sum(r.forecast for r in found) == (2.0 if rows and rows[0][3] == utc("2026-03-29") else 0.0)


def test_empty_tables(spark):
    folder = write_tables(spark, {name: [] for name in ("feed_actions", "message_actions", "experiments", "notifications")})
    assert newcomers.activation_habits(spark, folder).where(F.col("users") == 0).count() == 100
    for job, _ in CASES:
        if job is not newcomers.activation_habits:
            assert job(spark, folder).isEmpty()
