"""Morning reports, their chart series and the notification outbox."""

import datetime as dt

import pytest

from feedscope.plans import notifications, reports
from tests.conftest import assert_same_rows, duckdb_rows, utc, write_tables

CASES = [
    (reports.feed_report_series, reports.FEED_REPORT_SERIES_SQL),
    (reports.app_report_series, reports.APP_REPORT_SERIES_SQL),
    (reports.report_chart_series, reports.REPORT_CHART_SERIES_SQL),
    (notifications.outbox_dedup, notifications.OUTBOX_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, job, sql, which, odd_dir, sf_mid):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


def test_feed_report_row_matches_series(spark, odd_dir, tmp_path):
    row = reports.feed_report(spark, odd_dir, outbox_dir=str(tmp_path / "o"),
                              series_dir=str(tmp_path / "s")).collect()
    series = {r.day: r for r in reports.feed_report_series(spark, odd_dir).collect()}
    d = dt.date(2026, 3, 31)
    assert len(row) == 1 and row[0].report_date == d
    assert (row[0].dau, row[0].views, row[0].likes, row[0].ctr) == (
        series[d].dau, series[d].views, series[d].likes, series[d].ctr)
    points = spark.read.parquet(str(tmp_path / "s")).where("report = 'feed_report'")
    assert points.count() == 4 * len(series)


def test_app_report_row(spark, odd_dir, tmp_path):
    row = reports.app_report(spark, odd_dir, outbox_dir=str(tmp_path / "o"),
                             series_dir=str(tmp_path / "s")).collect()[0]
    s = {r.day: r for r in reports.app_report_series(spark, odd_dir).collect()}[dt.date(2026, 3, 31)]
    assert (row.dau_feed, row.ios, row.android, row.posts, row.dau_msgs, row.messages,
            row.users_both) == (s.dau_feed, s.ios, s.android, s.posts, s.dau_msgs, s.messages,
                                s.users_both)
    assert row.ctr == round(s.ctr, 4)


def test_report_on_empty_day_gives_zeros(spark, tmp_path):
    # A made-up one-row log whose only day is far from the reported day.
    data_dir = write_tables(spark, {
        "feed_actions": [(1, 1, "view", utc("2026-01-01 10:00:00"), 1, 20, "iOS", 0)],
        "message_actions": [(1, 2, utc("2026-01-01 10:00:00"), 1, 20, "iOS")],
        "notifications": [],
    })
    row = reports.app_report(spark, data_dir, as_of="2026-02-01 08:00",
                             outbox_dir=str(tmp_path / "o"), series_dir=str(tmp_path / "s")).first()
    assert row.dau_feed == 0 and row.messages == 0 and row.ctr is None


def test_report_merge_adds_once(spark, odd_dir, tmp_path):
    outbox = str(tmp_path / "outbox")
    added = reports.report_outbox_merge(spark, odd_dir, outbox_dir=outbox).collect()
    known = {(r.kind, r.bucket_ts) for r in spark.read.parquet(f"{odd_dir}/notifications.parquet")
             .where("kind in ('feed_report', 'app_report')").collect()}
    day = dt.datetime(2026, 4, 5)
    expect = {k for k in ("feed_report", "app_report")
              if not any(kk == k and ts.replace(tzinfo=None) == day for kk, ts in known)}
    assert {r.kind for r in added} == expect
    assert reports.report_outbox_merge(spark, odd_dir, outbox_dir=outbox).count() == 0
    ids = [r.notification_id for r in spark.read.parquet(outbox).collect()]
    assert len(ids) == len(set(ids))


def test_chart_axis_ranges(spark, odd_dir, tmp_path):
    reports.app_report(spark, odd_dir, outbox_dir=str(tmp_path / "o"), series_dir=str(tmp_path / "s"))
    points = spark.read.parquet(str(tmp_path / "s")).where("report = 'app_report'")
    axis = {r.series: r for r in spark.read.parquet(str(tmp_path / "s") + "_axis").collect()}
    for series, rows in points.toPandas().groupby("series"):
        assert axis[series].axis_min == rows.value.min() - 5
        assert axis[series].axis_max == rows.value.max() + 5


def test_os_pivot_and_series_range(spark):
    from feedscope.operators.charts import os_pivot, series_range

    # Made-up chart points: senders per day and operating system.
    points = spark.createDataFrame(
        [("2026-03-30", "iOS", 4.0), ("2026-03-30", "Android", 6.0), ("2026-03-31", "iOS", 5.0)],
        "day string, os string, value double")
    wide = {r.day: (r.Android, r.iOS) for r in os_pivot(points, "day", "os", "value").collect()}
    assert wide == {"2026-03-30": (6.0, 4.0), "2026-03-31": (None, 5.0)}
    axis = series_range(points, ["os"]).collect()
    assert {(r.os, r.axis_min, r.axis_max) for r in axis} == {("iOS", -1.0, 10.0), ("Android", 1.0, 11.0)}
