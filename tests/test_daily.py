"""Daily and bucket metrics against plain SQL run by DuckDB, on regular and dirty tables."""

import pytest

from feedscope.plans import daily
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (daily.daily_feed_kpis, daily.DAILY_FEED_KPIS_SQL),
    (daily.daily_active_users, daily.DAILY_ACTIVE_USERS_SQL),
    (daily.daily_action_counts, daily.DAILY_ACTION_COUNTS_SQL),
    (daily.daily_ctr, daily.DAILY_CTR_SQL),
    (daily.daily_message_kpis, daily.DAILY_MESSAGE_KPIS_SQL),
    (daily.daily_cross_service_users, daily.DAILY_CROSS_SERVICE_USERS_SQL),
    (daily.service_overlap, daily.SERVICE_OVERLAP_SQL),
    (daily.feed_overview, daily.FEED_OVERVIEW_SQL),
    (daily.feed_bucket_metrics, daily.FEED_BUCKET_METRICS_SQL),
    (daily.message_bucket_metrics, daily.MESSAGE_BUCKET_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, job, sql, which, odd_dir, sf_mid):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


def test_approx_dau_within_error(spark, odd_dir):
    exact = {r[0]: r[1] for r in daily.daily_active_users(spark, odd_dir).collect()}
    approx = {r[0]: r[1] for r in daily.approx_daily_active_users(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(2, 0.05 * n)


def test_service_overlap_laws(spark, odd_dir):
    over = {r.day: r for r in daily.service_overlap(spark, odd_dir).collect()}
    dau = {r.day: r.dau for r in daily.daily_active_users(spark, odd_dir).collect()}
    senders = {r.day: r.dau_msgs for r in daily.daily_message_kpis(spark, odd_dir).collect()}
    for day, row in over.items():
        assert row.feed_only + row.both == dau.get(day, 0)
        assert row.messages_only + row.both == senders.get(day, 0)


def test_dashboard_grains_add_up(spark, odd_dir):
    by_day = daily.feed_dashboard(spark, odd_dir, "day", ("gender",)).groupBy("day").sum("likes", "views")
    kpis = {r.day: (r.likes, r.views) for r in daily.daily_feed_kpis(spark, odd_dir).collect()}
    assert {r[0]: (r[1], r[2]) for r in by_day.collect()} == kpis
    months = daily.feed_dashboard(spark, odd_dir, "month", ()).collect()
    assert sum(r.views for r in months) == sum(v for _, v in kpis.values())
    with pytest.raises(ValueError):
        daily.feed_dashboard(spark, odd_dir, "year")


def test_approx_dau_within_error_on_larger_days(spark):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {r[0]: r[1] for r in daily.daily_active_users(spark, data_dir).collect()}
    approx = {r[0]: r[1] for r in daily.approx_daily_active_users(spark, data_dir).collect()}
    assert max(exact.values()) > 1000
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(2, 0.05 * n), (day, n, approx[day])
