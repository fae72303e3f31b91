"""Sessions, posts, alert rules, test planning and predictions."""

import pytest
from pyspark.sql import functions as F

from feedscope.plans import alert_rules, engagement, etl, experiment_planning, experiments, predictions
from feedscope.sources import read_feed
from tests.conftest import assert_same_rows, duckdb_rows, utc, write_tables

CASES = [
    (engagement.user_sessions, engagement.USER_SESSIONS_SQL),
    (engagement.post_performance, engagement.POST_PERFORMANCE_SQL),
    (alert_rules.alert_rule_audit, alert_rules.ALERT_RULE_AUDIT_SQL),
    (alert_rules.alert_rule_replay, alert_rules.ALERT_RULE_REPLAY_SQL),
    (experiment_planning.ab_test_plan, experiment_planning.AB_TEST_PLAN_SQL),
    (experiment_planning.experiment_churn, experiment_planning.EXPERIMENT_CHURN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, job, sql, which, odd_dir, sf_mid):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


def _feed(user, post, action, time):
    return (user, post, action, utc(time), 1, 30, "iOS", 1)


def test_sessions_and_posts_by_hand(spark):
    folder = write_tables(spark, {
        "feed_actions": [_feed(1, 7, "view", "2026-03-01 10:10:00"), _feed(1, 7, "like", "2026-03-01 10:40:00"),
                         _feed(2, 7, "view", "2026-03-02 10:09:59"), _feed(2, 7, "view", "2026-03-02 10:10:00"),
                         _feed(2, 8, "like", "2026-03-02 10:11:00")],
        "message_actions": [(1, 2, utc("2026-03-01 11:10:01"), 1, 30, "iOS")]})
    sessions = engagement.user_sessions(spark, folder).orderBy("user_id", "session_start").collect()
    assert [(s.user_id, s.views, s.likes, s.messages) for s in sessions] == [(1, 1, 1, 0), (1, 0, 0, 1), (2, 2, 1, 0)]
    seven, eight = engagement.post_performance(spark, folder).orderBy("post_id").collect()
    assert (seven.viewers, seven.views, seven.first_day_views) == (2, 3, 2)
    assert seven.half_views_at.timestamp() == utc("2026-03-02 10:09:59").timestamp()
    assert (eight.viewers, eight.views, eight.ctr, eight.half_views_at) == (0, 0, None, None)


def test_churn_risk_beats_the_average(spark, sf_mid):
    stayed = (read_feed(spark, sf_mid).where(F.col("time").between(utc("2026-03-30"), utc("2026-04-05 23:59:59.999999")))
              .select("user_id", F.lit(0).alias("gone")).distinct())
    rows = predictions.churn_risk(spark, sf_mid).join(stayed, "user_id", "left").fillna(1, ["gone"]).collect()
    share = sum(r.gone for r in rows) / len(rows)
    assert len(rows) > 500 and all(0 <= r.risk <= 1 for r in rows)
    assert sum((r.risk - r.gone) ** 2 for r in rows) / len(rows) <= 0.85 * share * (1 - share)


def test_churn_risk_without_an_earlier_user(spark):
    folder = write_tables(spark, {"feed_actions": [_feed(1, 7, "view", "2026-03-29 10:00")], "message_actions": []})
    assert [tuple(r) for r in predictions.churn_risk(spark, folder).collect()] == [(1, 0.5)]


def test_recommendations_are_new_and_complete(spark, sf_mid):
    seen = {(r.user_id, r.post_id) for r in read_feed(spark, sf_mid).where(
        (F.col("time") >= utc("2026-03-28")) & (F.col("time") < utc("2026-04-04"))
        & F.col("action").isin("view", "like") & F.col("post_id").isNotNull()).select("user_id", "post_id").collect()}
    posts, given = {p for _, p in seen}, {}
    for r in predictions.post_recommendations(spark, sf_mid).collect():
        assert (r.user_id, r.post_id) not in seen and r.post_id in posts
        given.setdefault(r.user_id, {})[r.rank] = r.post_id
    for user in {u for u, _ in seen}:
        own, left = given.get(user, {}), len(posts) - sum(u == user for u, _ in seen)
        assert sorted(own) == list(range(1, min(10, left) + 1)) and len(set(own.values())) == len(own)


@pytest.mark.parametrize("job", [experiments.linearize_ratio, experiments.linearized_test])
def test_linearized_jobs_do_not_scan_the_feed_again(spark, sf_small, job):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "feed_actions" not in plan


def test_slices_of_all_receivers_store_the_logs_aggregates(spark, sf_small):
    rows = etl.merge_user_day(read_feed(spark, sf_small), etl.read_messages(spark, sf_small), keep_all_receivers=True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "feed_actions" not in plan and "message_actions" not in plan
