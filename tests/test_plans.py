"""Physical plans: filters reach the Parquet scan, columns are pruned, no Python runs per row."""

import re

import pytest

from feedscope.plans import alerts, daily, etl, experiments, reports, retention


@pytest.fixture(autouse=True)
def full_metadata(spark):
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "2000")
    yield
    spark.conf.set(key, old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    lambda s, d: etl.user_day_activity(s, d),
    lambda s, d: reports.feed_report_series(s, d),
    lambda s, d: alerts.bucket_series(s, d),
    lambda s, d: alerts.feed_intraday(s, d),
    lambda s, d: retention.retention_curve(s, d),
    lambda s, d: experiments.user_experiment_metrics(s, d),
], ids=["user_day_activity", "feed_report_series", "bucket_series", "feed_intraday",
        "retention_curve", "user_experiment_metrics"])
def test_time_range_is_pushed_to_the_scan(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(time," in p and "LessThan(time," in p for p in pushed), pushed


def test_columns_are_pruned(spark, sf_small):
    plan = _plan(daily.daily_active_users(spark, sf_small))
    assert "ReadSchema: struct<user_id:bigint,time:timestamp>" in plan


def test_no_python_in_any_plan(spark, sf_small):
    jobs = [daily.daily_feed_kpis, daily.service_overlap, daily.feed_overview,
            etl.user_day_activity, reports.app_report_series, alerts.anomaly_backtest,
            experiments.mann_whitney_ctr,
            experiments.aa_pvalues, retention.cohort_matrix, retention.churn_flows]
    for job in jobs:
        plan = _plan(job(spark, sf_small))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                     "MapInPandas", "PythonUDF"):
            assert node not in plan, (job.__name__, node)
