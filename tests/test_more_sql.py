"""Further jobs checked against plain SQL run by DuckDB."""

import pytest

from feedscope.plans import alerts, etl, experiments, loaders, reports
from feedscope.streaming import jobs as streams
from feedscope.streaming import loaders as stream_loaders
from tests.conftest import assert_same_rows, duckdb_rows


def _call(job, spark, data_dir, tmp_path):
    if job in (alerts.metric_alerts_fill_gaps, reports.feed_report, reports.app_report):
        return job(spark, data_dir, outbox_dir=str(tmp_path / "o"), series_dir=str(tmp_path / "s"))
    if job is etl.daily_slice_metrics_all_receivers:
        return job(spark, data_dir, slice_table=str(tmp_path / "t"))
    if job is etl.daily_slice_metrics_backfill:
        return job(spark, data_dir, slice_table=str(tmp_path / "t"))
    if job in (loaders.load_feed_actions, loaders.load_message_actions):
        return job(spark, data_dir, str(tmp_path / "t"), str(tmp_path / "q"))
    if job.__module__.startswith("feedscope.streaming"):
        return job(spark, data_dir, base_dir=str(tmp_path / "b"))
    return job(spark, data_dir)


CASES = [
    (etl.daily_slice_metrics_backfill, etl.DAILY_SLICE_METRICS_BACKFILL_SQL),
    (etl.daily_slice_metrics_all_receivers, etl.DAILY_SLICE_METRICS_ALL_RECEIVERS_SQL),
    (alerts.metric_alerts_fill_gaps, alerts.METRIC_ALERTS_FILL_GAPS_SQL),
    (experiments.ctr_histogram, experiments.CTR_HISTOGRAM_SQL),
    (reports.feed_report, reports.FEED_REPORT_SQL),
    (reports.app_report, reports.APP_REPORT_SQL),
    (loaders.load_feed_actions, loaders.LOAD_FEED_ACTIONS_SQL),
    (loaders.load_message_actions, loaders.LOAD_MESSAGE_ACTIONS_SQL),
    (stream_loaders.stream_load_feed_actions, loaders.LOAD_FEED_ACTIONS_SQL),
    (stream_loaders.stream_load_message_actions, loaders.LOAD_MESSAGE_ACTIONS_SQL),
    (streams.stream_bucket_metrics, streams.STREAM_BUCKET_METRICS_SQL),
    (streams.stream_feed_intraday, streams.STREAM_FEED_INTRADAY_SQL),
    (streams.stream_anomaly_alerts, streams.STREAM_ANOMALY_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, job, sql, which, odd_dir, sf_mid, tmp_path):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(_call(job, spark, data_dir, tmp_path), duckdb_rows(data_dir, sql))
