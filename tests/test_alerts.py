"""Anomaly rule: known verdicts, agreement with a pandas rolling-window version, and jobs."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from feedscope.operators.anomaly import sigma_bands
from feedscope.plans import alerts
from tests.conftest import assert_same_rows, duckdb_rows

HISTORY = [100.0 if i % 2 == 0 else 102.0 for i in range(13)]


def _long(spark, values, metric="m"):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(metric, start + dt.timedelta(minutes=15 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double")


def _last(spark, values):
    rows = sigma_bands(_long(spark, values)).orderBy("ts").collect()
    return rows[-1]


def test_band_value(spark):
    last = _last(spark, HISTORY + [101.0])
    assert last.low == pytest.approx(97.288454, abs=1e-6)
    assert last.up == pytest.approx(104.667102, abs=1e-6)


@pytest.mark.parametrize("tail,expected", [
    (140.0, True), (60.0, True), (110.0, False), (101.0, False), (130.0, True)])
def test_verdicts(spark, tail, expected):
    assert _last(spark, HISTORY + [tail]).is_anomaly is expected


def test_needs_fourteen_rows(spark):
    assert _last(spark, HISTORY[:12] + [1000.0]).is_anomaly is False


def test_zero_history(spark):
    assert _last(spark, [0.0] * 13 + [5.0]).is_anomaly is True
    assert _last(spark, [0.0] * 14).is_anomaly is False


def test_null_value_never_alerts(spark):
    assert _last(spark, HISTORY + [None]).is_anomaly is False


def _pandas_rule(values: pd.Series):
    std = values.shift(1).rolling(9).std()
    mean = values.shift(1).rolling(9).mean()
    up, low = mean + 3.5 * std, mean - 3.5 * std
    j_up, j_low = up.rolling(5).mean(), low.rolling(5).mean()
    c_up = up.rolling(9, center=True, min_periods=5).mean()
    c_low = low.rolling(9, center=True, min_periods=5).mean()
    return j_low, j_up, c_low, c_up


def test_matches_pandas_rolling(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.normal(50, 5, 80).round(2)]
    values[30] = 120.0
    rows = sigma_bands(_long(spark, values)).orderBy("ts").collect()
    j_low, j_up, c_low, c_up = _pandas_rule(pd.Series(values))
    for i, r in enumerate(rows):
        for got, want in ((r.low, j_low[i]), (r.up, j_up[i]),
                          (r.chart_low, c_low[i]), (r.chart_up, c_up[i])):
            if np.isnan(want):
                assert got is None
            else:
                assert got == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("job,sql", [(alerts.bucket_series, alerts.BUCKET_SERIES_SQL),
                                     (alerts.feed_intraday, alerts.FEED_INTRADAY_SQL)])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_matches_sql(spark, job, sql, which, odd_dir, sf_mid):
    data_dir = odd_dir if which == "odd" else sf_mid
    assert_same_rows(job(spark, data_dir), duckdb_rows(data_dir, sql))


def test_metric_alerts_against_pandas(spark, odd_dir, tmp_path):
    got = {r.metric: r for r in alerts.metric_alerts(
        spark, odd_dir, outbox_dir=str(tmp_path / "o"), series_dir=str(tmp_path / "s")).collect()}
    series = alerts.bucket_series(spark, odd_dir).toPandas().sort_values("ts").reset_index(drop=True)
    assert set(got) == set(alerts.METRICS)
    for metric in alerts.METRICS:
        values = series[metric].astype(float)
        j_low, j_up, _, _ = _pandas_rule(values)
        row = got[metric]
        assert row.ts.replace(tzinfo=None) == series["ts"].iloc[-1].to_pydatetime().replace(tzinfo=None)
        for g, w in ((row.low, j_low.iloc[-1]), (row.up, j_up.iloc[-1])):
            assert (g is None and np.isnan(w)) or g == pytest.approx(w, rel=1e-9)


def test_alert_merge_is_idempotent(spark, sf_mid, tmp_path):
    outbox = str(tmp_path / "outbox")
    verdicts = alerts.metric_alerts(spark, sf_mid, outbox_dir=str(tmp_path / "other"),
                                    series_dir=str(tmp_path / "s"))
    alerting = {r.metric for r in verdicts.where("is_anomaly").collect()}
    added = alerts.alert_outbox_merge(spark, sf_mid, outbox_dir=outbox).collect()
    assert {r.metric for r in added} <= alerting
    assert alerts.alert_outbox_merge(spark, sf_mid, outbox_dir=outbox).count() == 0


def test_backtest_uses_no_later_bucket(spark, odd_dir):
    full = {(r.metric, r.ts): r for r in alerts.anomaly_backtest(spark, odd_dir).collect()}
    assert len(full) > 0
    series = alerts.build_bucket_series(
        spark.read.parquet(f"{odd_dir}/feed_actions.parquet").where("time is not null"),
        spark.read.parquet(f"{odd_dir}/message_actions.parquet").where("time is not null"))
    cut = series.agg({"ts": "max"}).first()[0] - dt.timedelta(days=3)
    from feedscope.operators.anomaly import to_long
    part = sigma_bands(to_long(series.where(series.ts <= cut), alerts.METRICS)).collect()
    for r in part:
        other = full[(r.metric, r.ts)]
        assert (r.low, r.up, r.is_anomaly) == (other.low, other.up, other.is_anomaly)


def test_fill_gaps_adds_missing_buckets(spark, odd_dir, tmp_path):
    rows = alerts.metric_alerts_fill_gaps(spark, odd_dir, outbox_dir=str(tmp_path / "o"),
                                          series_dir=str(tmp_path / "s")).collect()
    _, end = alerts.alert_window(alerts.ALERT_AS_OF)
    last = (end - dt.timedelta(minutes=15)).replace(tzinfo=None)
    assert all(r.ts.replace(tzinfo=None) == last for r in rows)
    assert len(rows) == 6


@pytest.mark.parametrize("job,sql", [
    (alerts.metric_alerts, alerts.METRIC_ALERTS_SQL),
    (alerts.anomaly_backtest, alerts.ANOMALY_BACKTEST_SQL),
    (alerts.anomaly_bands, alerts.ANOMALY_BANDS_SQL),
    (alerts.alert_rate_daily, alerts.ALERT_RATE_DAILY_SQL),
])
@pytest.mark.parametrize("which", ["odd", "mid"])
def test_rule_matches_sql(spark, job, sql, which, odd_dir, sf_mid, tmp_path):
    data_dir = odd_dir if which == "odd" else sf_mid
    kwargs = {}
    if job is alerts.metric_alerts:
        kwargs = {"outbox_dir": str(tmp_path / "o"), "series_dir": str(tmp_path / "s")}
    got = job(spark, data_dir, **kwargs)
    want = duckdb_rows(data_dir, sql)
    assert_same_rows(got, want)
