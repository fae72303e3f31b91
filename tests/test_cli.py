"""The command line finds jobs by name and passes parameters through."""

import os

import pytest

from feedscope.cli import _value, find_job, main
from feedscope.plans import daily, etl


def test_find_job():
    assert find_job("daily_feed_kpis") is daily.daily_feed_kpis
    assert find_job("daily_slice_metrics") is etl.daily_slice_metrics
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_values():
    assert _value("7") == 7 and _value("0.5") == 0.5 and _value("2026-03-31") == "2026-03-31"


def test_runs_and_writes(spark, sf_small, tmp_path):
    out = str(tmp_path / "out")
    main(["daily_ctr", sf_small, "--output", out])
    assert os.path.isdir(out) and spark.read.parquet(out).count() > 0
