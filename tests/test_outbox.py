"""Merges into the notification outbox that run at once or are repeated. All messages are made up."""

import datetime as dt
import threading
from collections import Counter

import pytest

from feedscope.sources import outbox
from feedscope.sources.schemas import NOTIFICATIONS

AT = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def merge(spark, tmp_path):
    """A merge of alerts for the given hours, by an owner; returns the hours it added."""
    history = spark.createDataFrame([], NOTIFICATIONS)
    form = "kind string, metric string, bucket_ts timestamp, text string"

    def run(hours, owner=None):
        rows = [("alert", "views", AT + dt.timedelta(hours=h), "made up") for h in hours]
        added = outbox.merge_into_outbox(spark, spark.createDataFrame(rows, form), history, str(tmp_path / "outbox"), owner)
        return sorted(int((r["bucket_ts"].astimezone(dt.timezone.utc) - AT).total_seconds()) // 3600 for r in added.collect())

    return run


def test_merges_at_once_queue_each_message_once(spark, merge, monkeypatch, tmp_path):
    """All merges have read the outbox before any of them may claim."""
    gate, claimed = threading.Barrier(4), outbox._claimed
    waited = threading.local()

    def late(*args):
        if not getattr(waited, "done", False):
            waited.done = True
            gate.wait(60)
        return claimed(*args)

    monkeypatch.setattr(outbox, "_claimed", late)
    added = Counter()
    threads = [threading.Thread(target=lambda: added.update(merge(range(12)))) for _ in range(4)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    assert added == Counter(range(12))
    assert outbox.read_outbox(spark, str(tmp_path / "outbox")).count() == 12
    monkeypatch.setattr(outbox, "_claimed", claimed)
    assert merge(range(13)) == [12]


def test_claims_of_a_stopped_merge(spark, merge, monkeypatch, tmp_path):
    """A merge that stops after its claims can be repeated by its owner at once, by others an hour later."""
    unrecorded, calls = outbox._unrecorded, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return unrecorded(*args)

    monkeypatch.setattr(outbox, "_unrecorded", stopping)
    with pytest.raises(KeyboardInterrupt):
        merge([1, 2], "nightly")
    assert merge([1]) == []
    assert merge([1], "nightly") == [1]
    monkeypatch.setattr(outbox, "CLAIM_SECONDS", 0)
    assert merge([1, 2]) == [2]
    assert merge([1, 2]) == []


def test_repeated_candidates(merge):
    assert merge([3, 3]) == [3]
