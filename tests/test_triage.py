"""Blocked transactions beside their ratings, however the two topics are cut into batches."""

from __future__ import annotations

import datetime as dt

import pytest

from txnwatch.schemas import TOPIC_SCHEMA
from txnwatch.sources.tables import read_topic_stream
from txnwatch.streaming import triage


def _at(second):
    return dt.datetime(2026, 3, 1, 12, 0, second)


def _message(seq, second, key, value):
    return (seq, 0, seq, _at(second), key, value)


# Made-up messages: (number, second, account, level); a level of None deletes the rating.
RATINGS = [(1, 10, "A", "Low Risk"), (2, 20, "A", "High Risk"), (3, 20, "B", "Low Risk"), (4, 30, "B", None), (5, 50, "A", "Moderate Risk")]
BLOCKED = [(1, 5, "A"), (2, 19, "A"), (3, 20, "A"), (4, 25, "B"), (5, 40, "B"), (6, 45, "A"), (7, 55, "A")]
EXPECTED = {1: None, 2: "Low Risk", 3: "High Risk", 4: "Low Risk", 5: None, 6: "High Risk", 7: "Moderate Risk"}


def _ratings():
    return [_message(n, s, f'{{"Account Number": "{a}"}}', level and f'{{"Risk_Level": "{level}"}}') for n, s, a, level in RATINGS]


def _blocked():
    return [_message(n, s, None, f'{{"Account Number": "{a}"}}') for n, s, a in BLOCKED]


@pytest.mark.parametrize("ahead", ["blocked_topic", "risk_changelog"])
def test_either_topic_may_run_ahead(spark, scratch, ahead):
    topics = {"blocked_topic": _blocked(), "risk_changelog": _ratings()}
    behind = next(t for t in topics if t != ahead)

    def arrive(topic, messages, name):
        spark.createDataFrame(messages, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{topic}{name}.parquet")

    def run():
        # Each call restarts the job from its checkpoint.
        source = tuple(read_topic_stream(spark, f"{scratch}/in", t) for t in ("blocked_topic", "risk_changelog"))
        return triage.start_triage(spark, source, f"{scratch}/out", f"{scratch}/ck", delay="0 seconds").wait()

    arrive(ahead, topics[ahead], "")
    arrive(behind, topics[behind][:2], "")
    run()
    first = {r.msg_seq: r.risk_level for r in spark.read.parquet(f"{scratch}/out").collect()}
    arrive(behind, topics[behind][2:], "-later")
    done = run()
    written = spark.read.parquet(f"{scratch}/out").collect()
    assert first.items() <= {r.msg_seq: r.risk_level for r in written}.items()
    assert sorted(r.msg_seq for r in written) == [1, 2, 3, 4, 5, 6]  # the last one waits for later ratings
    rows = triage.read_triage(spark, done).collect()
    assert len(rows) == len(BLOCKED) and {r.msg_seq: r.risk_level for r in rows} == EXPECTED
