"""Late transactions and the corrections they cause; start positions; alerts handed over once.
All messages are made up for the tests."""

from __future__ import annotations

import json
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.test_loaders import _put
from tests.test_streaming import T0, _message, _write_batches
from txnwatch.sources.positions import messages_from
from txnwatch.streaming import corrections, jobs, loaders


def test_a_late_transaction_counts_once_however_many_metrics_it_changes(spark, scratch):
    # Event seconds after midnight. Once 65 has come, the first minute is closed.
    seconds = [[10, 59], [64, 20], [65, 30], [40], [200, 70]]
    batches = [[_message(i * 10 + j, T0 + timedelta(seconds=s), flags="x") for j, s in enumerate(b)] for i, b in enumerate(seconds)]
    results = []
    for name, cut in (("many", batches), ("one", [[m for b in batches for m in b]])):
        _write_batches(f"{scratch}/{name}", "txn_topic", cut)
        start = lambda: corrections.start_dashboard_corrections(
            jobs.transaction_stream(spark, f"{scratch}/{name}", 1), f"{scratch}/{name}-out", f"{scratch}/{name}-ck").wait()
        start()
        start()  # a restart finds nothing new
        assert sorted(r.msg_seq for r in corrections.late_transactions(spark, f"{scratch}/{name}-out").collect()) == [5, 6, 8]
        got = corrections.final_corrections(spark, f"{scratch}/{name}-out").collect()
        results.append(sorted((r.win_start.minute, r.metric_type, r.metric_key, r.published_value, r.corrected_value, r.late_txns) for r in got))
    assert results[0] == results[1] == [
        (0, "fraud_count_by_device", "phone", 3.0, 5.0, 2), (0, "high_risk_txn_count", "all", 3.0, 5.0, 2),
        (1, "fraud_count_by_device", "phone", 2.0, 3.0, 1), (1, "high_risk_txn_count", "all", 2.0, 3.0, 1)]


def _seqs(spark, scratch, source, start, run):
    m = messages_from(spark, source, "blocked_topic", start, f"{scratch}/ck-{run}")
    q = (m.writeStream.format("parquet").option("path", f"{scratch}/out-{run}").option("checkpointLocation", f"{scratch}/ck-{run}")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return sorted(r.msg_seq for r in spark.read.schema("msg_seq long").parquet(f"{scratch}/out-{run}").collect())


def test_streams_start_where_they_are_told_to_and_go_on_from_there(spark, scratch):
    src = f"{scratch}/src"
    # The message with offset 3 arrived before the one with offset 2.
    _put(src, "blocked_topic", 0, [(1, 10, None, "{}"), (2, 40, None, "{}"), (3, 20, None, "{}"), (4, 50, None, None)])
    starts = {"a": "earliest", "b": "latest", "c": "2026-03-02 08:00:30", "d": "2026-03-03 00:00:00"}
    assert {k: _seqs(spark, scratch, src, s, k) for k, s in starts.items()} == {"a": [1, 2, 3, 4], "b": [], "c": [2, 3, 4], "d": []}
    _put(src, "blocked_topic", 1, [(5, 60, None, "{}")])
    # A restart goes on from the checkpoint, whatever start it names.
    assert {k: _seqs(spark, scratch, src, "earliest", k) for k in starts} == {"a": [1, 2, 3, 4, 5], "b": [5], "c": [2, 3, 4, 5], "d": [5]}


def test_loaders_and_feed_take_a_start(spark, scratch):
    src = f"{scratch}/src"
    _put(src, "blocked_topic", 0, [(1, 10, None, '{"Name": "a"}'), (2, 40, None, '{"Name": "b"}')])
    _put(src, "txn_topic", 0, [(1, 10, None, '{"Name": "a"}'), (2, 40, None, '{"Name": "b"}')])
    since = "2026-03-02 08:00:30"
    loaders.start_landing(spark, src, f"{scratch}/land", f"{scratch}/ck1", start=since).wait()
    loaders.start_document_load(spark, src, "blocked_topic", f"{scratch}/docs", f"{scratch}/ck2", start=since).wait()
    jobs.start_recent_feed(spark, src, f"{scratch}/feed", f"{scratch}/ck3", start=since).wait()
    for rows in (spark.read.parquet(f"{scratch}/land/transactions"), spark.read.parquet(f"{scratch}/docs/documents"),
                 jobs.latest_snapshot(spark, f"{scratch}/feed")):
        assert [r.name for r in rows.collect()] == ["b"]


def test_alerts_of_a_batch_that_broke_off_are_each_sent_once(spark, scratch):
    src, sent = f"{scratch}/src", f"{scratch}/sent.txt"
    value = json.dumps({"Name": "a", "Current Transaction Amount": 60000.0})
    _put(src, "blocked_topic", 0, [(i, i, None, value) for i in range(10)])

    def send(alert):
        with open(sent, "a") as f:
            f.write(f"{alert['msg_seq']}\n")
        if alert["msg_seq"] == 3:
            raise ValueError("mailbox full")
        if alert["msg_seq"] == 6 and not os.path.exists(f"{scratch}/died"):
            open(f"{scratch}/died", "w").close()
            os._exit(1)  # as when an executor is lost

    start = lambda: loaders.start_email_alerts(spark, src, f"{scratch}/status", f"{scratch}/ck", send, start="earliest").wait()
    with pytest.raises(Exception):
        start()
    start()
    assert sorted(map(int, open(sent).read().split())) == list(range(10))
    status = {r.msg_seq: r.status for r in spark.read.parquet(f"{scratch}/status").collect()}
    assert status == {i: "sent" for i in range(10)} | {3: "failed", 6: "unconfirmed"}


def test_values_of_white_space_are_quarantined(spark, scratch):
    _put(scratch, "txn_topic", 0, [(i, i, None, v) for i, v in enumerate([None, "", "null", " null ", " ", "{}", "[1]"])])
    loaders.start_landing(spark, scratch, f"{scratch}/land", f"{scratch}/ck").wait()
    assert sorted(r.msg_seq for r in spark.read.parquet(f"{scratch}/land/quarantine").collect()) == [3, 4, 6]
    assert spark.read.parquet(f"{scratch}/land/transactions").agg(F.min("msg_seq"), F.max("msg_seq")).first()[:] == (5, 5)
