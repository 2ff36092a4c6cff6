"""Restarts after a crash, tables stored as folders, and strict decoding. All messages
are made up for the tests."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from txnwatch.operators import alerts
from txnwatch.plans import topics as plans
from txnwatch.schemas import TOPIC_SCHEMA
from txnwatch.sources import messages as msg
from txnwatch.sources.sinks import is_committed, newest_version, write_batch_once
from txnwatch.sources.tables import read_topic_stream
from txnwatch.streaming import jobs, loaders


def topic(spark, values: list[str | None]):
    return spark.createDataFrame([(i, 0, i, None, None, v) for i, v in enumerate(values)], TOPIC_SCHEMA).withColumn(
        "ingest_ts", F.timestamp_seconds(F.col("msg_seq") + 1_770_000_000))


def read_stream(spark, folder: str, scratch: str) -> int:
    q = (read_topic_stream(spark, folder, "txn_topic").writeStream.format("parquet").option("path", f"{scratch}/out")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{scratch}/out").count()


def test_streams_read_files_folders_and_later_arrivals(spark, scratch):
    rows = topic(spark, ["{}"] * 12)
    rows.repartition(3).write.parquet(f"{scratch}/in/txn_topic.parquet")
    rows.write.parquet(f"{scratch}/in/txn_topic_old.parquet")  # another table
    assert read_stream(spark, f"{scratch}/in", scratch) == 12
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    part = next(f for f in os.listdir(f"{scratch}/one") if f.startswith("part-"))
    shutil.copy(f"{scratch}/one/{part}", f"{scratch}/in/txn_topic-0001.parquet")
    assert read_stream(spark, f"{scratch}/in", scratch) == 24


def test_a_half_written_batch_is_written_again(spark, scratch):
    rows, path = spark.range(10).repartition(4), f"{scratch}/batch"
    rows.where("id < 3").write.parquet(path)
    os.remove(f"{path}/_SUCCESS")  # as after a crash in the middle of the write
    assert not is_committed(spark, path)
    write_batch_once(spark, rows, path)
    assert spark.read.parquet(path).count() == 10
    write_batch_once(spark, spark.range(99), path)
    assert spark.read.parquet(path).count() == 10


def test_the_newest_version_skips_unfinished_ones(spark, scratch):
    assert newest_version(spark, f"{scratch}/t") is None
    for v in (2, 10, 11):
        spark.range(1).write.parquet(f"{scratch}/t/v={v}")
    os.remove(f"{scratch}/t/v=11/_SUCCESS")
    assert newest_version(spark, f"{scratch}/t") == 10
    assert newest_version(spark, f"{scratch}/t", before=10) == 2


def test_a_crash_between_landing_and_quarantine_loses_nothing(spark, scratch, monkeypatch):
    topic(spark, ['{"Name": "a"}', "{broken", '{"Name": "b"}', "[1]"]).write.parquet(f"{scratch}/in/txn_topic.parquet")
    start = lambda: loaders.start_landing(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck").wait()

    def crash(*_):
        raise OSError("disk lost")

    with monkeypatch.context() as m:
        m.setattr(loaders, "write_batch_once", crash)
        with pytest.raises(Exception, match="disk lost"):
            start()
    start()
    assert spark.read.parquet(f"{scratch}/out/transactions").count() == 2
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 2


def test_only_whole_objects_decode_and_mistyped_fields_are_null(spark):
    values = ['{"Name": 5, "Current Transaction Amount": "NaN"}', '{"Name": "a", "Name": "b", "Current Transaction Amount": 7}',
              ' {"Current Transaction Amount": "Infinity"} ', '{"Name": "a"} trailing', '{"Name": "a"}}', "{'Name': 'a'}",
              '{"Name": "a"} {"Name": "b"}', '{"Name": "a\nb"}', "null", "[]", "3", " ", None, '{"Name": "a"}]']
    rows = topic(spark, values)
    got = {r.msg_seq: (r.name, r.amount) for r in msg.decode_transactions(rows).collect()}
    assert got == {0: (None, None), 1: ("b", 7.0), 2: (None, None)}
    outcomes = [r[0] for r in rows.select(msg.outcome(), "msg_seq").orderBy("msg_seq").collect()]
    assert outcomes[:3] == ["ok"] * 3 and outcomes[3:8] == ["malformed"] * 5
    assert outcomes[8:13] == ["json_null", "not_object", "not_object", "empty", "null"] and outcomes[13] != "ok"


def test_outboxes_and_feed_take_whole_objects_only(spark):
    rows = topic(spark, ['{"Current Transaction Amount": 1, "Current Transaction Amount": 20000}', "{'Reason': 'Fraud'}", '{"Reason": "Fraud"} x'])
    assert [r.msg_seq for r in alerts.email_outbox(rows).collect()] == [0]
    assert [r.payload is None for r in alerts.webhook_outbox(rows).collect()] == [False]
    assert [r.msg_seq for r in alerts.recent_feed(rows).collect()] == [0]


def test_alerts_are_sent_once_however_often_the_result_is_read(spark, scratch):
    topic(spark, ['{"Name": "a", "Current Transaction Amount": 20000}'] * 5).write.parquet(f"{scratch}/blocked_topic.parquet")
    status = plans.alert_delivery(spark, scratch)
    times = {r.attempted_at for r in status.collect()}
    assert status.count() == 5 and {r.attempted_at for r in status.collect()} == times


def test_a_live_launch_skips_message_zero(spark, scratch):
    topic(spark, ['{"Name": "old", "Current Transaction Amount": 20000}']).write.parquet(f"{scratch}/in/blocked_topic.parquet")
    loaders.start_email_alerts(spark, f"{scratch}/in", f"{scratch}/status", f"{scratch}/ck", print, start="latest").wait()
    assert not os.path.exists(f"{scratch}/status") or spark.read.parquet(f"{scratch}/status").count() == 0


def test_event_time_with_a_line_end_is_null(spark):
    value = '{"Transaction Time": "2026-03-02 08:00:00\\n"}'
    assert msg.decode_transactions(topic(spark, [value])).first().event_ts is None
    assert jobs.latest_snapshot(spark, "/nowhere/at/all") is None
