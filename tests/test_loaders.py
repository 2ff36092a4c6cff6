import json
import os
import time
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from txnwatch.operators import profiles
from txnwatch.schemas import TOPIC_SCHEMA
from txnwatch.sources import messages as msg
from txnwatch.streaming import loaders

SCHEMA = pa.schema([("msg_seq", pa.int64()), ("topic_partition", pa.int32()), ("topic_offset", pa.int64()),
                    ("ingest_ts", pa.timestamp("us", tz="UTC")), ("msg_key", pa.string()), ("msg_value", pa.string())])
T0 = datetime(2026, 3, 2, 8)


def _put(folder, topic, n, rows):
    """Writes one topic file of (seq, seconds after T0, key, value) rows."""
    os.makedirs(folder, exist_ok=True)
    data = [{"msg_seq": s, "topic_partition": 0, "topic_offset": s, "ingest_ts": T0 + timedelta(seconds=t),
             "msg_key": k, "msg_value": v} for s, t, k, v in rows]
    path = f"{folder}/{topic}-{n:05d}.parquet"
    pq.write_table(pa.Table.from_pylist(data, schema=SCHEMA), path)
    stamp = time.time() - 1000 + n
    os.utime(path, (stamp, stamp))


def _key(a):
    return json.dumps({"Account Number": a})


def _risk(name, total):
    # A made-up risk changelog value for the test.
    return json.dumps({"Name": name, "Account Number": "x", "Total_Txns": total, "Fraud_Txns": 0,
                       "Avg_Amount": 1.0, "Risk_Level": "Low Risk"})


def test_changelog_merge_resumes_and_reruns(spark, scratch):
    src, table, ck = f"{scratch}/src", f"{scratch}/current", f"{scratch}/ck"
    _put(src, "risk_changelog", 0, [(1, 1, _key("A"), _risk("a", 1)), (2, 2, _key("B"), _risk("b", 1))])
    loaders.start_changelog_merge(spark, src, table, ck).wait()
    _put(src, "risk_changelog", 1, [(3, 3, _key("A"), _risk("a", 2)), (4, 4, _key("B"), None),
                                    (0, 0, _key("B"), _risk("b", 0)), (5, 5, "{}", _risk("z", 1))])
    loaders.start_changelog_merge(spark, src, table, ck).wait()
    first = sorted(tuple(r) for r in loaders.current_risk_table(spark, table).collect())
    assert [(r[0], r[1], r[2], r[3]) for r in first] == [("A", 3, "a", 2)]
    loaders.start_changelog_merge(spark, src, table, ck).wait()
    assert sorted(tuple(r) for r in loaders.current_risk_table(spark, table).collect()) == first


def test_batch_merge_takes_only_messages_after_the_last_one(spark, scratch):
    src, table = f"{scratch}/src", f"{scratch}/current"
    _put(src, "risk_changelog", 0, [(1, 1, _key("A"), _risk("a", 1)), (2, 2, _key("B"), _risk("b", 1))])
    read = lambda: spark.read.parquet(f"{src}/risk_changelog*.parquet")
    first = loaders.merge_changelog(spark, read(), table).collect()
    assert sorted((r.account_number, r.total_txns) for r in first) == [("A", 1), ("B", 1)]
    _put(src, "risk_changelog", 1, [(3, 3, _key("A"), _risk("a", 2)), (4, 4, _key("B"), None)])
    for _ in range(2):  # merging again changes nothing
        assert [(r.account_number, r.total_txns) for r in loaders.merge_changelog(spark, read(), table).collect()] == [("A", 2)]
    late = read().where("msg_seq = 1").withColumn("ingest_ts", F.expr("ingest_ts + interval 1 day"))
    assert loaders.merge_changelog(spark, late, table).collect()[0].total_txns == 2  # already merged, so not read again


def test_landing_restart_adds_no_duplicates(spark, scratch, data_dir):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    table = pq.read_table(f"{data_dir}/odd/txn_topic.parquet")
    half = table.num_rows // 2
    os.makedirs(src)
    pq.write_table(table.slice(0, half), f"{src}/txn_topic-00000.parquet")
    loaders.start_landing(spark, src, out, ck).wait()
    pq.write_table(table.slice(half), f"{src}/txn_topic-00001.parquet")
    loaders.start_landing(spark, src, out, ck).wait()
    loaders.start_landing(spark, src, out, ck).wait()
    landed = spark.read.parquet(f"{out}/transactions")
    expected = msg.decode_transactions(spark.read.parquet(f"{data_dir}/odd/txn_topic.parquet")).count()
    assert landed.count() == landed.select("msg_seq").distinct().count() == expected
    assert "event_date" in landed.columns
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() == msg.rejected_messages(spark.read.parquet(f"{data_dir}/odd/txn_topic.parquet")).count()


def test_document_load_is_idempotent(spark, scratch, data_dir):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    pq.write_table(pq.read_table(f"{data_dir}/odd/blocked_topic.parquet"), f"{src}/blocked_topic-00000.parquet")
    loaders.start_document_load(spark, src, "blocked_topic", out, ck).wait()
    loaders.start_document_load(spark, src, "blocked_topic", out, ck).wait()
    docs = spark.read.parquet(f"{out}/documents")
    assert docs.count() == docs.select("doc_id").distinct().count() > 0


def test_email_alerts_start_latest_and_resume(spark, scratch):
    src, status, ck = f"{scratch}/src", f"{scratch}/status", f"{scratch}/ck"
    value = lambda n: json.dumps({"Name": n, "Current Transaction Amount": 60000.0, "Reason": "Amount exceeds $50,000"})
    _put(src, "blocked_topic", 0, [(1, 1, None, value("old"))])
    send = lambda rec: None
    loaders.start_email_alerts(spark, src, status, ck, send).wait()
    _put(src, "blocked_topic", 1, [(2, 2, None, value("new")), (3, 3, None, "{bad")])
    loaders.start_email_alerts(spark, src, status, ck, send).wait()
    loaders.start_email_alerts(spark, src, status, ck, send).wait()
    got = sorted((r.msg_seq, r.status) for r in spark.read.parquet(status).collect())
    assert got == [(2, "sent")]


def test_publish_stream_equals_batch(spark, scratch, data_dir):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    pq.write_table(pq.read_table(f"{data_dir}/odd/card_activity.parquet"), f"{src}/card_activity-00000.parquet")
    prof = spark.read.parquet(f"{data_dir}/odd/customer_profiles.parquet")
    loaders.start_publish(spark, src, prof, out, ck).wait()
    streamed = spark.read.parquet(out).select("transaction_id", "fraud_flags", "msg_value")
    batch = profiles.publish_messages(profiles.attach_profiles(spark.read.parquet(f"{data_dir}/odd/card_activity.parquet"), prof))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select("transaction_id", "fraud_flags", "msg_value").collect()))
    assert all(json.loads(r.msg_value).keys() for r in streamed.limit(5).collect())


def test_committed_batch_is_not_rewritten(spark, scratch):
    from txnwatch.sources.sinks import write_batch_once

    path = f"{scratch}/batch_id=0"
    write_batch_once(spark, spark.createDataFrame([(1,)], "x int"), path)
    write_batch_once(spark, spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]


def test_webhook_alerts_each_once_with_failures_recorded(spark, scratch):
    src, status, ck = f"{scratch}/src", f"{scratch}/status", f"{scratch}/ck"
    _put(src, "blocked_topic", 0, [(1, 1, None, json.dumps({"Account Number": "ACC1"})), (2, 2, None, "null")])

    def send(rec):
        if rec["account_number"] == "ACC2":
            raise ConnectionError("webhook down")

    loaders.start_alerts(spark, src, status, ck, send, channel="webhook", start="earliest").wait()
    _put(src, "blocked_topic", 1, [(3, 3, None, json.dumps({"Account Number": "ACC2"}))])
    loaders.start_alerts(spark, src, status, ck, send, channel="webhook", start="earliest").wait()
    loaders.start_alerts(spark, src, status, ck, send, channel="webhook", start="earliest").wait()
    got = sorted((r.msg_seq, r.status) for r in spark.read.parquet(status).collect())
    assert got == [(1, "sent"), (3, "failed")]


def test_batch_landing_rerun_adds_nothing(spark, scratch, data_dir):
    from txnwatch.plans.topics import land_transactions

    topic = spark.read.parquet(f"{data_dir}/odd/txn_topic.parquet")
    first = topic.where("ingest_ts < timestamp'2026-03-02 14:00:00'")
    tx_path, q_path = land_transactions(spark, first, scratch)
    land_transactions(spark, topic, scratch)
    land_transactions(spark, topic, scratch)
    landed = spark.read.parquet(tx_path)
    assert landed.count() == landed.select("msg_seq").distinct().count() == msg.decode_transactions(topic).count()
    q = spark.read.parquet(q_path)
    assert q.count() == q.select("msg_seq").distinct().count() == msg.rejected_messages(topic).count()


def test_loaders_take_a_stream_of_messages(spark, scratch):
    _put(f"{scratch}/src", "other_name", 0, [(1, 1, None, '{"Name": "Ann"}'), (2, 2, None, "[1]")])
    messages = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{scratch}/src")
    loaders.start_document_load(spark, messages, "blocked_topic", f"{scratch}/out", f"{scratch}/ck").wait()
    assert [(r.msg_seq, r.name) for r in spark.read.parquet(f"{scratch}/out/documents").collect()] == [(1, "Ann")]
