import json
import os
import time
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from txnwatch.operators import risk
from txnwatch.sources import kafka, messages
from txnwatch.streaming import jobs, publishing

T0 = datetime(2025, 1, 1)
ARROW_ENVELOPE = pa.schema([("msg_seq", pa.int64()), ("topic_partition", pa.int32()), ("topic_offset", pa.int64()),
                            ("ingest_ts", pa.timestamp("us", tz="UTC")), ("msg_key", pa.string()), ("msg_value", pa.string())])


def _message(seq, event, name="Ann", account="ACC1", amount=20000.0, flags="No Fraud"):
    # A made-up transaction message for the test.
    return {"Name": name, "Account Number": account, "Transaction ID": f"TRN{seq:03d}",
            "Transaction Time": event.strftime("%Y-%m-%d %H:%M:%S.%f"), "Current Login Device": "phone",
            "Current Card Type": "Visa", "Current Transaction Amount": amount, "Fraud Flags": flags}


def _write_batches(folder, topic, batches, start=0):
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    seq = start
    for i, batch in enumerate(batches):
        rows = []
        for value in batch:
            rows.append({"msg_seq": seq, "topic_partition": 0, "topic_offset": seq,
                         "ingest_ts": pd.Timestamp(T0 + timedelta(minutes=30, seconds=seq), tz="UTC"),
                         "msg_key": None, "msg_value": json.dumps(value)})
            seq += 1
        path = f"{folder}/{topic}-{start + i:05d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_ENVELOPE), path)
        t = time.time() - 1000 + start + i
        os.utime(path, (t, t))
    return seq


LATE_SEQUENCE = [[10, 59], [64], [20], [65], [90], [30], [600]]  # event seconds after midnight, per batch


def test_late_rows_dropped_from_metrics_but_counted_for_risk(spark, scratch):
    src = f"{scratch}/src"
    batches = [[_message(i * 10 + j, T0 + timedelta(seconds=s)) for j, s in enumerate(b)] for i, b in enumerate(LATE_SEQUENCE)]
    _write_batches(src, "txn_topic", batches)
    tx = jobs.transaction_stream(spark, src, max_files_per_trigger=1)
    run = jobs.start_dashboard(tx, f"{scratch}/dash", f"{scratch}/ck_dash").wait()
    got = {(r.win_start, r.metric_type): r.metric_value for r in jobs.read_dashboard(spark, f"{scratch}/dash").collect()}
    assert got[(T0, "high_risk_txn_count")] == 3.0
    assert got[(T0 + timedelta(minutes=1), "high_risk_txn_count")] == 3.0
    assert not any(k[0] == T0 + timedelta(minutes=10) for k in got)
    assert run.rows_dropped_by_watermark() >= 1
    jobs.start_customer_risk(jobs.transaction_stream(spark, src, 1), f"{scratch}/risk", f"{scratch}/ck_risk").wait()
    final = jobs.final_customer_risk(spark, f"{scratch}/risk").collect()
    assert [(r.name, r.total_txns, r.risk_level) for r in final] == [("Ann", 8, "High Risk")]


def test_risk_changelog_restart_keeps_state(spark, scratch, data_dir):
    src = f"{scratch}/src"
    topic = pq.read_table(f"{data_dir}/odd/txn_topic.parquet").sort_by([("ingest_ts", "ascending"), ("msg_seq", "ascending")])
    half = topic.num_rows // 2
    for i, part in enumerate([topic.slice(0, half), topic.slice(half)]):
        path = f"{src}/txn_topic-{i:05d}.parquet"
        os.makedirs(src, exist_ok=True)
        pq.write_table(part, path)
        t = time.time() - 100 + i
        os.utime(path, (t, t))
        jobs.start_customer_risk(jobs.transaction_stream(spark, src), f"{scratch}/risk", f"{scratch}/ck").wait()
    from txnwatch.sources import messages as msg

    batch = risk.customer_risk(msg.decode_transactions(spark.read.parquet(f"{data_dir}/odd/txn_topic.parquet")))
    key = lambda r: (r.name or "", r.account_number or "")
    got = sorted(((key(r), r.total_txns, r.fraud_txns, r.risk_level) for r in jobs.final_customer_risk(spark, f"{scratch}/risk").collect()))
    want = sorted(((key(r), r.total_txns, r.fraud_txns, r.risk_level) for r in batch.collect()))
    assert got == want
    log = spark.read.parquet(f"{scratch}/risk")
    assert log.select("batch_id").distinct().count() == 2
    first = json.loads(log.first().msg_key)
    assert list(first) == ["Account Number"]


def test_monitor_restart_reports_nothing_twice(spark, scratch, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/risk_index.parquet")
    table = pq.read_table(f"{data_dir}/odd/risk_index.parquet")
    store = f"{scratch}/store"
    os.makedirs(store)
    half = table.num_rows // 2
    for i, part in enumerate([table.slice(0, half), table.slice(half)]):
        path = f"{store}/risk_index-{i:05d}.parquet"
        pq.write_table(part, path)
        jobs.start_store_monitor(spark, store, "risk_index", docs.schema, f"{scratch}/out", f"{scratch}/ck",
                                 level="High Risk").wait()
        jobs.start_store_monitor(spark, store, "risk_index", docs.schema, f"{scratch}/out", f"{scratch}/ck",
                                 level="High Risk").wait()
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == out.select("doc_id").distinct().count() == docs.where(F.col("risk_level") == "High Risk").count()


def test_risk_history_stream_matches_arrival_order(spark, scratch):
    src = f"{scratch}/src"
    msgs = [_message(i, T0 + timedelta(seconds=100 - i), name="Kay" if i % 3 else "Lee", amount=float(1000 * (i % 7)) if i % 5 else None,
                     flags="x" if i % 4 == 0 else "No Fraud") for i in range(40)]
    _write_batches(src, "txn_topic", [msgs[:15], msgs[15:]])
    jobs.start_risk_history(jobs.transaction_stream(spark, src, 1), f"{scratch}/hist", f"{scratch}/ck").wait()
    got = {r.msg_seq: (r.total_txns, r.fraud_txns, r.avg_amount) for r in spark.read.parquet(f"{scratch}/hist").collect()}
    want, totals = {}, {}
    for seq, m in enumerate(msgs):
        n, f, s, c = totals.get(m["Name"], (0, 0, 0.0, 0))
        n, f = n + 1, f + (m["Fraud Flags"] != "No Fraud")
        if m["Current Transaction Amount"] is not None:
            s, c = s + m["Current Transaction Amount"], c + 1
        totals[m["Name"]] = (n, f, s, c)
        want[seq] = (n, f, s / c if c else None)
    assert got == want


def test_recent_feed_stream_across_batches(spark, scratch):
    src = f"{scratch}/src"
    vals = [{"Name": f"N{i}", "Current Transaction Amount": float(i)} for i in range(1, 13)]
    _write_batches(src, "blocked_topic", [vals[:7], vals[7:]])
    jobs.start_recent_feed(spark, src, f"{scratch}/feed", f"{scratch}/ck", max_files_per_trigger=1).wait()
    snap = jobs.latest_snapshot(spark, f"{scratch}/feed").orderBy("position").collect()
    assert [r.name for r in snap] == [f"N{i}" for i in range(3, 13)]


def test_quiet_spell_still_closes_windows(spark, scratch):
    # Flagged rows at 00:00:10 and 00:01:04, then only a clean row at 00:10:00:
    # the watermark follows every row, so both flagged windows close.
    src = f"{scratch}/src"
    rows = [_message(0, T0 + timedelta(seconds=10), flags="x", amount=1.0),
            _message(1, T0 + timedelta(seconds=64), flags="x", amount=1.0),
            _message(2, T0 + timedelta(minutes=10), amount=1.0)]
    _write_batches(src, "txn_topic", [rows])
    jobs.start_dashboard(jobs.transaction_stream(spark, src), f"{scratch}/dash", f"{scratch}/ck").wait()
    got = sorted((r.win_start, r.metric_value) for r in jobs.read_dashboard(spark, f"{scratch}/dash").collect()
                 if r.metric_type == "fraud_count_by_device")
    assert got == [(T0, 1.0), (T0 + timedelta(minutes=1), 1.0)]


def test_fraud_job_outputs_restart_independently(spark, scratch, data_dir):
    from txnwatch.operators import transactions
    from txnwatch.sources import messages as msg

    src, out = f"{scratch}/src", f"{scratch}/job"
    topic = pq.read_table(f"{data_dir}/odd/txn_topic.parquet").sort_by([("ingest_ts", "ascending"), ("msg_seq", "ascending")])
    half = topic.num_rows // 2
    os.makedirs(src)
    for i, part in enumerate([topic.slice(0, half), topic.slice(half)]):
        path = f"{src}/txn_topic-{i:05d}.parquet"
        pq.write_table(part, path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))
        for run in jobs.start_fraud_job(spark, src, out).values():
            run.wait()
    decoded = msg.decode_transactions(spark.read.parquet(f"{data_dir}/odd/txn_topic.parquet"))
    blocked = jobs.read_blocked_messages(spark, f"{out}/blocked_customers")
    assert blocked.count() == transactions.blocked_transactions(decoded).count()
    dash = jobs.read_dashboard(spark, f"{out}/fraud_dashboard")
    assert dash.count() == dash.select("win_start", "metric_type", "metric_key").distinct().count() > 0
    key = lambda r: (r.name or "", r.account_number or "")
    got = sorted((key(r), r.total_txns) for r in jobs.final_customer_risk(spark, f"{out}/customer_risk").collect())
    want = sorted((key(r), r.total_txns) for r in risk.customer_risk(decoded).collect())
    assert got == want


def test_high_risk_alerts_once_across_restarts_and_failed_sends(spark, scratch):
    def send(alert):
        if alert["name"] == "Lee":
            raise ValueError("no such address")

    src = f"{scratch}/src"
    # Made-up messages: Kay's third flag comes in the second batch, Lee's large amount in the first.
    first = [_message(i, T0, name="Kay", amount=1.0, flags="x") for i in range(2)] + [_message(2, T0, name="Lee", amount=10001.0, flags=None)]
    second = [_message(3 + i, T0, name=n, amount=20000.0 * i, flags="x") for i, n in enumerate(["Kay", "Kay", "Lee"])]
    for batches in ([first], [first, second]):
        _write_batches(src, "txn_topic", batches)
        jobs.start_high_risk_alerts(jobs.transaction_stream(spark, src, 1), f"{scratch}/out", f"{scratch}/ck", send).wait()
    got = sorted((r.msg_seq, r.name, r.total_txns, r.fraud_txns) for r in spark.read.parquet(f"{scratch}/out/alerts").collect())
    assert got == [(2, "Lee", 1, 0), (3, "Kay", 3, 3)]
    assert {(r.msg_seq, r.status) for r in spark.read.parquet(f"{scratch}/out/status").collect()} == {(2, "failed"), (3, "sent")}


@pytest.mark.parametrize("sink", ["folder", "broker"])
def test_fraud_job_records(spark, scratch, sink):
    src, out = f"{scratch}/src", f"{scratch}/out"
    msgs = [_message(i, T0 + timedelta(minutes=i), name="Kay", amount=60000.0, flags="x") for i in range(3)]
    broken = set()

    def append(records, topic, batch_id):
        """Stands in for a broker: keeps all it is sent, and breaks off once after each topic's first batch."""
        records.write.mode("append").parquet(f"{out}/topic={topic}/batch_id={batch_id}")
        if topic not in broken:
            broken.add(topic)
            raise ConnectionError("made up for the test")

    write = publishing.folder_writer(out) if sink == "folder" else append
    for batches in ([msgs[:2]], [msgs[:2], msgs[2:]], [msgs[:2], msgs[2:]]):
        _write_batches(src, "txn_topic", batches)
        for run in publishing.start_publishing(spark, src, write, f"{scratch}/ck").values():
            try:
                run.wait()
            except StreamingQueryException:
                assert sink == "broker"
    written = spark.read.parquet(out)
    rows = publishing.current_records(written).collect()
    by = {t: [json.loads(r.msg_value) for r in rows if r.topic == t] for t in jobs.FRAUD_JOB_OUTPUTS}
    assert [(r["Total_Txns"], r["Risk_Level"]) for r in by["customer_risk"]] == [(3, "High Risk")]
    assert len(by["blocked_customers"]) == 3 and len(by["fraud_dashboard"]) == 3  # the first minute has closed
    assert set(by["fraud_dashboard"][0]) == {"win_start", "metric_type", "metric_key", "metric_value"}
    assert {r.topic for r in rows if r.msg_key is not None} == {"customer_risk"}
    assert (written.count() > written.select("topic", "record_id").distinct().count()) == (sink == "broker")


def test_record_id_travels_as_a_header(spark):
    records = spark.createDataFrame([("r1", None, "{}")], "record_id string, msg_key string, msg_value string")
    assert kafka.kafka_records(records).select("key", "value", kafka.record_id()).first() == (None, "{}", "r1")


def test_stored_state_equals_the_batch_result(spark, scratch, data_dir):
    folder = f"{data_dir}/odd"
    jobs.start_customer_risk(jobs.transaction_stream(spark, folder), f"{scratch}/out", f"{scratch}/ck").wait()
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    columns = [*risk.CUSTOMER, "total_txns", "fraud_txns", F.round("avg_amount", 6), "risk_level"]
    state = jobs.customer_risk_state(spark, f"{scratch}/ck").select(*columns).collect()
    batch = risk.customer_risk(messages.decode_transactions(spark.read.parquet(f"{folder}/txn_topic.parquet"))).select(*columns).collect()
    assert sorted(state, key=repr) == sorted(batch, key=repr)
