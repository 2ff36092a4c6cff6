import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from txnwatch.operators import alerts, topics
from txnwatch.plans.topics import backfill_dashboard
from txnwatch.sources import messages as msg

ENVELOPE = "msg_seq long, topic_partition int, topic_offset long, ingest_ts timestamp, msg_key string, msg_value string"
T0 = datetime(2026, 3, 2, 8, 0, 0)


def _topic(spark, values, keys=None):
    keys = keys or [None] * len(values)
    rows = [(i, 0, i, T0 + timedelta(seconds=i), k, v) for i, (k, v) in enumerate(zip(keys, values))]
    return spark.createDataFrame(rows, ENVELOPE)


def test_decode_outcomes(spark):
    # Made-up message values, some deliberately broken for the test.
    values = [None, "", "  ", "null", " null ", "{bad", "[1,2]", '"s"', "{}", '{"Name": "x"}']
    df = _topic(spark, values)
    got = [r[0] for r in df.select(msg.outcome("msg_value")).orderBy("msg_seq").collect()]
    assert got == ["null", "empty", "empty", "json_null", "json_null", "malformed", "not_object", "not_object", "ok", "ok"]
    report = {(r.outcome): (r.messages, r.share) for r in topics.decode_outcomes({"t": df}).collect()}
    assert report["ok"] == (2, 0.2)
    rejected = sorted(r.raw_value for r in msg.rejected_messages(df).collect())
    assert rejected == ["  ", " null ", '"s"', "[1,2]", "{bad"]  # all but null, the empty text and exactly null


def test_risk_document_defaults(spark):
    values = ["{}", '{"Name": null}', '{"Name": "Ann", "Account Number": "ACC1", "Total_Txns": 2, "Fraud_Txns": 1.5, '
              '"Avg_Amount": 7, "Risk_Level": "Low Risk"}', "null", "{bad"]
    docs = {r.msg_seq: r for r in topics.risk_documents(_topic(spark, values)).collect()}
    assert set(docs) == {0, 1, 2}
    assert tuple(docs[0])[2:] == ("Unknown", "Unknown", 0, 0, 0.0, "Unknown")
    assert docs[1].name is None and docs[1].account_number == "Unknown"
    assert (docs[2].total_txns, docs[2].fraud_txns, docs[2].avg_amount) == (2, None, 7.0)
    assert len({d.doc_id for d in docs.values()}) == 3


def test_blocked_amount_as_string_is_null(spark):
    values = ['{"Current Transaction Amount": "60000.5"}', '{"Current Transaction Amount": 60000}']
    docs = sorted((r.msg_seq, r.amount) for r in topics.blocked_documents(_topic(spark, values)).collect())
    assert docs == [(0, None), (1, 60000.0)]


def test_compact_changelog_tombstone_deletes(spark):
    k1, k2 = json.dumps({"Account Number": "ACC1"}), json.dumps({"Account Number": "ACC2"})
    values = ['{"Name": "A", "Total_Txns": 1}', '{"Name": "A", "Total_Txns": 2}', None,
              '{"Name": "B", "Total_Txns": 1}', "", '{"Name": "C"}']
    keys = [k1, k1, k1, k2, k2, "{}"]
    got = [(r.account_number, r.name, r.total_txns) for r in topics.compact_changelog(_topic(spark, values, keys)).collect()]
    assert got == [("ACC2", "B", 1)]


def test_replays_found_once_per_copy(spark):
    values = ["a", "b", "a", None, None, "a"]
    keys = [None, None, None, None, None, "k"]
    got = sorted(tuple(r) for r in topics.replayed_messages(_topic(spark, values, keys), "t").collect())
    assert got == [("t", 2, 0, 2)]


def test_lag_buckets(spark):
    rows = [(T0 + timedelta(seconds=s), T0, ) for s in (-1, 0, 4.999, 5, 61, 700, 4000)]
    df = spark.createDataFrame(rows, "ingest_ts timestamp, event_ts timestamp")
    got = {r.bucket: (r.rows, r.max_lag_ms) for r in topics.event_lag_histogram(df).collect()}
    assert got == {"<0": (1, -1000), "0-5s": (2, 4999), "5-60s": (1, 5000), "1-10min": (1, 61000),
                   "10-60min": (1, 700000), ">=60min": (1, 4000000)}


def test_email_selection(spark):
    values = [json.dumps({"Name": "A", "Current Transaction Amount": 10000, "Reason": "x"}),
              json.dumps({"Name": "B", "Current Transaction Amount": 10000.25, "Reason": "x"}),
              json.dumps({"Current Transaction Amount": 5, "Reason": "Fraud ring"}),
              json.dumps({"Name": None, "Current Transaction Amount": 5, "Reason": "fraud"}),
              json.dumps({"Name": None, "Current Transaction Amount": "99999", "Reason": "Fraud"})]
    out = {r.msg_seq: r for r in alerts.email_outbox(_topic(spark, values)).collect()}
    assert set(out) == {1, 2, 4}
    assert out[1].subject.endswith(": B") and out[1].amount_text == "$10,000.25"
    assert out[2].subject.endswith(": Unknown") and out[2].name is None
    assert out[4].subject.endswith(": None") and out[4].amount_text == "$0.00"


def test_webhook_payload_round_trips(spark):
    values = [json.dumps({"Name": "A", "Account Number": "ACC1", "x": [1, None]}), "null", "{bad"]
    out = alerts.webhook_outbox(_topic(spark, values)).collect()
    assert len(out) == 1 and out[0].status == "blocked" and out[0].account_number == "ACC1"
    assert json.loads(out[0].payload) == {"Name": "A", "Account Number": "ACC1", "x": [1, None]}


def test_recent_feed_oldest_first(spark):
    values = [json.dumps({"Name": f"N{i}" if i != 5 else "", "Current Transaction Amount": 0.125 if i == 6 else i}) for i in range(1, 13)]
    feed = alerts.recent_feed(_topic(spark, values)).orderBy("position").collect()
    assert [r.msg_seq for r in feed] == list(range(2, 12))
    assert [r.position for r in feed] == list(range(1, 11))
    by = {r.msg_seq: r for r in feed}
    assert by[4].name == "Unknown" and by[5].amount_text == "0.13" and by[2].amount_text == "3.00"


def test_delivery_records_failures(spark, scratch):
    def picky_sender(rec):
        if rec["body"] == "boom":
            raise RuntimeError("boom")

    outbox = spark.createDataFrame([(1, "a"), (2, "boom"), (3, "c")], "msg_seq long, body string")
    status = {r.msg_seq: (r.status, r.error) for r in alerts.deliver(outbox, picky_sender, "email", ["body"], scratch).collect()}
    assert status[1] == ("sent", None) and status[3] == ("sent", None)
    assert status[2][0] == "failed" and "boom" in status[2][1]



def test_kafka_columns_map_to_envelope(spark):
    from txnwatch.sources.kafka import envelope

    raw = spark.createDataFrame([(b"k", b'{"a": 1}', "t", 2, 7, T0, 0)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    row = envelope(raw).first()
    assert (row.msg_seq, row.topic_partition, row.topic_offset, row.msg_key, row.msg_value) == ((2 << 40) + 7, 2, 7, "k", '{"a": 1}')


def test_webhook_acknowledgement_record(spark):
    out = alerts.webhook_outbox(_topic(spark, [json.dumps({"Name": "A", "Account Number": "ACC1"})]))
    ack = json.loads(out.select(alerts.webhook_acknowledgement(out)).first()[0])
    assert ack == {"status": "blocked", "customer": {"Name": "A", "Account Number": "ACC1"}}


def test_late_rows_follow_every_earlier_message(spark):
    # Arrival order 1, 2, 3; message 3 belongs to a window the watermark left
    # behind when message 2 arrived, message 4 to one still open.
    rows = [(1, T0, datetime(2025, 1, 1, 0, 0, 10), "T1"), (2, T0 + timedelta(seconds=1), datetime(2025, 1, 1, 0, 1, 30), "T2"),
            (3, T0 + timedelta(seconds=2), datetime(2025, 1, 1, 0, 0, 20), "T3"),
            (4, T0 + timedelta(seconds=3), datetime(2025, 1, 1, 0, 1, 10), "T4")]
    df = spark.createDataFrame(rows, "msg_seq long, ingest_ts timestamp, event_ts timestamp, transaction_id string")
    got = [(r.msg_seq, r.win_start, r.watermark, r.late_in_window) for r in topics.late_rows(df).collect()]
    assert got == [(3, datetime(2025, 1, 1, 0, 0), datetime(2025, 1, 1, 0, 1, 25), 1)]


def test_messages_since_keeps_later_offsets_that_arrived_earlier(spark):
    rows = [(1, 0, 0, "08:00"), (2, 0, 1, "10:00"), (3, 0, 2, "09:00"), (4, 1, 0, "09:59")]
    df = spark.createDataFrame(rows, "msg_seq long, topic_partition int, topic_offset long, t string").select(
        "msg_seq", "topic_partition", "topic_offset", F.concat(F.lit("2026-03-02 "), "t").cast("timestamp").alias("ingest_ts"))
    assert sorted(r.msg_seq for r in topics.messages_since(df, "2026-03-02 10:00:00").collect()) == [2, 3]
    assert topics.messages_since(df, "earliest").count() == 4
    assert topics.messages_since(df, "latest").count() == 0


def test_landing_by_day(spark):
    seen = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "null"), (5, "c")], "msg_seq long, msg_value string").withColumn(
        "ingest_ts", F.lit("2026-03-02 10:00:00").cast("timestamp"))
    landed = spark.createDataFrame([(1,), (2,), (9,)], "msg_seq long")
    aside = spark.createDataFrame([(2,)], "msg_seq long")
    got = {str(r.day): tuple(r)[1:] for r in topics.landing_by_day(seen, landed, aside).collect()}
    assert got == {"2026-03-02": (5, 2, 1, 2, 1, 1), "None": (0, 1, 0, 0, 0, 0)}


def test_names_overwritten(spark):
    def write(name, level):
        return json.dumps({"Name": name, "Risk_Level": level})

    # Made-up changelog: A's high rating is hidden by another name; B's first name was deleted.
    log = [("A", write("Ann", "High Risk")), ("A", write("Bo", "Low Risk")), ("A", "null"),
           ("B", write("Cy", "High Risk")), ("B", None), ("B", write("Di", "Low Risk")), ("C", write(None, "odd")), ("C", write("Ed", None))]
    df = spark.createDataFrame([(i, json.dumps({"Account Number": a}), v) for i, (a, v) in enumerate(log)],
                               "msg_seq long, msg_key string, msg_value string").withColumn("ingest_ts", F.lit("2026-03-02").cast("timestamp"))
    assert sorted(map(tuple, topics.names_overwritten(df).collect())) == [
        ("A", 2, "Bo", "Low Risk", "High Risk", True), ("C", 2, "Ed", None, None, False)]


def test_backfill_replaces_only_the_replayed_span(spark, scratch):
    def messages(*events):
        # Made-up transactions, each (hour, amount).
        return _topic(spark, [json.dumps({"Transaction Time": f"2026-03-02 {h:02d}:00:00", "Current Transaction Amount": a}) for h, a in events])

    table = f"{scratch}/metrics"
    backfill_dashboard(spark, messages((8, 20000.0), (10, 20000.0), (11, 20000.0), (12, 20000.0)), table)
    backfill_dashboard(spark, messages((10, 1.0), (11, 20000.0), (11, 20000.0)), table)
    counts = {r.win_start.hour: r.metric_value
              for r in spark.read.parquet(table).where("metric_type = 'high_risk_txn_count'").collect()}
    assert counts == {8: 1.0, 11: 2.0, 12: 1.0}
