"""Streaming loaders and alert senders over topic folders: landing, serving
document loads, changelog compaction into a current table, e-mail alerts and
publishing flagged transactions.

Each writes per micro-batch into folders keyed by the batch id in overwrite mode
(or through the file sink), so a batch run again after a failure replaces its own
output, and a restart continues after the last committed batch. ``source`` is a folder
of topic tables or a stream of messages, such as from a broker; ``start`` is the position in
the topic at which a first launch begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators import alerts, profiles
from txnwatch.operators import topics as ops
from txnwatch.schemas import CARD_ACTIVITY_COLUMNS, RISK_FIELDS, TRANSACTION_COLUMNS
from txnwatch.session import use_utc
from txnwatch.sources import messages as msg
from txnwatch.sources.keyed_table import KeyedTable
from txnwatch.sources.positions import messages_from
from txnwatch.sources.sinks import write_batch_once
from txnwatch.sources.tables import read_table_stream
from txnwatch.streaming.jobs import StreamRun, _trigger, latest_snapshot

LANDED = ["msg_seq", "event_ts", *TRANSACTION_COLUMNS]


def start_landing(spark: SparkSession, source: str | DataFrame, out_dir: str, checkpoint: str, once: bool = True,
                  every: str = "5 seconds", max_files_per_trigger: int | None = None, start: str = "earliest") -> StreamRun:
    """Lands the transaction topic: typed rows to ``<out_dir>/transactions``
    partitioned by event date (then batch), undecodable messages to
    ``<out_dir>/quarantine``. Only the partitions of the running batch are
    overwritten, so a replayed batch lands nothing twice."""
    use_utc(spark)
    m = messages_from(spark, source, "txn_topic", start, checkpoint, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = (msg.decode_transactions(batch).select(*LANDED)
                  .withColumn("event_date", F.to_date("event_ts")).withColumn("batch_id", F.lit(batch_id)))
        (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch_id").parquet(f"{out_dir}/transactions"))
        write_batch_once(batch.sparkSession, msg.rejected_messages(batch), f"{out_dir}/quarantine/batch_id={batch_id}")

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return StreamRun(_trigger(w, once, every).start(), out_dir, checkpoint)


def start_document_load(spark: SparkSession, source: str | DataFrame, topic: str, out_dir: str, checkpoint: str,
                        once: bool = True, every: str = "5 seconds",
                        max_files_per_trigger: int | None = None, start: str = "earliest") -> StreamRun:
    """Loads ``risk_changelog`` or ``blocked_topic`` into serving documents at
    ``<out_dir>/documents`` (one per object message, defaults for absent keys,
    doc ids derived from the message) and rejected messages at
    ``<out_dir>/quarantine``."""
    use_utc(spark)
    to_docs = {"risk_changelog": ops.risk_documents, "blocked_topic": ops.blocked_documents}[topic]
    m = messages_from(spark, source, topic, start, checkpoint, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.sparkSession, to_docs(batch), f"{out_dir}/documents/batch_id={batch_id}")
        write_batch_once(batch.sparkSession, msg.rejected_messages(batch), f"{out_dir}/quarantine/batch_id={batch_id}")

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return StreamRun(_trigger(w, once, every).start(), out_dir, checkpoint)


_RISK_REST = [n for n, _, _ in RISK_FIELDS if n != "account_number"]


def risk_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """The current risk row of each account, and markers of deleted ones."""
    return KeyedTable(spark, table_dir, ["account_number"])


def merge_changelog_batch(batch: DataFrame, table: KeyedTable, version: int) -> None:
    """Merges one batch of changelog messages into :func:`risk_table`, as one version that
    holds the accounts of the batch.

    Per account the message latest by (ingest_ts, msg_seq) is kept. Deletions are kept as
    markers so that an older message arriving later cannot bring a deleted account back.
    """
    b = ops.keyed_by_account(batch)
    v = msg.wire_values(RISK_FIELDS)
    wire = {n: (w, t) for n, w, t in RISK_FIELDS}
    rows = b.select("account_number", "ingest_ts", "msg_seq", F.col("msg_value").isNull().alias("deleted"),
                    *[msg.typed_value(v[wire[c][0]], wire[c][1]).alias(c) for c in _RISK_REST])
    prev = table.lookup(rows, before=version)
    if prev is not None:
        rows = rows.unionByName(prev)
    last = rows.groupBy("account_number").agg(F.max(F.struct("ingest_ts", "msg_seq", "deleted", *_RISK_REST)).alias("_l"))
    table.write(last.select("account_number", *[F.col(f"_l.{c}").alias(c) for c in ["ingest_ts", "msg_seq", "deleted", *_RISK_REST]]), version)


def merge_changelog(spark: SparkSession, messages: DataFrame, table_dir: str) -> DataFrame:
    """Merges the messages that came after the last merge into the current risk table at
    ``table_dir`` (created if absent), as one new version, and returns the table.

    How far each partition of the topic was merged is kept in ``<table_dir>/merged``, written
    after the table: a run that breaks off between the two merges the same messages again,
    which changes nothing.
    """
    merged = latest_snapshot(spark, f"{table_dir}/merged")
    new, offsets = messages, messages.select("topic_partition", "topic_offset")
    if merged is not None:
        offsets = offsets.union(merged.select(offsets.columns))
        done = merged.withColumnRenamed("topic_offset", "done")
        new = messages.join(done, "topic_partition", "left").where("done is null or topic_offset > done").drop("done")
    table = risk_table(spark, table_dir)
    newest = table.newest()
    version = 0 if newest is None else newest + 1
    merge_changelog_batch(new, table, version)
    table.wait()
    write_batch_once(spark, offsets.groupBy("topic_partition").agg(F.max("topic_offset").alias("topic_offset")),
                     f"{table_dir}/merged/v={version}")
    return current_risk_table(spark, table_dir)


def start_changelog_merge(spark: SparkSession, source: str | DataFrame, table_dir: str, checkpoint: str, once: bool = True,
                          every: str = "5 seconds", max_files_per_trigger: int | None = None, start: str = "earliest") -> StreamRun:
    """Keeps a current risk table keyed by account from the risk changelog: last
    write wins, tombstones delete. Restarts continue after the last merged batch;
    a replayed batch rewrites its own version."""
    use_utc(spark)
    m = messages_from(spark, source, "risk_changelog", start, checkpoint, max_files_per_trigger)
    table = risk_table(spark, table_dir)
    w = m.writeStream.foreachBatch(lambda b, i: merge_changelog_batch(b, table, i)).option(
        "checkpointLocation", checkpoint)
    return StreamRun(_trigger(w, once, every).start(), table_dir, checkpoint)


def current_risk_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The merged table, without deleted accounts."""
    snap = risk_table(spark, table_dir).read()
    if snap is None:
        return None
    return snap.where(~F.col("deleted")).select("account_number", "msg_seq", *_RISK_REST)


# Outbox builder and the columns handed to the sender, per alert channel.
CHANNELS = {
    "email": (alerts.email_outbox, ["name", "subject", "amount_text", "body"]),
    "webhook": (alerts.webhook_outbox, ["account_number", "status", "payload"]),
}


def start_email_alerts(spark: SparkSession, source: str | DataFrame, status_dir: str, checkpoint: str,
                       send: Callable[[dict], None], start: str = "latest", once: bool = True,
                       every: str = "5 seconds", max_files_per_trigger: int | None = None) -> StreamRun:
    """E-mail alerts: :func:`start_alerts` on the e-mail channel."""
    return start_alerts(spark, source, status_dir, checkpoint, send, "email", start, once, every,
                        max_files_per_trigger)


def start_alerts(spark: SparkSession, source: str | DataFrame, status_dir: str, checkpoint: str,
                 send: Callable[[dict], None], channel: str = "email", start: str = "latest", once: bool = True,
                 every: str = "5 seconds", max_files_per_trigger: int | None = None) -> StreamRun:
    """Renders alerts of ``channel`` ('email': selected messages, rendered mail;
    'webhook': every object message, its JSON payload) from the blocked topic and
    hands each to ``send`` once, recording every outcome in ``status_dir``.

    ``start`` is where the first launch begins: see
    :func:`txnwatch.sources.positions.messages_from`. A batch that broke off while sending
    goes on with the alerts not yet handed over.
    """
    use_utc(spark)
    m = messages_from(spark, source, "blocked_topic", start, checkpoint, max_files_per_trigger)

    build, payload = CHANNELS[channel]

    def write(batch: DataFrame, batch_id: int) -> None:
        status = alerts.deliver(build(batch), send, channel, payload, f"{checkpoint}/claims/batch_id={batch_id}")
        write_batch_once(batch.sparkSession, status, f"{status_dir}/batch_id={batch_id}")

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return StreamRun(_trigger(w, once, every).start(), status_dir, checkpoint)


def start_publish(spark: SparkSession, activity_dir: str, profiles_df: DataFrame, out_dir: str, checkpoint: str,
                  once: bool = True, every: str = "5 seconds", max_files_per_trigger: int | None = None) -> StreamRun:
    """Streams card events, attaches each to its profile (a stream-static join on
    the account), flags it and appends it as an unkeyed wire JSON transaction
    message through the file sink."""
    use_utc(spark)
    schema = spark.createDataFrame([], ", ".join(
        f"{c} {'double' if c == 'amount' else 'string'}" for c in CARD_ACTIVITY_COLUMNS)).schema
    events = read_table_stream(spark, activity_dir, "card_activity", schema, max_files_per_trigger)
    joined = profiles.attach_profiles(events, profiles_df)
    out = profiles.publish_messages(joined).withColumn("msg_key", F.lit(None).cast("string"))
    w = (out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint))
    return StreamRun(_trigger(w, once, every).start(), out_dir, checkpoint)
