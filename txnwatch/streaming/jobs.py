"""Streaming jobs over topic and store folders.

Every job writes through a sink that survives restarts: the file sink (its commit
log makes a replayed micro-batch write nothing twice) or ``foreachBatch`` writing
each batch to its own ``batch_id=<n>`` folder in overwrite mode, so a batch that
is run again after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txnwatch.config import DEFAULTS, HIGH_RISK, RiskThresholds
from txnwatch.functions.core import is_flagged, risk_level
from txnwatch.operators import alerts, metrics, risk, transactions
from txnwatch.schemas import BLOCKED_FIELDS, RISK_FIELDS
from txnwatch.session import keep_state_on_disk, use_utc
from txnwatch.sources import messages as msg
from txnwatch.sources.keyed_table import KeyedTable
from txnwatch.sources.positions import messages_from
from txnwatch.sources.sinks import newest_version, to_wire_json, write_batch_once
from txnwatch.sources.tables import read_table_stream, topic_messages

METRICS_SCHEMA = "win_start timestamp, metric_type string, metric_key string, metric_value double"


@dataclass
class StreamRun:
    """A finished or running streaming job: its query, output and checkpoint."""

    query: StreamingQuery
    output: str
    checkpoint: str
    extra: dict = field(default_factory=dict)

    def wait(self) -> "StreamRun":
        self.query.awaitTermination()
        return self

    def rows_dropped_by_watermark(self) -> int:
        """Input rows the stateful operators dropped as late, over all progress kept."""
        return sum(op.get("numRowsDroppedByWatermark", 0)
                   for p in self.query.recentProgress for op in p.get("stateOperators", []))


def _trigger(writer, once: bool, every: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)


def transaction_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction topic as a stream of decoded transactions with msg_seq, ingest_ts and
    event_ts; undecodable messages are skipped. To start at a chosen position, pass the
    stream of :func:`txnwatch.sources.positions.messages_from` as ``source``."""
    use_utc(spark)
    m = topic_messages(spark, source, "txn_topic", max_files_per_trigger)
    return msg.decode_transactions(m, keep=("msg_seq", "ingest_ts"))


# --- metrics job ------------------------------------------------------------------

def start_dashboard(tx: DataFrame, out_dir: str, checkpoint: str, size: str = "1 minute",
                    delay: str = "5 seconds", once: bool = True, every: str = "5 seconds",
                    t: RiskThresholds = DEFAULTS) -> StreamRun:
    """Long-form window metrics, each window appended once when the watermark
    passes its end; rows as JSON lines in ``out_dir``.

    One stateful aggregation over (window, metric, key) serves all three metrics;
    the watermark is set on the input, so it advances with every row.
    """
    cells = metrics.metric_cells(tx.withWatermark("event_ts", delay), size, t, keep_window=True)
    rows = metrics.cells_to_metrics(cells, F.col("window.start"))
    w = (rows.writeStream.outputMode("append").format("json")
         .option("ignoreNullFields", "false").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSS")
         .option("path", out_dir).option("checkpointLocation", checkpoint))
    return StreamRun(_trigger(w, once, every).start(), out_dir, checkpoint)


def read_dashboard(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSS").json(out_dir)


# --- wide dashboard -------------------------------------------------------------------

def start_dashboard_wide(tx: DataFrame, out_dir: str, checkpoint: str, size: str = "10 minutes",
                         delay: str = "5 seconds", once: bool = True, every: str = "5 seconds",
                         t: RiskThresholds = DEFAULTS) -> StreamRun:
    """The wide dashboard: the same single window aggregation, and in each
    micro-batch the windows it closed (all cells of a window close together) are
    joined devices x high-value count x cards as a batch."""
    cells = metrics.metric_cells(tx.withWatermark("event_ts", delay), size, t, keep_window=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The three parts of the join read the batch's closed cells: keep them once.
        cells = batch.withColumn("win_start", F.col("window.start")).persist()
        try:
            write_batch_once(batch.sparkSession, metrics.wide_from_cells(cells), f"{out_dir}/batch_id={batch_id}")
        finally:
            cells.unpersist()

    w = cells.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return StreamRun(_trigger(w, once, every).start(), out_dir, checkpoint)


# --- risk job ------------------------------------------------------------------------------

def start_customer_risk(tx: DataFrame, out_dir: str, checkpoint: str, once: bool = True,
                        every: str = "5 seconds", t: RiskThresholds = DEFAULTS) -> StreamRun:
    """Running totals and level per (name, account), no watermark and no expiry,
    written as an upsert changelog: JSON key {"Account Number"} and the full row as
    JSON value, one folder per micro-batch holding the groups it changed."""
    keep_state_on_disk(tx.sparkSession)
    totals = tx.groupBy(*risk.CUSTOMER).agg(
        F.count(F.lit(1)).alias("total_txns"), F.count_if(is_flagged("fraud_flags")).alias("fraud_txns"),
        F.avg("amount").alias("avg_amount"), F.max("amount").alias("max_amount"))
    rows = totals.withColumn("risk_level", risk_level("fraud_txns", "max_amount", "avg_amount", t))

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            to_wire_json(batch, [("account_number", "Account Number")]).alias("msg_key"),
            to_wire_json(batch, [(n, w) for n, w, _ in RISK_FIELDS]).alias("msg_value"))
        write_batch_once(batch.sparkSession, out, f"{out_dir}/batch_id={batch_id}")

    w = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return StreamRun(_trigger(w, once, every).start(), out_dir, checkpoint)


def read_risk_changelog(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written changelog, decoded: batch_id, msg_key and the risk columns."""
    return msg.decode_fields(spark.read.parquet(out_dir), RISK_FIELDS, keep=("batch_id", "msg_key"))


def customer_risk_state(spark: SparkSession, checkpoint: str, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Every customer's risk row from the stored state of a risk job that has stopped, to
    compare with a batch result or to look into a doubtful rating."""
    totals = "struct<total_txns: long, fraud_txns: long, amounts: double, with_amount: long, largest: double>"
    state = spark.read.format("statestore").load(checkpoint).select("key.*", F.col("value").cast(totals).alias("v")).select(*risk.CUSTOMER, "v.*")
    mean = F.when(F.col("with_amount") > 0, F.col("amounts") / F.col("with_amount"))
    return state.select(*risk.CUSTOMER, "total_txns", "fraud_txns", mean.alias("avg_amount"), risk_level("fraud_txns", "largest", mean, t).alias("risk_level"))


def final_customer_risk(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per (name, account) from its last changelog entry."""
    log = read_risk_changelog(spark, out_dir)
    cols = [n for n, _, _ in RISK_FIELDS]
    rest = [c for c in cols if c not in risk.CUSTOMER]
    last = log.groupBy(*risk.CUSTOMER).agg(F.max(F.struct("batch_id", *rest)).alias("_l"))
    return last.select(*risk.CUSTOMER, *[F.col(f"_l.{c}").alias(c) for c in rest])


# --- blocking job ------------------------------------------------------------------------------

def start_blocked(tx: DataFrame, out_dir: str, checkpoint: str, once: bool = True, every: str = "5 seconds",
                  t: RiskThresholds = DEFAULTS) -> StreamRun:
    """Every transaction above the block amount as an unkeyed wire JSON message,
    appended through the file sink."""
    blocked = transactions.blocked_transactions(tx, t)
    out = blocked.select(F.lit(None).cast("string").alias("msg_key"),
                         to_wire_json(blocked, [(n, w) for n, w, _ in BLOCKED_FIELDS]).alias("msg_value"))
    w = (out.writeStream.outputMode("append").format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint))
    return StreamRun(_trigger(w, once, every).start(), out_dir, checkpoint)


def read_blocked_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    return msg.decode_fields(spark.read.parquet(out_dir), BLOCKED_FIELDS)


# --- risk history --------------------------------------------------------------------------------

def customer_totals_table(spark: SparkSession, checkpoint: str) -> KeyedTable:
    """The running totals that a history stream keeps beside its checkpoint."""
    return KeyedTable(spark, f"{checkpoint}/customer_totals", risk.CUSTOMER)


def _start_history(tx: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], once: bool, every: str,
                   t: RiskThresholds) -> StreamingQuery:
    """Hands ``handle`` each micro-batch as one risk row per transaction, in arrival
    order, continuing each customer's totals from the batches before.

    The totals (five numbers per customer) are a keyed table beside the checkpoint. A batch
    reads and writes those of its own customers, after it was handled; a batch run again
    starts from the same totals.
    """
    arrived = tx.select("msg_seq", "ingest_ts", *risk.CUSTOMER, "amount", "fraud_flags")
    totals = customer_totals_table(tx.sparkSession, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            opening = totals.lookup(rows, before=batch_id)
            handle(risk.running_risk(rows, order=("ingest_ts", "msg_seq"), t=t, opening=opening), batch_id)
            totals.write(risk.customer_sums(rows, opening), batch_id)
        finally:
            rows.unpersist()

    return _trigger(arrived.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), once, every).start()


def start_risk_history(tx: DataFrame, out_dir: str, checkpoint: str, once: bool = True, every: str = "5 seconds",
                       t: RiskThresholds = DEFAULTS) -> StreamRun:
    """One risk row per streamed transaction: the customer's totals and level right
    after it, one folder per micro-batch."""
    columns = ["msg_seq", *risk.CUSTOMER, "total_txns", "fraud_txns", "avg_amount", "risk_level"]

    def write(history: DataFrame, batch_id: int) -> None:
        write_batch_once(history.sparkSession, history.select(*columns), f"{out_dir}/batch_id={batch_id}")

    return StreamRun(_start_history(tx, checkpoint, write, once, every, t), out_dir, checkpoint)


HIGH_RISK_ALERT = ["msg_seq", *risk.CUSTOMER, "total_txns", "fraud_txns", "avg_amount"]


def start_high_risk_alerts(tx: DataFrame, out_dir: str, checkpoint: str, send: Callable[[dict], None], once: bool = True,
                           every: str = "5 seconds", t: RiskThresholds = DEFAULTS) -> StreamRun:
    """Alerts once on each customer, at the transaction that makes them high risk.

    A customer never leaves that level, so the alert is due where the level before was
    another one. Alerts go to ``<out_dir>/alerts`` and the outcome of handing each to
    ``send`` to ``<out_dir>/status``; a failed send is recorded and the rest go on.
    A batch that broke off while sending goes on with the alerts not yet handed over.
    """
    def alert(history: DataFrame, batch_id: int) -> None:
        spark, path = history.sparkSession, f"{out_dir}/alerts/batch_id={batch_id}"
        due = history.where((F.col("risk_level") == HIGH_RISK) & F.coalesce(F.col("prev_level") != HIGH_RISK, F.lit(True)))
        write_batch_once(spark, due.select(*HIGH_RISK_ALERT), path)
        status = alerts.deliver(spark.read.parquet(path), send, "high_risk", HIGH_RISK_ALERT, f"{checkpoint}/claims/batch_id={batch_id}")
        write_batch_once(spark, status, f"{out_dir}/status/batch_id={batch_id}")

    return StreamRun(_start_history(tx, checkpoint, alert, once, every, t), out_dir, checkpoint)


# --- store monitors -------------------------------------------------------------------------------

def start_store_monitor(spark: SparkSession, store_dir: str, store: str, schema: T.StructType, out_dir: str,
                        checkpoint: str, level: str | None = None, once: bool = True, every: str = "5 seconds",
                        max_files_per_trigger: int | None = None) -> StreamRun:
    """Reports every newly indexed document of a store folder once, optionally only
    those at ``level``; new files are picked up every ``every`` when live."""
    use_utc(spark)
    docs = read_table_stream(spark, store_dir, store, schema, max_files_per_trigger)
    if level is not None:
        docs = docs.where(F.col("risk_level") == F.lit(level))
    w = (docs.writeStream.outputMode("append").format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint))
    return StreamRun(_trigger(w, once, every).start(), out_dir, checkpoint)


# --- live feed ----------------------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, feed_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest feed snapshot (optionally older than version ``before``)."""
    top = newest_version(spark, feed_dir, before)
    if top is None:
        return None
    return spark.read.parquet(f"{feed_dir}/v={top}")


def start_recent_feed(spark: SparkSession, source: str | DataFrame, feed_dir: str, checkpoint: str, n: int = 10,
                      once: bool = True, every: str = "3 seconds", max_files_per_trigger: int | None = None,
                      start: str = "earliest") -> StreamRun:
    """Keeps the ``n``-row blocked feed current: after each trigger the snapshot is
    replaced by the newest ``n`` of the previous snapshot and the new messages.
    Snapshots are versioned by batch id, so a replayed batch rewrites its own
    version and a restart continues from the last one. ``start`` is where the first
    launch begins: see :func:`txnwatch.sources.positions.messages_from`."""
    use_utc(spark)
    m = messages_from(spark, source, "blocked_topic", start, checkpoint, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = alerts.feed_rows(batch)
        prev = latest_snapshot(spark, feed_dir, before=batch_id)
        if prev is not None:
            rows = rows.unionByName(prev.select(*rows.columns))
        snap = alerts.latest_feed(rows, n)
        write_batch_once(spark, snap, f"{feed_dir}/v={batch_id}")

    w = m.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return StreamRun(_trigger(w, once, every).start(), feed_dir, checkpoint)


# --- the whole fraud job ------------------------------------------------------------------------

FRAUD_JOB_OUTPUTS = ("fraud_dashboard", "customer_risk", "blocked_customers")


def start_fraud_job(spark: SparkSession, source: str | DataFrame, out_root: str, once: bool = True,
                    every: str = "5 seconds", t: RiskThresholds = DEFAULTS) -> dict[str, StreamRun]:
    """Starts the metrics, risk and blocking jobs over one transaction source.

    Each output is its own query with its own checkpoint below
    ``<out_root>/checkpoints/<output>``, so each restarts and commits on its own;
    each reads the source itself. Returns the three runs by output name.
    """
    starts = {"fraud_dashboard": start_dashboard, "customer_risk": start_customer_risk,
              "blocked_customers": start_blocked}
    return {name: starts[name](transaction_stream(spark, source), f"{out_root}/{name}",
                               f"{out_root}/checkpoints/{name}", once=once, every=every, t=t)
            for name in FRAUD_JOB_OUTPUTS}
