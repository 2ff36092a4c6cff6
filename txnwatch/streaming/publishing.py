"""The fraud job's three outputs as keyed JSON records, written wherever the caller chooses.

A writer is a function of (records, topic, batch id). ``records`` has ``record_id``, ``msg_key``
and ``msg_value``. A batch that broke off is written again with the same ids, so a writer that
can't replace what it left, such as a broker's, leaves repeats that readers drop by their id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS, RiskThresholds
from txnwatch.operators import metrics, risk, transactions
from txnwatch.schemas import BLOCKED_FIELDS, RISK_FIELDS
from txnwatch.session import keep_state_on_disk
from txnwatch.sources import messages as msg
from txnwatch.sources.sinks import to_wire_json, write_batch_once
from txnwatch.streaming.jobs import StreamRun, transaction_stream

Writer = Callable[[DataFrame, str, int], None]
METRIC = ["win_start", "metric_type", "metric_key", "metric_value"]


def folder_writer(root: str) -> Writer:
    """Writes each topic to a folder below ``root``; a batch written again replaces itself."""
    def write(records: DataFrame, topic: str, batch_id: int) -> None:
        write_batch_once(records.sparkSession, records, f"{root}/topic={topic}/batch_id={batch_id}")
    return write


def _records(rows: DataFrame, fields: list[tuple[str, str]], identity: list, key: list[tuple[str, str]] | None = None) -> DataFrame:
    record_id = F.sha2(F.to_json(F.struct(*identity), {"ignoreNullFields": "false"}), 256)
    return rows.select(record_id.alias("record_id"), (to_wire_json(rows, key) if key else F.lit(None).cast("string")).alias("msg_key"),
                       to_wire_json(rows, fields).alias("msg_value"))


def start_publishing(spark: SparkSession, source: str | DataFrame, write: Writer, checkpoints: str, once: bool = True,
                     every: str = "5 seconds", size: str = "1 minute", delay: str = "5 seconds", t: RiskThresholds = DEFAULTS) -> dict[str, StreamRun]:
    """Starts the metrics, risk and blocking jobs over the transaction topic and hands their
    records to ``write``. Each has its own query and checkpoint, so each restarts on its own.

    Windows are published once they close, risk rows whenever a customer's totals change, and
    every blocked transaction once. Returns the runs by topic.
    """
    keep_state_on_disk(spark)

    def tx() -> DataFrame:
        return transaction_stream(spark, source)

    cells = metrics.metric_cells(tx().withWatermark("event_ts", delay), size, t, keep_window=True)
    # Topic: rows, output mode, and the records of a batch.
    outputs = {
        "fraud_dashboard": (
            metrics.cells_to_metrics(cells, F.col("window.start")), "append",
            lambda rows, batch_id: _records(rows, [(c, c) for c in METRIC], METRIC[:3])),
        "customer_risk": (
            risk.customer_risk(tx(), t), "update",
            lambda rows, batch_id: _records(rows, [(n, w) for n, w, _ in RISK_FIELDS], [F.lit(batch_id).alias("batch"), *risk.CUSTOMER],
                                            [("account_number", "Account Number")])),
        "blocked_customers": (
            transactions.blocked_transactions(tx(), t, keep=("msg_seq",)), "append",
            lambda rows, batch_id: _records(rows, [(n, w) for n, w, _ in BLOCKED_FIELDS], ["msg_seq"])),
    }

    def start(topic: str) -> StreamRun:
        rows, mode, records = outputs[topic]
        query = rows.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoints}/{topic}").foreachBatch(
            lambda batch, batch_id: write(records(batch, batch_id), topic, batch_id))
        query = query.trigger(availableNow=True) if once else query.trigger(processingTime=every)
        return StreamRun(query.start(), topic, f"{checkpoints}/{topic}")

    return {topic: start(topic) for topic in outputs}


def current_records(records: DataFrame, position: str = "batch_id") -> DataFrame:
    """What published records say now: each once, and of the risk records the last of each
    customer by ``position``, a column that grows in the order of writing."""
    once = records.dropDuplicates(["topic", "record_id"])
    rated = msg.decode_fields(once.where("topic = 'customer_risk'"), RISK_FIELDS[:2], keep=("topic", "msg_key", "msg_value", position))
    last = rated.groupBy(*risk.CUSTOMER).agg(F.max_by(F.struct("topic", "msg_key", "msg_value"), position).alias("last")).select("last.*")
    return once.where("topic <> 'customer_risk'").select("topic", "msg_key", "msg_value").unionByName(last)
