"""Blocked transactions beside the customer's risk rating as it stood at that moment.

Blocked messages and ratings arrive on two topics, either of which may run ahead. A blocked
message waits until the ratings have come past its time; then it is written with the last
rating of its account up to that time, and stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.operators.running import carry_totals
from txnwatch.schemas import BLOCKED_FIELDS, RISK_FIELDS
from txnwatch.session import use_utc
from txnwatch.sources import messages as msg
from txnwatch.sources.keyed_table import KeyedTable
from txnwatch.sources.sinks import write_batch_once
from txnwatch.sources.tables import topic_messages
from txnwatch.streaming.jobs import StreamRun, latest_snapshot

_BLOCKED = [f for f in BLOCKED_FIELDS if f[0] in ("account_number", "amount")]
_ACCOUNT = [f for f in RISK_FIELDS if f[0] == "account_number"]
_RATING = [f for f in RISK_FIELDS if f[0] in ("risk_level", "total_txns", "fraud_txns")]
TRIAGE = ["msg_seq", "account_number", "amount", "risk_msg_seq", "risk_level", "total_txns", "fraud_txns"]


def blocked_messages(messages: DataFrame) -> DataFrame:
    """Account and amount of every blocked message that is a JSON object."""
    return msg.decode_fields(messages, _BLOCKED, keep=("msg_seq", "ingest_ts"))


def rating_entries(changelog: DataFrame) -> DataFrame:
    """The changelog's ratings by account, the one in the message key. A deletion is an entry
    whose rating is null; entries without an account and values that are no objects are left out."""
    keyed = msg.decode_fields(changelog.select("msg_seq", "ingest_ts", F.col("msg_value").alias("text"), F.col("msg_key").alias("msg_value")),
                              _ACCOUNT, keep=("msg_seq", "ingest_ts", "text"))
    value = msg.wire_values(_RATING, "text")
    rating = F.struct(F.col("msg_seq").alias("risk_msg_seq"), *[msg.typed_value(value[w], t).alias(n) for n, w, t in _RATING])
    return keyed.where(F.col("account_number").isNotNull() & (F.col("text").isNull() | msg.is_object("text"))).select(
        "account_number", "msg_seq", "ingest_ts", F.when(F.col("text").isNotNull(), rating).alias("rating"))


def with_rating(blocked: DataFrame, entries: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each blocked message with its account's last entry at or before it. Accounts of any
    size are split over tasks."""
    entry = F.struct("ingest_ts", "msg_seq", "rating").alias("entry")
    rows = blocked.withColumn("is_blocked", F.lit(True)).unionByName(
        entries.select("account_number", "msg_seq", "ingest_ts", entry, F.lit(False).alias("is_blocked")), allowMissingColumns=True)
    # Of equal times, the entry comes first.
    rows, w = carry_totals(rows, ["account_number"], ["ingest_ts", "is_blocked", "msg_seq"], {"entry": F.max}, partitions)
    last = F.max("entry").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("last", last).where(F.col("is_blocked") & ~F.col("_carried")).select(
        "msg_seq", "account_number", "amount", "last.rating.*").select(*TRIAGE)


def _entries_table(spark: SparkSession, checkpoint: str) -> KeyedTable:
    return KeyedTable(spark, f"{checkpoint}/ratings", ["account_number", "msg_seq"], by=["account_number"])


def start_triage(spark: SparkSession, source: str | tuple[DataFrame, DataFrame], out_dir: str, checkpoint: str, delay: str = "5 seconds",
                 once: bool = True, every: str = "5 seconds", max_files_per_trigger: int | None = None) -> StreamRun:
    """Writes each blocked message once, with its rating, as soon as the ratings have come
    ``delay`` past it; that is how far a topic's messages may arrive out of order.

    ``source`` is the topics' folder, or the streams of blocked messages and of the risk
    changelog. A trigger stores its own ratings and the messages that still wait.
    """
    use_utc(spark)
    blocked, changelog = source if isinstance(source, tuple) else (source, source)
    both = (topic_messages(spark, blocked, "blocked_topic", max_files_per_trigger).withColumn("is_rating", F.lit(False))
            .unionByName(topic_messages(spark, changelog, "risk_changelog", max_files_per_trigger).withColumn("is_rating", F.lit(True))))
    ratings = _entries_table(spark, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            new = rating_entries(batch.where("is_rating"))
            seen = batch.where("is_rating").agg(F.max("ingest_ts").alias("ingest_ts"))
            waiting = blocked_messages(batch.where("not is_rating"))
            earlier, waited = (latest_snapshot(session, f"{checkpoint}/{name}", before=batch_id) for name in ("seen", "waiting"))
            if earlier is not None:
                seen = seen.unionByName(earlier).agg(F.max("ingest_ts").alias("ingest_ts"))
            if waited is not None:
                waiting = waiting.unionByName(waited)
            write_batch_once(session, seen, f"{checkpoint}/seen/v={batch_id}")
            upto = session.read.parquet(f"{checkpoint}/seen/v={batch_id}").first()[0]
            due = F.coalesce(F.col("ingest_ts") < F.lit(upto).cast("timestamp") - F.expr(f"INTERVAL {delay}"), F.lit(False))
            ready = waiting.where(due)
            known = ratings.lookup(ready, before=batch_id)
            write_batch_once(session, with_rating(ready, new if known is None else new.unionByName(known)), f"{out_dir}/batch_id={batch_id}")
            ratings.write(new, batch_id)
            write_batch_once(session, waiting.where(~due), f"{checkpoint}/waiting/v={batch_id}")
        finally:
            batch.unpersist()

    w = both.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=every)
    return StreamRun(w.start(), out_dir, checkpoint)


def read_triage(spark: SparkSession, run: StreamRun) -> DataFrame:
    """All blocked messages so far: those written, and those that still wait for later
    ratings with the rating known by now."""
    written = spark.read.parquet(run.output).select(*TRIAGE)
    waiting = latest_snapshot(spark, f"{run.checkpoint}/waiting")
    known = _entries_table(spark, run.checkpoint).lookup(waiting)
    return written.unionByName(with_rating(waiting, known))
