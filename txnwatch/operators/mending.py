"""What really happened, from topics that repeat messages and tables that a faulty load left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS, RiskThresholds
from txnwatch.functions.core import is_flagged, risk_level
from txnwatch.schemas import TRANSACTION_FIELDS
from txnwatch.sources import messages as msg

LANDED = ["transaction_id", "account_number", "amount"]
_LANDED_FIELDS = [f for f in TRANSACTION_FIELDS if f[0] in LANDED]
_RATED_FIELDS = [f for f in TRANSACTION_FIELDS if f[0] in ("name", "account_number", "amount", "fraud_flags")]


def rate_accounts(messages: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Each account rated on its distinct transactions under any name, beside
    ``published_level``, the level that a changelog keyed by the account ends with.

    Messages with equal text are one transaction. The published level is that of the (name,
    account) pair of the account's last message, repeats included; ``name`` is the name in it.
    """
    rows = msg.decode_fields(messages, _RATED_FIELDS, keep=("msg_seq", "ingest_ts", "msg_value")).where(F.col("account_number").isNotNull())
    # Equal texts have equal fields, so one small row for each text is all that moves on.
    texts = rows.groupBy("account_number", "name", F.sha2("msg_value", 256).alias("text")).agg(
        F.count(F.lit(1)).alias("copies"), F.first("amount").alias("amount"),
        F.first(is_flagged("fraud_flags")).cast("long").alias("flagged"), F.max(F.struct("ingest_ts", "msg_seq")).alias("last"))
    copies = F.when(F.col("amount").isNotNull(), F.col("copies"))
    customers = texts.groupBy("account_number", "name").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("flagged").alias("flagged"), F.sum("amount").alias("amounts"),
        F.count("amount").alias("with_amount"), F.max("amount").alias("largest"), F.max("last").alias("last"),
        F.sum(F.col("flagged") * F.col("copies")).alias("sent_flagged"),
        (F.sum(F.col("amount") * F.col("copies")) / F.nullif(F.sum(copies), F.lit(0))).alias("sent_mean"))
    customers = customers.withColumn("level", risk_level("sent_flagged", "largest", "sent_mean", t))
    accounts = customers.groupBy("account_number").agg(
        F.sum("txns").alias("total_txns"), F.sum("flagged").alias("fraud_txns"), F.max("largest").alias("largest"),
        (F.sum("amounts") / F.nullif(F.sum("with_amount"), F.lit(0))).alias("avg_amount"),
        F.max_by(F.struct("name", "level"), "last").alias("sent"))
    return accounts.select(F.col("sent.name").alias("name"), "account_number", "total_txns", "fraud_txns", "avg_amount",
                           risk_level("fraud_txns", "largest", "avg_amount", t).alias("risk_level"),
                           F.col("sent.level").alias("published_level"))


def _others(messages: DataFrame, topic: DataFrame) -> DataFrame:
    """The rows whose message the topic no longer has."""
    return messages.join(topic.select("msg_seq"), "msg_seq", "left_anti")


def mended_transactions(topic: DataFrame, landed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The landed table as it should be, with what each message had been: ``landed_before``
    rows, and whether it ``was_quarantined``.

    Every object message of ``topic`` gives one row with the values of its text. Rows and
    quarantined texts of messages that the topic lacks can't be checked: landed rows stay,
    equal ones once; quarantined objects are released if nothing landed for their message.
    """
    unchecked = _others(landed.select("msg_seq", *LANDED), topic).distinct()
    released = msg.decode_fields(_others(quarantined, topic).join(landed, "msg_seq", "left_anti"), _LANDED_FIELDS, keep=("msg_seq",))
    rows = (msg.decode_fields(topic, _LANDED_FIELDS, keep=("msg_seq",)).unionByName(unchecked)
            .unionByName(released.distinct()))
    before = landed.groupBy("msg_seq").agg(F.count(F.lit(1)).alias("landed_before"))
    held = quarantined.select("msg_seq").distinct().withColumn("was_quarantined", F.lit(True))
    return rows.join(before, "msg_seq", "left").join(held, "msg_seq", "left").select(
        "msg_seq", *LANDED, F.coalesce("landed_before", F.lit(0)).alias("landed_before"),
        F.coalesce("was_quarantined", F.lit(False)).alias("was_quarantined"))


def mended_quarantine(topic: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The messages that are no objects, each once: those of the topic, and the quarantined
    ones it lacks. Null, '' and 'null' are no messages."""
    texts = topic.select("msg_seq", "msg_value").unionByName(_others(quarantined.select("msg_seq", "msg_value"), topic).distinct())
    return texts.where(~F.col("msg_value").isin("", "null") & ~msg.is_object("msg_value"))
