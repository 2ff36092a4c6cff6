"""Row filters and projections over transactions (batch or streaming)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS, RiskThresholds
from txnwatch.functions.core import event_time, is_flagged


def with_event_time(tx: DataFrame, text: str = "transaction_time", out: str = "event_ts") -> DataFrame:
    """Adds the millisecond event time parsed from the time text (null when unparseable)."""
    return tx.withColumn(out, event_time(text))


def parse_event_times(tx: DataFrame) -> DataFrame:
    """transaction_id, transaction_time and the parsed event_ts of every row."""
    return tx.select("transaction_id", "transaction_time", event_time("transaction_time").alias("event_ts"))


def flagged_transactions(tx: DataFrame) -> DataFrame:
    """Rows carrying any fraud flag (null and exactly 'No Fraud' are clean)."""
    return tx.where(is_flagged("fraud_flags"))


def high_value_transactions(tx: DataFrame, over: float = DEFAULTS.high_value_amount) -> DataFrame:
    """Rows with amount strictly above ``over``, flagged or not."""
    return tx.where(F.col("amount") > F.lit(float(over)))


def blocked_transactions(tx: DataFrame, t: RiskThresholds = DEFAULTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every transaction above the block amount as a blocked row with its reason.

    A report: flags are ignored, accounts repeat, and later transactions are not
    suppressed. ``keep`` lists further columns to carry along.
    """
    return tx.where(F.col("amount") > F.lit(float(t.block_amount))).select(
        *keep, "name", "account_number", "amount", "transaction_id", "transaction_time",
        F.lit(t.block_reason).alias("reason"),
    )
