"""Transaction filters and dashboard metrics over the landed transactions, and the
entry point that exposes the main relations to SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators import metrics as m
from txnwatch.operators import risk as risk_ops
from txnwatch.operators import transactions as ops
from txnwatch.plans.common import SQL_EVENT_TS, SQL_FLAGGED, transactions
from txnwatch.schemas import TRANSACTION_COLUMNS

_METRIC_INPUT = ["transaction_time", "device", "card_type", "amount", "fraud_flags"]

_SQL_ALL_COLUMNS = ", ".join(TRANSACTION_COLUMNS)
_SQL_TX_TS = f"(SELECT *, {SQL_EVENT_TS} AS event_ts FROM bank_txns WHERE {SQL_EVENT_TS} IS NOT NULL)"


def _with_ts(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return ops.with_event_time(transactions(spark, base_dir, columns))


def parse_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's millisecond event time, null when its text is not a full
    date and time."""
    return ops.parse_event_times(transactions(spark, base_dir, ["transaction_id", "transaction_time"]))


PARSE_EVENT_TIMES_SQL = f"SELECT transaction_id, transaction_time, {SQL_EVENT_TS} AS event_ts FROM bank_txns"


def flagged_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions that carry any fraud flag."""
    return ops.flagged_transactions(transactions(spark, base_dir, TRANSACTION_COLUMNS))


FLAGGED_TRANSACTIONS_SQL = f"SELECT {_SQL_ALL_COLUMNS} FROM bank_txns WHERE {SQL_FLAGGED}"


def high_value_transactions(spark: SparkSession, base_dir: str, over: float = 10_000) -> DataFrame:
    """The transactions above ``over``, flagged or not."""
    return ops.high_value_transactions(transactions(spark, base_dir, TRANSACTION_COLUMNS), over)


HIGH_VALUE_TRANSACTIONS_SQL = f"SELECT {_SQL_ALL_COLUMNS} FROM bank_txns WHERE amount > 10000"


def blocked_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction above 50,000 as a blocked row with its reason."""
    cols = ["name", "account_number", "amount", "transaction_id", "transaction_time"]
    return ops.blocked_transactions(transactions(spark, base_dir, cols))


BLOCKED_TRANSACTIONS_SQL = """
SELECT name, account_number, amount, transaction_id, transaction_time, 'Amount exceeds $50,000' AS reason
FROM bank_txns WHERE amount > 50000
"""


def fraud_count_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged transactions per one-minute window and login device."""
    return m.fraud_count_by_device(_with_ts(spark, base_dir, _METRIC_INPUT))


FRAUD_COUNT_BY_DEVICE_SQL = f"""
SELECT date_trunc('minute', event_ts) AS win_start, device, count(*)::BIGINT AS fraud_count
FROM {_SQL_TX_TS} WHERE {SQL_FLAGGED} GROUP BY 1, 2
"""


def high_risk_txn_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions above 10,000 per one-minute window."""
    return m.high_risk_txn_count(_with_ts(spark, base_dir, _METRIC_INPUT))


HIGH_RISK_TXN_COUNT_SQL = f"""
SELECT date_trunc('minute', event_ts) AS win_start, count(*)::BIGINT AS high_risk_count
FROM {_SQL_TX_TS} WHERE amount > 10000 GROUP BY 1
"""


def fraud_percentage_by_card(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of flagged transactions per one-minute window and card type."""
    return m.fraud_percentage_by_card(_with_ts(spark, base_dir, _METRIC_INPUT))


_SQL_PCT = "((fraud_txns * 20000 + total_txns) // (2 * total_txns)) / 100.0"

FRAUD_PERCENTAGE_BY_CARD_SQL = f"""
SELECT win_start, card_type, total_txns, fraud_txns, {_SQL_PCT} AS fraud_percentage FROM (
  SELECT date_trunc('minute', event_ts) AS win_start, card_type, count(*)::BIGINT AS total_txns,
    count(*) FILTER (WHERE {SQL_FLAGGED})::BIGINT AS fraud_txns
  FROM {_SQL_TX_TS} GROUP BY 1, 2)
"""


def dashboard_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's three one-minute metrics in one long table."""
    return m.dashboard_metrics(_with_ts(spark, base_dir, _METRIC_INPUT))


def sql_dashboard(width: str, source: str = _SQL_TX_TS) -> str:
    """Long-form window metrics over ``source`` (rows with a non-null event_ts)."""
    win = f"time_bucket(INTERVAL '{width}', event_ts)"
    return f"""
SELECT {win} AS win_start, 'fraud_count_by_device' AS metric_type, device AS metric_key,
  count(*)::DOUBLE AS metric_value FROM {source} WHERE {SQL_FLAGGED} GROUP BY 1, 3
UNION ALL
SELECT {win}, 'high_risk_txn_count', 'all', count(*)::DOUBLE FROM {source} WHERE amount > 10000 GROUP BY 1
UNION ALL
SELECT win_start, 'fraud_percentage_by_card', card_type, {_SQL_PCT} FROM (
  SELECT {win} AS win_start, card_type, count(*) AS total_txns,
    count(*) FILTER (WHERE {SQL_FLAGGED}) AS fraud_txns FROM {source} GROUP BY 1, 2)
"""


DASHBOARD_METRICS_SQL = sql_dashboard("1 minute")


def dashboard_wide(spark: SparkSession, base_dir: str, size: str = "10 minutes") -> DataFrame:
    """Per window of ``size``: device fraud counts x high-value count x card shares."""
    return m.dashboard_wide(_with_ts(spark, base_dir, _METRIC_INPUT), size)


def sql_wide(width: str, source: str = _SQL_TX_TS) -> str:
    """The wide dashboard over ``source`` (rows with a non-null event_ts)."""
    win = f"time_bucket(INTERVAL '{width}', event_ts)"
    return f"""
WITH a AS (SELECT {win} AS win_start, device, count(*)::BIGINT AS fraud_count
           FROM {source} WHERE {SQL_FLAGGED} GROUP BY 1, 2),
b AS (SELECT {win} AS win_start, count(*)::BIGINT AS high_risk_count
      FROM {source} WHERE amount > 10000 GROUP BY 1),
c AS (SELECT {win} AS win_start, card_type, count(*)::BIGINT AS total_txns,
        count(*) FILTER (WHERE {SQL_FLAGGED})::BIGINT AS fraud_txns FROM {source} GROUP BY 1, 2)
SELECT a.win_start, device, fraud_count, high_risk_count, card_type, total_txns, fraud_txns,
  {_SQL_PCT} AS fraud_percentage
FROM a JOIN b ON a.win_start = b.win_start JOIN c ON a.win_start = c.win_start
"""


DASHBOARD_WIDE_SQL = sql_wide("10 minutes")


def fraud_flag_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly flagged transactions and accounts by the rule that wrote the flag."""
    cols = ["transaction_time", "account_number", "fraud_flags"]
    return m.fraud_flag_reasons(_with_ts(spark, base_dir, cols))


FRAUD_FLAG_REASONS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS win_start, flag_rule, count(*)::BIGINT AS txns,
  count(DISTINCT account_number)::BIGINT AS accounts FROM (
  SELECT event_ts, account_number,
    CASE WHEN strpos(fraud_flags, ': ') > 0 AND split_part(fraud_flags, ': ', 1) IN
      ('Different Country', 'Different IP Address', 'Different Login Device',
       'Different Transaction Type', 'Unusual Transaction Amount')
    THEN split_part(fraud_flags, ': ', 1) ELSE 'Other' END AS flag_rule
  FROM {_SQL_TX_TS} WHERE {SQL_FLAGGED})
GROUP BY 1, 2
"""


# Names under which register_risk_tables exposes the relations.
RISK_TABLE_NAMES = ["transactions", "transactions_with_event_time", "fraud_dashboard", "customer_risk", "blocked_customers"]


REGISTER_RISK_TABLES_SQL = "SELECT name FROM (VALUES " + ", ".join(f"('{n}')" for n in RISK_TABLE_NAMES) + ") AS t(name)"


def register_risk_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registers session views for the transactions, the transactions with event
    time, the dashboard metrics, customer risk and blocked rows, and lists them."""
    tx = transactions(spark, base_dir, TRANSACTION_COLUMNS)
    with_ts = ops.with_event_time(tx)
    views = {
        "transactions": tx,
        "transactions_with_event_time": with_ts,
        "fraud_dashboard": m.dashboard_metrics(with_ts),
        "customer_risk": risk_ops.customer_risk(tx),
        "blocked_customers": ops.blocked_transactions(tx),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    listed = spark.sql("SHOW TABLES").where(F.col("isTemporary") & F.col("tableName").isin(*views))
    return listed.select(F.col("tableName").alias("name"))
