"""Customer risk jobs over the landed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.operators import risk as ops
from txnwatch.plans.common import (
    SQL_CUSTOMER_RISK,
    SQL_CUSTOMER_TOTALS,
    SQL_EVENT_TS,
    SQL_FLAGGED,
    SQL_RISK_LEVEL,
    transactions,
)

_RISK_INPUT = ["name", "account_number", "amount", "fraud_flags"]
_HISTORY_INPUT = ["transaction_id", "transaction_time", *_RISK_INPUT]


def customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: transactions, flagged transactions, mean and largest amount."""
    return ops.customer_totals(transactions(spark, base_dir, _RISK_INPUT))


CUSTOMER_TOTALS_SQL = SQL_CUSTOMER_TOTALS


def customer_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer rated High, Moderate or Low from their whole history."""
    return ops.customer_risk(transactions(spark, base_dir, _RISK_INPUT))


CUSTOMER_RISK_SQL = SQL_CUSTOMER_RISK


def risk_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer's risk row right after each transaction."""
    return ops.risk_history(transactions(spark, base_dir, _HISTORY_INPUT))


_SQL_RUNNING = f"""
SELECT transaction_id, name, account_number,
  count(*) OVER w AS total_txns,
  count(*) FILTER (WHERE {SQL_FLAGGED}) OVER w AS fraud_txns,
  avg(amount) OVER w AS avg_amount,
  max(amount) OVER w AS max_amount,
  row_number() OVER w AS step
FROM (SELECT *, {SQL_EVENT_TS} AS event_ts FROM bank_txns)
WINDOW w AS (PARTITION BY name, account_number ORDER BY event_ts ASC NULLS LAST, transaction_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RISK_HISTORY_SQL = f"""
SELECT transaction_id, name, account_number, total_txns::BIGINT AS total_txns,
  fraud_txns::BIGINT AS fraud_txns, avg_amount, {SQL_RISK_LEVEL} AS risk_level
FROM ({_SQL_RUNNING})
"""


def risk_level_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of a customer's risk level along their history."""
    return ops.risk_level_transitions(transactions(spark, base_dir, _HISTORY_INPUT))


RISK_LEVEL_TRANSITIONS_SQL = f"""
SELECT name, account_number, step::BIGINT AS step, transaction_id, from_level, to_level FROM (
  SELECT name, account_number, step, transaction_id, to_level,
    lag(to_level) OVER (PARTITION BY name, account_number ORDER BY step) AS from_level
  FROM (SELECT *, {SQL_RISK_LEVEL} AS to_level FROM ({_SQL_RUNNING}))
) WHERE from_level IS NULL OR from_level <> to_level
"""


def top_fraud_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with the most flagged transactions."""
    return ops.top_fraud_customers(ops.customer_risk(transactions(spark, base_dir, _RISK_INPUT)))


TOP_FRAUD_CUSTOMERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY fraud_txns DESC, account_number ASC NULLS LAST, name ASC NULLS LAST))::INTEGER AS rank,
  name, account_number, total_txns, fraud_txns, avg_amount, risk_level
FROM ({SQL_CUSTOMER_RISK})
ORDER BY rank LIMIT 10
"""


def current_high_risk_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten current High Risk customers with the largest mean amount."""
    return ops.current_high_risk_top(ops.customer_risk(transactions(spark, base_dir, _RISK_INPUT)))


CURRENT_HIGH_RISK_TOP_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_amount DESC NULLS LAST, account_number ASC NULLS LAST, name ASC NULLS LAST))::INTEGER AS rank,
  name, account_number, total_txns, fraud_txns, avg_amount, risk_level
FROM ({SQL_CUSTOMER_RISK}) WHERE risk_level = 'High Risk'
ORDER BY rank LIMIT 10
"""


def blocked_accounts_with_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per blocked account: blocked count, largest blocked amount, highest level."""
    return ops.blocked_accounts_with_risk(transactions(spark, base_dir, _RISK_INPUT))


BLOCKED_ACCOUNTS_WITH_RISK_SQL = f"""
WITH r AS ({SQL_CUSTOMER_RISK}),
lv AS (SELECT account_number, arg_max(risk_level, CASE risk_level WHEN 'High Risk' THEN 3
         WHEN 'Moderate Risk' THEN 2 WHEN 'Low Risk' THEN 1 ELSE 0 END) AS risk_level
       FROM r GROUP BY account_number),
b AS (SELECT account_number, count(*)::BIGINT AS blocked_txns, max(amount) AS max_blocked_amount
      FROM bank_txns WHERE amount > 50000 GROUP BY account_number)
SELECT b.account_number, blocked_txns, max_blocked_amount, lv.risk_level
FROM b LEFT JOIN lv ON b.account_number IS NOT DISTINCT FROM lv.account_number
"""


def current_risk_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct accounts per current risk level and each level's share."""
    return ops.risk_distribution(ops.customer_risk(transactions(spark, base_dir, _RISK_INPUT)))


CURRENT_RISK_DISTRIBUTION_SQL = f"""
SELECT risk_level, accounts, accounts / sum(accounts) OVER () AS share FROM (
  SELECT risk_level, count(DISTINCT account_number)::BIGINT AS accounts
  FROM ({SQL_CUSTOMER_RISK}) GROUP BY risk_level)
"""


def current_median_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of customers' mean amount per current risk level."""
    return ops.median_by_level(ops.customer_risk(transactions(spark, base_dir, _RISK_INPUT)))


CURRENT_MEDIAN_BY_LEVEL_SQL = f"""
SELECT risk_level, median(avg_amount) AS median_avg_amount
FROM ({SQL_CUSTOMER_RISK}) GROUP BY risk_level
"""


def fraud_rate_by_prior_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of flagged transactions by the level the customer had just before."""
    return ops.fraud_rate_by_prior_level(transactions(spark, base_dir, _HISTORY_INPUT))


FRAUD_RATE_BY_PRIOR_LEVEL_SQL = f"""
SELECT prior_level, txns, fraud_txns, ((fraud_txns * 20000 + txns) // (2 * txns)) / 100.0 AS fraud_percentage FROM (
  SELECT prior_level, count(*)::BIGINT AS txns, sum(flagged)::BIGINT AS fraud_txns FROM (
    SELECT lag(level) OVER c AS prior_level, fraud_txns - lag(fraud_txns, 1, 0) OVER c AS flagged
    FROM (SELECT *, {SQL_RISK_LEVEL} AS level FROM ({_SQL_RUNNING}))
    WINDOW c AS (PARTITION BY name, account_number ORDER BY step))
  GROUP BY prior_level)
"""


def transactions_after_block(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: what still went through after its first blocked transaction."""
    return ops.transactions_after_block(transactions(spark, base_dir, ["transaction_id", "transaction_time", "account_number", "amount"]))


TRANSACTIONS_AFTER_BLOCK_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, account_number, amount, {SQL_EVENT_TS} AS event_ts FROM bank_txns),
b AS (SELECT account_number, min(event_ts) AS blocked_at FROM t WHERE amount > 50000 AND event_ts IS NOT NULL GROUP BY 1)
SELECT account_number, blocked_at, count(t.event_ts)::BIGINT AS later_txns, coalesce(sum(amount), 0.0) AS later_amount,
  (count(*) FILTER (WHERE amount > 50000))::BIGINT AS later_blocked_txns
FROM b LEFT JOIN t USING (account_number)
WHERE event_ts > blocked_at GROUP BY 1, 2
UNION ALL
SELECT account_number, blocked_at, 0, 0.0, 0 FROM b
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.account_number = b.account_number AND event_ts > blocked_at)
"""
