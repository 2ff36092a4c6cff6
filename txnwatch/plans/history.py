"""Jobs that learn from, check and mend what was recorded: rule backtests, profile
versions, fraud probabilities, true account ratings, repaired loads and time-range panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.functions.core import event_time
from txnwatch.operators import backtest, fraud_model, mending, profile_history, summaries
from txnwatch.plans.common import SQL_EVENT_TS, SQL_FLAGGED, SQL_IS_OBJECT, SQL_RISK_LEVEL, sql_decoded_transactions, sql_double, sql_text, transactions
from txnwatch.schemas import RISK_FIELDS
from txnwatch.session import new_run_dir, use_utc
from txnwatch.sources.sinks import to_wire_json
from txnwatch.sources.tables import read_table

_SQL_ONCE = f"(SELECT DISTINCT ON (transaction_id) *, {SQL_EVENT_TS} AS event_ts FROM bank_txns)"


def backtest_risk_rules(spark: SparkSession, base_dir: str, flag_limits: tuple[int, ...] = backtest.FLAG_LIMITS,
                        amount_limits: tuple[int, ...] = backtest.AMOUNT_LIMITS) -> DataFrame:
    """How many customers other limits for 'High Risk' would have marked, and how much
    later fraud each would have foreseen."""
    tx = transactions(spark, base_dir, ["transaction_id", "transaction_time", "name", "account_number", "amount", "fraud_flags"])
    return backtest.backtest_risk_rules(tx, flag_limits, amount_limits)


BACKTEST_RISK_RULES_SQL = f"""
WITH ordered AS (
  SELECT name, account_number, amount, {SQL_FLAGGED}::INT AS flagged, row_number() OVER w AS step, sum({SQL_FLAGGED}::INT) OVER w AS flags
  FROM {_SQL_ONCE} WINDOW w AS (PARTITION BY name, account_number ORDER BY event_ts NULLS LAST, transaction_id)),
limits AS (SELECT f::INT AS flag_limit, a::INT AS amount_limit FROM range(1, 11) r(f), unnest([5000, 10000, 20000, 50000]) u(a)),
marked AS (
  SELECT flag_limit, amount_limit, name, account_number, flagged, step,
    min(step) FILTER (WHERE flags >= flag_limit OR amount > amount_limit) OVER (PARTITION BY flag_limit, amount_limit, name, account_number) AS mark
  FROM ordered, limits),
counted AS (
  SELECT flag_limit, amount_limit, count(*) FILTER (WHERE step = mark) AS customers, count(*) FILTER (WHERE step > mark) AS later,
    count(*) FILTER (WHERE step > mark AND flagged = 1) AS fraud, sum(flagged)::BIGINT AS all_fraud
  FROM marked GROUP BY 1, 2)
SELECT flag_limit, amount_limit, customers, later AS later_txns, fraud AS later_fraud_txns,
  CASE WHEN later > 0 THEN ((20000 * fraud + later) // (2 * later)) / 100.0::DOUBLE END AS precision_pct,
  CASE WHEN all_fraud > 0 THEN ((20000 * fraud + all_fraud) // (2 * all_fraud)) / 100.0::DOUBLE END AS recall_pct
FROM counted
"""


def write_profile_history(tx: DataFrame, folder: str) -> tuple[str, str]:
    """Splits transactions into slim ones and profile versions, both written below
    ``folder``; returns their paths. Joined on account_number and version, they give back
    every distinct transaction."""
    slim_path, versions_path = f"{folder}/transactions", f"{folder}/profile_versions"
    profile_history.slim_transactions(tx).write.parquet(slim_path)
    slim = tx.sparkSession.read.parquet(slim_path)
    profile_history.profile_versions(slim, tx).write.parquet(versions_path)
    return slim_path, versions_path


def customer_profile_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account's profile versions over time, taken out of its transactions."""
    _, versions = write_profile_history(transactions(spark, base_dir), new_run_dir(spark, "customer_profile_versions"))
    return spark.read.parquet(versions)


_SQL_PROFILE = ", ".join(profile_history.PROFILE)

CUSTOMER_PROFILE_VERSIONS_SQL = f"""
WITH ordered AS (
  SELECT *, row_number() OVER w AS step, row({_SQL_PROFILE}) AS profile, lag(row({_SQL_PROFILE})) OVER w AS earlier
  FROM {_SQL_ONCE} WINDOW w AS (PARTITION BY account_number ORDER BY event_ts NULLS LAST, transaction_id)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE step = 1 OR profile IS DISTINCT FROM earlier) OVER (PARTITION BY account_number ORDER BY step) AS version
  FROM ordered),
versions AS (
  SELECT account_number, version, min(event_ts) AS valid_from, count(*) AS txns,
    {", ".join(f"(array_agg({c} ORDER BY step))[1] AS {c}" for c in profile_history.PROFILE)}
  FROM numbered GROUP BY 1, 2)
SELECT account_number, version, valid_from, lead(valid_from) OVER (PARTITION BY account_number ORDER BY version) AS valid_to, txns, {_SQL_PROFILE}
FROM versions
"""


def score_fraud_probability(spark: SparkSession, base_dir: str, split: str = "2026-03-02 16:00:00") -> DataFrame:
    """Learns from the transactions before ``split`` (UTC) how likely one is to be flagged,
    stores the model, and scores all others."""
    columns = ["transaction_id", "transaction_time", "account_number", "amount", "usual_amount", *fraud_model.KINDS, "fraud_flags"]
    tx = transactions(spark, base_dir, columns).dropDuplicates(["transaction_id"])
    past = F.coalesce(event_time("transaction_time") < F.lit(split).cast("timestamp"), F.lit(False))
    model = fraud_model.learn_fraud_model(tx.where(past), new_run_dir(spark, "score_fraud_probability") + "/model")
    return fraud_model.score_fraud(spark, tx.where(~past), model).select("transaction_id", "account_number", "fraud_probability")


def rate_accounts_on_true_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account rated on its distinct transactions under any name, beside the level the
    changelog ends with; a corrected changelog record is written where the two differ."""
    use_utc(spark)
    folder = new_run_dir(spark, "rate_accounts_on_true_history")
    mending.rate_accounts(read_table(spark, base_dir, "txn_topic", ["msg_seq", "ingest_ts", "msg_value"])).write.parquet(f"{folder}/ratings")
    rated = spark.read.parquet(f"{folder}/ratings")
    wrong = rated.where(F.col("risk_level") != F.col("published_level"))
    wrong.select(to_wire_json(wrong, [("account_number", "Account Number")]).alias("msg_key"),
                 to_wire_json(wrong, [(n, w) for n, w, _ in RISK_FIELDS]).alias("msg_value")).write.parquet(f"{folder}/corrections")
    return rated.drop("name")


RATE_ACCOUNTS_ON_TRUE_HISTORY_SQL = f"""
WITH decoded AS (
  SELECT d.*, t.msg_value FROM {sql_decoded_transactions()} d JOIN txn_topic t USING (msg_seq) WHERE account_number IS NOT NULL),
sent AS (
  SELECT name, account_number, {SQL_RISK_LEVEL} AS level, last FROM (
    SELECT name, account_number, count(*) FILTER (WHERE {SQL_FLAGGED}) AS fraud_txns, avg(amount) AS avg_amount, max(amount) AS max_amount,
      max(row(ingest_ts, msg_seq)) AS last
    FROM decoded GROUP BY 1, 2)),
really AS (
  SELECT account_number, count(*) AS total_txns, count(*) FILTER (WHERE {SQL_FLAGGED}) AS fraud_txns, avg(amount) AS avg_amount, max(amount) AS max_amount
  FROM (SELECT DISTINCT ON (msg_value) * FROM decoded) GROUP BY 1)
SELECT account_number, total_txns, fraud_txns, avg_amount, {SQL_RISK_LEVEL} AS risk_level, published_level
FROM really JOIN (SELECT account_number, arg_max(level, last) AS published_level FROM sent GROUP BY 1) USING (account_number)
"""


def repair_landed_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mends the landed transactions and their quarantine by the topic they came from, and
    writes both."""
    use_utc(spark)
    folder = new_run_dir(spark, "repair_landed_transactions")
    topic = read_table(spark, base_dir, "txn_topic", ["msg_seq", "msg_value"])
    quarantined = read_table(spark, base_dir, "quarantined_msgs", ["msg_seq", "msg_value"])
    mending.mended_transactions(topic, read_table(spark, base_dir, "landed_txns"), quarantined).write.parquet(f"{folder}/landed")
    mending.mended_quarantine(topic, quarantined).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/landed")


_SQL_LANDED = (f"msg_seq, {sql_text('Transaction ID')} AS transaction_id, {sql_text('Account Number')} AS account_number, "
               f"{sql_double('Current Transaction Amount')} AS amount")

REPAIR_LANDED_TRANSACTIONS_SQL = f"""
SELECT r.*, (SELECT count(*) FROM landed_txns l WHERE l.msg_seq = r.msg_seq) AS landed_before,
  r.msg_seq IN (SELECT msg_seq FROM quarantined_msgs) AS was_quarantined
FROM (
  SELECT {_SQL_LANDED} FROM txn_topic WHERE {SQL_IS_OBJECT}
  UNION ALL
  SELECT DISTINCT msg_seq, transaction_id, account_number, amount FROM landed_txns WHERE msg_seq NOT IN (SELECT msg_seq FROM txn_topic)
  UNION ALL
  SELECT DISTINCT {_SQL_LANDED} FROM quarantined_msgs
  WHERE {SQL_IS_OBJECT} AND msg_seq NOT IN (SELECT msg_seq FROM txn_topic UNION SELECT msg_seq FROM landed_txns)) r
"""


def risk_panels_by_time_range(spark: SparkSession, base_dir: str, range_hours: tuple[int, ...] = (1, 6, 24)) -> DataFrame:
    """The risk dashboard for every range of ``range_hours``: summaries of the risk store by
    hour and level are written first, and only they are read."""
    use_utc(spark)
    table = summaries.summary_table(spark, new_run_dir(spark, "risk_panels_by_time_range") + "/summaries")
    docs = read_table(spark, base_dir, "risk_index", ["indexed_at", "risk_level", "account_number", "avg_amount"])
    summaries.add_documents(table, docs, 0)
    return summaries.panels(table.read(), range_hours)
