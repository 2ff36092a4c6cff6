"""Jobs over the raw topics: landing, validation, replays, lag, serving-document
loads, changelog compaction and alert outboxes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.operators import alerts, metrics
from txnwatch.operators import topics as ops
from txnwatch.plans.common import (
    SQL_IS_OBJECT,
    sql_decoded_transactions,
    sql_double,
    sql_long,
    sql_present,
    sql_text,
)
from txnwatch.plans.transactions import sql_dashboard
from txnwatch.schemas import TOPIC_SCHEMA, TRANSACTION_COLUMNS
from txnwatch.session import new_run_dir, shared_root, use_utc
from txnwatch.sources import messages as msg
from txnwatch.sources.sinks import append_new, read_if_exists
from txnwatch.sources.tables import read_table
from txnwatch.streaming.loaders import merge_changelog

TOPICS = ["txn_topic", "risk_changelog", "blocked_topic"]


def _topic(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name, columns)


def decoded_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction topic decoded: msg_seq, ingest_ts, 21 columns and event_ts."""
    return msg.decode_transactions(_topic(spark, base_dir, "txn_topic"), keep=("msg_seq", "ingest_ts"))


def _id_bounds(messages: DataFrame) -> tuple[int, int] | None:
    lo, hi = messages.agg(F.min("msg_seq"), F.max("msg_seq")).first()
    return None if lo is None else (lo, hi)


# --- landing ----------------------------------------------------------------------

LANDED_COLUMNS = ["msg_seq", "event_ts", *TRANSACTION_COLUMNS]


def land_transactions(spark: SparkSession, messages: DataFrame, out_dir: str) -> tuple[str, str]:
    """Writes decoded transactions to ``<out_dir>/transactions`` partitioned by event
    date (null dates in their own partition) and undecodable messages to
    ``<out_dir>/quarantine``; messages already landed are skipped, so a rerun adds
    nothing. Returns both paths."""
    landed = msg.decode_transactions(messages).select(*LANDED_COLUMNS).withColumn("event_date", F.to_date("event_ts"))
    tx_path, q_path = f"{out_dir}/transactions", f"{out_dir}/quarantine"
    # The input's message ids bound the ids a rerun can collide with: two scalars
    # from the envelope column, no decoding.
    bounds = _id_bounds(messages)
    append_new(spark, landed, tx_path, ["msg_seq"], ["event_date"], key_bounds=bounds)
    append_new(spark, msg.rejected_messages(messages), q_path, ["msg_seq"], key_bounds=bounds)
    return tx_path, q_path


def land_transaction_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lands the transaction topic as a typed, date-partitioned table and returns it."""
    tx_path, _ = land_transactions(spark, _topic(spark, base_dir, "txn_topic"), new_run_dir(spark, "land_transaction_topic"))
    return spark.read.parquet(tx_path).select(*LANDED_COLUMNS)


LAND_TRANSACTION_TOPIC_SQL = f"SELECT msg_seq, event_ts, {', '.join(TRANSACTION_COLUMNS)} FROM {sql_decoded_transactions()}"

# Decoded topic rows with an event time: the input of the window metrics.
SQL_TOPIC_WITH_TS = f"(SELECT * FROM {sql_decoded_transactions()} WHERE event_ts IS NOT NULL)"


# --- dashboard backfill --------------------------------------------------------------

def backfill_dashboard(spark: SparkSession, messages: DataFrame, table: str, size: str = "1 minute") -> str:
    """Replays the transaction topic into long-form metrics over every window, with no
    watermark, and replaces the windows of the replayed span (first to last) in the
    metric table; the table's other windows stay, as do dates without a new window."""
    shared_root(spark)
    new = metrics.dashboard_metrics(msg.decode_transactions(messages), size).checkpoint()
    old = read_if_exists(spark, table)
    if old is not None:
        first, last = new.agg(F.min("win_start"), F.max("win_start")).first()
        # Only whole dates can be replaced, so what the replayed dates hold outside the
        # span is written again; stored first, since its files go.
        rest = old.where(F.col("win_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last)))
                         & ~F.col("win_start").between(F.lit(first), F.lit(last)))
        new = new.unionByName(rest.select(new.columns).checkpoint())
    (new.withColumn("win_date", F.to_date("win_start")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("win_date").parquet(table))
    return table


def backfill_dashboard_from_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole transaction topic replayed into dashboard metrics."""
    table = backfill_dashboard(spark, _topic(spark, base_dir, "txn_topic"),
                               new_run_dir(spark, "backfill_dashboard_from_topic") + "/fraud_dashboard")
    return spark.read.parquet(table).drop("win_date")


BACKFILL_DASHBOARD_FROM_TOPIC_SQL = sql_dashboard("1 minute", SQL_TOPIC_WITH_TS)


# --- validation -------------------------------------------------------------------------

def decode_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and outcome: messages and share; failing messages are kept in a
    quarantine table."""
    topics = {t: _topic(spark, base_dir, t, ["msg_seq", "msg_value"]) for t in TOPICS}
    append_new(spark, ops.quarantine(topics), new_run_dir(spark, "decode_quality_report") + "/quarantine", ["topic", "msg_seq"])
    return ops.decode_outcomes(topics)


DECODE_QUALITY_REPORT_SQL = f"""
SELECT topic, outcome, count(*)::BIGINT AS messages, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM (
  SELECT topic, CASE WHEN msg_value IS NULL THEN 'null'
    WHEN regexp_full_match(msg_value, '\\s*') THEN 'empty'
    WHEN NOT json_valid(msg_value) THEN 'malformed'
    WHEN json_type(msg_value) = 'NULL' THEN 'json_null'
    WHEN json_type(msg_value) = 'OBJECT' THEN 'ok' ELSE 'not_object' END AS outcome
  FROM ({" UNION ALL ".join(f"SELECT '{t}' AS topic, msg_value FROM {t}" for t in TOPICS)}))
GROUP BY 1, 2
"""


def replayed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages repeating an earlier message's exact key and value, per topic."""
    cols = ["msg_seq", "ingest_ts", "msg_key", "msg_value"]
    parts = [ops.replayed_messages(_topic(spark, base_dir, t, cols), t) for t in TOPICS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


REPLAYED_MESSAGES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS topic, msg_seq, first_msg_seq, copies FROM (
  SELECT msg_seq,
    first_value(msg_seq) OVER (PARTITION BY msg_key, msg_value ORDER BY ingest_ts, msg_seq) AS first_msg_seq,
    count(*) OVER (PARTITION BY msg_key, msg_value) AS copies
  FROM {t} WHERE msg_value IS NOT NULL)
WHERE msg_seq <> first_msg_seq""" for t in TOPICS)


def event_lag_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far event time trails arrival in the transaction stream, by bucket."""
    return ops.event_lag_histogram(decoded_transactions(spark, base_dir))


EVENT_LAG_HISTOGRAM_SQL = f"""
SELECT bucket, count(*)::BIGINT AS rows, max(lag_ms)::BIGINT AS max_lag_ms FROM (
  SELECT lag_ms, CASE WHEN lag_ms < 0 THEN '<0' WHEN lag_ms < 5000 THEN '0-5s' WHEN lag_ms < 60000 THEN '5-60s'
    WHEN lag_ms < 600000 THEN '1-10min' WHEN lag_ms < 3600000 THEN '10-60min' ELSE '>=60min' END AS bucket
  FROM (SELECT floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000)::BIGINT AS lag_ms
        FROM {sql_decoded_transactions()} WHERE event_ts IS NOT NULL))
GROUP BY 1
"""


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions a 5-second watermark drops from the one-minute metric windows
    when the watermark follows every arriving message, with late rows per window."""
    return ops.late_rows(decoded_transactions(spark, base_dir))


LATE_ROWS_REPORT_SQL = f"""
WITH r AS (
  SELECT msg_seq, transaction_id, timezone('UTC', ingest_ts) AS ingest_ts, event_ts,
    time_bucket(INTERVAL '1 minute', event_ts) AS win_start,
    max(event_ts) OVER (ORDER BY ingest_ts, msg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      - INTERVAL 5 SECOND AS watermark
  FROM {sql_decoded_transactions()} WHERE event_ts IS NOT NULL),
late AS (SELECT * FROM r WHERE win_start + INTERVAL 1 MINUTE <= watermark)
SELECT msg_seq, transaction_id, ingest_ts, event_ts, win_start, watermark,
  count(*) OVER (PARTITION BY win_start) AS late_in_window
FROM late
"""


def replay_topics_since(spark: SparkSession, base_dir: str, start: str = "2026-03-02 14:00:00") -> DataFrame:
    """All three topics read again from ``start``: 'earliest', 'latest' or a UTC time,
    such as the start of an outage."""
    parts = [ops.messages_since(_topic(spark, base_dir, t), start).select(F.lit(t).alias("topic"), *TOPIC_SCHEMA.names) for t in TOPICS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


REPLAY_TOPICS_SINCE_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS topic, msg_seq, topic_partition, topic_offset, timezone('UTC', ingest_ts) AS ingest_ts, msg_key, msg_value
FROM {t} JOIN (SELECT topic_partition, min(topic_offset) AS first FROM {t}
               WHERE timezone('UTC', ingest_ts) >= TIMESTAMP '2026-03-02 14:00:00' GROUP BY 1) USING (topic_partition)
WHERE topic_offset >= first""" for t in TOPICS)


def landed_vs_topic_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: messages in the transaction topic against rows landed and quarantined,
    with those lost or stored twice."""
    return ops.landing_by_day(_topic(spark, base_dir, "txn_topic", ["msg_seq", "ingest_ts", "msg_value"]),
                              _topic(spark, base_dir, "landed_txns", ["msg_seq"]),
                              _topic(spark, base_dir, "quarantined_msgs", ["msg_seq"]))


LANDED_VS_TOPIC_RECONCILIATION_SQL = """
WITH s AS (SELECT msg_seq, count(*) FILTER (WHERE landed) AS l, count(*) FILTER (WHERE NOT landed) AS q
           FROM (SELECT msg_seq, true AS landed FROM landed_txns UNION ALL SELECT msg_seq, false FROM quarantined_msgs) GROUP BY 1),
m AS (SELECT msg_seq, timezone('UTC', ingest_ts)::DATE AS day, msg_value IS NULL OR msg_value IN ('', 'null') AS no_row FROM txn_topic)
SELECT day, count(day)::BIGINT AS messages, coalesce(sum(l), 0)::BIGINT AS landed_rows, coalesce(sum(q), 0)::BIGINT AS quarantined_rows,
  count(*) FILTER (WHERE no_row)::BIGINT AS exempt, count(*) FILTER (WHERE NOT no_row AND l IS NULL)::BIGINT AS lost,
  count(*) FILTER (WHERE day IS NOT NULL AND l + q > 1)::BIGINT AS repeated
FROM m FULL JOIN s USING (msg_seq) GROUP BY day
"""


# --- serving-document loads -----------------------------------------------------------------

def load_documents(spark: SparkSession, messages: DataFrame, to_docs: Callable[[DataFrame], DataFrame], out_dir: str) -> tuple[str, str]:
    """Appends new documents to ``<out_dir>/documents`` (created if absent) and
    rejected messages to ``<out_dir>/quarantine``; both keyed by msg_seq, so a rerun
    adds no duplicates. Returns both paths."""
    d_path, q_path = f"{out_dir}/documents", f"{out_dir}/quarantine"
    bounds = _id_bounds(messages)
    append_new(spark, to_docs(messages), d_path, ["msg_seq"], key_bounds=bounds)
    append_new(spark, msg.rejected_messages(messages), q_path, ["msg_seq"], key_bounds=bounds)
    return d_path, q_path


def load_risk_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the risk changelog into a serving table of risk documents."""
    m = _topic(spark, base_dir, "risk_changelog")
    path, _ = load_documents(spark, m, ops.risk_documents, new_run_dir(spark, "load_risk_index"))
    return spark.read.parquet(path)


def load_blocked_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the blocked topic into a serving table of blocked documents."""
    m = _topic(spark, base_dir, "blocked_topic")
    path, _ = load_documents(spark, m, ops.blocked_documents, new_run_dir(spark, "load_blocked_index"))
    return spark.read.parquet(path)


def _sql_with_default(key: str, typed: str, default: str) -> str:
    return f"CASE WHEN {sql_present(key)} THEN {typed} ELSE {default} END"


LOAD_RISK_INDEX_SQL = f"""
SELECT msg_seq, sha256('risk:' || msg_seq) AS doc_id,
  {_sql_with_default("Name", sql_text("Name"), "'Unknown'")} AS name,
  {_sql_with_default("Account Number", sql_text("Account Number"), "'Unknown'")} AS account_number,
  {_sql_with_default("Total_Txns", sql_long("Total_Txns"), "0")}::BIGINT AS total_txns,
  {_sql_with_default("Fraud_Txns", sql_long("Fraud_Txns"), "0")}::BIGINT AS fraud_txns,
  {_sql_with_default("Avg_Amount", sql_double("Avg_Amount"), "0.0")}::DOUBLE AS avg_amount,
  {_sql_with_default("Risk_Level", sql_text("Risk_Level"), "'Unknown'")} AS risk_level
FROM risk_changelog WHERE {SQL_IS_OBJECT}
"""

LOAD_BLOCKED_INDEX_SQL = f"""
SELECT msg_seq, sha256('blocked:' || msg_seq) AS doc_id,
  {_sql_with_default("Name", sql_text("Name"), "'Unknown'")} AS name,
  {_sql_with_default("Account Number", sql_text("Account Number"), "'Unknown'")} AS account_number,
  {_sql_with_default("Current Transaction Amount", sql_double("Current Transaction Amount"), "0.0")}::DOUBLE AS amount,
  {_sql_with_default("Transaction ID", sql_text("Transaction ID"), "'Unknown'")} AS transaction_id,
  {_sql_with_default("Transaction Time", sql_text("Transaction Time"), "'Unknown'")} AS transaction_time,
  {_sql_with_default("Reason", sql_text("Reason"), "'Unknown'")} AS reason
FROM blocked_topic WHERE {SQL_IS_OBJECT}
"""


def compact_risk_changelog(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merges the changelog into the current risk table at ``table`` (a fresh one unless
    named) and returns it: last write per account, tombstones delete."""
    return merge_changelog(spark, _topic(spark, base_dir, "risk_changelog"),
                           table or new_run_dir(spark, "compact_risk_changelog"))


COMPACT_RISK_CHANGELOG_SQL = f"""
WITH k AS (
  SELECT msg_seq, ingest_ts, msg_value,
    CASE WHEN json_valid(msg_key) AND json_type(msg_key, '$."Account Number"') = 'VARCHAR'
         THEN json_extract_string(msg_key, '$."Account Number"') END AS account_number
  FROM risk_changelog),
last AS (
  SELECT * FROM k WHERE account_number IS NOT NULL AND (msg_value IS NULL OR {SQL_IS_OBJECT})
  QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY ingest_ts DESC, msg_seq DESC) = 1)
SELECT account_number, msg_seq, {sql_text("Name")} AS name, {sql_long("Total_Txns")} AS total_txns,
  {sql_long("Fraud_Txns")} AS fraud_txns, {sql_double("Avg_Amount")} AS avg_amount,
  {sql_text("Risk_Level")} AS risk_level
FROM last WHERE msg_value IS NOT NULL
"""


def risk_overwritten_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose names overwrite each other in the risk changelog, and whether
    that hides a higher rating."""
    return ops.names_overwritten(_topic(spark, base_dir, "risk_changelog"))


RISK_OVERWRITTEN_BY_NAME_SQL = f"""
WITH k AS (
  SELECT ingest_ts, msg_seq, msg_value IS NULL AS gone, {sql_text("Name")} AS name, {sql_text("Risk_Level")} AS level,
    {sql_text("Account Number", "msg_key")} AS account_number
  FROM risk_changelog WHERE json_valid(msg_key) AND (msg_value IS NULL OR {SQL_IS_OBJECT})),
w AS (
  SELECT * FROM (SELECT *, count(*) FILTER (WHERE gone) OVER (PARTITION BY account_number ORDER BY ingest_ts DESC, msg_seq DESC) AS later_deletions
                 FROM k WHERE account_number IS NOT NULL)
  WHERE later_deletions = 0),
n AS (SELECT *, CASE level WHEN 'High Risk' THEN 3 WHEN 'Moderate Risk' THEN 2 WHEN 'Low Risk' THEN 1 ELSE 0 END AS r
      FROM w QUALIFY row_number() OVER (PARTITION BY account_number, name ORDER BY ingest_ts DESC, msg_seq DESC) = 1),
l AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY ingest_ts DESC, msg_seq DESC) = 1),
a AS (SELECT account_number, count(*)::BIGINT AS names, max(r) AS top FROM n GROUP BY 1 HAVING count(*) > 1)
SELECT account_number, names, name AS kept_name, level AS kept_level,
  CASE top WHEN 3 THEN 'High Risk' WHEN 2 THEN 'Moderate Risk' WHEN 1 THEN 'Low Risk' END AS highest_level, top > r AS hidden
FROM a JOIN l USING (account_number)
"""


# --- alert outboxes -------------------------------------------------------------------------------

def email_alert_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert e-mail per selected blocked message."""
    return alerts.email_outbox(_topic(spark, base_dir, "blocked_topic", ["msg_seq", "msg_value"]))


def _sql_text_or(key: str, absent: str, null: str) -> str:
    p = f"'$.\"{key}\"'"
    return (f"(CASE WHEN NOT {sql_present(key)} THEN '{absent}' WHEN json_type(msg_value, {p}) = 'NULL' THEN '{null}' "
            f"WHEN json_type(msg_value, {p}) = 'VARCHAR' THEN json_extract_string(msg_value, {p}) "
            f"ELSE json_extract(msg_value, {p})::VARCHAR END)")


EMAIL_ALERT_OUTBOX_SQL = f"""
SELECT msg_seq, name, subject, amount_text,
  amount_text || ' was stopped on account ' || acct || ' (' || nm || ').' || chr(10) || 'Transaction ' || tid
  || ', made at ' || tm || ', breaks a blocking rule: ' || reason || chr(10) AS body
FROM (
  SELECT msg_seq, {sql_text("Name")} AS name,
    '🚨 Blocked Customer Alert: ' || {_sql_text_or("Name", "Unknown", "None")} AS subject,
    coalesce({sql_double("Current Transaction Amount")}, 0.0) AS amt,
    '$' || format('{{:,.2f}}', coalesce({sql_double("Current Transaction Amount")}, 0.0)) AS amount_text,
    coalesce({sql_text("Reason")}, '') AS reason,
    {_sql_text_or("Name", "None", "None")} AS nm, {_sql_text_or("Account Number", "None", "None")} AS acct,
    {_sql_text_or("Transaction ID", "None", "None")} AS tid, {_sql_text_or("Transaction Time", "None", "None")} AS tm
  FROM blocked_topic WHERE {SQL_IS_OBJECT})
WHERE amt > 10000 OR contains(reason, 'Fraud')
"""


def webhook_alert_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """The webhook payload and acknowledgement status of every blocked message."""
    return alerts.webhook_outbox(_topic(spark, base_dir, "blocked_topic", ["msg_seq", "msg_value"]))


def recent_blocked_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most recently arrived blocked messages, oldest first."""
    return alerts.recent_feed(_topic(spark, base_dir, "blocked_topic", ["msg_seq", "ingest_ts", "msg_value"]))


_SQL_FEED_AMOUNT = sql_double("Current Transaction Amount")

RECENT_BLOCKED_FEED_SQL = f"""
SELECT (row_number() OVER (ORDER BY ingest_ts, msg_seq))::INTEGER AS position, msg_seq, name, account_number,
  amount_text, transaction_id, transaction_time
FROM (
  SELECT ingest_ts, msg_seq,
    CASE WHEN coalesce({sql_text("Name")}, '') = '' THEN 'Unknown' ELSE {sql_text("Name")} END AS name,
    {sql_text("Account Number")} AS account_number,
    CASE WHEN coalesce({_SQL_FEED_AMOUNT}, 0) = 0 THEN '0.00'
         WHEN {_SQL_FEED_AMOUNT} * 8 = floor({_SQL_FEED_AMOUNT} * 8) AND floor({_SQL_FEED_AMOUNT} * 8) % 2 = 1
         THEN printf('%.2f', {_SQL_FEED_AMOUNT} + sign({_SQL_FEED_AMOUNT}) * 0.001)
         ELSE printf('%.2f', {_SQL_FEED_AMOUNT}) END AS amount_text,
    {sql_text("Transaction ID")} AS transaction_id, {sql_text("Transaction Time")} AS transaction_time
  FROM blocked_topic WHERE {SQL_IS_OBJECT}
  ORDER BY ingest_ts DESC, msg_seq DESC LIMIT 10)
"""


def alert_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hands every e-mail alert to a sender that drops it into a spool folder below
    the shared root, and returns one status row per alert."""
    outbox = alerts.email_outbox(_topic(spark, base_dir, "blocked_topic", ["msg_seq", "msg_value"]))
    run = new_run_dir(spark, "alert_delivery")
    # The statuses are stored once: reading the result again must not send again.
    (alerts.deliver(outbox, alerts.FolderSender(f"{run}/spool"), "email", ["name", "subject", "amount_text", "body"], f"{run}/claims")
     .write.parquet(f"{run}/status"))
    return spark.read.parquet(f"{run}/status")
