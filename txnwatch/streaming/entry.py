"""Runnable forms of the streaming jobs over a folder of input tables: each runs
its job until the available input is processed, in a fresh folder below the shared
root, and returns the job's final result read back from its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.config import HIGH_RISK
from txnwatch.operators import alerts
from txnwatch.plans.common import (
    SQL_FLAGGED,
    SQL_IS_OBJECT,
    SQL_RISK_LEVEL,
    sql_customer_risk,
    sql_decoded_transactions,
    sql_double,
    sql_long,
    sql_text,
)
from txnwatch.plans import topics as topic_jobs
from txnwatch.plans.topics import SQL_TOPIC_WITH_TS
from txnwatch.plans.transactions import sql_dashboard, sql_wide
from txnwatch.schemas import BLOCKED_DOC_COLUMNS, RISK_DOC_COLUMNS
from txnwatch.session import new_run_dir, use_utc
from txnwatch.streaming import corrections, jobs, publishing, triage


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    run = new_run_dir(spark, job)
    return f"{run}/output", f"{run}/checkpoint"


def fraud_dashboard_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics job over the transaction stream: closed one-minute windows."""
    out, ck = _dirs(spark, "fraud_dashboard_stream")
    jobs.start_dashboard(jobs.transaction_stream(spark, base_dir), out, ck).wait()
    return jobs.read_dashboard(spark, out)


# Windows a 5-second watermark has closed once the whole topic is read.
_SQL_CLOSED = "(SELECT max(event_ts) - INTERVAL 5 SECOND FROM {src})".format(src=SQL_TOPIC_WITH_TS)

FRAUD_DASHBOARD_STREAM_SQL = (
    f"SELECT * FROM ({sql_dashboard('1 minute', SQL_TOPIC_WITH_TS)}) "
    f"WHERE win_start + INTERVAL 1 MINUTE <= {_SQL_CLOSED}"
)


def correct_dashboard_for_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metrics that the streamed dashboard published without late transactions, with
    their published and their right value."""
    out, ck = _dirs(spark, "correct_dashboard_for_late_rows")
    corrections.start_dashboard_corrections(jobs.transaction_stream(spark, base_dir), out, ck).wait()
    return corrections.final_corrections(spark, out)


_SQL_MARKED = f"""(SELECT *, coalesce(seen >= time_bucket(INTERVAL 1 MINUTE, event_ts) + INTERVAL 65 SECOND, false) AS late FROM (
  SELECT *, max(event_ts) OVER (ORDER BY ingest_ts, msg_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM {sql_decoded_transactions()}) WHERE event_ts IS NOT NULL)"""

CORRECT_DASHBOARD_FOR_LATE_ROWS_SQL = f"""
WITH marked AS {_SQL_MARKED},
published AS ({sql_dashboard("1 minute", "(SELECT * FROM marked WHERE NOT late)")}),
corrected AS ({sql_dashboard("1 minute", "marked")}),
late AS (SELECT time_bucket(INTERVAL 1 MINUTE, event_ts) AS win_start, count(*)::BIGINT AS late_txns FROM marked WHERE late GROUP BY 1)
SELECT c.win_start, c.metric_type, c.metric_key, p.metric_value AS published_value, c.metric_value AS corrected_value, late_txns
FROM corrected c LEFT JOIN published p
  ON c.win_start = p.win_start AND c.metric_type = p.metric_type AND c.metric_key IS NOT DISTINCT FROM p.metric_key
JOIN late ON late.win_start = c.win_start
WHERE c.metric_value IS DISTINCT FROM p.metric_value
"""


def dashboard_wide_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide dashboard over the transaction stream: closed ten-minute windows."""
    out, ck = _dirs(spark, "dashboard_wide_stream")
    jobs.start_dashboard_wide(jobs.transaction_stream(spark, base_dir), out, ck).wait()
    return spark.read.parquet(out).drop("batch_id")


DASHBOARD_WIDE_STREAM_SQL = (
    f"SELECT * FROM ({sql_wide('10 minutes', SQL_TOPIC_WITH_TS)}) "
    f"WHERE win_start + INTERVAL 10 MINUTE <= {_SQL_CLOSED}"
)


def customer_risk_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk job: the changelog it wrote, reduced to each customer's last row."""
    out, ck = _dirs(spark, "customer_risk_stream")
    jobs.start_customer_risk(jobs.transaction_stream(spark, base_dir), out, ck).wait()
    return jobs.final_customer_risk(spark, out)


CUSTOMER_RISK_STREAM_SQL = sql_customer_risk(sql_decoded_transactions())


def blocked_customers_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blocking job: every blocked row it appended, decoded from the wire."""
    out, ck = _dirs(spark, "blocked_customers_stream")
    jobs.start_blocked(jobs.transaction_stream(spark, base_dir), out, ck).wait()
    return jobs.read_blocked_messages(spark, out)


BLOCKED_CUSTOMERS_STREAM_SQL = f"""
SELECT name, account_number, amount, transaction_id, transaction_time, 'Amount exceeds $50,000' AS reason
FROM {sql_decoded_transactions()} WHERE amount > 50000
"""


def risk_history_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One risk row per streamed transaction, in arrival order."""
    out, ck = _dirs(spark, "risk_history_stream")
    jobs.start_risk_history(jobs.transaction_stream(spark, base_dir), out, ck).wait()
    return spark.read.parquet(out).drop("batch_id")


RISK_HISTORY_STREAM_SQL = f"""
SELECT msg_seq, name, account_number, total_txns::BIGINT AS total_txns, fraud_txns::BIGINT AS fraud_txns, avg_amount,
  {SQL_RISK_LEVEL} AS risk_level
FROM (
  SELECT msg_seq, name, account_number,
    count(*) OVER w AS total_txns, count(*) FILTER (WHERE {SQL_FLAGGED}) OVER w AS fraud_txns,
    avg(amount) OVER w AS avg_amount, max(amount) OVER w AS max_amount
  FROM {sql_decoded_transactions()}
  WINDOW w AS (PARTITION BY name, account_number ORDER BY ingest_ts, msg_seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""


def high_risk_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per customer, at the streamed transaction that made them high risk,
    each handed to a spool-folder sender."""
    out, ck = _dirs(spark, "high_risk_alert_stream")
    jobs.start_high_risk_alerts(jobs.transaction_stream(spark, base_dir), out, ck, alerts.FolderSender(out + "_spool")).wait()
    return spark.read.parquet(f"{out}/alerts").drop("batch_id")


HIGH_RISK_ALERT_STREAM_SQL = f"""
SELECT msg_seq, name, account_number, total_txns::BIGINT AS total_txns, fraud_txns::BIGINT AS fraud_txns, avg_amount
FROM (
  SELECT *, row_number() OVER (PARTITION BY name, account_number ORDER BY total_txns) AS place
  FROM ({RISK_HISTORY_STREAM_SQL}) WHERE risk_level = 'High Risk')
WHERE place = 1
"""


def high_risk_monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every High Risk document indexed into the risk store, reported once."""
    use_utc(spark)
    schema = spark.read.parquet(f"{base_dir}/risk_index.parquet").schema
    out, ck = _dirs(spark, "high_risk_monitor_stream")
    jobs.start_store_monitor(spark, base_dir, "risk_index", schema, out, ck, level=HIGH_RISK).wait()
    return spark.read.parquet(out).select(*RISK_DOC_COLUMNS)


HIGH_RISK_MONITOR_STREAM_SQL = (
    "SELECT doc_id, name, account_number, total_txns, fraud_txns, avg_amount, risk_level "
    "FROM risk_index WHERE risk_level = 'High Risk'"
)


def blocked_monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document indexed into the blocked store, reported once."""
    use_utc(spark)
    schema = spark.read.parquet(f"{base_dir}/blocked_index.parquet").schema
    out, ck = _dirs(spark, "blocked_monitor_stream")
    jobs.start_store_monitor(spark, base_dir, "blocked_index", schema, out, ck).wait()
    return spark.read.parquet(out).select(*BLOCKED_DOC_COLUMNS)


BLOCKED_MONITOR_STREAM_SQL = (
    "SELECT doc_id, name, account_number, amount, transaction_id, transaction_time, reason FROM blocked_index"
)


def recent_feed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blocked feed snapshot after the whole blocked stream."""
    out, ck = _dirs(spark, "recent_feed_stream")
    jobs.start_recent_feed(spark, base_dir, out, ck).wait()
    return jobs.latest_snapshot(spark, out).select(*alerts.FEED_COLUMNS)


RECENT_FEED_STREAM_SQL = topic_jobs.RECENT_BLOCKED_FEED_SQL


def fraud_job_all_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the metrics, risk and blocking jobs from one transaction source, each
    with its own checkpoint, and reports per output: rows, batches, late rows."""
    runs = jobs.start_fraud_job(spark, base_dir, new_run_dir(spark, "fraud_job_all_outputs"))
    for r in runs.values():
        r.wait()
    readers = {
        "fraud_dashboard": lambda p: jobs.read_dashboard(spark, p),
        "customer_risk": lambda p: spark.read.parquet(p),
        "blocked_customers": lambda p: spark.read.parquet(p),
    }
    rows = [(name, r.output, r.checkpoint, readers[name](r.output).count(),
             len(r.query.recentProgress), r.rows_dropped_by_watermark()) for name, r in runs.items()]
    return spark.createDataFrame(rows, "output string, path string, checkpoint string, rows long, batches int, late_rows long")


def fraud_job_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records that the metrics, risk and blocking jobs leave in their topics."""
    out, ck = _dirs(spark, "fraud_job_topic_records")
    for run in publishing.start_publishing(spark, base_dir, publishing.folder_writer(out), ck).values():
        run.wait()
    return publishing.current_records(spark.read.parquet(out))


# --- streaming loaders ----------------------------------------------------------------

def land_transaction_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction topic landed as a stream: typed rows partitioned by date."""
    from txnwatch.streaming import loaders

    out, ck = _dirs(spark, "land_transaction_stream")
    loaders.start_landing(spark, base_dir, out, ck).wait()
    return spark.read.parquet(f"{out}/transactions").select(*loaders.LANDED)


def compact_risk_changelog_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk changelog merged as a stream into a versioned current table."""
    from txnwatch.streaming import loaders

    out, ck = _dirs(spark, "compact_risk_changelog_stream")
    loaders.start_changelog_merge(spark, base_dir, out, ck).wait()
    return loaders.current_risk_table(spark, out)


def load_risk_index_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk documents loaded from the changelog as a stream."""
    from txnwatch.streaming import loaders

    out, ck = _dirs(spark, "load_risk_index_stream")
    loaders.start_document_load(spark, base_dir, "risk_changelog", out, ck).wait()
    return spark.read.parquet(f"{out}/documents").drop("batch_id")


def load_blocked_index_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocked documents loaded from the blocked topic as a stream."""
    from txnwatch.streaming import loaders

    out, ck = _dirs(spark, "load_blocked_index_stream")
    loaders.start_document_load(spark, base_dir, "blocked_topic", out, ck).wait()
    return spark.read.parquet(f"{out}/documents").drop("batch_id")


def email_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """E-mail alerts handed to a spool-folder sender as the blocked topic streams
    in, from its first message; one status row per alert."""
    from txnwatch.streaming import loaders

    out, ck = _dirs(spark, "email_alert_stream")
    loaders.start_email_alerts(spark, base_dir, out, ck, alerts.FolderSender(out + "_spool"), start="earliest").wait()
    return spark.read.parquet(out).drop("batch_id")


def publish_transactions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card events streamed, attached to profiles, flagged and published as wire
    JSON messages."""
    from txnwatch.sources.tables import read_table
    from txnwatch.streaming import loaders

    out, ck = _dirs(spark, "publish_transactions_stream")
    loaders.start_publish(spark, base_dir, read_table(spark, base_dir, "customer_profiles"), out, ck).wait()
    return spark.read.parquet(out).select("transaction_id", "account_number", "fraud_flags", "msg_value")


LAND_TRANSACTION_STREAM_SQL = topic_jobs.LAND_TRANSACTION_TOPIC_SQL
COMPACT_RISK_CHANGELOG_STREAM_SQL = topic_jobs.COMPACT_RISK_CHANGELOG_SQL
LOAD_RISK_INDEX_STREAM_SQL = topic_jobs.LOAD_RISK_INDEX_SQL
LOAD_BLOCKED_INDEX_STREAM_SQL = topic_jobs.LOAD_BLOCKED_INDEX_SQL


def webhook_alert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Webhook payloads handed to a spool-folder sender as the blocked topic
    streams in, from its first message; one status row per payload."""
    from txnwatch.streaming import loaders

    out, ck = _dirs(spark, "webhook_alert_stream")
    loaders.start_alerts(spark, base_dir, out, ck, alerts.FolderSender(out + "_spool"), channel="webhook", start="earliest").wait()
    return spark.read.parquet(out).drop("batch_id")


def triage_blocked_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every blocked transaction with the customer's risk rating as it stood at that moment."""
    out, ck = _dirs(spark, "triage_blocked_transactions")
    return triage.read_triage(spark, triage.start_triage(spark, base_dir, out, ck).wait())


TRIAGE_BLOCKED_TRANSACTIONS_SQL = f"""
WITH blocked AS (
  SELECT msg_seq, ingest_ts, {sql_text("Account Number")} AS account_number, {sql_double("Current Transaction Amount")} AS amount
  FROM blocked_topic WHERE {SQL_IS_OBJECT}),
entries AS (
  SELECT msg_seq AS seq, ingest_ts AS ts, {sql_text("Account Number", "msg_key")} AS account, msg_value FROM risk_changelog
  WHERE json_valid(msg_key) AND (msg_value IS NULL OR {SQL_IS_OBJECT})),
rated AS (
  SELECT b.msg_seq, b.account_number, b.amount, e.seq, e.msg_value,
    row_number() OVER (PARTITION BY b.msg_seq ORDER BY e.ts DESC NULLS LAST, e.seq DESC NULLS LAST) AS newest
  FROM blocked b LEFT JOIN entries e ON e.account = b.account_number AND e.ts <= b.ingest_ts)
SELECT msg_seq, account_number, amount, CASE WHEN msg_value IS NOT NULL THEN seq END AS risk_msg_seq,
  {sql_text("Risk_Level")} AS risk_level, {sql_long("Total_Txns")} AS total_txns, {sql_long("Fraud_Txns")} AS fraud_txns
FROM rated WHERE newest = 1
"""
