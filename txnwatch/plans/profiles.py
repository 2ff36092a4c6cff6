"""Jobs over customer profiles and raw card events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS
from txnwatch.functions.core import is_flagged, risk_level
from txnwatch.operators import profiles as ops
from txnwatch.operators.metrics import dashboard_metrics
from txnwatch.operators.transactions import blocked_transactions, with_event_time
from txnwatch.plans.common import SQL_RISK_LEVEL
from txnwatch.session import new_run_dir, use_utc
from txnwatch.sources.tables import read_table


def _activity(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "card_activity")


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_profiles")


def profile_enrichment(spark: SparkSession, base_dir: str, domain: str = "example.com") -> DataFrame:
    """City, state and e-mail derived for every customer profile."""
    p = read_table(spark, base_dir, "customer_profiles", ["account_number", "name", "address"])
    return ops.enrich_profiles(p, domain).select("account_number", "city", "state", "email")


PROFILE_ENRICHMENT_SQL = r"""
SELECT account_number,
  CASE WHEN address IS NULL THEN NULL
       WHEN len(string_split(address, chr(10))) <= 1 THEN 'Unknown City'
       ELSE split_part(string_split(address, chr(10))[-1], ',', 1) END AS city,
  CASE WHEN address IS NULL THEN NULL
       ELSE coalesce(nullif(regexp_extract(address, ',\s([A-Z]{2})\s\d{5}', 1), ''), 'Unknown State') END AS state,
  CASE WHEN name IS NULL OR trim(name) = '' THEN NULL
       ELSE (CASE WHEN len(regexp_split_to_array(trim(name), '\s+')) >= 2
                  THEN regexp_split_to_array(trim(name), '\s+')[1] || '.' || regexp_split_to_array(trim(name), '\s+')[2]
                  ELSE regexp_split_to_array(trim(name), '\s+')[1] END) || '@example.com' END AS email
FROM customer_profiles
"""


def attach_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card event merged with its account's profile."""
    return ops.attach_profiles(_activity(spark, base_dir), _profiles(spark, base_dir))


ATTACH_PROFILES_SQL = """
SELECT a.transaction_id, a.account_number, a.transaction_time, a.device, a.card_type, a.transaction_type,
  a.amount, a.observed_country, a.observed_ip, a.observed_device, a.observed_type,
  p.name, p.address, p.phone_number, p.country, p.ip_address, p.login_devices, p.card_types,
  p.transaction_types, p.card_number, p.usual_amount
FROM card_activity a JOIN customer_profiles p ON a.account_number = p.account_number
"""


def flag_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each card event's fraud flag: the first firing rule, else 'No Fraud'."""
    events = ops.attach_profiles(_activity(spark, base_dir), _profiles(spark, base_dir))
    return ops.flag_transactions(events).select("transaction_id", "account_number", "amount", "fraud_flags")


_SQL_RULES = """
  (observed_country IS NOT NULL AND country IS NOT NULL AND observed_country <> country) AS r_country,
  (observed_ip IS NOT NULL AND ip_address IS NOT NULL AND observed_ip <> ip_address) AS r_ip,
  (observed_device IS NOT NULL AND device IS NOT NULL AND observed_device <> device) AS r_device,
  (observed_type IS NOT NULL AND transaction_type IS NOT NULL AND observed_type <> transaction_type) AS r_type,
  coalesce(amount > usual_amount * 10, false) AS r_amount
"""

FLAG_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_number, amount,
  CASE WHEN r_country THEN 'Different Country: ' || observed_country
       WHEN r_ip THEN 'Different IP Address: ' || observed_ip
       WHEN r_device THEN 'Different Login Device: ' || observed_device
       WHEN r_type THEN 'Different Transaction Type: ' || observed_type
       WHEN r_amount THEN 'Unusual Transaction Amount: ' || printf('%.2f', amount)
       ELSE 'No Fraud' END AS fraud_flags
FROM (SELECT *, {_SQL_RULES} FROM ({ATTACH_PROFILES_SQL}))
"""


def rule_hit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each flag rule fires, and how often it is the one kept."""
    events = ops.attach_profiles(_activity(spark, base_dir), _profiles(spark, base_dir))
    return ops.rule_hit_counts(events)


RULE_HIT_COUNTS_SQL = f"""
WITH r AS (SELECT {_SQL_RULES} FROM ({ATTACH_PROFILES_SQL}))
SELECT 'country' AS rule, count(*) FILTER (WHERE r_country)::BIGINT AS fires,
       count(*) FILTER (WHERE r_country)::BIGINT AS first_fires FROM r
UNION ALL SELECT 'ip', count(*) FILTER (WHERE r_ip), count(*) FILTER (WHERE r_ip AND NOT r_country) FROM r
UNION ALL SELECT 'device', count(*) FILTER (WHERE r_device),
       count(*) FILTER (WHERE r_device AND NOT (r_country OR r_ip)) FROM r
UNION ALL SELECT 'type', count(*) FILTER (WHERE r_type),
       count(*) FILTER (WHERE r_type AND NOT (r_country OR r_ip OR r_device)) FROM r
UNION ALL SELECT 'amount', count(*) FILTER (WHERE r_amount),
       count(*) FILTER (WHERE r_amount AND NOT (r_country OR r_ip OR r_device OR r_type)) FROM r
UNION ALL SELECT 'none', count(*) FILTER (WHERE NOT (r_country OR r_ip OR r_device OR r_type OR r_amount)),
       count(*) FILTER (WHERE NOT (r_country OR r_ip OR r_device OR r_type OR r_amount)) FROM r
"""


def publish_flagged_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card events attached to profiles, flagged, and appended as wire messages to a
    topic folder."""
    events = ops.attach_profiles(_activity(spark, base_dir), _profiles(spark, base_dir))
    topic = new_run_dir(spark, "publish_flagged_transactions") + "/txn_topic.parquet"
    ops.publish_messages(events).write.mode("append").parquet(topic)
    return spark.read.parquet(topic)


def rate_card_events(events: DataFrame, out_dir: str) -> DataFrame:
    """The whole batch run over profile-attached card events: writes the flagged
    transactions, the one-minute metrics, the blocked rows and the rated accounts to
    folders of ``out_dir``, and returns the last."""
    spark = events.sparkSession
    ops.flag_transactions(events).write.parquet(f"{out_dir}/transactions")
    tx = spark.read.parquet(f"{out_dir}/transactions")
    dashboard_metrics(with_event_time(tx)).write.parquet(f"{out_dir}/fraud_dashboard")
    blocked_transactions(tx).write.parquet(f"{out_dir}/blocked_customers")
    rated = tx.groupBy("account_number").agg(
        F.max("name").alias("name"), F.count(F.lit(1)).alias("total_txns"), F.count_if(is_flagged()).alias("fraud_txns"),
        F.avg("amount").alias("avg_amount"), F.max("amount").alias("_largest"),
        F.count_if(F.col("amount") > DEFAULTS.block_amount).alias("blocked_txns"))
    rated.select("account_number", "name", "total_txns", "fraud_txns", "avg_amount",
                 risk_level("fraud_txns", "_largest", "avg_amount").alias("risk_level"), "blocked_txns",
                 ).write.parquet(f"{out_dir}/customer_risk")
    return spark.read.parquet(f"{out_dir}/customer_risk")


def risk_run_from_card_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw card events and profiles to flagged transactions, metrics, blocked rows and
    rated accounts."""
    events = ops.attach_profiles(_activity(spark, base_dir), _profiles(spark, base_dir))
    return rate_card_events(events, new_run_dir(spark, "risk_run_from_card_events"))


RISK_RUN_FROM_CARD_EVENTS_SQL = f"""
SELECT account_number, name, total_txns, fraud_txns, avg_amount, {SQL_RISK_LEVEL} AS risk_level, blocked_txns
FROM (
  SELECT account_number, any_value(name) AS name, count(*)::BIGINT AS total_txns,
    count(*) FILTER (WHERE r_country OR r_ip OR r_device OR r_type OR r_amount)::BIGINT AS fraud_txns,
    avg(amount) AS avg_amount, max(amount) AS max_amount, count(*) FILTER (WHERE amount > 50000)::BIGINT AS blocked_txns
  FROM (SELECT *, {_SQL_RULES} FROM ({ATTACH_PROFILES_SQL})) GROUP BY account_number)
"""
