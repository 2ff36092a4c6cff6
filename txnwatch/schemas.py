"""Column names, types and their wire (JSON key) names."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L = T.StringType(), T.DoubleType(), T.LongType()
ARR = T.ArrayType(T.StringType())

# The 21 transaction columns: snake-case name, wire name, type. The first 14 are the
# customer profile, then the six event fields and the flag.
TRANSACTION_FIELDS = [
    ("name", "Name", S),
    ("address", "Address", S),
    ("email", "Email", S),
    ("city", "City", S),
    ("state", "State", S),
    ("country", "Country", S),
    ("phone_number", "Phone Number", S),
    ("account_number", "Account Number", S),
    ("ip_address", "IP Address", S),
    ("login_devices", "Login Devices", ARR),
    ("card_types", "Card Types", ARR),
    ("transaction_types", "Transaction Types", ARR),
    ("card_number", "Card Number", S),
    ("usual_amount", "Usual Transaction Amount", D),
    ("transaction_id", "Transaction ID", S),
    ("transaction_time", "Transaction Time", S),
    ("device", "Current Login Device", S),
    ("card_type", "Current Card Type", S),
    ("transaction_type", "Current Transaction Type", S),
    ("amount", "Current Transaction Amount", D),
    ("fraud_flags", "Fraud Flags", S),
]
WIRE_NAME = {n: w for n, w, _ in TRANSACTION_FIELDS}

# Column order of the landed transaction table (bank_txns).
TRANSACTION_COLUMNS = [
    "transaction_id", "transaction_time", "account_number", "name", "address", "email", "city",
    "state", "country", "phone_number", "ip_address", "login_devices", "card_types",
    "transaction_types", "card_number", "usual_amount", "device", "card_type",
    "transaction_type", "amount", "fraud_flags",
]

# Customer profile fields merged into each card event, in output order.
PROFILE_COLUMNS = [
    "name", "address", "phone_number", "country", "ip_address", "login_devices", "card_types",
    "transaction_types", "card_number", "usual_amount",
]
CARD_ACTIVITY_COLUMNS = [
    "transaction_id", "account_number", "transaction_time", "device", "card_type",
    "transaction_type", "amount", "observed_country", "observed_ip", "observed_device",
    "observed_type",
]

# Risk rows: snake-case name, wire name, type.
RISK_FIELDS = [
    ("name", "Name", S),
    ("account_number", "Account Number", S),
    ("total_txns", "Total_Txns", L),
    ("fraud_txns", "Fraud_Txns", L),
    ("avg_amount", "Avg_Amount", D),
    ("risk_level", "Risk_Level", S),
]
RISK_COLUMNS = [n for n, _, _ in RISK_FIELDS]

# Blocked rows: snake-case name, wire name, type.
BLOCKED_FIELDS = [
    ("name", "Name", S),
    ("account_number", "Account Number", S),
    ("amount", "Current Transaction Amount", D),
    ("transaction_id", "Transaction ID", S),
    ("transaction_time", "Transaction Time", S),
    ("reason", "Reason", S),
]
BLOCKED_COLUMNS = [n for n, _, _ in BLOCKED_FIELDS]

# The message envelope of every topic table.
TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_seq", L),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", L),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("msg_key", S),
    T.StructField("msg_value", S),
])

RISK_DOC_COLUMNS = ["doc_id", *RISK_COLUMNS]
BLOCKED_DOC_COLUMNS = ["doc_id", *BLOCKED_COLUMNS]
