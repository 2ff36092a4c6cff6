"""Shared pieces of the batch jobs, and SQL fragments of their reference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnwatch.session import use_utc
from txnwatch.sources.tables import read_table

# DuckDB fragments used by the reference SQL of several jobs.
SQL_FLAGGED = "(fraud_flags IS NOT NULL AND fraud_flags <> 'No Fraud')"
SQL_EVENT_TS = (
    "CASE WHEN regexp_full_match(transaction_time, "
    "'\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?') "
    "THEN date_trunc('millisecond', TRY_CAST(transaction_time AS TIMESTAMP)) END"
)
SQL_RISK_LEVEL = (
    "CASE WHEN fraud_txns >= 3 OR max_amount > 10000 THEN 'High Risk' "
    "WHEN fraud_txns BETWEEN 1 AND 2 OR avg_amount > 5000 THEN 'Moderate Risk' "
    "ELSE 'Low Risk' END"
)


def sql_customer_totals(source: str = "bank_txns") -> str:
    return (
        "SELECT name, account_number, count(*)::BIGINT AS total_txns, "
        f"count(*) FILTER (WHERE {SQL_FLAGGED})::BIGINT AS fraud_txns, "
        f"avg(amount) AS avg_amount, max(amount) AS max_amount FROM {source} GROUP BY name, account_number"
    )


def sql_customer_risk(source: str = "bank_txns") -> str:
    return (
        f"SELECT name, account_number, total_txns, fraud_txns, avg_amount, {SQL_RISK_LEVEL} AS risk_level "
        f"FROM ({sql_customer_totals(source)})"
    )


SQL_CUSTOMER_TOTALS = sql_customer_totals()
SQL_CUSTOMER_RISK = sql_customer_risk()


def transactions(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The landed transactions, read in UTC; naming columns prunes the scan."""
    use_utc(spark)
    return read_table(spark, base_dir, "bank_txns", columns)


# --- DuckDB fragments over topic tables ---------------------------------------------

SQL_IS_OBJECT = "(msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT')"


def sql_text(key: str, value: str = "msg_value") -> str:
    """A JSON string field as text; null when absent, null or not a string."""
    p = f"'$.\"{key}\"'"
    return f"(CASE WHEN json_type({value}, {p}) = 'VARCHAR' THEN json_extract_string({value}, {p}) END)"


def sql_double(key: str, value: str = "msg_value") -> str:
    """A JSON number field as a double; null when absent, null or not a number."""
    p = f"'$.\"{key}\"'"
    return (f"(CASE WHEN json_type({value}, {p}) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract({value}, {p}) AS DOUBLE) END)")


def sql_long(key: str, value: str = "msg_value") -> str:
    """A JSON integer field as a bigint; null when absent, null or not an integer."""
    p = f"'$.\"{key}\"'"
    return f"(CASE WHEN json_type({value}, {p}) IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract({value}, {p}) AS BIGINT) END)"


def sql_text_array(key: str, value: str = "msg_value") -> str:
    p = f"'$.\"{key}\"'"
    return f"(CASE WHEN json_type({value}, {p}) = 'ARRAY' THEN json_transform(json_extract({value}, {p}), '[\"VARCHAR\"]') END)"


def sql_present(key: str, value: str = "msg_value") -> str:
    return f"json_exists({value}, '$.\"{key}\"')"


def sql_decoded_transactions(table: str = "txn_topic") -> str:
    """The transaction topic decoded: msg_seq, ingest_ts, the 21 columns, event_ts."""
    from txnwatch.schemas import TRANSACTION_COLUMNS, TRANSACTION_FIELDS

    wire = {n: (w, t.simpleString()) for n, w, t in TRANSACTION_FIELDS}
    cols = []
    for c in TRANSACTION_COLUMNS:
        w, t = wire[c]
        f = {"string": sql_text, "double": sql_double, "array<string>": sql_text_array}[t](w)
        cols.append(f"{f} AS {c}")
    inner = f"SELECT msg_seq, ingest_ts, {', '.join(cols)} FROM {table} WHERE {SQL_IS_OBJECT}"
    return f"(SELECT *, {SQL_EVENT_TS} AS event_ts FROM ({inner}))"
