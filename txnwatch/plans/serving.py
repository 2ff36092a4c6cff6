"""Searches, pages, panels and reports over the two serving stores: the risk store
(one document per risk update, so a history) and the blocked store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.config import HIGH_RISK
from txnwatch.operators import panels
from txnwatch.operators import search as ops
from txnwatch.schemas import BLOCKED_DOC_COLUMNS, RISK_DOC_COLUMNS
from txnwatch.session import new_run_dir, use_utc
from txnwatch.sources.page_store import stored_documents, stored_page_at, write_page_store
from txnwatch.sources.tables import read_table


def _risk_docs(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "risk_index", columns or RISK_DOC_COLUMNS)


def _blocked_docs(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "blocked_index", columns or BLOCKED_DOC_COLUMNS)


_SQL_RISK_COLS = ", ".join(RISK_DOC_COLUMNS)
_SQL_BLOCKED_COLS = ", ".join(BLOCKED_DOC_COLUMNS)
_SQL_HIGH = f"(SELECT {_SQL_RISK_COLS} FROM risk_index WHERE risk_level = 'High Risk')"


# --- searches -----------------------------------------------------------------

def high_risk_documents(spark: SparkSession, base_dir: str, level: str = HIGH_RISK) -> DataFrame:
    """Every risk document at ``level`` (exact match), all versions kept."""
    return ops.documents_at_level(_risk_docs(spark, base_dir), level)


HIGH_RISK_DOCUMENTS_SQL = f"SELECT * FROM {_SQL_HIGH}"


def high_risk_top_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten High Risk documents with the largest average amount."""
    return ops.top_documents(ops.documents_at_level(_risk_docs(spark, base_dir)), "avg_amount", 10)


HIGH_RISK_TOP_SEARCH_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_amount DESC NULLS LAST, doc_id))::INTEGER AS rank, *
FROM {_SQL_HIGH} ORDER BY rank LIMIT 10
"""


def high_risk_offset_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All High Risk documents cut into numbered pages of five."""
    return ops.all_pages(ops.documents_at_level(_risk_docs(spark, base_dir)), "avg_amount", 5)


def high_risk_keyset_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All High Risk documents in pages of five, each continuing after the last
    sort values of the previous one; the same cut as the numbered pages."""
    return ops.all_pages(ops.documents_at_level(_risk_docs(spark, base_dir)), "avg_amount", 5)


_SQL_HIGH_PAGES = f"""
SELECT ((r - 1) // 5)::INTEGER AS page, ((r - 1) % 5 + 1)::INTEGER AS position, {_SQL_RISK_COLS}
FROM (SELECT *, row_number() OVER (ORDER BY avg_amount DESC NULLS LAST, doc_id) AS r FROM {_SQL_HIGH})
"""
HIGH_RISK_OFFSET_PAGES_SQL = _SQL_HIGH_PAGES
HIGH_RISK_KEYSET_PAGES_SQL = _SQL_HIGH_PAGES


def high_risk_last_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last page of High Risk documents, those with the smallest average amounts,
    out of a store that keeps them in search order: no earlier page is read for it."""
    folder = new_run_dir(spark, "high_risk_pages")
    write_page_store(ops.documents_at_level(_risk_docs(spark, base_dir)), folder, "avg_amount")
    page = max(0, stored_documents(spark, folder) - 1) // 5
    position = F.row_number().over(Window.orderBy(*ops.search_order("avg_amount")))
    return stored_page_at(spark, folder, "avg_amount", page, 5).select(
        F.lit(page).cast("int").alias("page"), position.alias("position"), *RISK_DOC_COLUMNS)


HIGH_RISK_LAST_PAGE_SQL = f"""
WITH pages AS ({_SQL_HIGH_PAGES}) SELECT * FROM pages WHERE page = (SELECT max(page) FROM pages)
"""


def blocked_keyset_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All blocked documents in pages of five by amount, largest first."""
    return ops.all_pages(_blocked_docs(spark, base_dir), "amount", 5)


BLOCKED_KEYSET_PAGES_SQL = f"""
SELECT ((r - 1) // 5)::INTEGER AS page, ((r - 1) % 5 + 1)::INTEGER AS position, {_SQL_BLOCKED_COLS}
FROM (SELECT *, row_number() OVER (ORDER BY amount DESC NULLS LAST, doc_id) AS r FROM blocked_index)
"""


def blocked_first_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first page of ten blocked documents of an unfiltered scan."""
    return ops.first_page_by_id(_blocked_docs(spark, base_dir), 10)


BLOCKED_FIRST_PAGE_SQL = f"SELECT {_SQL_BLOCKED_COLS} FROM blocked_index ORDER BY doc_id LIMIT 10"


def current_risk_from_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's most recently indexed risk document."""
    cols = ["account_number", "doc_id", "name", "total_txns", "fraud_txns", "avg_amount", "risk_level", "indexed_at"]
    latest = ops.latest_per_key(_risk_docs(spark, base_dir, cols), "account_number", ["indexed_at", "doc_id"], cols)
    return latest.select(*cols)


CURRENT_RISK_FROM_INDEX_SQL = """
SELECT account_number, doc_id, name, total_txns, fraud_txns, avg_amount, risk_level,
  timezone('UTC', indexed_at) AS indexed_at
FROM risk_index WHERE account_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY indexed_at DESC, doc_id DESC) = 1
"""


def recently_blocked_accounts(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten most recently blocked accounts with their latest blocked document."""
    cols = ["account_number", "doc_id", "name", "amount", "transaction_id", "reason", "indexed_at"]
    latest = ops.latest_per_key(_blocked_docs(spark, base_dir, cols), "account_number", ["indexed_at", "doc_id"], cols)
    order = [F.col("indexed_at").desc(), F.col("doc_id").desc()]
    top = latest.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


RECENTLY_BLOCKED_ACCOUNTS_SQL = """
SELECT (row_number() OVER (ORDER BY indexed_at DESC, doc_id DESC))::INTEGER AS rank, account_number, doc_id, name,
  amount, transaction_id, reason, timezone('UTC', indexed_at) AS indexed_at
FROM (SELECT * FROM blocked_index WHERE account_number IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY account_number ORDER BY indexed_at DESC, doc_id DESC) = 1)
ORDER BY rank LIMIT 10
"""


# --- report lines -------------------------------------------------------------

def risk_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each risk document as the one-line text of the search tools."""
    docs = _risk_docs(spark, base_dir)
    return docs.select("doc_id", ops.risk_line(docs).alias("line"))


RISK_REPORT_LINES_SQL = """
SELECT doc_id, '💰 ' || coalesce(name, 'None') || ' | Account: ' || coalesce(account_number, 'None')
  || ' | Risk Level: ' || coalesce(risk_level, 'None') || ' | Avg Amount: $'
  || coalesce(printf('%.2f', avg_amount), 'None') AS line
FROM risk_index
"""


def high_risk_search_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The High Risk documents as printed lines with their transaction counts."""
    docs = ops.documents_at_level(_risk_docs(spark, base_dir))
    return docs.select("doc_id", ops.risk_totals_line(docs).alias("line"))


HIGH_RISK_SEARCH_REPORT_SQL = f"""
SELECT doc_id, line || ' |  Total Txns: ' || coalesce(total_txns::VARCHAR, 'None')
  || ' | Fraud Txns: $' || coalesce(fraud_txns || '.00', 'None') AS line
FROM ({RISK_REPORT_LINES_SQL}) JOIN risk_index USING (doc_id) WHERE risk_level = 'High Risk'
"""


def blocked_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each blocked document as the one-line text of the blocked monitor."""
    docs = _blocked_docs(spark, base_dir)
    return docs.select("doc_id", ops.blocked_line(docs).alias("line"))


BLOCKED_REPORT_LINES_SQL = """
SELECT doc_id, coalesce(doc_id, 'None') || ' | ' || coalesce(name, 'None') || ' | Account: '
  || coalesce(account_number, 'None') || ' | Amount: $' || coalesce(printf('%.2f', amount), 'None')
  || ' | Reason: ' || coalesce(reason, 'None') || ' | Time: ' || coalesce(transaction_time, 'None') AS line
FROM blocked_index
"""


# --- panels -------------------------------------------------------------------

def top_accounts_by_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar panel: seven accounts with the highest median average amount, plus Other."""
    return panels.top_accounts_by_median(_risk_docs(spark, base_dir, ["account_number", "avg_amount"]))


TOP_ACCOUNTS_BY_MEDIAN_SQL = """
WITH r AS (SELECT account_number, avg_amount FROM risk_index WHERE account_number IS NOT NULL),
per AS (SELECT account_number, median(avg_amount) AS m FROM r GROUP BY 1),
top AS (SELECT account_number, m, row_number() OVER (ORDER BY m DESC NULLS LAST, account_number) AS rank
        FROM per QUALIFY rank <= 7)
SELECT rank::INTEGER AS rank, account_number AS bucket, m AS median_avg_amount FROM top
UNION ALL
SELECT 8, 'Other', median(avg_amount) FROM r WHERE account_number NOT IN (SELECT account_number FROM top)
HAVING count(*) > 0
"""


def risk_level_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pie panel: distinct accounts per risk level (top five plus Other) and shares."""
    docs = _risk_docs(spark, base_dir, ["risk_level", "account_number"])
    return panels.distinct_share_with_other(docs, "risk_level", "account_number", 5)


RISK_LEVEL_DISTRIBUTION_SQL = """
WITH r AS (SELECT risk_level, account_number FROM risk_index
           WHERE risk_level IS NOT NULL AND account_number IS NOT NULL),
per AS (SELECT risk_level, count(DISTINCT account_number) AS accounts FROM r GROUP BY 1),
top AS (SELECT * FROM per ORDER BY accounts DESC, risk_level LIMIT 5),
s AS (SELECT * FROM top UNION ALL
      SELECT 'Other', count(DISTINCT account_number) FROM r WHERE risk_level NOT IN (SELECT risk_level FROM top)
      HAVING count(*) > 0)
SELECT risk_level, accounts::BIGINT AS accounts, accounts / sum(accounts) OVER () AS share FROM s
"""


def median_amount_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel: median average amount per risk level, top five plus Other."""
    docs = _risk_docs(spark, base_dir, ["risk_level", "avg_amount"])
    return panels.median_with_other(docs, "risk_level", "avg_amount", 5)


MEDIAN_AMOUNT_BY_LEVEL_SQL = """
WITH r AS (SELECT risk_level, avg_amount FROM risk_index WHERE risk_level IS NOT NULL),
per AS (SELECT risk_level, median(avg_amount) AS m FROM r GROUP BY 1),
top AS (SELECT * FROM per ORDER BY m DESC NULLS LAST, risk_level LIMIT 5)
SELECT risk_level, m AS median_avg_amount FROM top
UNION ALL
SELECT 'Other', median(avg_amount) FROM r WHERE risk_level NOT IN (SELECT risk_level FROM top) HAVING count(*) > 0
"""


def mean_amount_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the documents' average amount per risk level."""
    return panels.mean_amount_by_level(_risk_docs(spark, base_dir, ["risk_level", "avg_amount"]))


MEAN_AMOUNT_BY_LEVEL_SQL = """
SELECT risk_level, avg(avg_amount) AS mean_avg_amount, count(*)::BIGINT AS docs
FROM risk_index WHERE risk_level IS NOT NULL GROUP BY 1
"""


def risk_heatmap(spark: SparkSession, base_dir: str, bucket: int = 1) -> DataFrame:
    """Heat map: risk documents by level and transaction count."""
    return panels.risk_heatmap(_risk_docs(spark, base_dir, ["risk_level", "total_txns"]), bucket)


RISK_HEATMAP_SQL = """
SELECT risk_level, (floor(total_txns / 1) * 1)::BIGINT AS txn_bucket, count(*)::BIGINT AS docs
FROM risk_index GROUP BY 1, 2
"""


def risk_level_distribution_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pie panel with estimated distinct accounts per level."""
    docs = _risk_docs(spark, base_dir, ["risk_level", "account_number"])
    return panels.approx_distinct_share(docs, "risk_level", "account_number")


def median_amount_by_level_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median of the average amount per risk level."""
    return panels.approx_median_by_level(_risk_docs(spark, base_dir, ["risk_level", "avg_amount"]))


def blocked_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total blocked documents and distinct blocked accounts."""
    return panels.blocked_totals(_blocked_docs(spark, base_dir, ["account_number"]))


BLOCKED_TOTALS_SQL = """
SELECT count(*)::BIGINT AS blocked_docs, count(DISTINCT account_number)::BIGINT AS blocked_accounts FROM blocked_index
"""


def distinct_blocked_accounts_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct blocked accounts per hour of indexing and overall."""
    return panels.distinct_blocked_accounts_approx(_blocked_docs(spark, base_dir, ["account_number", "indexed_at"]))


def blocked_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocked documents and accounts per minute of transaction time."""
    return panels.blocked_per_minute(_blocked_docs(spark, base_dir, ["account_number", "transaction_time"]))


BLOCKED_PER_MINUTE_SQL = r"""
SELECT date_trunc('minute', ts) AS win_start, count(*)::BIGINT AS blocked_docs,
  count(DISTINCT account_number)::BIGINT AS blocked_accounts
FROM (SELECT account_number, CASE WHEN regexp_full_match(transaction_time,
        '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')
      THEN date_trunc('millisecond', TRY_CAST(transaction_time AS TIMESTAMP)) END AS ts FROM blocked_index)
WHERE ts IS NOT NULL GROUP BY 1
"""
