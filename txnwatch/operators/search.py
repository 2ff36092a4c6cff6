"""Searches and paging over the serving stores.

Every sort ends with the unique document id, so pages are deterministic. A walk
over all pages is one distributed ranking (see :mod:`txnwatch.operators.ranking`)
rather than one job per page; single pages, by number or by cursor, are a filter
plus a top-k.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.config import HIGH_RISK
from txnwatch.functions.core import fixed2, or_none
from txnwatch.operators.ranking import rank_within


def documents_at_level(docs: DataFrame, level: str = HIGH_RISK) -> DataFrame:
    """Documents whose risk level equals ``level`` exactly (null never matches)."""
    return docs.where(F.col("risk_level") == F.lit(level))


def search_order(value: str) -> list[Column]:
    """By ``value`` descending, nulls last, then by document id."""
    return [F.col(value).desc_nulls_last(), F.col("doc_id").asc()]


def top_documents(docs: DataFrame, value: str, size: int = 10) -> DataFrame:
    """The first ``size`` documents by ``value`` descending (nulls last), then
    doc_id, with rank 1..size."""
    order = search_order(value)
    top = docs.orderBy(*order).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *docs.columns)


def documents_from(docs: DataFrame, value: str, start: int, size: int) -> DataFrame:
    """``size`` documents from position ``start`` (from 0) of the search order."""
    return docs.orderBy(*search_order(value)).offset(start).limit(size)


def page_at(docs: DataFrame, value: str, page: int, size: int = 5) -> DataFrame:
    """Page ``page`` (from 0) of ``size`` documents in the search order."""
    return documents_from(docs, value, page * size, size)


def comes_after(value: str, cursor: tuple[Any, str] | None) -> Column:
    """Whether a row lies strictly after ``cursor`` = (value, doc_id) in the search order;
    every row does without one.

    In descending order with nulls last, 'after (v, id)' means a smaller value, the
    same value with a larger id, or a null value; after a null value only nulls with
    a larger id remain.
    """
    if cursor is None:
        return F.lit(True)
    v, i = F.col(value), F.col("doc_id")
    cv, cid = cursor
    if cv is None:
        return v.isNull() & (i > F.lit(cid))
    c = F.lit(cv)
    return (v < c) | ((v == c) & (i > F.lit(cid))) | v.isNull()


def page_after(docs: DataFrame, value: str, cursor: tuple[Any, str] | None = None, size: int = 5) -> DataFrame:
    """The first ``size`` documents strictly after ``cursor`` = (value, doc_id) of the
    previous page's last row, in the search order; the first page without one."""
    return docs.where(comes_after(value, cursor)).orderBy(*search_order(value)).limit(size)


def all_pages(docs: DataFrame, value: str, size: int = 5) -> DataFrame:
    """Every document with its page (from 0) and position (1..size) in the search
    order: what walking the pages until the first empty one returns, computed as
    one distributed ranking."""
    ranked = rank_within(docs, [], search_order(value))
    r = F.col("_rank") - 1
    return ranked.select(
        F.floor(r / size).cast("int").alias("page"), (F.pmod(r, F.lit(size)) + 1).cast("int").alias("position"),
        *docs.columns,
    )


def first_page_by_id(docs: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` documents with the smallest doc_id: an unfiltered first page."""
    return docs.orderBy("doc_id").limit(size)


def latest_per_key(docs: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Per non-null ``key``, the row with the greatest ``order`` tuple.

    A max over a struct whose leading fields are the order: an aggregate with a
    partial step per task, so a key holding a third of all rows still costs one row
    per task in the shuffle.
    """
    rest = [c for c in columns if c not in (key, *order)]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return (docs.where(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]]))


def risk_line(docs: DataFrame) -> Column:
    """'💰 name | Account: a | Risk Level: l | Avg Amount: $x.xx' ('None' for nulls)."""
    return F.concat(
        F.lit("💰 "), or_none("name"), F.lit(" | Account: "), or_none("account_number"),
        F.lit(" | Risk Level: "), or_none("risk_level"), F.lit(" | Avg Amount: $"),
        F.coalesce(fixed2("avg_amount"), F.lit("None")),
    )


def risk_totals_line(docs: DataFrame) -> Column:
    """:func:`risk_line` followed by the total and flagged transactions, the latter
    printed like money, as readers of these lines expect."""
    return F.concat(risk_line(docs), F.lit(" |  Total Txns: "), or_none("total_txns"),
                    F.lit(" | Fraud Txns: $"), F.coalesce(fixed2("fraud_txns"), F.lit("None")))


def blocked_line(docs: DataFrame) -> Column:
    """'doc | name | Account: a | Amount: $x.xx | Reason: r | Time: t' ('None' for nulls)."""
    return F.concat(
        or_none("doc_id"), F.lit(" | "), or_none("name"), F.lit(" | Account: "), or_none("account_number"),
        F.lit(" | Amount: $"), F.coalesce(fixed2("amount"), F.lit("None")),
        F.lit(" | Reason: "), or_none("reason"), F.lit(" | Time: "), or_none("transaction_time"),
    )
