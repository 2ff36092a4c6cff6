"""Customer totals and risk rating, current and as a history.

The customer is the pair (name, account_number), compared as exact text with null
a value of its own, as the grouping of the risk job does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.config import DEFAULTS, HIGH_RISK, RiskThresholds
from txnwatch.functions.core import event_time, is_flagged, level_rank, risk_level
from txnwatch.operators.metrics import half_up_percentage
from txnwatch.operators.running import carry_totals

CUSTOMER = ["name", "account_number"]


def customer_totals(tx: DataFrame) -> DataFrame:
    """Per customer over all time: rows, flagged rows, mean and largest amount.

    Null amounts count in ``total_txns`` only. The aggregate is partial before the
    shuffle, so an account with a large share of the rows costs one row per task.
    """
    return tx.groupBy(*CUSTOMER).agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(is_flagged("fraud_flags")).alias("fraud_txns"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
    )


def customer_risk(tx: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Current risk per customer: totals plus High, Moderate or Low."""
    tot = customer_totals(tx)
    return tot.select(
        *CUSTOMER, "total_txns", "fraud_txns", "avg_amount",
        risk_level("fraud_txns", "max_amount", "avg_amount", t).alias("risk_level"),
    )


def top_fraud_customers(risk: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most flagged transactions, ranked from 1."""
    order = [F.col("fraud_txns").desc(), F.col("account_number").asc_nulls_last(), F.col("name").asc_nulls_last()]
    return _ranked_top(risk, order, n)


def current_high_risk_top(risk: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` High Risk customers with the largest mean amount, ranked from 1."""
    order = [F.col("avg_amount").desc_nulls_last(), F.col("account_number").asc_nulls_last(),
             F.col("name").asc_nulls_last()]
    return _ranked_top(risk.where(F.col("risk_level") == HIGH_RISK), order, n)


def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    # orderBy + limit plans as TakeOrderedAndProject: a per-task top-n, then n rows
    # merged in one place; the rank window then runs over those n rows only.
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def blocked_accounts_with_risk(tx: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Per account with a blocked transaction: blocked count, largest blocked amount
    and the highest current level among the account's customers (names).

    One scan: a single aggregate per customer yields both the risk totals and the
    blocked counts, then a second, small aggregate folds customers into accounts.
    """
    blocked = F.col("amount") > F.lit(float(t.block_amount))
    per_customer = tx.groupBy(*CUSTOMER).agg(
        F.count_if(is_flagged("fraud_flags")).alias("fraud_txns"),
        F.avg("amount").alias("avg_amount"), F.max("amount").alias("max_amount"),
        F.count_if(blocked).alias("blocked_txns"), F.max(F.when(blocked, F.col("amount"))).alias("max_blocked_amount"),
    ).withColumn("risk_level", risk_level("fraud_txns", "max_amount", "avg_amount", t))
    per_account = per_customer.groupBy("account_number").agg(
        F.sum("blocked_txns").alias("blocked_txns"), F.max("max_blocked_amount").alias("max_blocked_amount"),
        F.max(F.struct(level_rank("risk_level").alias("r"), F.col("risk_level").alias("l"))).alias("top"),
    )
    return per_account.where(F.col("blocked_txns") > 0).select(
        "account_number", "blocked_txns", "max_blocked_amount", F.col("top.l").alias("risk_level"))


def risk_distribution(risk: DataFrame, slices: int = 5) -> DataFrame:
    """Distinct accounts per risk level and each level's share of the slices; levels
    past the ``slices`` largest fold into 'Other'."""
    from txnwatch.operators.panels import distinct_share_with_other

    return distinct_share_with_other(risk, "risk_level", "account_number", slices)


def median_by_level(risk: DataFrame) -> DataFrame:
    """Exact median of customers' mean amount per risk level."""
    from txnwatch.operators.ranking import exact_median

    return exact_median(risk.where(F.col("risk_level").isNotNull()), ["risk_level"], "avg_amount", "median_avg_amount")


# ---------------------------------------------------------------------------
# Risk after every transaction
# ---------------------------------------------------------------------------

# What a customer's totals are made of: rows, flagged rows, sum, count and maximum of the amounts.
SUMS = {"n": F.sum, "flagged": F.sum, "amounts": F.sum, "with_amount": F.sum, "largest": F.max}


def _ones(tx: DataFrame, *columns: str) -> DataFrame:
    """Each transaction as the totals of one row."""
    return tx.select(*columns, *CUSTOMER, F.lit(1).cast("long").alias("n"), is_flagged("fraud_flags").cast("long").alias("flagged"),
                     F.col("amount").alias("amounts"), F.col("amount").isNotNull().cast("long").alias("with_amount"),
                     F.col("amount").alias("largest"))


def customer_sums(tx: DataFrame, opening: DataFrame | None = None) -> DataFrame:
    """The :data:`SUMS` of each customer, added to those in ``opening``."""
    rows = _ones(tx)
    if opening is not None:
        rows = rows.unionByName(opening)
    return rows.groupBy(*CUSTOMER).agg(*[f(c).alias(c) for c, f in SUMS.items()])


def running_risk(
    tx: DataFrame,
    order: tuple[str, ...] = ("event_ts", "transaction_id"),
    keep: tuple[str, ...] = (),
    t: RiskThresholds = DEFAULTS,
    opening: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """One row per input row with its customer's totals and level up to and including
    it, in ``order`` (nulls last), and ``prev_level``, the level before it.

    ``opening`` holds :func:`customer_sums` of earlier transactions to continue from.
    ``prev_level`` is null for a customer's first row. Customers of any size are split
    over tasks; see :func:`txnwatch.operators.running.carry_totals`. Output columns:
    name, account_number, ``order``, ``keep``, total_txns, fraud_txns, avg_amount,
    risk_level, prev_level.
    """
    rows = _ones(tx, *order, *keep).withColumn("_new", F.lit(True))
    if opening is not None:
        rows = rows.unionByName(opening.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    rows, w = carry_totals(rows, CUSTOMER, ["_new", *order], SUMS, partitions)

    def totals(last: int) -> Column:
        frame = w.rowsBetween(Window.unboundedPreceding, last)
        sums = {c: f(c).over(frame) for c, f in SUMS.items()}
        return F.struct(sums["n"].alias("n"), sums["flagged"].alias("flagged"), sums["largest"].alias("largest"),
                        F.when(sums["with_amount"] > 0, sums["amounts"] / sums["with_amount"]).alias("mean"))

    def level(of: str) -> Column:
        return F.when(F.col(f"{of}.n") > 0, risk_level(f"{of}.flagged", f"{of}.largest", f"{of}.mean", t))

    rows = rows.select(*CUSTOMER, *order, *keep, "_new", "_carried", totals(0).alias("_to"), totals(-1).alias("_before"))
    return rows.where(F.col("_new") & ~F.col("_carried")).select(
        *CUSTOMER, *order, *keep, F.col("_to.n").alias("total_txns"), F.col("_to.flagged").alias("fraud_txns"),
        F.col("_to.mean").alias("avg_amount"), level("_to").alias("risk_level"), level("_before").alias("prev_level"))


def risk_history(tx: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """The customer's risk row right after each transaction: what a history-keeping
    risk store receives. Ordered per customer by event time (nulls last), then id."""
    hist = running_risk(tx.withColumn("event_ts", event_time("transaction_time")), t=t)
    return hist.select("transaction_id", *CUSTOMER, "total_txns", "fraud_txns", "avg_amount", "risk_level")


def risk_level_transitions(tx: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Every change of a customer's level along their history, the first included.

    ``step`` is the 1-based position in the history, which equals the running count.
    """
    hist = running_risk(tx.withColumn("event_ts", event_time("transaction_time")), t=t)
    changed = hist.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("risk_level")))
    return changed.select(
        *CUSTOMER, F.col("total_txns").alias("step"), "transaction_id",
        F.col("prev_level").alias("from_level"), F.col("risk_level").alias("to_level"),
    )


def fraud_rate_by_prior_level(tx: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """Whether the rating predicts fraud: transactions and flagged share by the level
    the customer had just before each one (null: the customer's first)."""
    hist = running_risk(tx.withColumn("event_ts", event_time("transaction_time")), keep=("fraud_flags",), t=t)
    rate = hist.groupBy(F.col("prev_level").alias("prior_level")).agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(is_flagged("fraud_flags")).alias("fraud_txns"))
    return rate.withColumn("fraud_percentage", half_up_percentage("fraud_txns", "txns"))


def transactions_after_block(tx: DataFrame, t: RiskThresholds = DEFAULTS) -> DataFrame:
    """What still went through after each account's first blocked transaction: rows,
    their amount, and those that were themselves above the block amount.

    Copies of a transaction count once; rows without an event time are left out.
    """
    once = (tx.dropDuplicates(["transaction_id"]).withColumn("event_ts", event_time("transaction_time"))
            .where(F.col("event_ts").isNotNull()).withColumn("_blocked", F.col("amount") > F.lit(float(t.block_amount))))
    once = once.select("account_number", "event_ts", "amount", "_blocked", F.when(F.col("_blocked"), F.col("event_ts")).alias("_at"))
    rows, w = carry_totals(once, ["account_number"], ["event_ts"], {"_at": F.min})
    later = F.col("event_ts") > F.col("_since")
    return (rows.withColumn("_since", F.min("_at").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .where(~F.col("_carried") & F.col("_since").isNotNull())
            .groupBy("account_number").agg(
                F.min("_since").alias("blocked_at"), F.count_if(later).alias("later_txns"),
                F.coalesce(F.sum(F.when(later, F.col("amount"))), F.lit(0.0)).alias("later_amount"),
                F.count_if(later & F.col("_blocked")).alias("later_blocked_txns")))
