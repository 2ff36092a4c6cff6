"""How other limits for 'High Risk' would have done on past transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.core import event_time, is_flagged
from txnwatch.operators.metrics import half_up_percentage
from txnwatch.operators.risk import CUSTOMER
from txnwatch.operators.running import carry_totals

FLAG_LIMITS = tuple(range(1, 11))
AMOUNT_LIMITS = (5000, 10000, 20000, 50000)


def backtest_risk_rules(tx: DataFrame, flag_limits: tuple[int, ...] = FLAG_LIMITS, amount_limits: tuple[int, ...] = AMOUNT_LIMITS,
                        partitions: int | None = None) -> DataFrame:
    """For each pair of limits: the customers it marks, what they did afterwards, and how
    much of that was fraud.

    A customer is marked at the first transaction that brings their flagged ones to
    ``flag_limit`` or whose amount is above ``amount_limit``. Copies of a transaction count
    once. Each customer is reduced to the point where each single limit is reached; a pair
    takes the earlier of its two, so no transaction is looked at once for each pair.
    """
    once = tx.dropDuplicates(["transaction_id"]).select(
        *CUSTOMER, event_time("transaction_time").alias("event_ts"), "transaction_id", "amount",
        F.lit(1).cast("long").alias("txns"), is_flagged("fraud_flags").cast("long").alias("flagged"))
    rows, w = carry_totals(once, CUSTOMER, ["event_ts", "transaction_id"], {"txns": F.sum, "flagged": F.sum}, partitions)
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    point = F.struct(F.sum("txns").over(so_far).alias("txns"), F.sum("flagged").over(so_far).alias("flagged"))
    rows = rows.withColumn("point", point).where(~F.col("_carried"))

    def first(reached: Column) -> Column:
        return F.min(F.when(reached, F.col("point")))

    customers = rows.groupBy(*CUSTOMER).agg(
        F.max("point").alias("end"),
        F.array(*[first(F.col("point.flagged") >= n) for n in flag_limits]).alias("by_flags"),
        F.array(*[first(F.col("amount") > float(a)) for a in amount_limits]).alias("by_amount"))
    pairs = F.array(*[
        F.struct(F.lit(n).cast("int").alias("flag_limit"), F.lit(a).cast("int").alias("amount_limit"),
                 F.least(F.col("by_flags")[i], F.col("by_amount")[j]).alias("mark"))
        for i, n in enumerate(flag_limits) for j, a in enumerate(amount_limits)])
    counted = customers.select("end", F.inline(pairs)).groupBy("flag_limit", "amount_limit").agg(
        F.count("mark").alias("customers"),
        F.coalesce(F.sum(F.col("end.txns") - F.col("mark.txns")), F.lit(0)).alias("later_txns"),
        F.coalesce(F.sum(F.col("end.flagged") - F.col("mark.flagged")), F.lit(0)).alias("later_fraud_txns"),
        F.sum("end.flagged").alias("_fraud"))

    def share(whole: str) -> Column:
        return F.when(F.col(whole) > 0, half_up_percentage("later_fraud_txns", F.greatest(F.col(whole), F.lit(1))))

    return counted.select("flag_limit", "amount_limit", "customers", "later_txns", "later_fraud_txns",
                          share("later_txns").alias("precision_pct"), share("_fraud").alias("recall_pct"))
