"""Dashboard panel tables over the serving stores.

The risk store is a history, so panels over it count every past version of an
account. A panel keeps its top slices and folds the rest into an 'Other' bucket
computed from the remaining rows themselves (not from their group results). The
top list is at most a handful of rows, so it is broadcast to relabel the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.functions.core import event_time
from txnwatch.operators.ranking import exact_median

OTHER = "Other"


def _share(df: DataFrame, count_col: str) -> DataFrame:
    # The panel has at most slices + 1 rows, so one unpartitioned window is cheap.
    return df.withColumn("share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def distinct_share_with_other(df: DataFrame, level: str, key: str, slices: int = 5, out: str = "accounts") -> DataFrame:
    """Distinct ``key`` per ``level`` for the ``slices`` levels with most (ties by
    level), one 'Other' row pooling the distinct keys of all remaining levels, and
    each row's share of the sum. Null levels and keys are dropped."""
    from txnwatch.session import shared_root

    shared_root(df.sparkSession)
    # Distinct (level, key) pairs, kept once: both the slices and 'Other' are
    # counted from them, so the input is read a single time.
    pairs = (df.where(F.col(level).isNotNull() & F.col(key).isNotNull())
             .select(level, key).distinct().checkpoint(eager=True))
    per = pairs.groupBy(level).agg(F.count(F.lit(1)).alias(out))
    top = per.orderBy(F.col(out).desc(), F.col(level).asc()).limit(slices)
    other = (
        pairs.join(F.broadcast(top.select(level)), level, "left_anti")
        .agg(F.count_distinct(key).alias(out))
        .where(F.col(out) > 0)
        .select(F.lit(OTHER).alias(level), out)
    )
    return _share(top.unionByName(other), out).select(level, out, "share")


def approx_distinct_share(df: DataFrame, level: str, key: str, rsd: float = 0.01, out: str = "accounts") -> DataFrame:
    """Estimated distinct ``key`` per ``level`` (HyperLogLog++, relative standard
    deviation ``rsd``) and each level's share of the sum of estimates."""
    rows = df.where(F.col(level).isNotNull() & F.col(key).isNotNull())
    per = rows.groupBy(level).agg(F.approx_count_distinct(key, rsd).cast("long").alias(out))
    return _share(per, out).select(level, out, "share")


def median_with_other(df: DataFrame, level: str, value: str, keep: int = 5, out: str = "median_avg_amount") -> DataFrame:
    """Exact median of ``value`` per ``level`` for the ``keep`` levels with the highest
    median (nulls last, ties by level) and one 'Other' row with the median of the
    remaining levels' rows pooled. Null levels are dropped."""
    rows = df.where(F.col(level).isNotNull()).select(level, value)
    per = exact_median(rows, [level], value, out)
    top = per.orderBy(F.col(out).desc_nulls_last(), F.col(level).asc()).limit(keep)
    rest = rows.join(F.broadcast(top.select(level)), level, "left_anti").withColumn(level, F.lit(OTHER))
    other = exact_median(rest, [level], value, out)
    return top.unionByName(other)


def rows_in_contention(rows: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """``rows`` without the keys whose median ``value`` can't be among the ``n`` highest.

    The exact medians of ``n`` keys that a quantile sketch puts on top give a bound that
    the ``n`` highest reach. A key whose median reaches it has at least half of its values
    there, which a count tells; so a poor sketch keeps more keys, but never loses one.
    """
    sketched = rows.groupBy(key).agg(F.percentile_approx(value, 0.5, 100).alias("m"))
    likely = [r[key] for r in sketched.orderBy(F.col("m").desc_nulls_last(), key).limit(n).collect()]
    medians = exact_median(rows.where(F.col(key).isin(likely)), [key], value, "m")
    reached, bound = medians.agg(F.count("m"), F.min("m")).first()
    if reached < n:
        return rows
    able = (rows.groupBy(key).agg(F.count(value).alias("all"), F.count_if(F.col(value) >= F.lit(bound)).alias("high"))
            .where((F.col("high") > 0) & (2 * F.col("high") >= F.col("all"))).select(key))
    return rows.join(able, key, "left_semi")


def top_accounts_by_median(docs: DataFrame, n: int = 7, value: str = "avg_amount") -> DataFrame:
    """The ``n`` accounts with the highest exact median ``value`` (nulls last, ties by
    account) ranked 1..n, and an 'Other' row (rank n + 1) with the median over all
    remaining accounts' rows pooled. Null accounts are dropped; no level filter."""
    rows = docs.where(F.col("account_number").isNotNull()).select("account_number", value)
    per = exact_median(rows_in_contention(rows, "account_number", value, n), ["account_number"], value, "median_avg_amount")
    order = [F.col("median_avg_amount").desc_nulls_last(), F.col("account_number").asc()]
    top = per.orderBy(*order).limit(n)
    top = top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                     F.col("account_number").alias("bucket"), "median_avg_amount")
    rest = (rows.join(F.broadcast(top.select(F.col("bucket").alias("account_number"))), "account_number", "left_anti")
            .select(F.lit(OTHER).alias("bucket"), value))
    other = exact_median(rest, ["bucket"], value, "median_avg_amount").select(
        F.lit(n + 1).cast("int").alias("rank"), "bucket", "median_avg_amount")
    return top.unionByName(other)


def approx_median_by_level(docs: DataFrame, level: str = "risk_level", value: str = "avg_amount",
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median per level: a value whose rank is within n / ``accuracy``
    of the middle (Greenwald-Khanna sketch, merged across tasks)."""
    return (docs.where(F.col(level).isNotNull())
            .groupBy(level).agg(F.percentile_approx(value, 0.5, accuracy).alias("median_avg_amount")))


def mean_amount_by_level(docs: DataFrame) -> DataFrame:
    """Unweighted mean of the documents' average amount per level, and documents."""
    return (docs.where(F.col("risk_level").isNotNull())
            .groupBy("risk_level")
            .agg(F.avg("avg_amount").alias("mean_avg_amount"), F.count(F.lit(1)).alias("docs")))


def risk_heatmap(docs: DataFrame, bucket: int = 1) -> DataFrame:
    """Documents per (risk level, transaction-count bucket); nulls are their own cells."""
    b = F.lit(int(bucket))
    txn_bucket = (F.floor(F.col("total_txns") / b) * b).cast("long")
    return docs.groupBy("risk_level", txn_bucket.alias("txn_bucket")).agg(F.count(F.lit(1)).alias("docs"))


def blocked_totals(blocked: DataFrame) -> DataFrame:
    """One row: blocked documents and distinct non-null blocked accounts."""
    return blocked.agg(F.count(F.lit(1)).alias("blocked_docs"),
                       F.count_distinct("account_number").alias("blocked_accounts"))


def distinct_blocked_accounts_approx(blocked: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts and exact documents per hour of indexing, plus a
    total row with a null hour (a rollup: one shuffle, partial sketches)."""
    return (blocked.withColumn("hour", F.date_trunc("hour", "indexed_at"))
            .rollup("hour")
            .agg(F.approx_count_distinct("account_number", rsd).cast("long").alias("accounts"),
                 F.count(F.lit(1)).alias("docs")))


def blocked_per_minute(blocked: DataFrame, size: str = "1 minute") -> DataFrame:
    """Blocked documents and distinct accounts per minute of transaction time."""
    ts = event_time("transaction_time")
    return (blocked.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
            .groupBy(F.window("_ts", size).start.alias("win_start"))
            .agg(F.count(F.lit(1)).alias("blocked_docs"), F.count_distinct("account_number").alias("blocked_accounts")))
