"""Exact ranks and medians that scale past one task per group.

A window function partitioned by a group puts the whole group into one task, and
an unpartitioned one puts the whole table there. Instead the rows are sorted with
a range partitioner (which splits even one huge group across many partitions on
its sort key), each row learns its index inside its partition, and a small table
of per-partition counts turns those indexes into global ranks. The sorted rows are
checkpointed first, so the partition layout the counts describe is the one read
back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnwatch.operators.running import carry_totals

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in the low 33 bits


def _sort_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list, partitions: int | None = None) -> DataFrame:
    """Adds ``_rank`` (1-based, by ``order_cols``) and ``_n`` (group size) within each
    group of ``group_cols``; with no group columns the rank is over the whole table.

    ``order_cols`` should make the order total (end with a unique column) so that
    ranks are deterministic. Group columns must be non-null.
    """
    from txnwatch.session import shared_root

    shared_root(df.sparkSession)  # checkpoint() needs the shared folder
    keys = [F.col(c) for c in group_cols] + _sort_cols(order_cols)
    sorted_rows = (df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys))
    sorted_rows = sorted_rows.sortWithinPartitions(*keys)
    tagged = (
        sorted_rows.withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), _LOCAL_BITS))
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_id")
        .checkpoint(eager=True)
    )
    # One row per (partition, group): bounded by groups + partitions, never by rows.
    stats = tagged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_part")
    stats = stats.select(
        "_part", *group_cols, "_first",
        F.coalesce(F.sum("_c").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_c").over(Window.partitionBy(*group_cols)).alias("_n"),
    )
    return (
        tagged.join(stats, ["_part", *group_cols])
        .withColumn("_rank", F.col("_before") + F.col("_local") - F.col("_first") + 1)
        .drop("_part", "_local", "_first", "_before")
    )


def exact_median(df: DataFrame, group_cols: list[str], value: str, out: str = "median",
                 partitions: int | None = None) -> DataFrame:
    """Exact median of non-null ``value`` per group (mean of the two middle values
    for an even count; null for a group without values).

    Equal values are counted first, with partial sums; the counts then run over the
    sorted distinct values, so no task holds a whole group whatever its size.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(value).alias("_n"))
    rows, w = carry_totals(counts, group_cols, [value], {"_n": F.sum}, partitions)
    ranked = rows.select(*group_cols, value, "_n", "_carried",
                         F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
                         F.first("_whole__n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_all"))

    def holds(rank: Column) -> Column:
        return ((F.col("_upto") - F.col("_n") < rank) & (rank <= F.col("_upto"))).cast("int")

    # The two middle ranks are one and the same for an odd count.
    middles = holds(F.floor((F.col("_all") + 1) / 2)) + holds(F.floor(F.col("_all") / 2) + 1)
    return (ranked.where(~F.col("_carried")).withColumn("_middles", middles).groupBy(*group_cols)
            .agg((F.sum(F.when(F.col("_middles") > 0, F.col(value) * F.col("_middles"))) / 2).alias(out)))
