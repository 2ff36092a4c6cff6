"""Running totals over groups of any size.

A window partitioned by customer puts the customer's whole history into one task.
Here the rows are sorted across range partitions ("slices"), which split even one
huge group, and each slice starts from the totals that the group had before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnwatch.session import shared_root


def carry_totals(rows: DataFrame, group: list[str], order: list[str], totals: dict[str, Callable[[str], Column]],
                 partitions: int | None = None) -> tuple[DataFrame, WindowSpec]:
    """The rows and a window over them in which each ``totals`` column, aggregated
    with its function, runs over the whole group in ``order`` (nulls last).

    One extra row per slice and group, marked ``_carried``, comes first in the window.
    It holds the totals of the group's earlier slices, null when there are none, and as
    ``_whole_<column>`` the totals of the whole group. Drop these rows after the window
    has run. Nulls in ``group`` are a value of their own; with no group columns the
    totals run over the whole table.
    """
    shared_root(rows.sparkSession)  # checkpoint() needs the shared folder
    keys = [*map(F.col, group), *[F.col(c).asc_nulls_last() for c in order]]
    spread = rows.repartitionByRange(partitions, *keys) if partitions else rows.repartitionByRange(*keys)
    # Stored once, so that the totals and the rows see the same slices.
    sliced = spread.withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    per_slice = sliced.groupBy("_slice", *group).agg(*[f(c).alias(c) for c, f in totals.items()])
    # One row per slice of a group: bounded by the partitions, never by the rows.
    all_slices = Window.partitionBy(*group)
    earlier = all_slices.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select("_slice", *group, F.lit(True).alias("_carried"),
                               *[f(c).over(earlier).alias(c) for c, f in totals.items()],
                               *[f(c).over(all_slices).alias(f"_whole_{c}") for c, f in totals.items()])
    both = sliced.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    in_order = [F.col("_carried").desc(), *[F.col(c).asc_nulls_last() for c in order]]
    return both, Window.partitionBy("_slice", *group).orderBy(*in_order)
