"""Risk panels for any time range, read from small summaries instead of the documents.

A summary holds, for one hour and risk level, the number of documents and two sketches:
one counts distinct accounts, one knows the distribution of amounts. Sketches of several
hours merge into that of the whole range. Documents added later merge into their own
hours' summaries only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.sources.keyed_table import KeyedTable

HOUR = ["hour", "risk_level"]
# Sketch sizes: about 0.8 % error in distinct accounts, 0.4 % of the rank in medians.
ACCOUNTS_LOG_SIZE = 14
AMOUNTS_SIZE = 800


def summary_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The stored summaries, found by their hour."""
    return KeyedTable(spark, folder, HOUR, by=["hour"])


def summarise(docs: DataFrame) -> DataFrame:
    """The summaries of risk documents by hour of indexing and level. Null levels have
    theirs too, as they tell that the hour had documents."""
    return docs.groupBy(F.date_trunc("hour", "indexed_at").alias("hour"), "risk_level").agg(
        F.count(F.lit(1)).alias("documents"), F.hll_sketch_agg("account_number", ACCOUNTS_LOG_SIZE).alias("accounts"),
        F.kll_sketch_agg_double("avg_amount", AMOUNTS_SIZE).alias("amounts"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("documents").alias("documents"), F.hll_union_agg("accounts").alias("accounts"),
        F.kll_merge_agg_double("amounts", AMOUNTS_SIZE).alias("amounts"))


def add_documents(table: KeyedTable, docs: DataFrame, version: int) -> None:
    """Merges new documents into the summaries of their hours. A ``version`` that was
    already added stays as it is."""
    new = summarise(docs).persist()
    try:
        stored = table.lookup(new, before=version)
        changed = new if stored is None else _merged(new.unionByName(stored.join(new.select(*HOUR).alias("n"), [
            stored[c].eqNullSafe(F.col(f"n.{c}")) for c in HOUR], "left_semi")), *HOUR)
        table.write(changed, version)
    finally:
        new.unpersist()


def panels(summaries: DataFrame, range_hours: tuple[int, ...] = (1, 6, 24)) -> DataFrame:
    """Documents, distinct accounts and median amount per level, for the ranges of
    ``range_hours`` that end with each hour that has documents. To answer for some ranges
    only, pass the summaries of their hours."""
    ends = summaries.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("range_end")).distinct()
    lengths = F.array(*[F.lit(int(n)) for n in range_hours])
    # Each summary goes to the ranges it lies in: as many as the hours of all lengths.
    parts = (summaries.where(F.col("risk_level").isNotNull()).withColumn("range_hours", F.explode(lengths))
             .withColumn("_later", F.explode(F.sequence(F.lit(1), F.col("range_hours"))))
             .withColumn("range_end", F.col("hour") + F.make_dt_interval(hours="_later")))
    merged = _merged(parts.join(ends, "range_end", "left_semi"), "range_end", "range_hours", "risk_level")
    median = F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.select("range_end", "range_hours", "risk_level", "documents",
                         F.hll_sketch_estimate("accounts").alias("accounts"), median.alias("median_avg_amount"))
