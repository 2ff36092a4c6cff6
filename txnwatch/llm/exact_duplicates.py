"""Equal texts, found by refining groups step by step.

Texts of the same length are grouped first, then those that also begin alike, and only
what is left in a group of two or more has its whole content hashed. Everything runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.session import new_run_dir

HEAD = 64  # characters that are compared before the whole text
# White space that isn't a single plain space already.
UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def even_spaces(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), UNEVEN_SPACE, " ")


def exact_duplicates(docs: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept)`` for every row of ``docs``, and the columns of
    ``keep``, which are computed from ``docs``.

    Two rows are equal when their ``text`` is, apart from the length and kind of white space;
    null counts as empty. Of equal rows exactly one is ``kept``: the one with the smallest
    ``doc_id``, named by ``keep_id``, or one without an id if none has one. Repeated rows
    count each time in ``group_size``. Other columns are ignored.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "exact_duplicates")
    text = even_spaces(F.col("text"))
    extra = {f"kept_{i}": c for i, c in enumerate((keep or {}).values())}
    rows = docs.select(F.col("doc_id"), F.octet_length(text).alias("length"), F.xxhash64(F.substring(text, 1, HEAD)).alias("head"),
                       text.alias("text"), *[c.alias(n) for n, c in extra.items()])

    # The rows without their texts: all that the first two steps read.
    rows.select("doc_id", "length", "head", *extra).write.parquet(f"{run}/heads")
    heads = spark.read.parquet(f"{run}/heads")
    lengths = heads.groupBy("length").agg(F.count("*").alias("n")).where("n > 1").select("length")
    alike = (heads.join(lengths, "length", "left_semi").groupBy("length", "head").agg(F.count("*").alias("n"))
             .where("n > 1").select("length", "head"))
    # A table has a known size, so the planner sends it to all tasks only if it is small.
    alike.write.parquet(f"{run}/alike")
    alike = spark.read.parquet(f"{run}/alike")

    # Whole texts are hashed where two begin alike. Numbered, so that one of equal rows can
    # be told from the others; stored, so that the numbers stay.
    (rows.join(alike, ["length", "head"], "left_semi")
     .select("doc_id", F.sha2("text", 256).alias("content"), F.monotonically_increasing_id().alias("row"), *extra)
     .write.parquet(f"{run}/contents"))
    contents = spark.read.parquet(f"{run}/contents")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = contents.groupBy("content").agg(first.alias("first"), F.count("*").alias("group_size"))
    # Adaptive execution splits the rows of a group that is far larger than the others.
    grouped = contents.join(groups, "content").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), *extra)
    alone = heads.join(alike, ["length", "head"], "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *extra)
    return grouped.union(alone).withColumnsRenamed(dict(zip(extra, keep or {}, strict=True)))
