"""Documents stored in their search order, so that any page is read from one or two files.

``rows`` holds the documents, cut into files by range; ``bounds`` holds one row per file:
how many documents come before it, how many it has, and its last sort values. A page
number or a cursor is looked up there first, and only the files it falls into are opened.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnwatch.operators import search


def write_page_store(docs: DataFrame, folder: str, value: str, rows_per_file: int = 1_000_000) -> None:
    """Stores ``docs`` by the number ``value`` descending (nulls last), then ``doc_id``, in a new ``folder``.

    Equal values are spread over files by their ids, so one frequent value fills no file of its own.
    """
    order = search.search_order(value)
    (docs.repartitionByRange(*order).sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", rows_per_file).parquet(f"{folder}/rows"))
    v = F.col(value)
    # Ascending in the search order: NaN counts as the largest number.
    place = F.struct(F.when(v.isNull(), 2).when(F.isnan(v), 0).otherwise(1), -v, "doc_id")
    last = F.max_by(F.struct(v.alias("value"), "doc_id"), place)
    files = (docs.sparkSession.read.parquet(f"{folder}/rows").groupBy(F.col("_metadata.file_name").alias("file"))
             .agg(F.count("*").alias("rows"), last.alias("last"), F.max(place).alias("place")))
    before = Window.orderBy("place", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    (files.select("file", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), "last.*")
     .coalesce(1).write.parquet(f"{folder}/bounds"))


def stored_documents(spark: SparkSession, folder: str) -> int:
    """How many documents the store holds, from its bounds."""
    return spark.read.parquet(f"{folder}/bounds").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]


def stored_page_at(spark: SparkSession, folder: str, value: str, page: int, size: int = 5) -> DataFrame:
    """Page ``page`` (from 0) of ``size`` documents; empty beyond the last page."""
    first = page * size
    bounds = spark.read.parquet(f"{folder}/bounds")
    files = bounds.where((F.col("start") < first + size) & (F.col("start") + F.col("rows") > first)).orderBy("start").collect()
    skipped = files[0]["start"] if files else 0
    return search.documents_from(_open(spark, folder, files), value, first - skipped, size)


def stored_page_after(spark: SparkSession, folder: str, value: str, cursor: tuple[Any, str] | None = None,
                      size: int = 5) -> DataFrame:
    """The first ``size`` documents strictly after ``cursor`` = (value, doc_id), or of all without one."""
    bounds = spark.read.parquet(f"{folder}/bounds")
    ahead = bounds.where(search.comes_after("value", cursor)).orderBy("start").limit(1).collect()
    files = []
    if ahead:
        # The first file has at least one document after the cursor; the next ones fill up the page.
        start, end = ahead[0]["start"], ahead[0]["start"] + ahead[0]["rows"]
        files = bounds.where((F.col("start") >= start) & (F.col("start") < max(end, end + size - 1))).collect()
    return search.page_after(_open(spark, folder, files), value, cursor, size)


def _open(spark: SparkSession, folder: str, files: list) -> DataFrame:
    if not files:
        return spark.read.parquet(f"{folder}/rows").limit(0)
    return spark.read.parquet(*(f"{folder}/rows/{f['file']}" for f in files))
