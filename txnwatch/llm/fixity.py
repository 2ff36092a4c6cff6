"""Fixity audits of web archive replicas by hash trees.

The records of each WARC file are hashed and gathered by ordered ranges of their offsets;
each node of the tree hashes the nodes of the ranges below it. Equal roots mean equal
files. Where roots differ, only the branches that differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN_BITS = 20  # a leaf covers 1 MiB of offsets
FAN_BITS = 4  # a node has up to 16 children


def response_record(url: Column, body: Column, record_id: Column, fetched_at: Column) -> Column:
    """A WARC 1.1 response record as bytes; null parts count as empty."""
    content = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.coalesce(body, F.lit("")))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"), F.coalesce(record_id, F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nWARC-Date: "), F.coalesce(fetched_at, F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(content).cast("string"),
        F.lit("\r\n\r\n"), content, F.lit("\r\n\r\n")).cast("binary")


def _digest_of(children: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(F.collect_list(children)), ";"), 256)


def _padded(position: str) -> Column:
    return F.lpad(F.col(position).cast("string"), 19, "0")


def write_hash_trees(records: DataFrame, folder: str) -> None:
    """Writes the trees of all files of ``(file, offset, record)`` to the new ``folder``:
    the records' digests under ``records``, the nodes of each level under ``nodes``.

    A null record counts as empty; rows without a file or an offset belong to no file and
    are left out. Repeated rows count each time.
    """
    spark = records.sparkSession
    (records.where("file is not null and offset is not null")
     .select("file", F.col("offset").cast("long"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))
     .write.parquet(f"{folder}/records"))
    leaves = spark.read.parquet(f"{folder}/records")
    top = leaves.agg(F.max("offset")).first()[0] or 0
    below = (leaves.withColumn("node", F.shiftright("offset", SPAN_BITS)).groupBy("file", "node")
             .agg(_digest_of(F.concat_ws(":", _padded("offset"), "digest")).alias("digest")))
    level = 0
    while True:
        below.write.parquet(f"{folder}/nodes/level={level}")
        if top >> (SPAN_BITS + FAN_BITS * level) == 0:
            return
        children = spark.read.parquet(f"{folder}/nodes/level={level}")
        below = (children.withColumn("parent", F.shiftright("node", FAN_BITS)).groupBy("file", F.col("parent").alias("node"))
                 .agg(_digest_of(F.concat_ws(":", _padded("node"), "digest")).alias("digest")))
        level += 1


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    return (a.withColumnRenamed("digest", "digest_a").join(b.withColumnRenamed("digest", "digest_b"), keys, "full")
            .where(~F.col("digest_a").eqNullSafe(F.col("digest_b"))))


def audit_replicas(spark: SparkSession, a: str, b: str) -> DataFrame:
    """``(file, offset, fault, digest_a, digest_b)`` for every record that differs between
    the trees in folders ``a`` and ``b``. ``fault`` is ``changed``, or ``missing_a`` or
    ``missing_b`` where one replica has no such record. Equal replicas give no rows; digests
    of records that repeat an offset are joined by ``;``."""
    levels = [spark.read.parquet(f"{x}/nodes").agg(F.max("level")).first()[0] or 0 for x in (a, b)]
    suspects = None
    for level in range(min(levels), -1, -1):
        sides = [spark.read.parquet(f"{x}/nodes/level={level}") for x in (a, b)]
        if suspects is not None:
            parent = (F.shiftright("node", FAN_BITS)).alias("parent")
            sides = [s.select("*", parent).join(suspects, ["file", "parent"], "left_semi").drop("parent") for s in sides]
        suspects = _differing(*sides, ["file", "node"]).select("file", F.col("node").alias("parent"))
    records = [spark.read.parquet(f"{x}/records").withColumn("parent", F.shiftright("offset", SPAN_BITS))
               .join(suspects, ["file", "parent"], "left_semi").groupBy("file", "offset")
               .agg(F.array_join(F.array_sort(F.collect_list("digest")), ";").alias("digest")) for x in (a, b)]
    fault = F.when(F.col("digest_a").isNull(), "missing_a").when(F.col("digest_b").isNull(), "missing_b").otherwise("changed")
    return _differing(*records, ["file", "offset"]).select("file", "offset", fault.alias("fault"), "digest_a", "digest_b")
