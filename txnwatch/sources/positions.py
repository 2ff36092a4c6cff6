"""Where a stream starts to read a topic: at its first message, at new ones only, or at a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.schemas import TOPIC_SCHEMA
from txnwatch.sources.sinks import read_if_exists, write_batch_once
from txnwatch.sources.tables import topic_messages

POSITIONS = "topic_partition int, first_offset long"


def first_offsets(messages: DataFrame, start: str) -> DataFrame:
    """``(topic_partition, first_offset)`` for a start other than 'earliest'.

    'latest' starts each partition after its last message. A UTC time starts it at the
    smallest offset that arrived at or after that time, or after the last message if none did.
    """
    after_last = F.max("topic_offset") + 1
    if start == "latest":
        first = after_last
    else:
        since = F.col("ingest_ts") >= F.lit(start).cast("timestamp")
        first = F.coalesce(F.min(F.when(since, F.col("topic_offset"))), after_last)
    return messages.groupBy("topic_partition").agg(first.alias("first_offset"))


def messages_from(spark: SparkSession, source: str | DataFrame, topic: str, start: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of a topic's messages from ``start``: 'earliest', 'latest' or a UTC time.

    The position is worked out once, at the first launch, and kept in
    ``<checkpoint>/start_position``. A restart reads it back, so it goes on after the last
    committed message whatever ``start`` says then. Partitions that appear later are read from
    their first message. A ``source`` that is a stream starts where its reader was told to,
    such as by :func:`txnwatch.sources.kafka.read_kafka_stream`.
    """
    messages = topic_messages(spark, source, topic, max_files_per_trigger)
    if isinstance(source, DataFrame):
        return messages
    stored = f"{checkpoint}/start_position"
    positions = read_if_exists(spark, stored)
    if positions is None:
        held = None if start == "earliest" else read_if_exists(spark, f"{source.rstrip('/')}/{{{topic}.parquet,{topic}-*.parquet}}", TOPIC_SCHEMA)
        found = spark.createDataFrame([], POSITIONS) if held is None else first_offsets(held, start)
        write_batch_once(spark, found.coalesce(1), stored)
        positions = spark.read.schema(POSITIONS).parquet(stored)
    # One row for each partition of the topic, so it fits in every task.
    known = F.broadcast(positions.select("topic_partition", "first_offset"))
    return (messages.join(known, "topic_partition", "left")
            .where(F.col("first_offset").isNull() | (F.col("topic_offset") >= F.col("first_offset"))).select(*messages.columns))
